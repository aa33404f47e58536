"""Import and export logs of framed Avro records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline import schemas
from shelfline.plans import frames as wire
from shelfline.sources.scratch import cached, materialize
from shelfline.sources.tables import append_to_logs, read_table, write_table_if_changed


def decode_topic(
    spark: SparkSession, frames: str, writer_schemas: str, output: str, topic: str
) -> dict[str, DataFrame]:
    """Decode one topic from a frame archive, across all writer schema versions.

    Appends to the topic's typed log and writes ``bad_frames`` with the raw bytes and rejection reasons. Frames are
    deduplicated, and a rerun appends only new records.
    """
    topic_spec = wire.get_topic(topic)
    archive_df = (
        read_table(spark, frames, schemas.FRAMES)
        .where(col("topic") == topic)
        .distinct()
    )
    writer_schemas_df = read_table(spark, writer_schemas, schemas.WRITER_SCHEMAS)
    with cached(
        wire.decode_frames(archive_df, writer_schemas_df, [topic_spec])
    ) as decoded_df:
        tables = append_to_logs(
            output,
            ["seq", "record_key"],
            **{topic_spec.table: wire.extract_typed_records(decoded_df, topic_spec)},
        )
        return tables | {
            "bad_frames": write_table_if_changed(
                wire.bad_frames(decoded_df, [topic_spec]), f"{output}/bad_frames"
            )
        }


def encode_topic(
    spark: SparkSession,
    records: str,
    output: str,
    topic: str,
    schema_id: int | None = None,
    key: str | None = None,
) -> dict[str, DataFrame]:
    """Export a typed log as Avro frames for a topic.

    Appends the key, frame, sequence number and timestamp to ``frames``, and records that do not fit the topic's schema
    to ``unencodable_records``. A rerun appends only new records, and fails if an exported record would be encoded
    differently. Use ``shop_id`` as the ``key`` for sales that must stay ordered in a partitioned topic.
    """
    topic_spec = wire.get_topic(topic, key)
    records_df = read_table(spark, records, topic_spec.log_schema)
    frames_df = wire.encode_frames(records_df, topic_spec, schema_id)
    rejected_df = wire.unencodable_records(records_df, topic_spec)
    return append_to_logs(
        output, ["seq"], unencodable_records=rejected_df, frames=frames_df
    )


def migrate_archive(
    spark: SparkSession,
    frames: str,
    writer_schemas: str,
    output: str,
    sales_schema_id: int = wire.SALES.schema_id,
    orders_schema_id: int = wire.ORDERS.schema_id,
    batches_schema_id: int = wire.BATCHES.schema_id,
    counts_schema_id: int = wire.WORD_COUNTS.schema_id,
) -> dict[str, DataFrame]:
    """Re-encode a frame archive with one schema per topic so that other schema versions can be retired.

    Appends to ``frames``, preserving sequence numbers, timestamps, keys and tombstones. Frames that cannot be migrated
    are appended to ``bad_frames``. Frames are deduplicated, and a rerun appends only new records.
    """
    schema_ids = {
        wire.SALES: sales_schema_id,
        wire.ORDERS: orders_schema_id,
        wire.BATCHES: batches_schema_id,
        wire.WORD_COUNTS: counts_schema_id,
    }
    archive_df = read_table(spark, frames, schemas.FRAMES).distinct()
    topics = list(schema_ids)
    writer_schemas_df = read_table(spark, writer_schemas, schemas.WRITER_SCHEMAS)
    decoded_df = materialize(wire.decode_frames(archive_df, writer_schemas_df, topics))
    rejected_df = wire.bad_frames(decoded_df.where(~wire.is_tombstone(topics)), topics)
    return append_to_logs(
        output,
        ["topic", "seq"],
        bad_frames=rejected_df,
        frames=wire.migrate_decoded_frames(decoded_df, schema_ids),
    )
