"""Streaming import and export of framed Avro records."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfline import schemas
from shelfline.plans import frames as wire
from shelfline.sources.scratch import cached
from shelfline.sources.tables import read_table
from shelfline.streaming.runtime import LIVE, REJECT_METRICS, LiveJob, Pace


def start_frame_routing(
    spark: SparkSession,
    frames: str,
    writer_schemas: str,
    output: str,
    pace: Pace = LIVE,
) -> LiveJob:
    """Decode a multi-topic stream of frames and append each topic's records to its own typed table.

    Frames that do not decode to a record go to ``bad_frames``, and duplicate frames are dropped. The writer
    schemas are reloaded for every micro-batch, so a new schema version needs no restart.
    """
    job = LiveJob(spark, "frame_routing", output, pace)
    topics = list(wire.TOPICS.values())
    topic_tables = [job.table(topic.table, topic.table_schema) for topic in topics]
    rejected_table = job.table("bad_frames", schemas.BAD_FRAMES, **REJECT_METRICS)

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        writer_schemas_df = read_table(spark, writer_schemas, schemas.WRITER_SCHEMAS)
        with cached(wire.decode_frames(batch_df, writer_schemas_df, topics)) as decoded:
            rejected_table.append(wire.bad_frames(decoded, topics), revision)
            for topic, table in zip(topics, topic_tables):
                table.append(wire.extract_typed_records(decoded, topic), revision)

    deduplicated = _deduplicate_stream(
        job.follow("frames", frames, schemas.FRAMES), ["topic", "seq", "record_key"]
    )
    return job.start(deduplicated, write_batch, single_pass=True)


def _deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, first within each Arrow batch so that fewer duplicates are shuffled to the state store."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def start_frame_export(
    spark: SparkSession,
    records: str,
    output: str,
    topic: str,
    schema_id: int | None = None,
    key: str | None = None,
    pace: Pace = LIVE,
) -> LiveJob:
    """Stream a typed log, such as sales, orders or word counts, and append its encoded records to ``frames``.

    Records that do not fit the topic's schema go to ``unencodable_records``. Use ``shop_id`` as the ``key`` for sales
    that must stay ordered in a partitioned topic.
    """
    topic_spec = wire.get_topic(topic, key)
    job = LiveJob(spark, "frame_export", output, pace)
    frames_table = job.table("frames", schemas.FRAMES)
    rejected_table = job.table(
        "unencodable_records",
        f"{topic_spec.log_schema}, reason string",
        **REJECT_METRICS,
    )

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        rejected_table.append(wire.unencodable_records(batch_df, topic_spec), revision)
        frames_table.append(
            wire.encode_frames(batch_df, topic_spec, schema_id), revision
        )

    return job.start(job.follow("records", records, topic_spec.log_schema), write_batch)
