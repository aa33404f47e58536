"""Queries that encode, decode and audit logs of framed Avro records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfline.functions import avro_encoding as avro
from shelfline.jobs.dispatch import dispatch_and_publish
from shelfline.jobs.frames import decode_topic, encode_topic, migrate_archive
from shelfline.plans import frames as wire
from shelfline.plans.dispatch import PERIOD_SECONDS, format_lines
from shelfline.queries.running import run_job, run_stream
from shelfline.sources.dataset import load
from shelfline.streaming.frames import start_frame_routing

_ARCHIVE_TABLES = ("frame_archive", "writer_schemas")
_FRAME_HEX = "lower(hex(frame)) AS frame_hex"

# Expressions that project each topic's records to (record_id, shop_id, amount).
_DIGEST_COLUMNS = {
    wire.SALES: ("id", "shop_id", "quantity"),
    wire.ORDERS: ("id", "shop_id", "quantity"),
    wire.BATCHES: (
        "id",
        "shop_id",
        "reduce(product_quantities, 0L, (sum, line) -> sum + line.quantity)",
    ),
    wire.WORD_COUNTS: ("word", "NULL", "word_count"),
}


def _run_decode_job(spark: SparkSession, data_dir: str, topic: wire.Topic) -> DataFrame:
    return run_job(decode_topic, spark, data_dir, *_ARCHIVE_TABLES, topic=topic.name)[
        topic.table
    ]


def _run_encode_job(
    spark: SparkSession, data_dir: str, log_table: str, topic: wire.Topic
) -> DataFrame:
    return run_job(encode_topic, spark, data_dir, log_table, topic=topic.name)["frames"]


def frame_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decodable frames by topic and schema, with failure reasons for the rest."""
    return wire.audit_frames(*(load(spark, data_dir, name) for name in _ARCHIVE_TABLES))


def decode_sale_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived sales of all schema versions into one typed table."""
    return _run_decode_job(spark, data_dir, wire.SALES)


def decode_order_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived restock orders into a log that dispatch can read."""
    return _run_decode_job(spark, data_dir, wire.ORDERS)


def decode_batch_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived truck batches, with line items formatted as text."""
    batches_df = _run_decode_job(spark, data_dir, wire.BATCHES).withColumn(
        "lines", format_lines("product_quantities")
    )
    return batches_df.selectExpr(
        "seq",
        "id",
        "shop_id",
        "bigint(size(product_quantities)) AS line_count",
        "lines",
    )


def stream_frame_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary row for each record that the routing stream wrote to the four typed tables."""
    tables = run_stream(start_frame_routing, spark, data_dir, *_ARCHIVE_TABLES).tables
    summary_dfs = (
        tables[topic.table].read().selectExpr(f"'{topic.name}'", "seq", *exprs)
        for topic, exprs in _DIGEST_COLUMNS.items()
    )
    return reduce(DataFrame.union, summary_dfs).toDF(
        "topic", "seq", "record_id", "shop_id", "amount"
    )


def encode_sale_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode sales as keyed Avro frames."""
    return _run_encode_job(spark, data_dir, "sale_log", wire.SALES).selectExpr(
        "seq", "record_key", _FRAME_HEX
    )


def encode_order_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode restock orders as keyed Avro frames."""
    return _run_encode_job(spark, data_dir, "delivery_log", wire.ORDERS).selectExpr(
        "seq", "record_key", _FRAME_HEX
    )


def encode_batch_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode truck batches as Avro frames keyed by shop."""
    frames_df = _run_encode_job(spark, data_dir, "batch_log", wire.BATCHES)
    return frames_df.selectExpr("seq", "bigint(record_key) AS shop_id", _FRAME_HEX)


def dispatch_to_batch_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish five-minute batches and decode them, splitting each frame's hex string after the batch ID."""
    frames_df = run_job(dispatch_and_publish, spark, data_dir, "delivery_log")[
        "batch_frames"
    ]
    prefix_hex_length = expr(
        f"{2 * avro.HEADER_BYTES} + length({avro.string_hex('record.id')})"
    )
    return (
        frames_df.withColumns(
            {
                "record": wire.decode_current_record(wire.BATCHES),
                "shop_id": wire.decode_key("key"),
            }
        )
        .withColumn("head_digits", prefix_hex_length)
        .selectExpr(
            "bigint(shop_id) AS shop_id",
            f"ts - INTERVAL {PERIOD_SECONDS} SECONDS AS period_start",
            "record.id AS batch_id",
            "bigint(size(record.productQuantities)) AS line_count",
            "lower(hex(key)) AS key_hex",
            "left(lower(hex(frame)), head_digits) AS head_hex",
            "substr(lower(hex(frame)), head_digits + 1) AS tail_hex",
        )
    )


def frame_archive_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the frame archive to a single schema per topic."""
    frames_df = run_job(migrate_archive, spark, data_dir, *_ARCHIVE_TABLES)["frames"]
    return frames_df.selectExpr(
        "topic", "seq", "ts", "record_key", "source_schema_id", _FRAME_HEX
    )
