"""Kafka source and sink for frames. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from shelfline.functions.times import to_utc
from shelfline.plans.frames import encode_key, decode_key

MAX_PARTITIONS = 4_096

# Wait for all in-sync replicas to acknowledge each record, and prevent duplicates on producer retries.
_DURABLE_PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to frames. ``seq`` is unique within a topic and preserves per-partition order.

    Partitions can lag behind each other, so ``seq`` is not monotonic across reads and is not yet a valid log position.
    Kafka only orders records within a partition, so a multi-partition sales topic must be keyed by shop.
    """
    error_expr = f"raise_error('a topic has more than {MAX_PARTITIONS} partitions')"
    return records_df.select(
        expr(
            f"if(partition < {MAX_PARTITIONS}, offset * {MAX_PARTITIONS} + partition, {error_expr}) AS seq"
        ),
        "topic",
        to_utc(col("timestamp")).alias("ts"),
        decode_key("key").alias("record_key"),
        col("value").alias("frame"),
    )


def to_kafka_records(frames_df: DataFrame) -> DataFrame:
    """Convert frames to Kafka records, partitioned and sorted to preserve per-key order."""
    partition_key = coalesce("record_key", col("seq").cast("string"))
    sorted_df = frames_df.repartition("topic", partition_key).sortWithinPartitions(
        "seq"
    )
    return sorted_df.select(
        "topic", encode_key().alias("key"), col("frame").alias("value")
    )


def read_topics_stream(
    spark: SparkSession, bootstrap_servers: str, topics: str
) -> DataFrame:
    """Stream frames from the comma-separated ``topics``, starting at the earliest offsets."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics,
        "startingOffsets": "earliest",
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def send_frames(frames_df: DataFrame, bootstrap_servers: str) -> None:
    """Send each frame to its topic."""
    writer = (
        to_kafka_records(frames_df)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
    )
    writer.options(**_DURABLE_PRODUCER_OPTIONS).save()
