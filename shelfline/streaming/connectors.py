"""Source and sink connectors between external systems and the logs that other jobs consume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from shelfline import schemas
from shelfline.functions.times import to_utc
from shelfline.operators.sequenced import with_row_number
from shelfline.sources import kafka
from shelfline.sources.tables import make_file_stream_reader
from shelfline.streaming.runtime import LIVE, LiveJob, Pace


def start_text_landing(
    spark: SparkSession,
    folder: str,
    output: str,
    column: str = "body",
    pace: Pace = LIVE,
) -> LiveJob:
    """Ingest the lines of text files arriving in ``folder`` into the ``landed`` log.

    Lines are numbered by file modification time, path and position in the file, and use that time as their timestamp.
    Set ``column`` to ``body`` for JSON sale requests, or to ``line`` for the word count jobs.
    """
    job = LiveJob(spark, "text_landing", output, pace)
    landing_table = job.table(
        "landed",
        f"seq bigint, ts timestamp_ntz, {column} string",
        record_count="count(*)",
    )

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        offset = landing_table.position(before=revision) or 0
        # The lines come straight from the files, so a retried task reads them in the same order.
        indexed = batch_df.withColumn("place", monotonically_increasing_id())
        records = with_row_number(
            indexed, "seq", ["ts", "file_path", "file_block_start", "place"]
        )
        landing_table.append(
            records.withColumn("seq", col("seq") + offset),
            revision,
            offset + batch_df.count(),
        )

    text_stream = make_file_stream_reader(spark, pace.max_files_per_trigger).text(
        folder
    )
    modified_at = to_utc(col("_metadata.file_modification_time")).alias("ts")
    metadata_columns = ["_metadata.file_path", "_metadata.file_block_start"]
    return job.start(
        text_stream.select(col("value").alias(column), modified_at, *metadata_columns),
        write_batch,
    )


def start_kafka_import(
    spark: SparkSession, servers: str, topics: str, output: str, pace: Pace = LIVE
) -> LiveJob:
    """Append every record from the comma-separated Kafka topics to the ``frames`` log exactly once."""
    return start_frame_landing(
        kafka.read_topics_stream(spark, servers, topics), output, pace
    )


def start_frame_landing(frames: DataFrame, output: str, pace: Pace = LIVE) -> LiveJob:
    """Append a stream of frames to the ``frames`` log, with sequence numbers that increase across micro-batches.

    The input ``seq`` only sorts within a micro-batch, so a lagging partition never writes behind a consumer's offset.
    """
    job = LiveJob(frames.sparkSession, "frame_landing", output, pace)
    landing_table = job.table("frames", schemas.FRAMES, record_count="count(*)")

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        offset = landing_table.position(before=revision) or 0
        records = with_row_number(batch_df, "seq", ["seq"], keys=["topic"]).withColumn(
            "seq", col("seq") + offset
        )
        landing_table.append(records, revision, offset + batch_df.count())

    return job.start(frames, write_batch)


def start_kafka_export(
    spark: SparkSession, frames: str, servers: str, output: str, pace: Pace = LIVE
) -> LiveJob:
    """Send a log of frames to Kafka with at-least-once delivery: a failure can produce exact duplicates.

    ``output`` only holds the checkpoint.
    """
    job = LiveJob(spark, "kafka_export", output, pace)
    return job.start(
        job.follow("frames", frames, schemas.FRAMES),
        lambda batch_df, _: kafka.send_frames(batch_df, servers),
    )
