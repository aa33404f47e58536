"""Streaming log utilities: mirror a changelog to a table and tail a log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline import schemas
from shelfline.operators.reductions import latest_per_key
from shelfline.sources.tables import Table
from shelfline.streaming.runtime import LIVE, LiveJob, Pace


def start_changelog_mirror(
    spark: SparkSession, changelog: str, output: str, pace: Pace = LIVE
) -> LiveJob:
    """Keep the ``current_counts`` table in sync with a changelog of upserts and deletes.

    The state store tracks each word's highest sequence number, including deletes, so out-of-order and duplicate
    records are handled correctly.
    """
    job = LiveJob(spark, "changelog_mirror", output, pace)
    current_counts = job.keyed_table(
        "current_counts", schemas.COUNT_CHANGELOG, ["word"]
    )

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        current_counts.upsert(batch_df, revision, deleted=col("word_count").isNull())

    changes = job.follow("changes", changelog, schemas.COUNT_CHANGELOG).where(
        "word IS NOT NULL"
    )
    return job.start(
        latest_per_key(changes, ["word"], "seq"),
        write_batch,
        "update",
        single_pass=True,
    )


def start_watching(
    spark: SparkSession,
    log: str,
    schema: str,
    output: str,
    preview_rows: int = 0,
    pace: Pace = LIVE,
) -> LiveJob:
    """Tail a log, such as lines, counts or dispatched batches, and write each new record as a line of JSON.

    ``schema`` lists the columns to include. The executors write text files to the ``watched`` directory. Set
    ``preview_rows`` to also print that many rows of each micro-batch to the console.
    """
    job = LiveJob(spark, "watching", output, pace)
    json_sink = Table(
        spark,
        f"{output}/watched",
        schema,
        lambda df, folder: df.write.json(folder.path),
    )
    job.tables["watched"] = json_sink

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        json_sink.append(batch_df, revision)
        if preview_rows:
            batch_df.show(preview_rows, truncate=False)

    return job.start(job.follow("log", log, schema), write_batch)
