"""Compact, backfill and reconcile logs."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from shelfline import schemas
from shelfline.operators.reductions import compact
from shelfline.plans.logs import to_keyed_log
from shelfline.plans.reconciliation import missing_entries
from shelfline.sources.tables import (
    Table,
    make_ordered_writer,
    read_table,
    write_tables,
)


def compact_changelog(
    spark: SparkSession, changelog: str, output: str
) -> dict[str, DataFrame]:
    """Write a compacted ``changelog`` with the latest record per non-deleted word, preserving sequence numbers.

    A stopped word count job can be restarted after its changelog has been compacted in place.
    """
    latest_df = compact(
        read_table(spark, changelog, schemas.COUNT_CHANGELOG), "word", "word_count"
    )
    target_table = Table(spark, f"{output}/changelog", schemas.COUNT_CHANGELOG)
    if (
        PurePosixPath(changelog) == PurePosixPath(target_table.folder.path)
        and target_table.revisions()
    ):
        target_table.compact(latest_df)
    else:
        target_table.replace(latest_df)
    return {"changelog": target_table.read()}


def backfill_log(
    spark: SparkSession,
    table: str,
    output: str,
    schema: str = schemas.ORDERS,
    key: str | None = "id",
    timestamp: str | None = "ts",
    files: int | None = None,
) -> dict[str, DataFrame]:
    """Publish a table's rows in ``seq`` order to a ``log`` that streams can read in offset order.

    ``key`` and ``timestamp`` name the source columns for the record key and timestamp; leave either empty to omit it.
    A rerun appends only new rows.
    """
    source_df = read_table(spark, table, schema)
    log_schema = f"offset bigint, key string, timestamp bigint, value {source_df.schema.simpleString()}"
    log_table = Table(
        spark, f"{output}/log", log_schema, make_ordered_writer("offset", files)
    )
    first_offset = 0
    if log_table.revisions():
        published_df = log_table.read()
        source_df = source_df.join(published_df.select("value.seq"), "seq", "left_anti")
        first_offset = published_df.count()
    log_table.append(to_keyed_log(source_df, key, timestamp, first_offset))
    return {"log": log_table.read()}


def check_entries(
    spark: SparkSession, expected: str, actual: str, schema: str, output: str
) -> dict[str, DataFrame]:
    """Write expected rows missing from a table or log to ``missing_entries``, comparing the columns in ``schema``."""
    missing_df = missing_entries(
        read_table(spark, expected, schema), read_table(spark, actual, schema)
    )
    return write_tables(output, missing_entries=missing_df)
