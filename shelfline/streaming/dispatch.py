"""Batch incoming orders by event time, so that a replay produces the same batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shelfline import schemas
from shelfline.operators.joins import lookup
from shelfline.operators.reductions import latest_per_key
from shelfline.plans import dispatch
from shelfline.plans.dispatch import BATCH_KEYS, PERIOD_SECONDS
from shelfline.sources.scratch import cached
from shelfline.sources.tables import (
    Table,
    next_revision_number,
    read_table,
    shop_bucket_sql,
)
from shelfline.streaming.runtime import LIVE, ORDER_METRICS, LiveJob, Pace

# Dispatched orders are retained until their shop enters a later period, because they also track its event time.
_OPEN_ORDERS_SCHEMA = (
    "shop_id bigint, period_start timestamp_ntz, seq bigint, product_id bigint, quantity bigint, "
    "period_seconds bigint, is_dispatched boolean"
)
_LINES_SCHEMA = "shop_id bigint, batch_id string, line_no bigint, seq bigint, product_id bigint, quantity bigint"
_BATCH_VERSIONS_SCHEMA = (
    "seq bigint, shop_id bigint, batch_id string, line_count bigint"
)


def start_clock_dispatch(
    spark: SparkSession,
    orders: str,
    output: str,
    period_seconds: int = PERIOD_SECONDS,
    pace: Pace = LIVE,
) -> LiveJob:
    """Dispatch a shop's batch when one of its orders has an event time in a later period.

    Late orders are added to the open batch, whereas a watermark would drop them. Appends closed batches to
    ``dispatches`` and keeps open ones in ``open_orders``.
    """
    job = LiveJob(spark, "clock_dispatch", output, pace)
    dispatches = job.table(
        "dispatches", schemas.DISPATCHES, **dispatch.TOTAL_AGGREGATIONS
    )
    open_orders = job.table("open_orders", _OPEN_ORDERS_SCHEMA)
    # If close_open_batches failed between its two writes, finish it first to avoid dispatching its batches twice.
    if dispatches.has_added(next_revision_number(open_orders.folder)):
        close_open_batches(spark, output)

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        existing = open_orders.read(before=revision)
        new_orders = dispatch.assign_periods(
            job.in_order("orders", batch_df, revision), period_seconds
        )
        new_orders = new_orders.withColumns(
            {"period_seconds": lit(period_seconds), "is_dispatched": lit(False)}
        )
        with cached(
            dispatch.reassign_late_orders(
                new_orders.select(existing.columns).union(existing)
            )
        ) as assigned:
            closed_orders = assigned.where("NOT is_open AND NOT is_dispatched")
            dispatches.append(
                dispatch.build_batch_records(closed_orders, period_seconds), revision
            )
            open_orders.replace(assigned.where("is_open"), revision)

    return job.start(job.follow("orders", orders, schemas.ORDERS), write_batch)


def open_batches(spark: SparkSession, output: str) -> DataFrame:
    """Summarize each shop's batch awaiting dispatch. Safe to call while the job is running."""
    pending_orders = read_table(
        spark, f"{output}/open_orders", _OPEN_ORDERS_SCHEMA
    ).where("NOT is_dispatched")
    return pending_orders.groupBy(BATCH_KEYS).agg(
        F.min("seq").alias("first_seq"),
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
    )


def close_open_batches(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Dispatch the batches that are still open when the input has ended. The job must not be running."""
    dispatches = Table(spark, f"{output}/dispatches", schemas.DISPATCHES)
    open_orders = Table(spark, f"{output}/open_orders", _OPEN_ORDERS_SCHEMA)
    revision = next_revision_number(open_orders.folder)
    if next_revision_number(dispatches.folder) > revision + 1:
        raise RuntimeError(
            "dispatch was interrupted in a micro-batch; let it catch up first"
        )
    stored_orders = open_orders.read()
    pending_orders = stored_orders.where("NOT is_dispatched")
    if sample_order := pending_orders.first():
        dispatches.append(
            dispatch.build_batch_records(pending_orders, sample_order.period_seconds),
            revision,
        )
        open_orders.replace(
            stored_orders.withColumn("is_dispatched", lit(True)), revision
        )
    return {"dispatches": dispatches.read()}


def start_cumulative_batches(
    spark: SparkSession, orders: str, output: str, pace: Pace = LIVE
) -> LiveJob:
    """Maintain each shop's cumulative list of orders and publish its changes to ``batch_changelog``, keyed by shop.

    ``batch_lines`` is append-only. Each changelog record holds the current line count of the shop's batch, so an
    update only processes the new orders, and compacting the changelog by shop is lossless.
    """
    job = LiveJob(spark, "cumulative_batches", output, pace)
    lines = job.table("batch_lines", _LINES_SCHEMA, **ORDER_METRICS)
    changelog = job.table("batch_changelog", _BATCH_VERSIONS_SCHEMA)
    current = job.keyed_table(
        "current_batches", _BATCH_VERSIONS_SCHEMA, ["shop_id"], shop_bucket_sql(spark)
    )

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        new_orders = job.in_order("orders", batch_df, revision)
        lines.append(
            dispatch.build_cumulative_lines(
                new_orders,
                current.read(revision, matching=new_orders.select("shop_id")),
            ),
            revision,
        )
        lines_by_batch = lines.added_in(revision).groupBy("shop_id", "batch_id")
        changelog.append(
            lines_by_batch.agg(
                F.max("seq").alias("seq"), F.max("line_no").alias("line_count")
            ),
            revision,
        )
        current.upsert(changelog.added_in(revision), revision)

    return job.start(job.follow("orders", orders, schemas.ORDERS), write_batch)


def published_batches(spark: SparkSession, output: str) -> DataFrame:
    """Return the lines of each shop's latest published cumulative batch. Safe to call while the job is running."""
    latest = latest_per_key(
        read_table(spark, f"{output}/batch_changelog", _BATCH_VERSIONS_SCHEMA),
        ["shop_id"],
        "seq",
    )
    lines = read_table(spark, f"{output}/batch_lines", _LINES_SCHEMA)
    lines_with_count = lookup(
        lines, latest.select("shop_id", "line_count"), ["shop_id"]
    )
    return lines_with_count.where("line_no <= line_count").drop("line_count")
