"""Streaming views of trading activity. No watermarks are used, so late records update the stored results."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from shelfline import schemas
from shelfline.functions import times
from shelfline.operators.joins import lookup
from shelfline.plans import activity
from shelfline.schemas import SHOP_PRODUCT_KEYS
from shelfline.sources.scratch import cached
from shelfline.sources.tables import read_table, shop_bucket_sql
from shelfline.streaming.runtime import (
    LIVE,
    LiveJob,
    Pace,
    demultiplex_streams,
    multiplex_streams,
)

_TOTALS_FIELDS = "sale_count bigint, net_units bigint"
_WINDOWS_SCHEMA = f"shop_id bigint, window_start timestamp_ntz, {_TOTALS_FIELDS}"
_SESSIONS_SCHEMA = f"shop_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, {_TOTALS_FIELDS}"
_MOVEMENT_SCHEMA = (
    "seq bigint, ts timestamp_ntz, shop_id bigint, product_id bigint, quantity bigint"
)


def _epoch_day_sql(timestamp_col: str) -> str:
    return f"unix_date(date({timestamp_col}))"


def start_sales_velocity(
    spark: SparkSession,
    sales: str,
    output: str,
    window_seconds: int = 3_600,
    slide_seconds: int = 900,
    pace: Pace = LIVE,
) -> LiveJob:
    """Maintain ``sales_windows``: sale count and net units per shop and sliding window."""
    job = LiveJob(spark, "sales_velocity", output, pace)
    windows = job.keyed_table(
        "sales_windows",
        _WINDOWS_SCHEMA,
        ["shop_id", "window_start"],
        _epoch_day_sql("window_start"),
    )
    totals = activity.sales_velocity(
        job.follow("sales", sales, schemas.SALES), window_seconds, slide_seconds
    )
    return job.start(totals, windows.upsert, "update", single_pass=True)


def start_trading_sessions(
    spark: SparkSession,
    sales: str,
    output: str,
    gap_seconds: int = 1_800,
    pace: Pace = LIVE,
) -> LiveJob:
    """Maintain ``sessions`` by sessionizing each shop's sales with a maximum gap of ``gap_seconds``.

    A late sale can extend a session or merge two, which Spark's session windows only support in complete mode.
    """
    job = LiveJob(spark, "trading_sessions", output, pace)
    sessions = job.keyed_table(
        "sessions", _SESSIONS_SCHEMA, ["shop_id", "started_at"], shop_bucket_sql(spark)
    )

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        with cached(activity.build_trading_spans(batch_df, gap_seconds)) as spans:
            lower_bound = F.min("started_at") - times.seconds(gap_seconds)
            # Collect the bound as a literal so that predicate pushdown skips the files of older sessions.
            min_ended_at = spans.agg(lower_bound).first()[0] or datetime.max
            affected_sessions = (
                sessions.read(before=revision, matching=spans.select("shop_id"))
                .where(col("ended_at") >= times.timestamp_literal(min_ended_at))
                .join(
                    spans.groupBy("shop_id").agg(lower_bound.alias("reach")), "shop_id"
                )
                .where("ended_at >= reach")
                .drop("reach")
            )
            merged = activity.merge_spans(
                spans.unionByName(affected_sessions), gap_seconds
            )
            changes = merged.join(
                affected_sessions.select(sessions.key), sessions.key, "full"
            )
            sessions.upsert(changes, revision, deleted=col("ended_at").isNull())

    return job.start(
        job.follow("sales", sales, schemas.SALES).select("shop_id", "ts", "quantity"),
        write_batch,
    )


def trading_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return the stored sessions, each with the end time of the shop's previous session."""
    return activity.with_previous_session_end(
        read_table(spark, f"{output}/sessions", _SESSIONS_SCHEMA)
    )


def start_order_demand(
    spark: SparkSession,
    orders: str,
    sales: str,
    output: str,
    lookback_seconds: int = 600,
    pace: Pace = LIVE,
) -> LiveJob:
    """Maintain ``order_demand``: for each order, the sales of its shop and product in the lookback window.

    A stream-stream join would pair every order of a hot product with each of its sales. Instead, sales are
    stored in ``sales_seen``, and each micro-batch recomputes the new orders and those affected by new sales.
    Both tables are bucketed by date, and only the dates that a micro-batch can affect are read.
    """
    job = LiveJob(spark, "order_demand", output, pace)
    sales_seen = job.keyed_table(
        "sales_seen", _MOVEMENT_SCHEMA, ["seq"], _epoch_day_sql("ts")
    )
    demand = job.keyed_table(
        "order_demand",
        f"{_MOVEMENT_SCHEMA}, {_TOTALS_FIELDS}",
        ["seq"],
        _epoch_day_sql("ts"),
    )
    lookback = times.seconds(lookback_seconds)

    def expand_days(days: set[int], direction: int) -> set[int]:
        return {
            day + direction * offset
            for day in days
            for offset in range(math.ceil(lookback_seconds / 86_400) + 1)
        }

    def filter_by_period(
        df: DataFrame, reference_df: DataFrame, direction: int
    ) -> DataFrame:
        """Semi-join with ``reference_df`` on shop, product and period, also matching the next period in ``direction``."""
        period = times.period_start("ts", lookback_seconds).alias("period")
        same_or_adjacent = explode(
            array("period", col("period") + lookback * direction)
        )
        periods = (
            reference_df.select(*SHOP_PRODUCT_KEYS, period)
            .withColumn("period", same_or_adjacent)
            .distinct()
        )
        return lookup(
            df.select("*", period), periods, periods.columns, "left_semi"
        ).select(reference_df.columns)

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        new_orders, new_sales = demultiplex_streams(batch_df)
        sales_seen.upsert(new_sales, revision)
        affected_days = expand_days(sales_seen.buckets_of(new_sales), 1)
        affected_orders = new_orders.union(
            filter_by_period(demand.read(revision, buckets=affected_days), new_sales, 1)
        )
        history = sales_seen.read(
            revision + 1,
            buckets=expand_days(affected_days | demand.buckets_of(new_orders), -1),
        )
        with cached(affected_orders), cached(
            filter_by_period(history, affected_orders, -1)
        ) as relevant_sales:
            demand.upsert(
                activity.compute_recent_demand(
                    affected_orders, relevant_sales, lookback_seconds
                ),
                revision,
            )

    order_stream = job.follow("orders", orders, schemas.ORDERS).drop("id")
    sale_stream = job.follow("sales", sales, schemas.SALES).drop("id", "price")
    return job.start(
        multiplex_streams(restock=order_stream, sale=sale_stream), write_batch
    )
