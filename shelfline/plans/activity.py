"""Trading activity over time: sliding-window totals, sessions, and the sales that precede each order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag

from shelfline.functions import times
from shelfline.operators.sequenced import Sequenced, total
from shelfline.schemas import SHOP_PRODUCT_KEYS


def sales_velocity(
    sales: DataFrame, window_seconds: int = 3_600, slide_seconds: int = 900
) -> DataFrame:
    """Compute the sale count and net units per shop and sliding window. Supports streaming input."""
    window = F.window("ts", f"{window_seconds} seconds", f"{slide_seconds} seconds")
    windows = sales.groupBy("shop_id", window["start"].alias("window_start"))
    return windows.agg(
        count("*").alias("sale_count"), F.sum("quantity").alias("net_units")
    )


def build_trading_spans(sales: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate sales into one span per shop and gap-sized window, so no span crosses a session boundary."""
    return (
        sales.groupBy("shop_id", times.period_start("ts", gap_seconds).alias("period"))
        .agg(
            expr("min(ts) AS started_at"),
            expr("max(ts) AS ended_at"),
            expr("count(*) AS sale_count"),
            expr("sum(quantity) AS net_units"),
        )
        .drop("period")
    )


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize each shop's spans, or existing sessions, by merging those at most ``gap_seconds`` apart.

    The number of spans per shop is bounded by the time range, regardless of sales volume.
    """
    by_start = Window.partitionBy("shop_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_silence",
            col("started_at") > max_previous_end + times.seconds(gap_seconds),
        )
        .withColumn("session_no", count_if("after_silence").over(by_start))
        .groupBy("shop_id", "session_no")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(sale_count) AS sale_count"),
            expr("sum(net_units) AS net_units"),
        )
        .drop("session_no")
    )


def with_previous_session_end(sessions: DataFrame) -> DataFrame:
    """Add ``silent_since``, the end of the shop's previous session."""
    by_start = Window.partitionBy("shop_id").orderBy("started_at")
    return sessions.withColumn("silent_since", lag("ended_at").over(by_start))


def compute_recent_demand(
    orders: DataFrame, sales: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Aggregate sales for each order's shop and product over the preceding ``lookback_seconds``, bounds inclusive.

    Subtracting the running totals at the two window bounds avoids a range join. The cost stays linear even
    when every order matches thousands of sales.
    """
    sale_events = sales.selectExpr(
        *SHOP_PRODUCT_KEYS, "ts", "0 AS side", "seq", "quantity"
    )
    window_bounds = (
        f"stack(2, ts - INTERVAL {lookback_seconds} SECONDS, -1, ts, 1) AS (ts, side)"
    )
    timeline = sale_events.unionByName(
        orders.selectExpr(*SHOP_PRODUCT_KEYS, window_bounds, "seq", "quantity")
    )
    return (
        Sequenced.of(timeline, SHOP_PRODUCT_KEYS, ["ts", "side", "seq"])
        .running(
            sales=total("if(side = 0, 1, 0)"), units=total("if(side = 0, quantity, 0)")
        )
        .result()
        .where("side != 0")
        .groupBy("seq", *SHOP_PRODUCT_KEYS, "quantity")
        .agg(
            expr("max(ts) AS ts"),
            expr("sum(side * sales) AS sale_count"),
            expr("sum(side * units) AS net_units"),
        )
    )
