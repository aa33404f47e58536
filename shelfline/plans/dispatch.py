"""Group restock orders into truck batches.

A batch holds one shop's orders for one period, in log order. Repeated products remain separate lines.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    percentile_approx,
    size,
    sort_array,
    struct,
)

from shelfline.functions import times
from shelfline.functions.ids import stable_id
from shelfline.operators.drawdown import draw_down
from shelfline.operators.sequenced import Sequenced, running_max, row_number, total

PERIOD_SECONDS = 300
BATCH_KEYS = ["shop_id", "period_start"]

# Aggregate expressions over dispatch records, keyed by output column.
TOTAL_AGGREGATIONS = {"order_count": "sum(size(lines))", "batch_count": "count(*)"}

# The lines of a large batch are sorted in parallel in pages of this size, then the pages are concatenated.
_LINES_PER_PAGE = 10_000

_ORDER_FIELDS = ["seq", "product_id", "quantity"]


def assign_periods(
    orders: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Assign each order to a period by event time, regardless of how late it arrived."""
    return orders.withColumn("period_start", times.period_start("ts", period_seconds))


def reassign_late_orders(orders: DataFrame) -> DataFrame:
    """Move late orders into the latest period seen for their shop when they were logged.

    ``is_open`` flags the orders in the shop's current period.
    """
    return (
        Sequenced.of(orders, ["shop_id"], ["seq"])
        .lookup(orders.groupBy("shop_id").agg(F.max("period_start").alias("clock")))
        .running(period_start=running_max("period_start"))
        .result()
        .selectExpr(*orders.columns, "period_start = clock AS is_open")
    )


def _sequence_by_batch(orders: DataFrame) -> Sequenced:
    return Sequenced.of(orders.select(*BATCH_KEYS, *_ORDER_FIELDS), BATCH_KEYS, ["seq"])


def build_batch_records(
    orders: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Build one dispatch record per batch, with an id derived from its first order. Requires ``period_start``."""
    lines = _sequence_by_batch(orders).running(line_no=row_number()).result()
    pages = lines.groupBy(*BATCH_KEYS, F.expr(f"line_no DIV {_LINES_PER_PAGE}")).agg(
        sort_array(collect_list(struct("line_no", *_ORDER_FIELDS))).alias("page")
    )
    batches = pages.groupBy(BATCH_KEYS).agg(
        flatten(sort_array(collect_list("page"))).alias("lines")
    )
    return batches.select(
        stable_id("batch", "shop_id", col("lines")[0]["seq"]).alias("batch_id"),
        *BATCH_KEYS,
        (col("period_start") + times.seconds(period_seconds)).alias("period_end"),
        "lines",
    )


def to_batch_log(records: DataFrame) -> DataFrame:
    """Convert dispatch records to the schema of the depot and batch topic. Each takes its first order's ``seq``."""
    quantities = "transform(lines, line -> struct(line.product_id, line.quantity)) AS product_quantities"
    return records.selectExpr(
        "lines[0].seq AS seq",
        "period_end AS ts",
        "batch_id AS id",
        "shop_id",
        quantities,
    )


def build_cumulative_lines(
    orders: DataFrame, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Build the lines of each shop's cumulative batch, which is never reset and uses the shop id as its id.

    If ``previous_counts`` is given, line numbers continue from each shop's ``line_count``.
    """
    new_orders = Sequenced.of(
        orders.select("shop_id", *_ORDER_FIELDS), ["shop_id"], ["seq"]
    )
    if previous_counts is None:
        new_orders = new_orders.with_columns(line_count="0")
    else:
        new_orders = new_orders.lookup(
            previous_counts.select("shop_id", "line_count"), "left"
        )
    lines = new_orders.running(line_no=row_number()).result()
    line_no = "zeroifnull(line_count) + line_no AS line_no"
    return lines.selectExpr(
        "shop_id", "string(shop_id) AS batch_id", line_no, *_ORDER_FIELDS
    )


def compute_dispatch_totals(records: DataFrame) -> DataFrame:
    """Count the orders and batches per period in dispatch records."""
    return records.groupBy("period_start").agg(
        *(F.expr(expr).alias(name) for name, expr in TOTAL_AGGREGATIONS.items())
    )


def explode_lines(records: DataFrame) -> DataFrame:
    """Explode dispatch records into one row per line."""
    return records.select("*", inline("lines")).drop("lines", "period_end")


def format_lines(lines_col: str) -> Column:
    """Format lines as ``product:quantity,product:quantity``."""
    return F.expr(
        f"array_join(transform({lines_col}, line -> line.product_id || ':' || line.quantity), ',')"
    )


def build_batch_listing(records: DataFrame) -> DataFrame:
    """List each batch with its line count and its lines formatted as text."""
    line_count = size("lines").cast("long").alias("line_count")
    return records.select(
        *BATCH_KEYS, "batch_id", line_count, format_lines("lines").alias("lines")
    )


def compute_dispatch_counters(
    orders: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Count orders and batches per period start date, with running totals."""
    # This unpartitioned window only processes one row per calendar date.
    by_date = Window.orderBy("dispatch_date")
    return (
        assign_periods(orders, period_seconds)
        .groupBy(BATCH_KEYS)
        .count()
        .groupBy(F.expr("date(period_start) AS dispatch_date"))
        .agg(F.sum("count").alias("order_count"), count("*").alias("batch_count"))
        .withColumn("order_counter", F.sum("order_count").over(by_date))
        .withColumn("batch_counter", F.sum("batch_count").over(by_date))
    )


def get_oldest_batches(
    orders: DataFrame,
    earliest: datetime,
    latest: datetime,
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Return the lines of each shop's oldest batch starting between ``earliest`` and ``latest``, inclusive."""
    in_range = assign_periods(orders, period_seconds).where(
        col("period_start").between(
            times.timestamp_literal(earliest), times.timestamp_literal(latest)
        )
    )
    oldest_periods = in_range.groupBy("shop_id").agg(
        F.min("period_start").alias("period_start")
    )
    lines = (
        _sequence_by_batch(in_range)
        .lookup(oldest_periods, "left_semi")
        .running(line_no=row_number())
    )
    return lines.result().select(*BATCH_KEYS, "line_no", *_ORDER_FIELDS)


def assign_truck_loads(
    orders: DataFrame, capacity: int = 200, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Load each batch onto trucks in log order; an order that does not fit starts a new truck (next-fit packing).

    Orders are never split, so a single order can overload a truck. Negative quantities use no capacity.
    """
    loading = draw_down(
        _sequence_by_batch(assign_periods(orders, period_seconds)).drop("product_id"),
        "room",
        # Start below zero so that the first order opens a truck even if its quantity is zero.
        opening=lit(-1),
        draw=F.expr("greatest(quantity, 0)"),
        floor=lit(0),
        refill=F.expr(f"{capacity}L - greatest(quantity, 0)"),
    )
    return (
        loading.with_columns(units="greatest(quantity, 0)")
        .settled()
        .running(truck_no=total("int(units > room)"))
        .result()
        .groupBy(*BATCH_KEYS, "truck_no")
        .agg(
            F.expr("min(seq) AS first_seq"),
            F.expr("max(seq) AS last_seq"),
            F.expr("count(*) AS line_count"),
            F.expr("sum(units) AS units"),
        )
    )


def compare_periods(
    orders: DataFrame, period_minutes: Sequence[int] = (5, 15, 60, 1440)
) -> DataFrame:
    """Compute batch counts and the mean wait from order to dispatch, per period length and shop."""
    # Pre-aggregate into steps that evenly divide every period, so the orders are read and shuffled once.
    steps = assign_periods(orders, 60 * math.gcd(*period_minutes)).groupBy(BATCH_KEYS)
    offset_seconds = times.to_seconds(col("ts") - col("period_start"))
    return (
        steps.agg(count("*").alias("orders"), F.sum(offset_seconds).alias("into_step"))
        .withColumn(
            "step", (times.to_epoch_millis(col("period_start")) / 1000).cast("long")
        )
        .withColumn("period_minutes", explode(lit(sorted(set(period_minutes)))))
        .withColumn(
            "leaves",
            F.expr("step - pmod(step, 60 * period_minutes) + 60 * period_minutes"),
        )
        .groupBy("period_minutes", "shop_id", "leaves")
        .agg(
            F.expr("sum(orders) AS lines"),
            F.expr("sum(orders * (leaves - step) - into_step) AS waited"),
        )
        .groupBy("period_minutes", "shop_id")
        .agg(
            F.expr("sum(lines) AS order_count"),
            F.expr("count(*) AS batch_count"),
            F.expr("max(lines) AS max_lines"),
            F.expr("double(sum(waited)) / sum(lines) AS mean_wait_seconds"),
        )
    )


def compute_order_size_quantiles(orders: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Approximate each shop's p50, p90 and p99 order sizes, with a relative rank error of at most 1/``accuracy``."""
    quantiles = percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.groupBy("shop_id")
        .agg(count("*").alias("order_count"), quantiles.alias("sizes"))
        .selectExpr(
            "shop_id",
            "order_count",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
        )
    )
