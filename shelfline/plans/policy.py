"""Backtest alternative refill levels and thresholds against historical sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, min_by, sort_array

from shelfline.operators.joins import lookup
from shelfline.operators.sequenced import Sequenced
from shelfline.plans.demand import count_calendar_days, daily_demand
from shelfline.plans.dispatch import PERIOD_SECONDS, assign_periods
from shelfline.plans.replenishment import (
    REFILL_FACTOR,
    apply_sales,
    sequence_stocked_sales,
)
from shelfline.plans.stock import get_stocked_pairs
from shelfline.schemas import SHOP_PRODUCT_KEYS


def backtest_refill_factors(
    sales: DataFrame,
    stock: DataFrame,
    factors: Sequence[int] = (1, 2, 3, 4),
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Simulate orders, batches, overselling and closing stock per shop for each refill factor in ``factors``."""
    factors = sorted(set(factors))
    variants = sequence_stocked_sales(sales, stock, "ts", forks=len(factors)).fork(
        "refill_factor", lit(factors)
    )
    entries = assign_periods(
        apply_sales(variants, col("refill_factor")).result(), period_seconds
    )
    sold_pairs = get_stocked_pairs(stock).join(
        sales.select(SHOP_PRODUCT_KEYS).distinct(), SHOP_PRODUCT_KEYS, "left_semi"
    )
    per_truck = entries.groupBy(
        "refill_factor", "shop_id", expr("nvl2(order_qty, period_start, NULL) AS truck")
    ).agg(
        expr("count(order_qty) AS orders"),
        expr("zeroifnull(sum(order_qty)) AS ordered"),
        expr("count_if(quantity > 0 AND quantity > stock_before) AS oversold"),
        expr("sum(stock_after - stock_before) AS change"),
    )
    per_shop = per_truck.groupBy("refill_factor", "shop_id").agg(
        expr("sum(orders) AS order_count"),
        expr("sum(ordered) AS ordered_units"),
        expr("count(truck) AS batch_count"),
        expr("sum(oversold) AS oversold_count"),
        expr("sum(change) AS change"),
    )
    return (
        per_shop.join(
            sold_pairs.groupBy("shop_id").agg(F.sum("in_stock").alias("opening")),
            "shop_id",
        )
        .withColumn("closing_units", expr("opening + change"))
        .select(*per_shop.drop("change").columns, "closing_units")
    )


def recommend_thresholds(
    sales: DataFrame, stock: DataFrame, covered_percent: int = 95
) -> DataFrame:
    """For each stock row, find the lowest threshold that covers daily demand on ``covered_percent`` percent of days."""
    # Each collected list is bounded to one entry per calendar date, regardless of sales volume.
    demands = daily_demand(sales).groupBy(SHOP_PRODUCT_KEYS)
    demands = demands.agg(sort_array(collect_list("units"), asc=False).alias("demands"))
    return (
        lookup(stock, demands, SHOP_PRODUCT_KEYS, "left")
        .withColumn("days", count_calendar_days(sales))
        .selectExpr(
            "id",
            *SHOP_PRODUCT_KEYS,
            "delivery_threshold",
            f"zeroifnull(get(demands, int(days * {100 - covered_percent} DIV 100))) AS recommended_threshold",
            "zeroifnull(get(demands, 0)) AS peak_demand",
        )
        .withColumn(
            "threshold_change", expr("recommended_threshold - delivery_threshold")
        )
    )


def _get_threshold_candidates(sales: DataFrame, oversold_percent: int) -> DataFrame:
    """Return the candidate power-of-two thresholds for each shop-product pair, usually just two.

    Stock never stays below the threshold, so a threshold that covers all but the tolerated share of sales is
    an upper bound. Stock never exceeds the refill level plus all returns, so a threshold for which that sum is
    at most half the upper bound oversells too often and is pruned.
    """
    size_buckets = sales.groupBy(
        *SHOP_PRODUCT_KEYS,
        expr("if(quantity > 1, length(bin(quantity - 1)), 0) AS bits"),
    ).agg(expr("count(*) AS sales"), expr("-sum(least(quantity, 0)) AS returned"))
    by_pair = Window.partitionBy(SHOP_PRODUCT_KEYS)
    covered_sales = F.sum("sales").over(by_pair.orderBy("bits"))
    is_sufficient = 100 * covered_sales >= (100 - oversold_percent) * F.sum(
        "sales"
    ).over(by_pair)
    powers = "transform(sequence(0, bits), bit -> shiftleft(1L, bit))"
    is_candidate = f"2 * ({REFILL_FACTOR} * power + returned) > shiftleft(1L, bits)"
    return (
        size_buckets.withColumn("is_sure", is_sufficient)
        .groupBy(SHOP_PRODUCT_KEYS)
        .agg(
            expr("min(bits) FILTER (WHERE is_sure) AS bits"),
            expr("sum(returned) AS returned"),
        )
        .selectExpr(
            *SHOP_PRODUCT_KEYS,
            f"filter({powers}, power -> {is_candidate}) AS candidates",
        )
    )


def calibrate_thresholds(sales: DataFrame, oversold_percent: int = 2) -> DataFrame:
    """Find the lowest power-of-two threshold per shop and product with an oversell rate within ``oversold_percent``.

    Each trial starts from a full refill. All trials run together after a single shuffle of the sales.
    """
    if not 0 <= oversold_percent < 100:
        raise ValueError("oversold_percent must be from 0 to 99")
    trials = (
        Sequenced.of(
            sales.select("seq", *SHOP_PRODUCT_KEYS, "quantity"),
            SHOP_PRODUCT_KEYS,
            ["seq"],
            forks=2,
        )
        .lookup(_get_threshold_candidates(sales, oversold_percent))
        .fork("delivery_threshold", col("candidates"))
        .drop("candidates")
        .with_columns(in_stock=f"{REFILL_FACTOR} * delivery_threshold")
    )
    outcomes = (
        apply_sales(trials)
        .result()
        .groupBy(
            *SHOP_PRODUCT_KEYS, col("delivery_threshold").alias("calibrated_threshold")
        )
        .agg(
            expr("count(*) AS sale_count"),
            expr("count_if(quantity > stock_before) AS oversold_count"),
            expr("count(order_qty) AS order_count"),
        )
        .where(f"100 * oversold_count <= {oversold_percent} * sale_count")
    )
    metric_cols = outcomes.drop(*SHOP_PRODUCT_KEYS).columns
    return outcomes.groupBy(SHOP_PRODUCT_KEYS).agg(
        *(min_by(name, "calibrated_threshold").alias(name) for name in metric_cols)
    )
