"""Reports that depend only on the sales log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, hll_sketch_agg, to_date, xxhash64

from shelfline.functions.times import week_start
from shelfline.operators.joins import lookup
from shelfline.operators.reductions import top_per_key
from shelfline.operators.sequenced import Sequenced, row_number, total
from shelfline.plans.pricing import HAS_PRICE
from shelfline.schemas import SHOP_PRODUCT_KEYS
from shelfline.sources.scratch import materialize


def build_sales_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate sales, returns, revenue and refunds by shop and date, by shop, by date and overall."""
    sold_sql = "greatest(quantity, 0)"
    returned_sql = "-least(bigint(quantity), 0)"
    price_sql = f"if({HAS_PRICE}, price, 0)"
    metrics = {
        "sale_count": "1",
        "sold_units": sold_sql,
        "returned_units": returned_sql,
        "revenue": f"{sold_sql} * {price_sql}",
        "refunds": f"{returned_sql} * {price_sql}",
    }
    grain = F.expr(
        "array('shop_date', 'shop', 'date', 'total')[int(grouping_id())] AS grain"
    )
    # Pre-aggregate to daily totals because the cube expands each input row into four.
    return (
        sales.groupBy("shop_id", F.expr("date(ts) AS sale_date"))
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items()))
        .cube("shop_id", "sale_date")
        .agg(grain, *(F.sum(name).alias(name) for name in metrics))
        .select("grain", "shop_id", "sale_date", *metrics)
    )


def rank_top_products_per_shop(sales: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` products per shop and week, ranked by units sold net of returns."""
    partition_cols = ["shop_id", "week_start"]
    weekly_sales = (
        sales.groupBy(*SHOP_PRODUCT_KEYS, week_start(to_date("ts")).alias("week_start"))
        .agg(F.sum("quantity").alias("net_units"), count("*").alias("sale_count"))
        .where("net_units > 0")
    )
    top_products = top_per_key(
        weekly_sales,
        partition_cols,
        [desc("net_units"), "product_id"],
        size,
        "product_rank",
    )
    return top_products.select(
        *partition_cols, "product_rank", "product_id", "net_units", "sale_count"
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank each shop's products by revenue and assign ABC classes by the cumulative share of higher-ranked ones."""
    revenues = materialize(
        sales.where("quantity > 0 AND price > 0 AND price < 1e9")
        .groupBy(SHOP_PRODUCT_KEYS)
        .agg(
            F.expr(
                "cast(sum(quantity * cast(price AS decimal(12, 2))) AS decimal(38, 2)) AS revenue"
            )
        )
    )
    abc_class_sql = f"""CASE
        WHEN 100 * (so_far - revenue) < {a_percent} * shop_revenue THEN 'A'
        WHEN 100 * (so_far - revenue) < {b_percent} * shop_revenue THEN 'B'
        ELSE 'C'
    END AS abc_class"""
    revenues_with_sort_key = revenues.withColumn("best_first", -col("revenue"))
    return (
        Sequenced.of(revenues_with_sort_key, ["shop_id"], ["best_first", "product_id"])
        .lookup(revenues.groupBy("shop_id").agg(F.sum("revenue").alias("shop_revenue")))
        .running(product_rank=row_number(), so_far=total("revenue"))
        .result()
        .selectExpr(*SHOP_PRODUCT_KEYS, "revenue", "product_rank", abc_class_sql)
    )


def find_quantity_outliers(
    sales: DataFrame, min_sales: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return sales whose quantity exceeds the product's Q3 by more than ``iqr_multiplier`` interquartile ranges."""
    positive_sales = sales.where("quantity > 0").select(
        "seq", *SHOP_PRODUCT_KEYS, "quantity"
    )
    histogram = materialize(positive_sales.groupBy("product_id", "quantity").count())
    sale_counts = histogram.groupBy("product_id").agg(F.sum("count").alias("sales"))
    iqr_sql = "greatest(upper_quartile - lower_quartile, 1)"
    upper_limits = (
        Sequenced.of(histogram, ["product_id"], ["quantity"])
        .lookup(sale_counts.where(col("sales") >= min_sales))
        .running(so_far=total("count"))
        .result()
        .groupBy("product_id")
        .agg(
            F.expr(
                "min(quantity) FILTER (WHERE 4 * so_far >= sales) AS lower_quartile"
            ),
            F.expr(
                "min(quantity) FILTER (WHERE 4 * so_far >= 3 * sales) AS upper_quartile"
            ),
        )
        .withColumn(
            "upper_limit", F.expr(f"upper_quartile + {iqr_multiplier}L * {iqr_sql}")
        )
    )
    # Pre-filter on the lowest possible upper limit to drop most sales before the join.
    candidates = positive_sales.where(col("quantity") > 1 + iqr_multiplier)
    return lookup(candidates, upper_limits, ["product_id"]).where(
        "quantity > upper_limit"
    )


def daily_sketches(sales: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute daily sale counts and HyperLogLog sketches of ids and shop-product pairs (16 kB each by default)."""
    # Hash the ids first because the sketch ignores empty strings.
    return sales.groupBy(F.expr("date(ts) AS sale_date")).agg(
        count("*").alias("sale_count"),
        hll_sketch_agg(xxhash64("id"), precision_bits).alias("ids"),
        hll_sketch_agg(xxhash64(*SHOP_PRODUCT_KEYS), precision_bits).alias("pairs"),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct id and pair counts per day, per week and overall, using only ``daily_sketches`` output."""
    periods_sql = (
        "stack(3, 'day', sale_date, 'week', monday, 'total', NULL) AS (grain, start)"
    )
    return (
        sketches.withColumn("monday", week_start("sale_date"))
        .selectExpr("*", periods_sql)
        .groupBy("grain", "start")
        .agg(
            F.expr("coalesce(start, min(sale_date)) AS period_start"),
            F.expr("sum(sale_count) AS sale_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(ids)) AS distinct_ids"),
            F.expr("hll_sketch_estimate(hll_union_agg(pairs)) AS distinct_pairs"),
        )
        .drop("start")
    )
