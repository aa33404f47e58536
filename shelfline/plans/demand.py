"""Demand: units sold per calendar date, excluding returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from shelfline.schemas import SHOP_PRODUCT_KEYS


def count_calendar_days(sales: DataFrame) -> Column:
    """Count the calendar days from the first sale to the last, inclusive, as a scalar subquery."""
    return sales.selectExpr("datediff(date(max(ts)), date(min(ts))) + 1").scalar()


def daily_demand(sales: DataFrame) -> DataFrame:
    """Sum the ``units`` sold per shop, product and ``sale_date``. Days without demand are omitted."""
    demand = sales.where("quantity > 0")
    return demand.groupBy(*SHOP_PRODUCT_KEYS, expr("date(ts) AS sale_date")).agg(
        F.sum("quantity").alias("units")
    )


def estimate_intermittent_demand_rate(
    sales: DataFrame, smoothing: float = 0.1
) -> DataFrame:
    """Estimate the daily rate with Croston's method: smoothed demand size divided by smoothed demand interval."""

    def smooth_exponentially(series: Column) -> Column:
        def update(level: Column, value: Column) -> Column:
            return coalesce((1 - smoothing) * level + smoothing * value, value)

        return aggregate(series, lit(None).cast("double"), update)

    # Each collected list is bounded to one entry per calendar date, regardless of sales volume.
    days = daily_demand(sales).groupBy(SHOP_PRODUCT_KEYS)
    days = days.agg(
        sort_array(collect_list(struct("sale_date", "units"))).alias("days")
    )
    gaps = "transform(slice(days, 2, size(days)), (day, i) -> datediff(day.sale_date, days[i].sale_date))"
    return days.select(
        *SHOP_PRODUCT_KEYS,
        size("days").cast("long").alias("demand_days"),
        smooth_exponentially(col("days.units")).alias("smoothed_size"),
        smooth_exponentially(expr(gaps)).alias("smoothed_gap"),
    ).withColumn("daily_rate", expr("smoothed_size / smoothed_gap"))
