"""Pricing reports derived from sales: order values, price history and price elasticity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfline.operators.sequenced import Sequenced, next_value, last_value, total
from shelfline.schemas import SHOP_PRODUCT_KEYS

# Spark orders NaN above infinity, so this also excludes NaN.
HAS_PRICE = "price > 0 AND price < double('inf')"


def compute_order_values(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Value each order at its shop's latest sale price for the product as of the order time.

    This as-of join unions orders and sales into one timeline per shop-product pair to avoid join fan-out.
    """
    priced_sales = sales.where(HAS_PRICE).selectExpr(
        *SHOP_PRODUCT_KEYS, "ts", "false AS is_order", "seq", "price"
    )
    order_events = orders.selectExpr(
        *SHOP_PRODUCT_KEYS, "ts", "true AS is_order", "seq", "quantity"
    )
    return (
        Sequenced.of(
            priced_sales.unionByName(order_events, allowMissingColumns=True),
            SHOP_PRODUCT_KEYS,
            ["ts", "is_order", "seq"],
        )
        .running(
            sale_seq=last_value("if(is_order, NULL, seq)"), price=last_value("price")
        )
        .result()
        .where("is_order")
        .selectExpr(
            "seq",
            *SHOP_PRODUCT_KEYS,
            "quantity",
            "sale_seq",
            "price",
            "quantity * price AS order_value",
        )
    )


def build_price_history(sales: DataFrame) -> DataFrame:
    """Build price validity intervals (SCD Type 2) per shop and product. A recurring price starts a new interval."""
    priced_sales = sales.where(HAS_PRICE).select(
        *SHOP_PRODUCT_KEYS, "ts", "seq", "price", "quantity"
    )
    return (
        Sequenced.of(priced_sales, SHOP_PRODUCT_KEYS, ["ts", "seq"])
        .running(next_ts=next_value("ts"), next_price=next_value("price"))
        .with_columns(changed_at="if(next_price != price, next_ts, NULL)")
        .running(changes=total("nvl2(changed_at, 1, 0)"))
        .result()
        .groupBy(
            *SHOP_PRODUCT_KEYS,
            expr("changes + nvl2(changed_at, 0, 1) AS spell_no"),
            "price",
        )
        .agg(
            expr("min(ts) AS valid_from"),
            expr("max(changed_at) AS valid_to"),
            expr("count(*) AS sale_count"),
            expr("sum(quantity) AS net_units"),
        )
    )


def compute_price_elasticity(sales: DataFrame, min_sales: int = 30) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price for each product where both vary."""
    regression_args = "ln(quantity), ln(price)"
    return (
        sales.where(f"quantity > 0 AND {HAS_PRICE}")
        .groupBy("product_id")
        .agg(
            expr("count(*) AS sale_count"),
            expr(f"regr_slope({regression_args}) AS elasticity"),
            expr(f"regr_intercept({regression_args}) AS intercept"),
            expr(f"regr_r2({regression_args}) AS r_squared"),
            expr("min(price) < max(price) AND min(quantity) < max(quantity) AS varies"),
        )
        .where(f"sale_count >= {min_sales} AND varies")
        .drop("varies")
    )
