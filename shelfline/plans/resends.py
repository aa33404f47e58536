"""Detect and deduplicate sales resent by a point-of-sale terminal.

A resend has the same id, shop, product and quantity as an earlier sale. Sales with a blank id are never deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, min_by

from shelfline.operators.joins import lookup
from shelfline.plans.replenishment import (
    apply_sales,
    aggregate_pair_totals,
    sequence_stocked_sales,
)
from shelfline.schemas import SHOP_PRODUCT_KEYS
from shelfline.sources.scratch import materialize

SALE_DEDUP_KEYS = ["id", *SHOP_PRODUCT_KEYS, "quantity"]
HAS_BLANK_ID = "trim(id) = ''"


def find_duplicate_sale_ids(sales: DataFrame) -> DataFrame:
    """Return duplicate sale ids, labelled ``resent`` if their payloads are identical and ``conflict`` otherwise."""
    return (
        sales.groupBy(*SALE_DEDUP_KEYS, "price")
        .agg(
            expr("count(*) AS sales"),
            expr("min(seq) AS first_seq"),
            expr("max(seq) AS last_seq"),
        )
        .groupBy("id")
        .agg(
            expr("sum(sales) AS sale_count"),
            expr("count(*) AS payload_count"),
            expr("min(first_seq) AS first_seq"),
            expr("max(last_seq) AS last_seq"),
        )
        .where("sale_count > 1")
        .withColumn("kind", expr("if(payload_count = 1, 'resent', 'conflict')"))
    )


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Keep the first occurrence of each sale. Partial aggregation combines duplicates before the shuffle.

    In streaming update mode, the first occurrence is re-emitted whenever a resend arrives.
    """
    non_key_cols = [name for name in sales.columns if name not in SALE_DEDUP_KEYS]
    return (
        sales.groupBy(
            *SALE_DEDUP_KEYS, expr(f"if({HAS_BLANK_ID}, seq, NULL) AS anonymous_seq")
        )
        .agg(*(min_by(name, "seq").alias(name) for name in non_key_cols))
        .select(sales.columns)
    )


def compute_resend_impact(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Compare orders and closing stock before and after deduplication for each stocked pair with resends."""
    sale_keys = sales.select("seq", *SALE_DEDUP_KEYS)
    duplicates = sale_keys.where(f"NOT {HAS_BLANK_ID}").groupBy(SALE_DEDUP_KEYS)
    duplicates = duplicates.agg(
        expr("min(seq) AS first_seq"), expr("count(*) AS sent")
    ).where("sent > 1")
    flagged_sales = lookup(sale_keys, duplicates, SALE_DEDUP_KEYS, "left").selectExpr(
        "seq",
        *SHOP_PRODUCT_KEYS,
        "quantity",
        "coalesce(seq > first_seq, false) AS is_resend",
    )
    replays = (
        sequence_stocked_sales(materialize(flagged_sales), stock, "is_resend", forks=2)
        .fork("is_raw", lit([True, False]))
        .where("is_raw OR NOT is_resend")
    )
    metrics = {
        "orders": "order_count",
        "units": "ordered_units",
        "closing": "closing_units",
    }
    pivot_exprs = (
        expr(f"max({column}) FILTER (WHERE {condition}) AS {variant}_{metric}")
        for metric, column in metrics.items()
        for variant, condition in (("raw", "is_raw"), ("clean", "NOT is_raw"))
    )
    return (
        aggregate_pair_totals(
            apply_sales(replays).result(), "is_raw", sale_count="count(*)"
        )
        .groupBy(SHOP_PRODUCT_KEYS)
        .agg(
            expr("sum(if(is_raw, sale_count, -sale_count)) AS resend_count"),
            *pivot_exprs,
        )
        .where("resend_count > 0")
    )
