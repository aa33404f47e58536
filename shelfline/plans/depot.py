"""Depot reports built from the truck batch log: manifests, picking lists and basket analysis for storage layout."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, struct, to_json

from shelfline import schemas
from shelfline.operators.baskets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    count_items,
    find_similar_pairs,
)
from shelfline.operators.components import connected_components
from shelfline.operators.joins import lookup
from shelfline.operators.sequenced import with_row_number
from shelfline.sources.scratch import materialize

MIN_SHARED_BATCHES = 3


def with_defaults(batches: DataFrame) -> DataFrame:
    """Fill null batch fields with their defaults."""
    filled = batches.fillna(
        {"id": schemas.DEFAULT_ID, "shop_id": schemas.DEFAULT_SHOP_ID}
    )
    empty_lines = array().cast(schemas.PRODUCT_QUANTITIES)
    return filled.withColumn(
        "product_quantities", coalesce("product_quantities", empty_lines)
    )


def manifests(batches: DataFrame) -> DataFrame:
    """Serialize each batch to JSON and number the batches in lexicographic id order, so 10 precedes 2."""
    lines = col("product_quantities").cast(
        "array<struct<productId: bigint, quantity: bigint>>"
    )
    document = struct(
        "id", col("shop_id").alias("shopId"), lines.alias("productQuantities")
    )
    manifest = to_json(document, {"ignoreNullFields": "false"})
    numbered = with_row_number(with_defaults(batches), "sort_position", ["id", "seq"])
    return numbered.select(
        "seq", "sort_position", "id", "shop_id", manifest.alias("manifest")
    )


def picking_list(batches: DataFrame) -> DataFrame:
    """Count lines, units, batches and shops per dispatch date and product, excluding incomplete lines."""
    keys = ["dispatch_date", "product_id"]
    # Sort each batch's lines to flag the first occurrence of each product without a shuffle by batch.
    complete_lines = "filter(product_quantities, line -> line.product_id IS NOT NULL AND line.quantity IS NOT NULL)"
    return (
        with_defaults(batches)
        .selectExpr(
            "date(ts) AS dispatch_date",
            "shop_id",
            f"sort_array({complete_lines}) AS lines",
        )
        .selectExpr(
            "dispatch_date",
            "shop_id",
            """inline(transform(lines, (line, i) -> struct(
                line.product_id AS product_id,
                line.quantity AS quantity,
                NOT line.product_id <=> get(lines, i - 1).product_id AS is_first)))""",
        )
        .groupBy(keys)
        .agg(
            expr("count(*) AS line_count"),
            expr("sum(quantity) AS units"),
            expr("count_if(is_first) AS batch_count"),
            expr("count(DISTINCT shop_id) AS shop_count"),
        )
    )


def _build_baskets(batches: DataFrame) -> DataFrame:
    products = (
        "sort_array(array_distinct(array_compact(product_quantities.product_id)))"
    )
    non_empty_batches = batches.where(
        "array_max(product_quantities.product_id) IS NOT NULL"
    )
    return non_empty_batches.selectExpr("seq AS basket_id", f"{products} AS items")


def find_products_shipped_together(
    batches: DataFrame, min_batches: int = MIN_SHARED_BATCHES
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_batches`` batches and compute their lift."""
    baskets = _build_baskets(batches)
    counts = count_items(baskets)
    return (
        find_frequent_pairs(baskets, min_batches)
        .toDF("product_a", "product_b", "together_count")
        .transform(lookup, counts.toDF("product_a", "count_a"), ["product_a"])
        .transform(lookup, counts.toDF("product_b", "count_b"), ["product_b"])
        .withColumn(
            "lift",
            expr("together_count / count_a / count_b")
            * baskets.groupBy().count().scalar(),
        )
    )


def find_product_families(
    batches: DataFrame, min_batches: int = MIN_SHARED_BATCHES, min_percent: int = 5
) -> DataFrame:
    """Group products into families, the connected components of their co-occurrence graph.

    Two products are linked if they share at least ``min_batches`` batches and have a Jaccard similarity of at
    least ``min_percent`` percent. A family's id is its lowest product id.
    """
    baskets = materialize(_build_baskets(batches))
    edges = find_similar_pairs(baskets, min_batches, min_percent)
    members = connected_components(
        count_items(baskets).selectExpr("item AS node"), edges
    )
    families = members.groupBy("component").agg(
        F.min("node").alias("family_id"), count("*").alias("family_size")
    )
    return lookup(members, families, ["component"]).selectExpr(
        "node AS product_id", "family_id", "family_size"
    )


def find_frequent_product_sets(
    batches: DataFrame,
    max_size: int = 4,
    min_batches: int = MIN_SHARED_BATCHES,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find itemsets that occur in at least ``min_batches`` batches and ``min_support`` of all non-empty batches."""
    baskets = _build_baskets(batches)
    min_count = max(min_batches, math.ceil(baskets.count() * min_support))
    return find_frequent_itemsets(baskets, min_count, max_size).selectExpr(
        "array_join(cast(items AS array<string>), ',') AS products",
        "size(items) AS set_size",
        "count AS batch_count",
    )
