"""Exact item co-occurrence counts for market basket analysis.

A basket is a row with a unique ``basket_id`` and a sorted array of distinct ``items``.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    log,
    size,
    sort_array,
    struct,
)

from shelfline.operators.joins import lookup
from shelfline.operators.reductions import top_per_key
from shelfline.operators.sequenced import with_row_number
from shelfline.sources.scratch import materialize

# Baskets up to this size are counted directly; longer ones are pruned first.
SHORT_BASKET_SIZE = 32


def count_items(baskets: DataFrame) -> DataFrame:
    """Count the baskets that contain each ``item``."""
    return baskets.select(explode("items").alias("item")).groupBy("item").count()


def find_frequent_pairs(
    baskets: DataFrame, min_count: int, short_basket: int = SHORT_BASKET_SIZE
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` that co-occur in at least ``min_count`` baskets, with their ``count``.

    Long baskets are pruned before pair generation. Infrequent items are dropped, and each remaining item is
    deferred in up to two of its longest baskets: a pair that shares three baskets is still generated from the
    shortest. Deferred entries are then looked up only for the pairs generated from other baskets.
    """
    frequent_items = count_items(baskets).where(col("count") >= min_count)
    entries = materialize(
        baskets.where(size("items") > short_basket)
        .selectExpr("basket_id", "size(items) AS size", "explode(items) AS item")
        .transform(lookup, frequent_items, ["item"], "left_semi")
    )
    deferred = top_per_key(
        entries, ["item"], [desc("size"), "basket_id"], min(2, min_count - 1), "rank"
    )
    pruned = _group_into_baskets(
        entries.join(deferred, ["item", "basket_id"], "left_anti")
    )
    projected = _merge_projected_baskets(
        _init_prefixes(baskets.where(size("items") <= short_basket).unionByName(pruned))
    )
    pairs = _extend_prefixes(projected).selectExpr(
        "prefix[0] AS a", "explode(rest) AS b", "weight"
    )
    pairs = pairs.groupBy("a", "b").agg(F.sum("weight").alias("count"))
    if entries.isEmpty():
        return pairs.where(col("count") >= min_count)

    return _add_deferred_counts(materialize(pairs), deferred, entries).where(
        col("count") >= min_count
    )


def find_similar_pairs(
    baskets: DataFrame,
    min_count: int,
    min_percent: int,
    short_basket: int = SHORT_BASKET_SIZE,
) -> DataFrame:
    """Return item pairs ``a``, ``b`` with at least ``min_count`` shared baskets and ``min_percent`` Jaccard similarity.

    Prefix and length filters are applied before pair generation. An item that requires an overlap of ``n`` baskets
    is deferred in up to ``n - 1`` of its longest, since a qualifying pair is still generated from its shortest shared
    basket. In the remaining baskets, it is paired only with items of similar frequency. Deferred entries are looked
    up only for the candidate pairs that could still reach the thresholds.
    """
    entries = materialize(
        _rank_basket_items(baskets, min_count, min_percent, short_basket)
    )
    item_counts = materialize(
        entries.groupBy("item").agg(count("*"), count_if("is_aside"))
    )

    def filter_by_thresholds(pairs: DataFrame, overlap: str) -> DataFrame:
        for side in "ab":
            pairs = lookup(
                pairs,
                item_counts.toDF(side, f"baskets_{side}", f"aside_{side}"),
                [side],
            )
        is_similar = (
            f"100 * {overlap} >= {min_percent} * (baskets_a + baskets_b - {overlap})"
        )
        return pairs.where(f"{overlap} >= {min_count} AND {is_similar}").select(
            "a", "b", "count"
        )

    # All items defer baskets in the same order, so a pair's uncounted overlap is at most its larger deferred count.
    pair_counts = (
        _generate_candidate_pairs(entries, min_percent).groupBy("a", "b").count()
    )
    candidates = materialize(
        filter_by_thresholds(pair_counts, "(count + greatest(aside_a, aside_b))")
    )
    return filter_by_thresholds(
        _add_deferred_counts(candidates, entries.where("is_aside"), entries), "count"
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return all sorted itemsets of two to ``max_size`` ``items`` that occur in at least ``min_count`` baskets.

    Itemsets are extended one item at a time. Each basket is projected to a ``prefix`` and a suffix of possible
    extensions (``rest``), so only candidates built from frequent subsets are counted. MLlib's FP-growth has no
    size limit and would enumerate every subset of a long basket that is repeated a few times.
    """
    pairs = materialize(
        find_frequent_pairs(baskets, min_count).selectExpr(
            "array(a, b) AS items", "count"
        )
    )
    item_extensions = _collect_extensions(pairs).selectExpr(
        "prefix[0] AS last", "extensions"
    )
    paired_items = pairs.select(explode("items").alias("item")).distinct()
    entries = lookup(
        baskets.selectExpr("basket_id", "explode(items) AS item"),
        paired_items,
        ["item"],
        "left_semi",
    )

    levels = [pairs]
    projected = _init_prefixes(_group_into_baskets(entries))
    for _ in range(3, max_size + 1):
        extendable = _prune_suffixes(
            lookup(
                _extend_prefixes(projected), _collect_extensions(levels[-1]), ["prefix"]
            )
        )
        projected = materialize(_merge_projected_baskets(extendable))
        itemset_counts = (
            _prune_suffixes(
                lookup(_extend_prefixes(projected), item_extensions, ["last"])
            )
            .selectExpr("prefix", "explode(rest) AS item", "weight")
            .groupBy(expr("array_append(prefix, item) AS items"))
            .agg(F.sum("weight").alias("count"))
        )
        levels.append(materialize(itemset_counts.where(col("count") >= min_count)))
    return reduce(DataFrame.unionByName, levels)


def _rank_basket_items(
    baskets: DataFrame, min_count: int, min_percent: int, short_basket: int
) -> DataFrame:
    entries = baskets.selectExpr(
        "basket_id", "-size(items) AS shortness", "explode(items) AS item"
    )
    ranked = with_row_number(entries, "rank", ["shortness", "basket_id"], keys=["item"])
    frequent_entries = lookup(
        ranked, count_items(baskets).where(col("count") >= min_count), ["item"]
    )
    is_deferred = f"-shortness > {short_basket} AND (rank < {min_count} OR 100 * rank < {min_percent} * count)"
    return frequent_entries.selectExpr(
        "basket_id", "item", "count", f"{is_deferred} AS is_aside"
    )


def _generate_candidate_pairs(entries: DataFrame, min_percent: int) -> DataFrame:
    """Pair each item with more frequent items in its basket, pruning on a count ratio below ``min_percent``."""
    # On a log scale the ratio bound is a fixed-width range, so a range window avoids comparing all pairs.
    width = (
        math.ceil(1000 * math.log(100 / min_percent)) + 1
        if min_percent
        else Window.unboundedFollowing
    )
    frequency_window = Window.partitionBy("basket_id").orderBy(
        floor(1000 * log("count"))
    )
    end_index = (
        count("*")
        .over(frequency_window.rangeBetween(Window.unboundedPreceding, width))
        .cast("int")
    )
    sorted_entries = sort_array(collect_list(struct("count", "item", "reach")))
    return (
        entries.where("NOT is_aside")
        .withColumn("reach", end_index)
        .groupBy("basket_id")
        .agg(
            sorted_entries["item"].alias("items"),
            sorted_entries["reach"].alias("reaches"),
        )
        .selectExpr("items", "posexplode(reaches) AS (place, reach)")
        .selectExpr(
            "items[place] AS a",
            "explode(slice(items, place + 2, reach - place - 1)) AS b",
        )
    )


def _add_deferred_counts(
    pair_counts: DataFrame, deferred: DataFrame, entries: DataFrame
) -> DataFrame:
    """Increment each pair's ``count`` for every shared basket in which either item was deferred."""
    matches = [
        pair_counts.join(
            deferred.selectExpr(f"item AS {deferred_side}", "basket_id"), deferred_side
        )
        .join(
            entries.selectExpr(f"item AS {other_side}", "basket_id"),
            [other_side, "basket_id"],
            "left_semi",
        )
        .selectExpr("a", "b", "basket_id")
        for deferred_side, other_side in (("a", "b"), ("b", "a"))
    ]
    deferred_counts = (
        reduce(DataFrame.union, matches).distinct().selectExpr("a", "b", "1 AS count")
    )
    return (
        pair_counts.union(deferred_counts)
        .groupBy("a", "b")
        .agg(F.sum("count").alias("count"))
    )


def _group_into_baskets(entries: DataFrame) -> DataFrame:
    return entries.groupBy("basket_id").agg(
        sort_array(collect_list("item")).alias("items")
    )


def _init_prefixes(baskets: DataFrame) -> DataFrame:
    return baskets.selectExpr(
        "slice(items, 1, 0) AS prefix", "items AS rest", "1L AS weight"
    )


def _merge_projected_baskets(projected: DataFrame) -> DataFrame:
    """Keep rows with at least two suffix items, and merge duplicates into one weighted row to avoid repeated work."""
    return (
        projected.where("size(rest) > 1")
        .groupBy("prefix", "rest")
        .agg(F.sum("weight").alias("weight"))
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Emit a row per item of ``rest`` but the last, appending it to the prefix and keeping the items after it."""
    return projected.selectExpr(
        "*", "posexplode(slice(rest, 1, size(rest) - 1)) AS (place, last)"
    ).selectExpr(
        "array_append(prefix, last) AS prefix",
        "last",
        "slice(rest, place + 2, size(rest)) AS rest",
        "weight",
    )


def _collect_extensions(itemsets: DataFrame) -> DataFrame:
    """Collect the items that extend each prefix to one of ``itemsets``.

    Each list's length is bounded by the mean basket size divided by the minimum support (a fraction of baskets).
    """
    prefix = expr("slice(items, 1, size(items) - 1) AS prefix")
    return itemsets.groupBy(prefix).agg(
        expr("collect_list(element_at(items, -1)) AS extensions")
    )


def _prune_suffixes(projected: DataFrame) -> DataFrame:
    return projected.withColumn("rest", array_intersect("rest", "extensions"))
