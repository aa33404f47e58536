"""Test co-occurrence counts and connected components against brute-force results."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from shelfline.operators import baskets, joins
from shelfline.operators.baskets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    find_similar_pairs,
)
from shelfline.operators.components import connected_components
from tests.support import collect_sorted_rows


def _make_baskets_df(spark, item_lists):
    return spark.createDataFrame(
        list(enumerate(map(sorted, item_lists))), "basket_id long, items array<long>"
    )


def _generate_baskets(count: int):
    rng = random.Random(3)
    return [
        rng.sample(range(45), rng.choice([1, 2, 3, 4, 6, 12])) for _ in range(count)
    ]


def _count_frequent_itemsets(item_lists, sizes, min_count):
    counts = Counter(
        items
        for basket in item_lists
        for size in sizes
        for items in combinations(sorted(basket), size)
    )
    return sorted(
        (list(items), count) for items, count in counts.items() if count >= min_count
    )


@pytest.mark.parametrize("min_count", [1, 2, 3, 5])
def test_frequent_pairs_are_exact_when_most_baskets_are_long(spark, min_count):
    item_lists = _generate_baskets(80) + [range(100, 110)] * 3
    pairs_df = find_frequent_pairs(
        _make_baskets_df(spark, item_lists), min_count, short_basket=2
    )
    assert collect_sorted_rows(
        pairs_df.selectExpr("array(a, b)", "count")
    ) == _count_frequent_itemsets(item_lists, [2], min_count)


def test_very_large_baskets_are_counted_without_pair_explosion(spark):
    # Exploding either large basket would produce more than a billion pairs.
    item_lists = [range(50_000)] * 2 + [
        [item, item + 1] for item in range(0, 50_000, 2)
    ]
    assert collect_sorted_rows(
        find_frequent_pairs(_make_baskets_df(spark, item_lists), 3)
    ) == [(*pair, 3) for pair in item_lists[2:]]


@pytest.mark.parametrize("min_percent", [5, 30])
def test_similar_pairs_are_exact_with_candidate_pruning(spark, min_percent):
    rng, items = random.Random(4), range(1, 4_000)
    item_sets = [
        set(rng.choices(items, [1 / item for item in items], k=rng.randint(40, 120)))
        for _ in range(400)
    ]
    item_counts = Counter(item for basket in item_sets for item in basket)
    expected = [
        ([a, b], count)
        for (a, b), count in _count_frequent_itemsets(item_sets, [2], 3)
        if 100 * count >= min_percent * (item_counts[a] + item_counts[b] - count)
    ]
    baskets_df = _make_baskets_df(spark, item_sets)
    assert (
        collect_sorted_rows(
            find_similar_pairs(baskets_df, 3, min_percent).selectExpr(
                "sort_array(array(a, b))", "count"
            )
        )
        == expected
    )

    candidates_df = baskets._generate_candidate_pairs(
        baskets._rank_basket_items(
            baskets_df, 3, min_percent, baskets.SHORT_BASKET_SIZE
        ),
        min_percent,
    )
    assert candidates_df.count() < 0.6 * sum(
        math.comb(sum(item_counts[item] >= 3 for item in basket), 2)
        for basket in item_sets
    )


def test_frequent_itemsets_respect_max_size(spark):
    item_lists = _generate_baskets(120) + [range(40, 52)] * 3
    assert collect_sorted_rows(
        find_frequent_itemsets(_make_baskets_df(spark, item_lists), 3, 5)
    ) == _count_frequent_itemsets(item_lists, [2, 3, 4, 5], 3)


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    edges = [(n, n + 1) for n in range(199)] + [(200, n) for n in range(200, 300)]
    components_df = connected_components(
        spark.range(302).toDF("node"), spark.createDataFrame(edges, "a long, b long")
    )
    members = {}
    for node, component in collect_sorted_rows(components_df):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == [
        list(range(200)),
        list(range(200, 300)),
        [300],
        [301],
    ]


def test_merged_nodes_are_not_broadcast_at_row_limit(spark, capsys, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    edges_df = spark.range(0, 10, 2).selectExpr("id AS a", "id + 1 AS b")
    components_df = connected_components(spark.range(11).toDF("node"), edges_df)
    components_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert (
        collect_sorted_rows(components_df.groupBy("component").count(), "count")
        == [(1,)] + [(2,)] * 5
    )
