"""Test that sketch-based estimates stay within their error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from shelfline.queries.dispatch import approx_order_size_quantiles
from shelfline.queries.sales import approx_distinct_sales
from shelfline.queries.words import LINE_WORD_COUNTS_SQL, approx_frequent_words
from tests import plain
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["odd_data", "large_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_sales_within_error_bounds(spark, data):
    sales = plain.read(data, "sale_log")
    first_date = min(sale["ts"] for sale in sales).date()
    sales_by_period = defaultdict(list)
    for sale in sales:
        date = sale["ts"].date()
        for period in (
            ("day", date),
            ("week", date - timedelta(date.weekday())),
            ("total", first_date),
        ):
            sales_by_period[period].append(sale)

    estimates = collect_sorted_rows(approx_distinct_sales(spark, data))
    assert [row[:2] for row in estimates] == sorted(sales_by_period)
    for grain, start, sale_count, distinct_ids, distinct_pairs in estimates:
        period_sales = sales_by_period[grain, start]
        assert sale_count == len(period_sales)
        assert distinct_ids == pytest.approx(
            len({sale["id"] for sale in period_sales}), rel=0.05, abs=2
        )
        assert distinct_pairs == pytest.approx(
            len({(sale["shop_id"], sale["product_id"]) for sale in period_sales}),
            rel=0.05,
            abs=2,
        )


def test_approx_order_size_quantiles_within_error_bounds(spark, data):
    sizes_by_shop = defaultdict(list)
    for order in plain.read(data, "delivery_log"):
        sizes_by_shop[order["shop_id"]].append(order["quantity"])

    estimates = collect_sorted_rows(approx_order_size_quantiles(spark, data))
    assert [row[:2] for row in estimates] == sorted(
        (shop_id, len(sizes)) for shop_id, sizes in sizes_by_shop.items()
    )
    for shop_id, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.002) * count), 1)
            max_rank = math.ceil((probability + 0.002) * count)
            assert estimate in sorted(sizes_by_shop[shop_id])[min_rank - 1 : max_rank]


def test_approx_frequent_words_within_error_bounds(spark, data):
    exact_counts = {
        row["word"]: row["count"]
        for row in run_sql(LINE_WORD_COUNTS_SQL, data).to_pylist()
    }
    total = sum(exact_counts.values())
    estimates = collect_sorted_rows(approx_frequent_words(spark, data))
    assert {word for word, count in exact_counts.items() if 1000 * count >= total} <= {
        word for word, *_ in estimates
    }
    for word, estimate, reported_total in estimates:
        assert reported_total == total
        assert (
            exact_counts[word] >= 0.0008 * total
            and abs(estimate - exact_counts[word]) <= 0.0002 * total
        )
