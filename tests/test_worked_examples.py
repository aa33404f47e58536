"""Tests for business rules, using examples small enough to check by hand."""

from datetime import datetime, timedelta, timezone

import pytest

from shelfline import schemas
from shelfline.functions.text import words
from shelfline.operators.reductions import compact
from shelfline.plans import dispatch, logs, replenishment
from shelfline.plans.reconciliation import missing_entries
from tests.support import collect_sorted_rows

MIDNIGHT = datetime(2024, 1, 1)


def _minute(offset: int) -> datetime:
    return MIDNIGHT + timedelta(minutes=offset)


def _make_log(spark, movements):
    """Build a log with one sale or order per minute, all sharing the same ID."""
    rows = [
        (n + 1, _minute(n), "same", *movement, 2.5)
        for n, movement in enumerate(movements)
    ]
    return spark.createDataFrame(rows, schemas.SALES)


@pytest.fixture(scope="module")
def stock(spark):
    rows = [
        (1, 1, 1, 200, 50),
        (2, 1, 2, 200, 100),
        (3, 2, 1, 500, 100),
        (4, 2, 3, 1000, 400),
    ]
    return spark.createDataFrame(rows, schemas.STOCK)


@pytest.fixture(scope="module")
def sales(spark):
    movements = [
        (1, 1, 150),
        (1, 1, 1),
        (1, 2, 250),
        (2, 1, 401),
        (1, 1, 60),
        (1, 2, 101),
        (2, 1, -30),
        (2, 2, 5),
    ]
    return _make_log(spark, [*movements, (1, 1, 0)])


@pytest.fixture(scope="module")
def replayed(sales, stock):
    return replenishment.replay_sales(sales, stock).cache()


@pytest.fixture(scope="module")
def orders(spark):
    return _make_log(spark, [(1, 1, 1), (2, 1, 2), (1, 2, 3), (2, 2, 4), (1, 3, 5)])


def test_ledger_tracks_stock_and_excludes_unmatched_sales(sales, stock, replayed):
    assert collect_sorted_rows(
        replenishment.ledger(sales, stock),
        "seq",
        "stock_before",
        "stock_after",
        "order_qty",
    ) == [
        (1, 200, 50, None),
        (2, 50, 100, 51),
        (3, 200, 200, 250),
        (4, 500, 200, 101),
        (5, 100, 100, 60),
        (6, 200, 200, 101),
        (7, 200, 230, None),
        (9, 100, 100, None),
    ]
    assert collect_sorted_rows(
        replenishment.unmatched_sales(replayed), "seq", "reason"
    ) == [(8, "no_stock_row")]


def test_closing_stock_reconciliation_reports_missing_entries(spark, stock, replayed):
    closing_stock_df = replenishment.compute_closing_stock(
        stock, replenishment.filter_applied_sales(replayed)
    )
    expected_df = spark.createDataFrame(
        [(1, 100), (2, 200), (3, 230), (4, 1000), (4, 7)], "id long, in_stock long"
    )
    assert collect_sorted_rows(missing_entries(expected_df, closing_stock_df)) == [
        (4, 7)
    ]


def test_orders_are_dispatched_in_five_minute_batches(replayed):
    records_df = dispatch.build_batch_records(
        dispatch.assign_periods(replenishment.build_restock_orders(replayed))
    )
    assert collect_sorted_rows(
        dispatch.build_batch_listing(records_df), "period_start", "shop_id", "lines"
    ) == [
        (_minute(0), 1, "1:51,2:250,1:60"),
        (_minute(0), 2, "1:101"),
        (_minute(5), 1, "2:101"),
    ]


def test_replenishment_rule_edge_cases(spark):
    # Each case is (opening stock, threshold, quantities sold, expected order quantities).
    cases = [
        (10, 50, [], []),
        (10, 50, [0], [90]),
        (5, 0, [5, 3], [3]),
        (200, 50, [80, 80], [60]),
        (100, 50, [90, 20, 20], [90]),
        (0, -3, [4, 0], [-2, 0]),
        (0, 2**31 - 1, [2**31 - 1], [3 * (2**31 - 1)]),
    ]
    stock = spark.createDataFrame(
        [(n, n, 1, *case[:2]) for n, case in enumerate(cases)], schemas.STOCK
    )
    sales = _make_log(
        spark,
        [(n, 1, quantity) for n, case in enumerate(cases) for quantity in case[2]],
    )
    actual = collect_sorted_rows(
        replenishment.build_restock_orders(replenishment.ledger(sales, stock, "ts")),
        "seq",
        "quantity",
    )
    assert [quantity for _, quantity in actual] == [
        quantity for case in cases for quantity in case[3]
    ]


def test_cumulative_batches_group_orders_by_shop(orders):
    lines = collect_sorted_rows(
        dispatch.build_cumulative_lines(orders),
        "batch_id",
        "line_no",
        "product_id",
        "quantity",
    )
    assert lines == [
        ("1", 1, 1, 1),
        ("1", 2, 2, 3),
        ("1", 3, 3, 5),
        ("2", 1, 1, 2),
        ("2", 2, 2, 4),
    ]
    assert collect_sorted_rows(
        dispatch.compute_dispatch_counters(orders), "order_counter", "batch_counter"
    ) == [(5, 2)]


def test_oldest_batches_are_within_time_range(orders):
    range_end = _minute(63).replace(tzinfo=timezone(timedelta(hours=1)))
    actual_df = dispatch.get_oldest_batches(
        orders, _minute(2), range_end, period_seconds=60
    )
    assert collect_sorted_rows(actual_df, "shop_id", "period_start", "seq") == [
        (1, _minute(2), 3),
        (2, _minute(3), 4),
    ]


@pytest.mark.parametrize(("limit", "length"), [(2, 2), (9, 5), (0, 5), (-1, 5)])
def test_log_head_applies_only_positive_limits(orders, limit, length):
    assert collect_sorted_rows(logs.head(orders, limit), "read_position", "seq") == [
        (n + 1, n + 1) for n in range(length)
    ]


def test_compaction_applies_tombstones_and_is_idempotent(spark):
    changes = [
        ("a", 1),
        ("b", 1),
        ("a", 2),
        (None, 9),
        ("b", None),
        ("c", None),
        ("c", 7),
    ]
    log_df = spark.createDataFrame(
        [(n, *change) for n, change in enumerate(changes)], "seq long, k string, v int"
    )
    compacted_df = compact(log_df, "k", "v")
    assert (
        collect_sorted_rows(compacted_df)
        == collect_sorted_rows(compact(compacted_df, "k", "v"))
        == [(2, "a", 2), (6, "c", 7)]
    )


def test_word_tokenization(spark):
    expected = {
        "Hello, world!": ["hello", "world"],
        " lead": ["", "lead"],
        "": [""],
        "\n": [],
        "!!!": [],
        "a_b 42": ["a_b", "42"],
        "don't": ["don", "t"],
        "café crème": ["caf", "cr", "me"],
        "Élan": ["", "lan"],
        "привет мир": [],
        "İx K": ["i", "x", "k"],
        None: None,
    }
    texts_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(collect_sorted_rows(texts_df.select("text", words("text")))) == expected
