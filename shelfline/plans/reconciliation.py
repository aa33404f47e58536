"""Reconcile stock and order records against physical counts, logs and expected results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shelfline.operators.sequenced import Sequenced, total
from shelfline.plans.stock import get_stocked_pairs
from shelfline.schemas import SHOP_PRODUCT_KEYS
from shelfline.sources.scratch import materialize


def reconcile_counts(
    counts: DataFrame, stored_ledger: DataFrame, stock: DataFrame
) -> DataFrame:
    """Return physical counts that differ from the book stock at count time or have no book stock.

    Book stock uses event time: it includes every sale up to the count, even late-arriving ones.
    """
    counts = materialize(counts.dropna().distinct()).withColumnsRenamed(
        {"counted_at": "ts", "count_id": "seq"}
    )
    movements = stored_ledger.selectExpr(
        *SHOP_PRODUCT_KEYS,
        "ts",
        "false AS is_count",
        "seq",
        "stock_after - stock_before AS change"
    )
    events = movements.unionByName(
        counts.withColumn("is_count", lit(True)), allowMissingColumns=True
    )
    return (
        Sequenced.of(events, SHOP_PRODUCT_KEYS, ["ts", "is_count", "seq"])
        .running(moved=total("change"))
        .where("is_count")
        .lookup(get_stocked_pairs(stock), "left")
        .result()
        .selectExpr(
            "seq AS count_id",
            *SHOP_PRODUCT_KEYS,
            "counted_units",
            "in_stock + moved AS book_units"
        )
        .withColumn("difference", expr("counted_units - book_units"))
        .where("NOT difference <=> 0")
    )


def reconcile_orders(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return shop-product pairs whose logged orders differ from the expected orders in count or total units."""
    expected = ledger.where("order_qty IS NOT NULL").select(
        *SHOP_PRODUCT_KEYS, "order_qty"
    )
    return (
        expected.unionByName(
            orders.select(*SHOP_PRODUCT_KEYS, "quantity"), allowMissingColumns=True
        )
        .groupBy(SHOP_PRODUCT_KEYS)
        .agg(
            expr("count(order_qty) AS expected_orders"),
            expr("zeroifnull(sum(order_qty)) AS expected_units"),
            expr("count(quantity) AS logged_orders"),
            expr("zeroifnull(sum(quantity)) AS logged_units"),
        )
        .where("expected_orders != logged_orders OR expected_units != logged_units")
    )


def missing_entries(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return rows of ``expected`` missing from ``actual``, ignoring extra rows and columns in ``actual``."""
    return expected.exceptAll(actual.select(expected.columns))
