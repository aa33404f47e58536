"""Apply the replenishment rule to sales.

Sales are deducted from the stock of their shop and product in log order. When the remaining stock is strictly
below the threshold, an order brings it to ``refill_factor`` times the threshold, with zero lead time. Every
sale is applied regardless of its id or the sign of its quantity, and overselling is allowed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from shelfline.functions.ids import stable_id
from shelfline.operators.drawdown import draw_down
from shelfline.operators.joins import lookup
from shelfline.operators.sequenced import Sequenced
from shelfline.plans.stock import aggregate_stock_by_pair, get_stocked_pairs
from shelfline.schemas import SHOP_PRODUCT_KEYS

REFILL_FACTOR = 2


def apply_sales(
    sales: Sequenced,
    refill_factor: int | Column = REFILL_FACTOR,
    corrected_stock: Column | None = None,
    sparse: bool = False,
) -> Sequenced:
    """Add ``stock_before``, ``stock_after`` and ``order_qty`` (null if the sale triggers no order).

    Requires ``quantity``, the opening ``in_stock`` and the effective ``delivery_threshold``. Rows with a null
    quantity or threshold never trigger an order. With ``sparse``, sales that trigger no order are dropped unless
    they are the first or last for their shop-product pair.
    """
    threshold = F.expr("if(quantity IS NULL, NULL, bigint(delivery_threshold))")
    target_stock = threshold * refill_factor
    sales_with_stock = draw_down(
        sales,
        "stock_before",
        opening=col("in_stock"),
        draw=col("quantity"),
        floor=threshold,
        refill=target_stock,
        reset=corrected_stock,
        sparse=sparse,
    )
    remaining_stock = F.expr("stock_before - zeroifnull(quantity)")
    order_qty = when(remaining_stock < threshold, target_stock - remaining_stock)
    return sales_with_stock.with_columns(
        stock_after=remaining_stock + zeroifnull(order_qty), order_qty=order_qty
    )


def sequence_stocked_sales(
    sales: DataFrame, stock: DataFrame, *extra_cols: str, forks: int = 0
) -> Sequenced:
    """Return the sales of stocked pairs in log order, with opening stock, threshold and ``extra_cols``.

    ``forks`` is the number of variants into which the caller will fork the sequence, if any.
    """
    projected_sales = sales.select("seq", *SHOP_PRODUCT_KEYS, "quantity", *extra_cols)
    return Sequenced.of(projected_sales, SHOP_PRODUCT_KEYS, ["seq"], forks).lookup(
        get_stocked_pairs(stock)
    )


def ledger(
    sales: DataFrame,
    stock: DataFrame,
    *extra_cols: str,
    refill_factor: int = REFILL_FACTOR,
) -> DataFrame:
    """Return one row per applied sale with the stock before and after, the order quantity and ``extra_cols``."""
    return apply_sales(
        sequence_stocked_sales(sales, stock, *extra_cols), refill_factor
    ).result()


def replay_sales(
    sales: DataFrame, stock: DataFrame, refill_factor: int = REFILL_FACTOR
) -> DataFrame:
    """Replay sales in one pass, returning the rows needed to derive orders, closing stock and unmatched sales.

    Sales that only change intermediate stock levels are dropped, so the result is small enough to persist.
    A sale was applied if its ``stock_rows`` is 1; only unmatched sales retain their id and price.
    """
    joined_sales = (
        Sequenced.of(sales, SHOP_PRODUCT_KEYS, ["seq"])
        .lookup(aggregate_stock_by_pair(stock), "left")
        .with_columns(
            id="if(stock_rows = 1, NULL, id)", price="if(stock_rows = 1, NULL, price)"
        )
    )
    return apply_sales(joined_sales, refill_factor, sparse=True).result()


def filter_applied_sales(replayed_sales: DataFrame) -> DataFrame:
    """Return the replayed sales that were deducted from stock."""
    return replayed_sales.where("stock_rows = 1")


def match_stock(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Add ``stock_rows``, the number of matching stock rows, to each sale without running a replay."""
    return lookup(
        sales,
        aggregate_stock_by_pair(stock).select(*SHOP_PRODUCT_KEYS, "stock_rows"),
        SHOP_PRODUCT_KEYS,
        "left",
    )


def unmatched_sales(joined_sales: DataFrame) -> DataFrame:
    """Return sales that cannot be applied because their stock row is missing or ambiguous."""
    return joined_sales.where("NOT stock_rows <=> 1").selectExpr(
        "seq",
        "ts",
        "id",
        *SHOP_PRODUCT_KEYS,
        "quantity",
        "price",
        "zeroifnull(stock_rows) AS stock_rows",
        "if(stock_rows > 1, 'ambiguous_stock_row', 'no_stock_row') AS reason",
    )


def build_restock_orders(replayed_sales: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the order log. Each order inherits ``seq``, ``ts`` and ``extra_cols`` from its triggering sale."""
    order_id = stable_id("order", *SHOP_PRODUCT_KEYS, "seq").alias("id")
    triggering_sales = replayed_sales.where("order_qty IS NOT NULL")
    return triggering_sales.select(
        "seq",
        "ts",
        order_id,
        *SHOP_PRODUCT_KEYS,
        col("order_qty").alias("quantity"),
        *extra_cols,
    )


def aggregate_pair_totals(
    entries: DataFrame, *group_cols: str, **extra_aggs: str
) -> DataFrame:
    """Aggregate a ledger, or the applied sales of a replay, by shop, product and ``group_cols``.

    ``extra_aggs`` maps additional output columns to SQL aggregate expressions.
    """
    aggs = {
        "last_seq": "max(seq)",
        "opening_units": "min_by(stock_before, seq)",
        "closing_units": "max_by(stock_after, seq)",
        "order_count": "count(order_qty)",
        "ordered_units": "zeroifnull(sum(order_qty))",
        **extra_aggs,
    }
    return entries.groupBy(*group_cols, *SHOP_PRODUCT_KEYS).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggs.items())
    )


def compute_closing_stock(stock: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the stock table after the applied sales. ``last_seq`` identifies each row's last sale (null if none)."""
    return lookup(
        stock.drop("last_seq"),
        aggregate_pair_totals(entries),
        SHOP_PRODUCT_KEYS,
        "left",
    ).selectExpr(
        "id",
        *SHOP_PRODUCT_KEYS,
        "coalesce(closing_units, in_stock) AS in_stock",
        "delivery_threshold",
        "last_seq",
    )
