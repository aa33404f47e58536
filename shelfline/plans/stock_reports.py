"""Reports on stock movements under the replenishment rule.

``ledger`` is either the table written by the ledger job or the result of ``replenishment.ledger``. Reports that
take a ``stored_ledger`` scan it more than once, so it should be materialized.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, expr, try_divide

from shelfline.operators.joins import lookup
from shelfline.operators.sequenced import Sequenced, row_number, total
from shelfline.plans.replenishment import aggregate_pair_totals
from shelfline.plans.stock import get_stocked_pairs
from shelfline.schemas import SHOP_PRODUCT_KEYS

_SOLD_UNITS_SQL = "sum(greatest(quantity, 0))"


def _aggregate_daily_movements(ledger: DataFrame, *group_cols: str) -> DataFrame:
    """Sum units sold and ordered by ``group_cols`` and date. Late sales and their orders use the sale's event date."""
    return ledger.groupBy(*group_cols, expr("date(ts) AS sale_date")).agg(
        expr("sum(quantity) AS sold_units"),
        expr("zeroifnull(sum(order_qty)) AS ordered_units"),
    )


def compute_daily_stock_movements(ledger: DataFrame) -> DataFrame:
    """Compute opening stock, units sold, units ordered and closing stock per shop, product and date with sales."""
    date_window = Window.partitionBy(SHOP_PRODUCT_KEYS).orderBy("sale_date")
    closing_units = col("in_stock") + F.sum(expr("ordered_units - sold_units")).over(
        date_window
    )
    return (
        _aggregate_daily_movements(ledger, *SHOP_PRODUCT_KEYS, "in_stock")
        .withColumn("closing_units", closing_units)
        .withColumn("opening_units", expr("closing_units + sold_units - ordered_units"))
        .select(
            *SHOP_PRODUCT_KEYS,
            "sale_date",
            "opening_units",
            "sold_units",
            "ordered_units",
            "closing_units",
        )
    )


def compute_shop_stock_balance(ledger: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute each shop's stock balance: opening stock, sales, returns, orders and the resulting closing stock."""
    totals = aggregate_pair_totals(
        ledger, sold_units=_SOLD_UNITS_SQL, returned_units="-sum(least(quantity, 0))"
    )
    movement_cols = ("sold_units", "returned_units", "ordered_units")
    return (
        get_stocked_pairs(stock)
        .join(totals, SHOP_PRODUCT_KEYS, "left")
        .groupBy("shop_id")
        .agg(
            expr("count(*) AS pair_count"),
            expr("sum(in_stock) AS opening_units"),
            *(expr(f"zeroifnull(sum({name})) AS {name}") for name in movement_cols),
            expr("sum(coalesce(closing_units, in_stock)) AS closing_units"),
        )
    )


def compute_product_fill_rate(ledger: DataFrame) -> DataFrame:
    """Compute each product's fill rate (share of demand met from stock on hand) and oversold count."""
    return (
        ledger.where("quantity > 0")
        .withColumn("served", expr("least(quantity, greatest(stock_before, 0))"))
        .groupBy("product_id")
        .agg(
            expr("count(*) AS sale_count"),
            expr("count_if(served < quantity) AS oversold_count"),
            expr("sum(quantity) AS demanded_units"),
            expr("sum(served) AS served_units"),
        )
        .withColumn("fill_rate", expr("served_units / demanded_units"))
    )


def compute_restock_cycles(stored_ledger: DataFrame) -> DataFrame:
    """Group each pair's sales into restock cycles ending with an order. The last cycle may be incomplete."""
    return (
        Sequenced.of(stored_ledger, SHOP_PRODUCT_KEYS, ["seq"])
        .running(orders_so_far=total("nvl2(order_qty, 1, 0)"))
        .result()
        .groupBy(
            *SHOP_PRODUCT_KEYS,
            expr("orders_so_far + nvl2(order_qty, 0, 1) AS cycle_no"),
        )
        .agg(
            expr("min(seq) AS first_seq"),
            expr("max(seq) AS last_seq"),
            expr("min(ts) AS started_at"),
            expr("max(ts) AS ended_at"),
            expr("count(*) AS sale_count"),
            expr("sum(quantity) AS sold_units"),
            expr("max(order_qty) AS order_qty"),
        )
    )


def compute_days_of_cover(ledger: DataFrame, calendar_days: Column) -> DataFrame:
    """Compute each pair's days of cover and days to threshold from its closing stock and mean daily demand."""
    return (
        aggregate_pair_totals(ledger, "delivery_threshold", sold_units=_SOLD_UNITS_SQL)
        .where("sold_units > 0")
        .withColumn("daily_demand", col("sold_units") / calendar_days)
        .selectExpr(
            *SHOP_PRODUCT_KEYS,
            "closing_units",
            "daily_demand",
            "closing_units / daily_demand AS cover_days",
            "(closing_units - delivery_threshold) / daily_demand AS days_to_threshold",
        )
    )


def find_idle_stock(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Return stock rows with no sales. Only sales trigger orders, so idle rows below threshold are never restocked."""
    active_pairs = sales.groupBy(SHOP_PRODUCT_KEYS).agg(
        F.max("quantity").alias("largest_sale")
    )
    shop_counts = active_pairs.groupBy("product_id").agg(
        expr("count_if(largest_sale > 0) AS selling_shops")
    )
    return lookup(
        lookup(stock, active_pairs, SHOP_PRODUCT_KEYS, "left_anti"),
        shop_counts,
        ["product_id"],
        "left",
    ).selectExpr(
        *stock.columns,
        "in_stock < delivery_threshold AS below_threshold",
        "zeroifnull(selling_shops) AS selling_shops",
    )


def compute_stock_ageing(stored_ledger: DataFrame, stock: DataFrame) -> DataFrame:
    """Allocate closing stock to the orders that supplied it, assuming FIFO consumption.

    Layers are numbered newest first. Unallocated stock forms a final layer with no order.
    """
    totals = stored_ledger.groupBy(SHOP_PRODUCT_KEYS).agg(
        expr("max_by(stock_after, seq) AS closing_units"),
        expr("count_if(order_qty > 0) AS refills"),
        expr("sum(greatest(order_qty, 0)) AS refilled_units"),
    )
    orders = stored_ledger.where("order_qty > 0").withColumn(
        "newest_first", bitwise_not("seq")
    )
    order_layers = (
        Sequenced.of(orders, SHOP_PRODUCT_KEYS, ["newest_first"])
        .lookup(totals.select(*SHOP_PRODUCT_KEYS, "closing_units"))
        .running(layer_no=row_number(), covered=total("order_qty"))
        .with_columns(units="least(order_qty, closing_units - (covered - order_qty))")
        .result()
        .selectExpr(
            *SHOP_PRODUCT_KEYS,
            "layer_no",
            "seq AS order_seq",
            "ts AS ordered_at",
            "units",
        )
    )
    stock_with_totals = get_stocked_pairs(stock).join(totals, SHOP_PRODUCT_KEYS, "left")
    unallocated_layers = stock_with_totals.selectExpr(
        *SHOP_PRODUCT_KEYS,
        "zeroifnull(refills) + 1 AS layer_no",
        "nvl(closing_units - refilled_units, in_stock) AS units",
    )
    return order_layers.unionByName(unallocated_layers, allowMissingColumns=True).where(
        "units > 0"
    )


def compute_bullwhip_ratio(ledger: DataFrame, calendar_days: Column) -> DataFrame:
    """Compute each product's ratio of daily order variance to daily sales variance. Missing dates count as 0."""
    metrics = {"demand": "sold_units", "order": "ordered_units"}
    # Use exact decimal sums so that a zero variance stays zero, even for quantities near 2^31.
    sum_exprs, variance_exprs = [], []
    for name, column in metrics.items():
        units_sql = f"cast({column} AS decimal(19, 0))"
        sum_exprs += [
            f"sum({units_sql}) AS {name}_sum",
            f"sum({units_sql} * {units_sql}) AS {name}_squares",
        ]
        numerator_sql = f"double(days * {name}_squares - {name}_sum * {name}_sum)"
        variance_exprs.append(f"{numerator_sql} / days / days AS {name}_variance")
    return (
        _aggregate_daily_movements(ledger, "product_id")
        .groupBy("product_id")
        .agg(*map(expr, sum_exprs))
        .withColumn("days", calendar_days)
        .selectExpr("product_id", *variance_exprs)
        .withColumn("ratio", try_divide("order_variance", "demand_variance"))
    )
