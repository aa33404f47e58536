"""Reporting and reconciliation queries on the stock ledger."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import reconciliation, stock_reports
from shelfline.plans.demand import count_calendar_days
from shelfline.plans.replenishment import ledger
from shelfline.queries.replenishment import LEDGER_CTES, load_sales_and_stock
from shelfline.queries.running import downcast_to_int
from shelfline.sources.dataset import load
from shelfline.sources.scratch import materialize

CALENDAR_SQL = """
SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS sale_date FROM sale_log
"""


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the physical stock counts that differ from the book stock."""
    counts_df = load(spark, data_dir, "stock_counts")
    sales_df, stock_df = load_sales_and_stock(spark, data_dir)
    return reconciliation.reconcile_counts(
        counts_df, materialize(ledger(sales_df, stock_df, "ts")), stock_df
    )


STOCK_RECONCILIATION_SQL = f"""{LEDGER_CTES}
SELECT count_id, c.shop_id, c.product_id, counted_units,
       (in_stock + coalesce(sum(coalesce(order_qty, 0) - quantity), 0))::BIGINT AS book_units,
       counted_units - book_units AS difference
FROM (SELECT DISTINCT * FROM stock_counts WHERE COLUMNS(*) IS NOT NULL) c
LEFT JOIN stocked s ON s.shop_id = c.shop_id AND s.product_id = c.product_id
LEFT JOIN ledger l ON l.shop_id = c.shop_id AND l.product_id = c.product_id AND l.ts <= counted_at
GROUP BY count_id, c.shop_id, c.product_id, counted_units, in_stock
HAVING book_units IS DISTINCT FROM counted_units
"""


def order_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (shop, product) pairs whose logged order count or units differ from the ledger."""
    orders_df = load(spark, data_dir, "delivery_log")
    return reconciliation.reconcile_orders(
        orders_df, ledger(*load_sales_and_stock(spark, data_dir))
    )


ORDER_LOG_RECONCILIATION_SQL = f"""{LEDGER_CTES}
SELECT shop_id, product_id,
       coalesce(e.orders, 0) AS expected_orders, coalesce(e.units, 0)::BIGINT AS expected_units,
       coalesce(l.orders, 0) AS logged_orders, coalesce(l.units, 0)::BIGINT AS logged_units
FROM (SELECT shop_id, product_id, count(order_qty) AS orders, sum(order_qty) AS units FROM ledger GROUP BY ALL) e
FULL JOIN (SELECT shop_id, product_id, count(*) AS orders, sum(quantity) AS units
           FROM delivery_log GROUP BY ALL) l USING (shop_id, product_id)
WHERE expected_orders <> logged_orders OR expected_units <> logged_units
"""


def daily_stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening stock, units sold, units ordered and closing stock per shop, product and date."""
    return stock_reports.compute_daily_stock_movements(
        ledger(*load_sales_and_stock(spark, data_dir), "ts")
    )


DAILY_STOCK_MOVEMENTS_SQL = f"""{LEDGER_CTES},
days AS (
  SELECT shop_id, product_id, ts::DATE AS sale_date, sum(quantity)::BIGINT AS sold_units,
         coalesce(sum(order_qty), 0)::BIGINT AS ordered_units
  FROM ledger GROUP BY ALL)
SELECT shop_id, product_id, sale_date,
       (in_stock + coalesce(sum(ordered_units - sold_units) OVER earlier, 0))::BIGINT AS opening_units,
       sold_units, ordered_units, opening_units - sold_units + ordered_units AS closing_units
FROM days JOIN stocked USING (shop_id, product_id)
WINDOW earlier AS (
  PARTITION BY shop_id, product_id ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def shop_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's opening stock, total stock movements and resulting closing stock."""
    sales_df, stock_df = load_sales_and_stock(spark, data_dir)
    return stock_reports.compute_shop_stock_balance(
        ledger(sales_df, stock_df), stock_df
    )


SHOP_STOCK_BALANCE_SQL = f"""{LEDGER_CTES},
openings AS (SELECT shop_id, count(*) AS pair_count, sum(in_stock)::BIGINT AS opening_units FROM stocked GROUP BY 1)
SELECT shop_id, pair_count, opening_units,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS sold_units,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS returned_units,
       coalesce(sum(order_qty), 0)::BIGINT AS ordered_units,
       opening_units - sold_units + returned_units + ordered_units AS closing_units
FROM openings LEFT JOIN ledger USING (shop_id) GROUP BY shop_id, pair_count, opening_units
"""


def product_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each product's demand that was met from stock on hand."""
    return stock_reports.compute_product_fill_rate(
        ledger(*load_sales_and_stock(spark, data_dir))
    )


PRODUCT_FILL_RATE_SQL = f"""{LEDGER_CTES}
SELECT product_id, count(*) AS sale_count, count(*) FILTER (quantity > stock_before) AS oversold_count,
       sum(quantity)::BIGINT AS demanded_units,
       sum(least(quantity, greatest(stock_before, 0)))::BIGINT AS served_units,
       served_units / demanded_units AS fill_rate
FROM ledger WHERE quantity > 0 GROUP BY product_id
"""


def restock_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales between consecutive restock orders."""
    return stock_reports.compute_restock_cycles(
        materialize(ledger(*load_sales_and_stock(spark, data_dir), "ts"))
    )


RESTOCK_CYCLES_SQL = f"""{LEDGER_CTES}
SELECT shop_id, product_id, cycle_no, min(seq) AS first_seq, max(seq) AS last_seq, min(ts) AS started_at,
       max(ts) AS ended_at, count(*) AS sale_count, sum(quantity)::BIGINT AS sold_units,
       max(order_qty) AS order_qty
FROM (SELECT *, 1 + count(order_qty) OVER (
        PARTITION BY shop_id, product_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
      ) AS cycle_no FROM ledger)
GROUP BY ALL
"""


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days that each closing stock level covers at average daily demand."""
    sales_df, stock_df = load_sales_and_stock(spark, data_dir)
    return stock_reports.compute_days_of_cover(
        ledger(sales_df, stock_df), count_calendar_days(sales_df)
    )


DAYS_OF_COVER_SQL = f"""{LEDGER_CTES},
demand AS (
  SELECT shop_id, product_id, sum(quantity) / (SELECT count(*) FROM ({CALENDAR_SQL})) AS daily_demand
  FROM sale_log WHERE quantity > 0 GROUP BY shop_id, product_id)
SELECT shop_id, product_id, closing AS closing_units, daily_demand, closing / daily_demand AS cover_days,
       (closing - delivery_threshold) / daily_demand AS days_to_threshold
FROM stocked JOIN sold USING (shop_id, product_id) JOIN demand USING (shop_id, product_id)
"""


def idle_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock rows with no matching sales."""
    return downcast_to_int(
        stock_reports.find_idle_stock(*load_sales_and_stock(spark, data_dir)),
        "in_stock",
    )


IDLE_STOCK_SQL = """
SELECT w.*, in_stock < delivery_threshold AS below_threshold,
       (SELECT count(DISTINCT shop_id) FROM sale_log s
        WHERE s.product_id = w.product_id AND quantity > 0) AS selling_shops
FROM warehouse_stock w ANTI JOIN sale_log USING (shop_id, product_id)
"""


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each closing stock level into FIFO layers by restock order."""
    sales_df, stock_df = load_sales_and_stock(spark, data_dir)
    return stock_reports.compute_stock_ageing(
        materialize(ledger(sales_df, stock_df, "ts")), stock_df
    )


STOCK_AGEING_SQL = f"""{LEDGER_CTES},
finals AS (
  SELECT shop_id, product_id, coalesce(closing, in_stock) AS held
  FROM stocked LEFT JOIN sold USING (shop_id, product_id)),
origins AS (
  SELECT shop_id, product_id, seq, ts, order_qty AS size FROM ledger WHERE order_qty > 0
  UNION ALL SELECT shop_id, product_id, NULL, NULL, held FROM finals)
SELECT shop_id, product_id, row_number() OVER newest AS layer_no, seq AS order_seq, ts AS ordered_at,
       least(size, held + size - sum(size) OVER newest)::BIGINT AS units
FROM origins JOIN finals USING (shop_id, product_id)
WINDOW newest AS (PARTITION BY shop_id, product_id ORDER BY seq DESC NULLS LAST)
QUALIFY units > 0
"""


def bullwhip_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of daily order variance to daily demand variance for each product."""
    sales_df, stock_df = load_sales_and_stock(spark, data_dir)
    return stock_reports.compute_bullwhip_ratio(
        ledger(sales_df, stock_df, "ts"), count_calendar_days(sales_df)
    )


BULLWHIP_RATIO_SQL = f"""{LEDGER_CTES},
series AS (
  SELECT product_id, sale_date, coalesce(sum(quantity), 0) AS demand, coalesce(sum(order_qty), 0) AS ordered
  FROM (SELECT product_id, unnest((SELECT list(sale_date) FROM ({CALENDAR_SQL}))) AS sale_date
        FROM (SELECT DISTINCT product_id FROM ledger))
  LEFT JOIN (SELECT *, ts::DATE AS sale_date FROM ledger) USING (product_id, sale_date)
  GROUP BY ALL)
SELECT product_id, var_pop(demand) AS demand_variance, var_pop(ordered) AS order_variance,
       if(min(demand) < max(demand), order_variance / demand_variance, NULL) AS ratio
FROM series GROUP BY product_id
"""
