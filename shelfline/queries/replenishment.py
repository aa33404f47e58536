"""Batch and streaming queries for stock replenishment."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs import replenishment as jobs
from shelfline.plans import replenishment as rule
from shelfline.plans.stock import aggregate_stock_by_pair
from shelfline.plans.stock_edits import replay_with_edits
from shelfline.queries.running import run_job, run_ordered_stream
from shelfline.queries.stock import EDITABLE_PAIRS_SQL, STOCKED_PAIRS_SQL
from shelfline.schemas import SHOP_PRODUCT_KEYS
from shelfline.sources.dataset import load
from shelfline.streaming import replenishment as live

SALES_AND_STOCK = ("sale_log", "warehouse_stock")
_EDITED_ORDER_COLUMNS = ["seq", *SHOP_PRODUCT_KEYS, "delivery_threshold", "quantity"]


def load_sales_and_stock(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in SALES_AND_STOCK]


def build_ledger_sql(sales_relation: str = "sale_log", refill_factor: int = 2) -> str:
    """Build a recursive SQL query that applies the replenishment rule one sale at a time."""
    return f"""
WITH RECURSIVE
turns AS (SELECT *, row_number() OVER (PARTITION BY shop_id, product_id ORDER BY seq) AS turn FROM {sales_relation}),
steps AS (
  SELECT shop_id, product_id, delivery_threshold::BIGINT AS threshold, 0::BIGINT AS turn,
         NULL::BIGINT AS stock_before, in_stock::BIGINT AS stock_after
  FROM ({STOCKED_PAIRS_SQL})
  UNION ALL
  SELECT s.shop_id, s.product_id, threshold, t.turn, stock_after,
         if(stock_after - quantity < threshold, {refill_factor} * threshold, stock_after - quantity)
  FROM steps s JOIN turns t ON t.shop_id = s.shop_id AND t.product_id = s.product_id AND t.turn = s.turn + 1)
SELECT seq, ts, id, shop_id, product_id, quantity, stock_before, stock_after,
       if(stock_before - quantity < threshold, stock_after - stock_before + quantity, NULL) AS order_qty
FROM steps JOIN turns USING (shop_id, product_id, turn)
"""


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock levels before and after each sale, with the quantity of any order it triggered."""
    ledger_df = run_job(jobs.write_ledger, spark, data_dir, *SALES_AND_STOCK)["ledger"]
    return ledger_df.drop("in_stock", "delivery_threshold")


STOCK_LEDGER_SQL = build_ledger_sql()

# Shared CTEs for queries that report on the ledger.
LEDGER_CTES = f"""
WITH ledger AS MATERIALIZED ({STOCK_LEDGER_SQL}),
stocked AS ({STOCKED_PAIRS_SQL}),
sold AS (
  SELECT shop_id, product_id, arg_max(stock_after, seq) AS closing, max(seq) AS last_seq
  FROM ledger GROUP BY ALL)
"""


def restock_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all restock orders triggered by sales."""
    orders_df = run_job(jobs.replenish, spark, data_dir, *SALES_AND_STOCK)["orders"]
    return orders_df.withColumnRenamed("id", "order_id")


def stream_replenishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same orders as ``restock_orders``, produced by streaming replenishment."""
    job = run_ordered_stream(
        live.start_replenishment, spark, data_dir, *SALES_AND_STOCK
    )
    return job.tables["orders"].read().withColumnRenamed("id", "order_id")


RESTOCK_ORDERS_SQL = f"""{LEDGER_CTES}
SELECT seq, ts, md5(concat_ws('/', 'order', shop_id, product_id, seq))::UUID::VARCHAR AS order_id,
       shop_id, product_id, order_qty AS quantity
FROM ledger WHERE order_qty IS NOT NULL
"""


def closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full stock table after applying all sales."""
    return run_job(jobs.close_stock, spark, data_dir, *SALES_AND_STOCK)["stock"]


CLOSING_STOCK_SQL = f"""{LEDGER_CTES}
SELECT id, shop_id, product_id, coalesce(closing, in_stock) AS in_stock, delivery_threshold
FROM warehouse_stock LEFT JOIN sold USING (shop_id, product_id)
"""


def stream_stock_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock levels persisted by streaming replenishment."""
    job = run_ordered_stream(
        live.start_replenishment, spark, data_dir, *SALES_AND_STOCK
    )
    return live.current_stock(spark, job.output)


SAVED_STOCK_LEVELS_SQL = f"""{LEDGER_CTES}
SELECT shop_id, product_id, closing AS in_stock, delivery_threshold, last_seq
FROM stocked JOIN sold USING (shop_id, product_id)
"""


def unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose stock row is missing or ambiguous."""
    tables = run_job(jobs.find_unmatched_sales, spark, data_dir, *SALES_AND_STOCK)
    return tables["unmatched_sales"].drop("ts", "price")


UNMATCHED_SALES_SQL = """
SELECT seq, s.id, shop_id, product_id, quantity, count(w.id) AS stock_rows,
       if(count(w.id) = 0, 'no_stock_row', 'ambiguous_stock_row') AS reason
FROM sale_log s LEFT JOIN warehouse_stock w USING (shop_id, product_id)
GROUP BY ALL HAVING count(w.id) <> 1
"""


def incremental_replenishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock and order totals per shop and product for each of three incremental runs."""
    return run_job(jobs.catch_up_in_runs, spark, data_dir, *SALES_AND_STOCK, runs=3)[
        "run_totals"
    ]


CATCH_UP_RUN_TOTALS_SQL = f"""{LEDGER_CTES},
runs AS (SELECT seq, 3 * (row_number() OVER (ORDER BY seq) - 1) // count(*) OVER () + 1 AS run FROM sale_log)
SELECT run::INT AS run_no, shop_id, product_id, arg_min(stock_before, seq) AS opening_units,
       arg_max(stock_after, seq) AS closing_units, count(order_qty) AS order_count,
       coalesce(sum(order_qty), 0)::BIGINT AS ordered_units
FROM ledger JOIN runs USING (seq) GROUP BY ALL
"""


def replenishment_with_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restock orders from replaying sales interleaved with external stock and threshold edits."""
    sales_df, stock_df = load_sales_and_stock(spark, data_dir)
    edits_df = load(spark, data_dir, "stock_edits")
    replayed_df = replay_with_edits(
        sales_df.drop("id", "price"), aggregate_stock_by_pair(stock_df), edits_df
    )
    return rule.build_restock_orders(replayed_df, "delivery_threshold").select(
        _EDITED_ORDER_COLUMNS
    )


def stream_live_stock_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same orders as ``replenishment_with_edits``, reading sales and edits as two streams."""
    job = run_ordered_stream(
        live.start_replenishment_with_edits,
        spark,
        data_dir,
        *SALES_AND_STOCK,
        "stock_edits",
    )
    return job.tables["orders"].read().select(_EDITED_ORDER_COLUMNS)


ORDERS_UNDER_EDITS_SQL = f"""
WITH RECURSIVE
events AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id, product_id ORDER BY seq, edit_id NULLS FIRST) AS turn
  FROM (SELECT shop_id, product_id, seq, 'sale' AS op, quantity FROM sale_log
        UNION ALL BY NAME
        SELECT *, after_seq AS seq FROM stock_edits WHERE op IN ('upsert', 'delete'))),
states AS (
  SELECT shop_id, product_id, 0::BIGINT AS turn, NULL::BIGINT AS seq, NULL::BIGINT AS ordered,
         in_stock::BIGINT AS units, delivery_threshold::BIGINT AS threshold
  FROM ({EDITABLE_PAIRS_SQL})
  UNION ALL
  SELECT shop_id, product_id, turn, seq, refill,
         if(stays, remainder + coalesce(refill, 0), NULL), if(stays, level, NULL)
  FROM (SELECT e.*, coalesce(e.in_stock, s.units) - coalesce(e.quantity, 0) AS remainder,
               coalesce(e.delivery_threshold, s.threshold) AS level,
               op <> 'delete' AND remainder IS NOT NULL AND level IS NOT NULL AS stays,
               if(op = 'sale' AND remainder < level, 2 * level - remainder, NULL) AS refill
        FROM states s
        JOIN events e ON e.shop_id = s.shop_id AND e.product_id = s.product_id AND e.turn = s.turn + 1))
SELECT seq, shop_id, product_id, threshold::INT AS delivery_threshold, ordered AS quantity
FROM states WHERE ordered IS NOT NULL
"""
