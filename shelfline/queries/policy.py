"""What-if analysis of refill levels and reorder thresholds."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import policy
from shelfline.queries.replenishment import build_ledger_sql, load_sales_and_stock
from shelfline.queries.stock_reports import CALENDAR_SQL
from shelfline.sources.dataset import load


def refill_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest refill factors 1 to 4, reporting orders, batches, oversold sales and closing stock per shop."""
    return policy.backtest_refill_factors(
        *load_sales_and_stock(spark, data_dir), factors=(1, 2, 3, 4)
    )


_LEDGERS_BY_FACTOR_SQL = " UNION ALL ".join(
    f"SELECT {factor} AS refill_factor, * FROM ({build_ledger_sql(refill_factor=factor)})"
    for factor in (1, 2, 3, 4)
)

REFILL_POLICY_BACKTEST_SQL = f"""
SELECT refill_factor, shop_id, count(order_qty) AS order_count,
       coalesce(sum(order_qty), 0)::BIGINT AS ordered_units,
       count(DISTINCT time_bucket(INTERVAL 5 MINUTE, ts)) FILTER (order_qty IS NOT NULL) AS batch_count,
       count(*) FILTER (quantity > 0 AND quantity > stock_before) AS oversold_count,
       (sum(stock_after) FILTER (seq = last_seq))::BIGINT AS closing_units
FROM (SELECT *, max(seq) OVER (PARTITION BY shop_id, product_id) AS last_seq FROM ({_LEDGERS_BY_FACTOR_SQL}))
GROUP BY ALL
"""


def threshold_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a threshold for each stock row at the 95th percentile of daily demand."""
    return policy.recommend_thresholds(
        *load_sales_and_stock(spark, data_dir), covered_percent=95
    )


THRESHOLD_RECOMMENDATION_SQL = f"""
WITH demands AS (
  SELECT id, shop_id, product_id, delivery_threshold, sale_date, coalesce(sum(quantity), 0)::BIGINT AS demand
  FROM (SELECT *, unnest((SELECT list(sale_date) FROM ({CALENDAR_SQL}))) AS sale_date FROM warehouse_stock)
  LEFT JOIN (SELECT shop_id, product_id, ts::DATE AS sale_date, quantity FROM sale_log WHERE quantity > 0)
    USING (shop_id, product_id, sale_date)
  GROUP BY ALL),
covering AS (
  SELECT *, 100 * count(*) OVER (PARTITION BY id ORDER BY demand) >= 95 * count(*) OVER (PARTITION BY id) AS covers
  FROM demands)
SELECT id, shop_id, product_id, delivery_threshold, min(demand) FILTER (covers) AS recommended_threshold,
       max(demand) AS peak_demand, recommended_threshold - delivery_threshold AS threshold_change
FROM covering GROUP BY id, shop_id, product_id, delivery_threshold
"""


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest power-of-two threshold per shop and product that oversells at most 2% of sales."""
    return policy.calibrate_thresholds(
        load(spark, data_dir, "sale_log"), oversold_percent=2
    )


THRESHOLD_CALIBRATION_SQL = """
WITH RECURSIVE
turns AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id, product_id ORDER BY seq) AS turn FROM sale_log),
trials AS (
  SELECT shop_id, product_id, sales, level, 0::BIGINT AS turn, 2 * level AS held,
         0::BIGINT AS oversold, 0::BIGINT AS orders
  FROM (SELECT shop_id, product_id, count(*) AS sales, 1::BIGINT << unnest(range(32)) AS level
        FROM sale_log GROUP BY shop_id, product_id)
  UNION ALL
  SELECT s.shop_id, s.product_id, sales, level, t.turn, if(held - quantity < level, 2 * level, held - quantity),
         oversold + (held - quantity < 0)::INT, orders + (held - quantity < level)::INT
  FROM trials s JOIN turns t ON t.shop_id = s.shop_id AND t.product_id = s.product_id AND t.turn = s.turn + 1)
SELECT shop_id, product_id, min(level) AS calibrated_threshold, sales AS sale_count,
       arg_min(oversold, level) AS oversold_count, arg_min(orders, level) AS order_count
FROM trials WHERE turn = sales AND 50 * oversold <= sales GROUP BY ALL
"""
