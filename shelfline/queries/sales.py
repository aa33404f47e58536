"""Reports on sales, prices and trading activity."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.summaries import summarize_sales
from shelfline.plans import demand, pricing, sales_reports
from shelfline.queries.running import downcast_to_int, run_job, run_stream
from shelfline.sources.dataset import load
from shelfline.streaming import activity

_PRICED_SALES_SQL = "(SELECT * FROM sale_log WHERE isfinite(price) AND price > 0)"


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, returns and revenue by shop and date, with subtotals and a grand total."""
    return sales_reports.build_sales_rollup(load(spark, data_dir, "sale_log"))


SALES_ROLLUP_SQL = """
SELECT ['shop_date', 'shop', 'date', 'total'][grouping(shop_id, sale_date) + 1] AS grain, shop_id, sale_date,
       count(*) AS sale_count, sum(sold)::BIGINT AS sold_units, sum(returned)::BIGINT AS returned_units,
       sum(sold * worth) AS revenue, sum(returned * worth) AS refunds
FROM (SELECT shop_id, ts::DATE AS sale_date, greatest(quantity, 0) AS sold,
             greatest(-quantity::BIGINT, 0) AS returned, if(isfinite(price) AND price > 0, price, 0) AS worth
      FROM sale_log)
GROUP BY CUBE (shop_id, sale_date) HAVING count(*) > 0
"""


def top_products_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net units sold per shop and week."""
    return sales_reports.rank_top_products_per_shop(
        load(spark, data_dir, "sale_log"), size=10
    )


TOP_PRODUCTS_PER_SHOP_SQL = """
SELECT shop_id, week_start,
       row_number() OVER (PARTITION BY shop_id, week_start ORDER BY net_units DESC, product_id)::INT
         AS product_rank,
       product_id, net_units, sale_count
FROM (SELECT shop_id, date_trunc('week', ts)::DATE AS week_start, product_id,
             sum(quantity)::BIGINT AS net_units, count(*) AS sale_count
      FROM sale_log GROUP BY ALL)
WHERE net_units > 0 QUALIFY product_rank <= 10
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to each shop's products by cumulative revenue share."""
    return sales_reports.assign_abc_classes(load(spark, data_dir, "sale_log"))


PRODUCT_ABC_CLASSES_SQL = """
SELECT shop_id, product_id, revenue, row_number() OVER ranking AS product_rank,
       CASE WHEN 100 * (sum(revenue) OVER ranking - revenue) < 80 * sum(revenue) OVER shop THEN 'A'
            WHEN 100 * (sum(revenue) OVER ranking - revenue) < 95 * sum(revenue) OVER shop THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT shop_id, product_id, sum(quantity * price::VARCHAR::DECIMAL(20, 2))::DECIMAL(38, 2) AS revenue
      FROM sale_log WHERE quantity > 0 AND price > 0 AND price < 1e9 GROUP BY ALL)
WINDOW shop AS (PARTITION BY shop_id), ranking AS (PARTITION BY shop_id ORDER BY revenue DESC, product_id)
"""


def sale_quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose quantity exceeds the IQR-based upper limit for their product."""
    return sales_reports.find_quantity_outliers(load(spark, data_dir, "sale_log"))


SALE_QUANTITY_OUTLIERS_SQL = """
WITH limits AS (
  SELECT product_id, sorted[ceil(len(sorted) / 4)::INT] AS lower_quartile,
         sorted[ceil(3 * len(sorted) / 4)::INT] AS upper_quartile,
         upper_quartile + 3 * greatest(upper_quartile - lower_quartile, 1)::BIGINT AS upper_limit
  FROM (SELECT product_id, list(quantity ORDER BY quantity) AS sorted
        FROM sale_log WHERE quantity > 0 GROUP BY product_id HAVING count(*) >= 20))
SELECT seq, shop_id, product_id, quantity, lower_quartile, upper_quartile, upper_limit
FROM sale_log JOIN limits USING (product_id) WHERE quantity > upper_limit
"""


def approx_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sale IDs and shop-product pairs per day, per week and overall from stored daily sketches."""
    return run_job(summarize_sales, spark, data_dir, "sale_log")["distinct_estimates"]


def intermittent_demand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate current daily demand per shop and product using Croston's method."""
    return demand.estimate_intermittent_demand_rate(
        load(spark, data_dir, "sale_log"), smoothing=0.1
    )


INTERMITTENT_DEMAND_RATE_SQL = """
WITH days AS (
  SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY shop_id, product_id ORDER BY sale_date) AS gap
  FROM (SELECT shop_id, product_id, ts::DATE AS sale_date, sum(quantity) AS size
        FROM sale_log WHERE quantity > 0 GROUP BY ALL))
SELECT shop_id, product_id, len(sizes) AS demand_days,
       list_reduce(sizes, lambda level, size: 0.9 * level + 0.1 * size) AS smoothed_size,
       list_reduce(gaps, lambda level, gap: 0.9 * level + 0.1 * gap) AS smoothed_gap,
       smoothed_size / smoothed_gap AS daily_rate
FROM (SELECT shop_id, product_id, list(size::DOUBLE ORDER BY sale_date) AS sizes,
             list(gap::DOUBLE ORDER BY sale_date) FILTER (gap IS NOT NULL) AS gaps
      FROM days GROUP BY ALL)
"""


def order_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each order at the shop's latest sale price for the product as of the order time."""
    valued_orders_df = pricing.compute_order_values(
        load(spark, data_dir, "delivery_log"), load(spark, data_dir, "sale_log")
    )
    return downcast_to_int(valued_orders_df, "quantity")


ORDER_VALUATION_SQL = f"""
SELECT o.seq, o.shop_id, o.product_id, o.quantity, s.seq AS sale_seq, price, o.quantity * price AS order_value
FROM delivery_log o
ASOF LEFT JOIN (FROM {_PRICED_SALES_SQL} QUALIFY seq = max(seq) OVER (PARTITION BY shop_id, product_id, ts)) s
  ON s.shop_id = o.shop_id AND s.product_id = o.product_id AND o.ts >= s.ts
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history per shop and product as validity intervals (SCD Type 2)."""
    return pricing.build_price_history(load(spark, data_dir, "sale_log"))


PRICE_HISTORY_SQL = f"""
WITH marked AS (
  SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY shop_id, product_id ORDER BY ts, seq) AS is_new
  FROM {_PRICED_SALES_SQL}),
spells AS (
  SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY shop_id, product_id ORDER BY ts, seq) AS spell_no
  FROM marked)
SELECT shop_id, product_id, spell_no, price, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY shop_id, product_id ORDER BY spell_no) AS valid_to,
       count(*) AS sale_count, sum(quantity)::BIGINT AS net_units
FROM spells GROUP BY shop_id, product_id, spell_no, price
"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity by log-log regression of sale quantity on price."""
    return pricing.compute_price_elasticity(load(spark, data_dir, "sale_log"))


PRICE_ELASTICITY_SQL = f"""
SELECT product_id, count(*) AS sale_count, regr_slope(ln(quantity), ln(price)) AS elasticity,
       regr_intercept(ln(quantity), ln(price)) AS intercept, corr(ln(quantity), ln(price)) ** 2 AS r_squared
FROM {_PRICED_SALES_SQL} WHERE quantity > 0 GROUP BY product_id
HAVING count(*) >= 30 AND count(DISTINCT price) > 1 AND count(DISTINCT quantity) > 1
"""


def stream_sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each shop's sales over one-hour windows that slide every 15 minutes."""
    return (
        run_stream(activity.start_sales_velocity, spark, data_dir, "sale_log")
        .tables["sales_windows"]
        .read()
    )


SALES_VELOCITY_SQL = """
SELECT shop_id, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(back) AS window_start,
       count(*) AS sale_count, sum(quantity)::BIGINT AS net_units
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM sale_log) GROUP BY ALL
"""


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's trading sessions and the inactivity gaps between them."""
    job = run_stream(activity.start_trading_sessions, spark, data_dir, "sale_log")
    return activity.trading_sessions(spark, job.output)


TRADING_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, ts > lag(ts) OVER (PARTITION BY shop_id ORDER BY ts, seq) + INTERVAL 30 MINUTE AS is_new
  FROM sale_log),
sessions AS (
  SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY shop_id ORDER BY ts, seq) AS session_no FROM marked)
SELECT shop_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS sale_count,
       sum(quantity)::BIGINT AS net_units,
       lag(max(ts)) OVER (PARTITION BY shop_id ORDER BY session_no) AS silent_since
FROM sessions GROUP BY shop_id, session_no
"""


def stream_order_recent_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales of the same shop and product in the ten minutes before each order."""
    job = run_stream(
        activity.start_order_demand, spark, data_dir, "delivery_log", "sale_log"
    )
    return downcast_to_int(job.tables["order_demand"].read().drop("ts"), "quantity")


ORDER_RECENT_DEMAND_SQL = """
SELECT o.seq, o.shop_id, o.product_id, o.quantity, count(s.seq) AS sale_count,
       coalesce(sum(s.quantity), 0)::BIGINT AS net_units
FROM delivery_log o
LEFT JOIN sale_log s
  ON s.shop_id = o.shop_id AND s.product_id = o.product_id AND s.ts BETWEEN o.ts - INTERVAL 10 MINUTE AND o.ts
GROUP BY ALL
"""
