"""Queries for sales ingestion and deduplication."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.intake import ingest_sales
from shelfline.plans import intake, resends
from shelfline.queries.replenishment import build_ledger_sql
from shelfline.queries.running import run_job, run_ordered_stream, run_stream
from shelfline.sources.dataset import load
from shelfline.streaming.intake import start_intake, start_resend_filter


def sales_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded JSON requests into a typed sales log."""
    return run_job(ingest_sales, spark, data_dir, "sale_requests")["sales"]


def stream_sales_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same log as ``sales_intake``, produced by streaming ingestion."""
    return (
        run_stream(start_intake, spark, data_dir, "sale_requests")
        .tables["sales"]
        .read()
    )


def intake_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that fail validation, with their rejection reasons."""
    validated_df = intake.validate_requests(load(spark, data_dir, "sale_requests"))
    return intake.refused_requests(validated_df).drop("ts")


def repeated_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale IDs and classify them as resends or payload conflicts."""
    return resends.find_duplicate_sale_ids(load(spark, data_dir, "sale_log"))


REPEATED_SALE_IDS_SQL = """
SELECT id, count(*) AS sale_count, count(DISTINCT (shop_id, product_id, quantity, price)) AS payload_count,
       min(seq) AS first_seq, max(seq) AS last_seq, if(payload_count = 1, 'resent', 'conflict') AS kind
FROM sale_log GROUP BY id HAVING count(*) > 1
"""


def stream_sale_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales stream by dropping resent records."""
    return (
        run_ordered_stream(start_resend_filter, spark, data_dir, "sale_log")
        .tables["clean_sales"]
        .read()
    )


SALES_WITHOUT_RESENDS_SQL = """
SELECT * FROM sale_log
QUALIFY trim(id, ' ') = '' OR row_number() OVER (PARTITION BY id, shop_id, product_id, quantity ORDER BY seq) = 1
"""


def duplicate_sale_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare orders and closing stock before and after deduplicating sales."""
    return resends.compute_resend_impact(
        load(spark, data_dir, "sale_log"), load(spark, data_dir, "warehouse_stock")
    )


_REPLAY_TOTALS_SQL = """
shop_id, product_id, count(*) AS sales, count(order_qty) AS orders,
coalesce(sum(order_qty), 0)::BIGINT AS units, arg_max(stock_after, seq) AS closing
"""

DUPLICATE_SALE_IMPACT_SQL = f"""
SELECT shop_id, product_id, raw.sales - clean.sales AS resend_count,
       raw.orders AS raw_orders, clean.orders AS clean_orders, raw.units AS raw_units,
       clean.units AS clean_units, raw.closing AS raw_closing, clean.closing AS clean_closing
FROM (SELECT {_REPLAY_TOTALS_SQL} FROM ({build_ledger_sql()}) GROUP BY ALL) raw
JOIN (SELECT {_REPLAY_TOTALS_SQL} FROM ({build_ledger_sql(f"({SALES_WITHOUT_RESENDS_SQL})")}) GROUP BY ALL) clean
  USING (shop_id, product_id)
WHERE raw.sales > clean.sales
"""
