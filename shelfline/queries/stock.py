"""Queries for loading and editing the stock table."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.stock import (
    build_threshold_history,
    find_refused_edits,
    load_stock,
    merge_stock_edits,
)
from shelfline.plans.stock import refused_lines, validate_upload
from shelfline.queries.running import downcast_to_int, run_job
from shelfline.sources.dataset import load

STOCKED_PAIRS_SQL = "SELECT * FROM warehouse_stock QUALIFY count(*) OVER (PARTITION BY shop_id, product_id) = 1"

_VALIDATED_UPLOAD_CTES = """
WITH trimmed AS (
  SELECT line_no, [trim(v, ' ') FOR v IN [shop_id, product_id, in_stock, delivery_threshold]] AS texts
  FROM stock_upload),
typed AS (
  SELECT line_no, TRY_CAST(texts[1] AS BIGINT) AS shop_id, TRY_CAST(texts[2] AS BIGINT) AS product_id,
         TRY_CAST(texts[3] AS INT) AS in_stock, TRY_CAST(texts[4] AS INT) AS delivery_threshold,
         CASE WHEN list_bool_or([coalesce(v, '') = '' FOR v IN texts]) THEN 'missing'
              WHEN NOT list_bool_and([regexp_full_match(v, '[+-]?[0-9]+') FOR v IN texts]) THEN 'not_integer'
              WHEN list_count([shop_id, product_id, in_stock, delivery_threshold]) < 4 THEN 'out_of_range'
         END AS fault
  FROM trimmed),
checked AS (SELECT *, min(line_no) OVER (PARTITION BY fault, shop_id, product_id) AS first_line FROM typed)
"""


def stock_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock table from the uploaded opening balances."""
    return run_job(load_stock, spark, data_dir, "stock_upload")["stock"]


LOADED_STOCK_SQL = f"""{_VALIDATED_UPLOAD_CTES}
SELECT row_number() OVER (ORDER BY line_no) AS id, line_no, shop_id, product_id, in_stock, delivery_threshold
FROM checked WHERE fault IS NULL AND line_no = first_line
"""


def stock_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded lines that violate the stock table's constraints, with rejection reasons."""
    return refused_lines(validate_upload(load(spark, data_dir, "stock_upload"))).drop(
        "as_uploaded"
    )


REFUSED_STOCK_LINES_SQL = f"""{_VALIDATED_UPLOAD_CTES}
SELECT line_no, coalesce(fault, 'duplicate_key') AS reason, if(fault IS NULL, first_line, NULL) AS loaded_line_no
FROM checked WHERE fault IS NOT NULL OR line_no > first_line
"""

# Every (shop, product) pair that edits can apply to, with its opening stock and threshold, if any.
EDITABLE_PAIRS_SQL = """
SELECT shop_id, product_id, min(in_stock) AS in_stock, min(delivery_threshold) AS delivery_threshold
FROM (SELECT shop_id, product_id FROM warehouse_stock UNION SELECT shop_id, product_id FROM stock_edits)
LEFT JOIN warehouse_stock USING (shop_id, product_id)
GROUP BY ALL HAVING count(*) = 1
"""

# The state of each pair after each edit, applied sequentially. A missing pair has null stock and threshold.
_EDIT_STATES_CTES = f"""
WITH RECURSIVE
edits AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id, product_id ORDER BY edit_id) AS turn
  FROM stock_edits WHERE op IN ('upsert', 'delete')),
states AS (
  SELECT *, 0::BIGINT AS turn, NULL::BIGINT AS edit_id, NULL::TIMESTAMP AS ts FROM ({EDITABLE_PAIRS_SQL})
  UNION ALL
  SELECT shop_id, product_id, if(stays, units, NULL), if(stays, threshold, NULL), turn, edit_id, ts
  FROM (SELECT e.*, coalesce(e.in_stock, s.in_stock) AS units,
               coalesce(e.delivery_threshold, s.delivery_threshold) AS threshold,
               op = 'upsert' AND units IS NOT NULL AND threshold IS NOT NULL AS stays
        FROM states s
        JOIN edits e ON e.shop_id = s.shop_id AND e.product_id = s.product_id AND e.turn = s.turn + 1))
"""


def stock_edits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock table after merging all external edits."""
    merged_df = run_job(
        merge_stock_edits, spark, data_dir, "warehouse_stock", "stock_edits"
    )["stock"]
    return downcast_to_int(merged_df.drop("id"), "in_stock")


MERGED_STOCK_SQL = f"""{_EDIT_STATES_CTES}
SELECT shop_id, product_id, in_stock, delivery_threshold, edit_id AS last_edit_id
FROM states QUALIFY turn = max(turn) OVER (PARTITION BY shop_id, product_id) AND in_stock IS NOT NULL
"""


def stock_edit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edits that the merge cannot apply, with rejection reasons."""
    rejected_df = run_job(
        find_refused_edits, spark, data_dir, "warehouse_stock", "stock_edits"
    )["refused_edits"]
    return rejected_df.drop("ts", "after_seq")


REFUSED_STOCK_EDITS_SQL = f"""{_EDIT_STATES_CTES},
without_effect AS (
  SELECT edit_id FROM states
  QUALIFY turn > 0 AND coalesce(in_stock, lag(in_stock) OVER (PARTITION BY shop_id, product_id ORDER BY turn)) IS NULL),
stock_rows AS (SELECT shop_id, product_id, count(*) AS stock_rows FROM warehouse_stock GROUP BY ALL)
SELECT edit_id, op, shop_id, product_id, in_stock, delivery_threshold,
       CASE WHEN stock_rows.stock_rows > 1 THEN 'ambiguous_stock_row'
            WHEN coalesce(op, '') NOT IN ('upsert', 'delete') THEN 'unknown_op'
            WHEN without_effect.edit_id IS NOT NULL THEN if(op = 'delete', 'nothing_to_delete', 'incomplete_insert')
       END AS reason
FROM stock_edits LEFT JOIN stock_rows USING (shop_id, product_id) LEFT JOIN without_effect USING (edit_id)
WHERE reason IS NOT NULL
"""


def threshold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history (SCD Type 2) of each reorder threshold."""
    tables = run_job(
        build_threshold_history, spark, data_dir, "warehouse_stock", "stock_edits"
    )
    return tables["threshold_history"]


THRESHOLD_HISTORY_SQL = f"""{_EDIT_STATES_CTES},
changes AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY shop_id, product_id ORDER BY turn)
  QUALIFY delivery_threshold IS DISTINCT FROM lag(delivery_threshold) OVER w)
SELECT shop_id, product_id, count(delivery_threshold) OVER pair AS version_no, delivery_threshold,
       edit_id AS from_edit_id, lead(edit_id) OVER pair AS to_edit_id,
       ts AS valid_from, lead(ts) OVER pair AS valid_to
FROM changes WINDOW pair AS (PARTITION BY shop_id, product_id ORDER BY turn)
QUALIFY delivery_threshold IS NOT NULL
"""
