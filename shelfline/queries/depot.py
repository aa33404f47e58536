"""Depot queries over the truck batch log."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.dispatch import write_manifests
from shelfline.plans import depot
from shelfline.queries.running import run_job
from shelfline.sources.dataset import load

_BATCH_LINES_SQL = "(SELECT seq, ts, shop_id, unnest(product_quantities, recursive := true) FROM batch_log)"
_BATCH_PRODUCTS_CTE = f"held AS (SELECT DISTINCT seq, product_id FROM {_BATCH_LINES_SQL} WHERE product_id IS NOT NULL)"


def batch_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a JSON manifest for each batch, numbered in batch id order."""
    return run_job(write_manifests, spark, data_dir, "batch_log")["manifests"]


BATCH_MANIFESTS_SQL = """
SELECT seq, row_number() OVER (ORDER BY id, seq) AS sort_position, id, shop_id,
       json_object('id', id, 'shopId', shop_id, 'productQuantities', lines)::VARCHAR AS manifest
FROM (SELECT seq, coalesce(id, 'id') AS id, coalesce(shop_id, -1) AS shop_id,
             [if(line IS NULL, NULL, {productId: line.product_id, quantity: line.quantity})
              FOR line IN coalesce(product_quantities, [])] AS lines
      FROM batch_log)
"""


def picking_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantities to load at the depot per dispatch date and product."""
    return depot.picking_list(load(spark, data_dir, "batch_log"))


PICKING_LIST_SQL = f"""
SELECT ts::DATE AS dispatch_date, product_id, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       count(DISTINCT seq) AS batch_count, count(DISTINCT coalesce(shop_id, -1)) AS shop_count
FROM {_BATCH_LINES_SQL} WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
"""


def products_shipped_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three batches."""
    return depot.find_products_shipped_together(load(spark, data_dir, "batch_log"))


PRODUCTS_SHIPPED_TOGETHER_SQL = f"""
WITH {_BATCH_PRODUCTS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS batches FROM held)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together_count,
       a.batches AS count_a, b.batches AS count_b,
       count(*) * (SELECT count(DISTINCT seq) FROM held) / (a.batches * b.batches) AS lift
FROM counted a JOIN counted b ON a.seq = b.seq AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.batches, b.batches HAVING count(*) >= 3
"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's family: its connected component in the graph of products often shipped together."""
    return depot.find_product_families(load(spark, data_dir, "batch_log"))


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {_BATCH_PRODUCTS_CTE},
links AS (
  SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
  FROM ({PRODUCTS_SHIPPED_TOGETHER_SQL}) WHERE 20 * together_count >= count_a + count_b - together_count),
reach AS (
  SELECT product_id, product_id AS relative FROM held
  UNION SELECT product_id, there FROM reach JOIN links ON here = relative)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM reach GROUP BY product_id
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products shipped in the same batch."""
    return depot.find_frequent_product_sets(
        load(spark, data_dir, "batch_log"), max_size=4
    )


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE {_BATCH_PRODUCTS_CTE},
subsets AS (
  SELECT seq, [product_id] AS members FROM held
  UNION ALL
  SELECT seq, list_append(members, product_id) FROM subsets JOIN held USING (seq)
  WHERE product_id > members[-1] AND len(members) < 4)
SELECT array_to_string(members, ',') AS products, len(members)::INT AS set_size, count(*) AS batch_count
FROM subsets WHERE len(members) > 1 GROUP BY members
HAVING count(*) >= 3 AND 1000 * count(*) >= (SELECT count(DISTINCT seq) FROM held)
"""
