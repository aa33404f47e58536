"""The pipeline's input tables, each stored as ``<name>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfline import schemas
from shelfline.sources.tables import read_table

TABLE_SCHEMAS = {
    "sale_requests": schemas.SALE_REQUESTS,
    "sale_log": schemas.SALES,
    "warehouse_stock": schemas.STOCK,
    "stock_upload": schemas.STOCK_UPLOAD,
    "stock_edits": schemas.STOCK_EDITS,
    "stock_counts": schemas.STOCK_COUNTS,
    "delivery_log": schemas.ORDERS,
    "batch_log": schemas.BATCHES,
    "frame_archive": schemas.FRAMES,
    "writer_schemas": schemas.WRITER_SCHEMAS,
    "text_lines": schemas.TEXT_LINES,
    "count_changelog": schemas.COUNT_CHANGELOG,
    "documents": schemas.DOCUMENTS,
}


def get_table_paths(data_dir: str, *table_names: str) -> list[str]:
    """Return the paths of the given tables."""
    return [f"{data_dir}/{table_name}.parquet" for table_name in table_names]


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_table(
        spark, *get_table_paths(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )
