"""JDBC source for the stock table. Requires the database's JDBC driver on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline import schemas


def read_stock(
    spark: SparkSession,
    url: str,
    table: str,
    num_partitions: int = 16,
    **properties: str,
) -> DataFrame:
    """Read the stock table over parallel connections, range-partitioned by ``id``."""
    bounds_query = (
        f"(SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {table}) id_range"
    )
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=properties).first()
    stock_df = spark.read.jdbc(
        url,
        table,
        "id",
        min_id or 0,
        max_id or 0,
        num_partitions,
        properties=properties,
    )
    return stock_df.to(StructType.fromDDL(schemas.STOCK))
