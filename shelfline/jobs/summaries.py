"""Build compact daily summaries that can be queried instead of the full sales log."""

from pyspark.sql import DataFrame, SparkSession

from shelfline import schemas
from shelfline.plans.sales_reports import daily_sketches, distinct_estimates
from shelfline.sources.tables import read_table, write_tables


def summarize_sales(
    spark: SparkSession, sales: str, output: str
) -> dict[str, DataFrame]:
    """Write ``daily_sketches`` of sales and roll them up into daily, weekly and overall ``distinct_estimates``."""
    tables = write_tables(
        output, daily_sketches=daily_sketches(read_table(spark, sales, schemas.SALES))
    )
    return tables | write_tables(
        output, distinct_estimates=distinct_estimates(tables["daily_sketches"])
    )
