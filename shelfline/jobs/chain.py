"""End-to-end batch pipeline from recorded sale requests to truck dispatches."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.dispatch import batch_orders
from shelfline.jobs.intake import ingest_sales
from shelfline.jobs.replenishment import replenish
from shelfline.plans.dispatch import PERIOD_SECONDS
from shelfline.plans.replenishment import REFILL_FACTOR


def run_chain(
    spark: SparkSession,
    requests: str,
    stock: str,
    output: str,
    period_seconds: int = PERIOD_SECONDS,
    refill_factor: int = REFILL_FACTOR,
) -> dict[str, DataFrame]:
    """Run ingestion, replenishment and truck batching, each reading the log written by the previous stage."""
    return {
        **ingest_sales(spark, requests, output),
        **replenish(spark, f"{output}/sales", stock, output, refill_factor),
        **batch_orders(spark, f"{output}/orders", output, period_seconds),
    }
