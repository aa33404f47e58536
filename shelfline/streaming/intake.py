"""Ingest incoming requests into the sales log and deduplicate resent sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from shelfline import schemas
from shelfline.plans.intake import (
    get_accepted_sales,
    refused_requests,
    validate_requests,
)
from shelfline.plans.resends import deduplicate_sales
from shelfline.sources.scratch import cached
from shelfline.streaming.runtime import LIVE, REJECT_METRICS, LiveJob, Pace


def start_intake(
    spark: SparkSession, requests: str, output: str, pace: Pace = LIVE
) -> LiveJob:
    """Validate incoming JSON requests and append each exactly once to ``sales`` or ``refused_requests``."""
    job = LiveJob(spark, "intake", output, pace)
    sales_table = job.table("sales", schemas.SALES)
    rejected_table = job.table(
        "refused_requests", schemas.REJECTED_REQUESTS, **REJECT_METRICS
    )

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        with cached(validate_requests(batch_df)) as validated:
            rejected_table.append(refused_requests(validated), revision)
            sales_table.append(get_accepted_sales(validated), revision)

    return job.start(
        job.follow("requests", requests, schemas.SALE_REQUESTS),
        write_batch,
        single_pass=True,
    )


def start_resend_filter(
    spark: SparkSession, sales: str, output: str, pace: Pace = LIVE
) -> LiveJob:
    """Deduplicate sales and append them to ``clean_sales``.

    Duplicates are detected however late they arrive, so the state store keeps one small entry per sale.
    """
    job = LiveJob(spark, "resend_filter", output, pace)
    clean_sales = job.table("clean_sales", schemas.SALES)
    # current_timestamp() is fixed per micro-batch and checkpointed with its offsets, so it survives a restart.
    sale_stream = job.follow("sales", sales, schemas.SALES).withColumn(
        "arrived_at", current_timestamp()
    )
    first_seen = deduplicate_sales(sale_stream).where(
        col("arrived_at") == current_timestamp()
    )
    return job.start(first_seen, clean_sales.append, "update", single_pass=True)
