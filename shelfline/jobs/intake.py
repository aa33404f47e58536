"""Ingest recorded sale requests into the sales log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfline import schemas
from shelfline.plans.intake import (
    get_accepted_sales,
    refused_requests,
    validate_requests,
)
from shelfline.sources.scratch import cached
from shelfline.sources.tables import Table, read_table


def ingest_sales(
    spark: SparkSession, requests: str, output: str
) -> dict[str, DataFrame]:
    """Validate the JSON requests in a landing directory and append them to the sales log.

    Writes ``sales``, keyed by the POS sale id, and ``refused_requests`` with request bodies and rejection reasons.
    A rerun skips requests that are already in either table.
    """
    sales_table = Table(spark, f"{output}/sales", schemas.SALES)
    rejected_table = Table(
        spark, f"{output}/refused_requests", schemas.REJECTED_REQUESTS
    )
    requests_df = read_table(spark, requests, schemas.SALE_REQUESTS)
    if existing_logs := [
        log for log in (sales_table, rejected_table) if log.revisions()
    ]:
        # Limit the log scans to the seq range of the incoming requests.
        min_seq, max_seq = requests_df.agg(F.min("seq"), F.max("seq")).first()
        for log in existing_logs:
            requests_df = requests_df.join(
                log.read().where(col("seq").between(min_seq, max_seq)),
                "seq",
                "left_anti",
            )
    with cached(validate_requests(requests_df)) as validated_df:
        rejected_table.append_any(refused_requests(validated_df))
        sales_table.append_any(get_accepted_sales(validated_df))
    return {"sales": sales_table.read(), "refused_requests": rejected_table.read()}
