"""Create the stock table and keep it in sync with external edits."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from shelfline import schemas
from shelfline.plans import stock_edits
from shelfline.plans.stock import (
    build_stock_from_upload,
    refused_lines,
    validate_upload,
)
from shelfline.sources import jdbc
from shelfline.sources.scratch import cached
from shelfline.sources.tables import read_table, write_tables


def load_stock(spark: SparkSession, upload: str, output: str) -> dict[str, DataFrame]:
    """Create the stock table from an upload of opening balances.

    Writes ``stock``, which has no nulls and one row per shop and product, and ``refused_lines``.
    """
    with cached(
        validate_upload(read_table(spark, upload, schemas.STOCK_UPLOAD))
    ) as validated_df:
        return write_tables(
            output,
            refused_lines=refused_lines(validated_df),
            stock=build_stock_from_upload(validated_df),
        )


def import_stock(
    spark: SparkSession,
    url: str,
    output: str,
    table: str = "warehouse",
    connections: int = 16,
) -> dict[str, DataFrame]:
    """Read the stock table from a JDBC URL and write it to ``stock``."""
    return write_tables(output, stock=jdbc.read_stock(spark, url, table, connections))


def merge_stock_edits(
    spark: SparkSession, stock: str, edits: str, output: str
) -> dict[str, DataFrame]:
    """Merge a change feed of inserts, partial updates and deletes into the stock table.

    Writes the merged ``stock``; excluded rows go to ``ambiguous_stock`` and ``refused_edits``.
    To merge in place, pass the job's output table as ``stock``; quarantined shop-product pairs then stay excluded.
    """
    opening_stock_df = read_table(spark, stock, schemas.STOCK)
    if PurePosixPath(stock) == PurePosixPath(output, "stock"):
        opening_stock_df = opening_stock_df.union(
            read_table(spark, f"{output}/ambiguous_stock", schemas.STOCK)
        )
    edits_df = read_table(spark, edits, schemas.STOCK_EDITS)
    return write_tables(
        output,
        ambiguous_stock=stock_edits.ambiguous_stock(opening_stock_df),
        refused_edits=stock_edits.refused_edits(opening_stock_df, edits_df),
        stock=stock_edits.with_row_ids(
            stock_edits.merge_edits(opening_stock_df, edits_df), opening_stock_df
        ),
    )


def find_refused_edits(
    spark: SparkSession, stock: str, edits: str, output: str
) -> dict[str, DataFrame]:
    """Write ``refused_edits``: the edits a merge would reject, with the reason. Does not modify the stock table."""
    rejected_df = stock_edits.refused_edits(
        read_table(spark, stock, schemas.STOCK),
        read_table(spark, edits, schemas.STOCK_EDITS),
    )
    return write_tables(output, refused_edits=rejected_df)


def build_threshold_history(
    spark: SparkSession, stock: str, edits: str, output: str
) -> dict[str, DataFrame]:
    """Write ``threshold_history``: the full version history of each reorder threshold."""
    history_df = stock_edits.threshold_history(
        read_table(spark, stock, schemas.STOCK),
        read_table(spark, edits, schemas.STOCK_EDITS),
    )
    return write_tables(output, threshold_history=history_df)
