"""Per-key reductions that run map-side before the shuffle, so hot keys do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the greatest ``order_col`` value for each key."""
    agg_exprs = (
        max_by(name, order_col).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)


def compact(
    changelog: DataFrame, key_col: str, value_col: str, order_col: str = "seq"
) -> DataFrame:
    """Compact a changelog to the latest record per key. Null values are tombstones; null keys are ignored."""
    valid_df = changelog.where(col(key_col).isNotNull())
    return latest_per_key(valid_df, [key_col], order_col).where(
        col(value_col).isNotNull()
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with their rank in ``rank_col``.

    Spark also applies the limit map-side, so only each partition's top rows are shuffled.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= limit)
