"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

BROADCAST_ROWS = 250_000


def lookup(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key, allowing adaptive query execution (AQE) to split hot keys.

    AQE splits a skewed join only if both sides have dedicated shuffles and nothing downstream relies on their
    partitioning. A plain join with an aggregate on the same keys does not qualify, as it reuses the aggregate's
    shuffle. Joining on a struct of the keys does, and a small table is still broadcast. The join is null-safe.
    """
    join_key = struct(*keys)
    lookup_df = per_key.withColumn("_key", join_key).drop(*keys)
    return rows.join(lookup_df, join_key == col("_key"), how).drop("_key")


def avoid_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if a materialized DataFrame has too many rows to broadcast.

    Spark decides by compressed size, but builds the broadcast on the driver at about 100 bytes per row.
    """
    return df.hint("merge") if df.count() > BROADCAST_ROWS else df
