"""Parallelize expensive per-row expressions and avoid re-evaluating them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of only a few small files to use all cores. Larger inputs are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if not df.isStreaming and 2 * _count_nonempty_partitions(df) <= parallelism
        else df
    )


def _count_nonempty_partitions(df: DataFrame) -> int:
    """Estimate the non-empty partition count. Spark splits small files too, but each row group goes to one split."""
    if not (num_files := len(df.inputFiles())):
        return df.rdd.getNumPartitions()
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return max(
        num_files,
        size_bytes
        // df.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of re-evaluating them."""
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    # Spark pushes filters through projections by copying the expressions, but not through generators.
    return df.withColumn("_together", struct_col).select(
        *df.columns, inline_outer(array("_together"))
    )
