"""Generic transformations for logs with a sequence number ``seq`` and a timestamp ``ts``."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, struct

from shelfline.functions import times
from shelfline.operators.sequenced import Sequenced, running_max, with_row_number

# Inclusive upper bounds of the lateness bands, in seconds.
LATENESS_BANDS = {
    "on_time": 0,
    "minute": 60,
    "five_minutes": 300,
    "hour": 3_600,
    "day": 86_400,
}


def head(log: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` records, numbered in ``read_position``. A limit of zero or less returns all."""
    if limit > 0:
        first_records = log.orderBy("seq").limit(limit)
        numbered = first_records.withColumn(
            "read_position", row_number().over(Window.orderBy("seq")).cast("long")
        )
    else:
        numbered = with_row_number(log, "read_position", ["seq"])
    return numbered.select("read_position", *log.columns)


def to_keyed_log(
    df: DataFrame, key_col: str | None, timestamp_col: str | None, first_offset: int = 0
) -> DataFrame:
    """Convert rows to records with a contiguous ``offset``, a ``key``, a ``timestamp`` and a ``value``.

    The timestamp is in epoch milliseconds. Keys or timestamps are null if no source column is given.
    """
    return with_row_number(df, "_record_no", ["seq"]).select(
        (col("_record_no") + (first_offset - 1)).alias("offset"),
        (col(key_col) if key_col else lit(None)).cast("string").alias("key"),
        (times.to_epoch_millis(col(timestamp_col)) if timestamp_col else lit(None))
        .cast("long")
        .alias("timestamp"),
        struct(*df.columns).alias("value"),
    )


def compute_split_boundaries(log: DataFrame, num_splits: int) -> list[int]:
    """Split a log into at most ``num_splits`` evenly sized ranges and return the last ``seq`` of each."""
    positions = with_row_number(log.select("seq"), "record_no", ["seq"])
    split_index = expr(f"{num_splits} * (record_no - 1) DIV {max(log.count(), 1)}")
    return sorted(
        end for _, end in positions.groupBy(split_index).agg(F.max("seq")).collect()
    )


def compute_lateness_profile(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count each log's records per lateness band, measured against the running maximum event time."""
    tagged_logs = (
        log.select(lit(name).alias("log_name"), "seq", "ts")
        for name, log in logs.items()
    )
    bands = " ".join(
        f"WHEN lateness <= {limit} THEN '{band}'"
        for band, limit in LATENESS_BANDS.items()
    )
    return (
        Sequenced.of(reduce(DataFrame.union, tagged_logs), ["log_name"], ["seq"])
        .running(clock=running_max("ts"))
        .with_columns(lateness=times.to_seconds(expr("clock - ts")))
        .result()
        .groupBy("log_name", expr(f"CASE {bands} ELSE 'longer' END AS band"))
        .agg(
            expr("count(*) AS record_count"),
            expr("bigint(max(lateness) * 1000000) AS max_lateness_us"),
        )
    )
