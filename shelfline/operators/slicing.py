"""Split the rows of hot keys into ordered slices that can be processed in parallel to mitigate skew."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from shelfline.session import get_shuffle_partitions

# A key is hot if it has more rows than an average shuffle partition and more than this setting.
HOT_KEY_ROWS_CONFIG_KEY = "spark.shelfline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# The slice number of every row whose key is not hot.
_UNSLICED = -1

# Slices are hash-partitioned, so several small ones balance better than one large one.
_SLICES_PER_PARTITION = 4
_MIN_SLICES = 256
_SAMPLES_PER_SLICE = 32
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys) or 0})"


def _position(keys: Sequence[str], order: Sequence[str]) -> Column:
    return struct(expr(_key_hash(keys)).alias("key_hash"), *order)


@dataclass(frozen=True)
class SliceBoundaries:
    """Split points for hot keys: a few per shuffle partition, regardless of input size.

    Boundaries only affect load balancing, not results, since slice numbers always follow the sort order
    within a key. Keys are identified by their hash, and ``positions`` are JSON objects in ascending order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts_per_key: Mapping[int, int]
    positions: Sequence[str]
    position_type: StructType

    def with_slice(self, df: DataFrame, name: str) -> DataFrame:
        """Add the slice number: the count of boundaries at or before each row of a hot key.

        This is a binary search with one projection per level, so Spark can apply code generation to it.
        """
        position = when(
            self.is_hot(), _position(self.keys, self.order).cast(self.position_type)
        )
        df = df.withColumns({"_position": position, name: lit(0)})
        for bit in reversed(range(len(self.positions).bit_length())):
            level = ",".join(self.positions[2**bit - 1 :: 2 ** (bit + 1)])
            boundary = get(
                from_json(
                    lit(f"[{level}]"),
                    ArrayType(self.position_type),
                    _TIMESTAMP_FORMAT_OPTIONS,
                ),
                name,
            )
            df = df.withColumn(
                name, 2 * col(name) + when(col("_position") >= boundary, 1).otherwise(0)
            )
        return df.withColumn(
            name, expr(f"if(_position IS NULL, {_UNSLICED}, {name})")
        ).drop("_position")

    def slices_of_key(self) -> Column:
        """Return an array of all possible slice numbers for the row's key."""
        bounds = f"array({', '.join(map(str, accumulate(self.cuts_per_key.values(), initial=0)))})"
        key_index = (
            f"int(array_position(array({self._hot_hashes()}), {_key_hash(self.keys)}))"
        )
        slices = expr(f"sequence({bounds}[{key_index} - 1], {bounds}[{key_index}])")
        return when(self.is_hot(), slices).otherwise(array(lit(_UNSLICED)))

    def is_hot(self) -> Column:
        return expr(f"{_key_hash(self.keys)} IN ({self._hot_hashes()})")

    def _hot_hashes(self) -> str:
        return ", ".join(f"{key_hash}L" for key_hash in self.cuts_per_key)


def find_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    partitions: int | None = None,
) -> SliceBoundaries | None:
    """Choose slice boundaries by sampling, as range partitioning does. Return None if no key is hot.

    Without ``keys`` the whole table is one sequence, which is always split. The boundaries balance rows across
    the given number of ``partitions``, by default the session's shuffle partitions.
    """
    spark = df.sparkSession
    partitions = partitions or get_shuffle_partitions(spark)
    min_hot_key_rows = (
        int(spark.conf.get(HOT_KEY_ROWS_CONFIG_KEY, str(DEFAULT_HOT_KEY_ROWS)))
        if keys
        else 1
    )
    row_count = df.count()
    hot_key_threshold = max(min_hot_key_rows, row_count / partitions)
    if row_count <= hot_key_threshold:
        return None

    rows_per_slice = max(
        1.0, hot_key_threshold / max(_SLICES_PER_PARTITION, _MIN_SLICES / partitions)
    )
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    samples = df.select(*keys, *order).sample(fraction, seed=0)
    samples = samples.select(_position(keys, order).alias("position"))
    by_key = Window.partitionBy("position.key_hash")
    ranked = samples.select(
        "position",
        row_number().over(by_key.orderBy("position")).alias("probe_no"),
        count("*").over(by_key).alias("probes"),
    )
    boundaries = ranked.where(
        f"probes > {hot_key_threshold * fraction} AND probe_no % {round(rows_per_slice * fraction)} = 0"
    )
    boundary_rows = sorted(
        boundaries.select(
            "position.key_hash",
            "probe_no",
            to_json("position", _TIMESTAMP_FORMAT_OPTIONS),
        ).collect()
    )
    if not boundary_rows:
        return None
    key_hashes, _, positions = zip(*boundary_rows)
    return SliceBoundaries(
        keys,
        order,
        Counter(key_hashes),
        positions,
        samples.schema["position"].dataType.toNullable(),
    )
