"""Ordered per-key computations that stay parallel under key skew.

A plain window sends all rows of a key to one task. Here the rows of a hot key are split into slices, the
window runs per slice, and a small table of per-slice summaries provides each slice's starting value.
The rows are still shuffled only once, and without hot keys the plan is a plain window.

    Sequenced.of(orders, ["shop_id"], ["seq"]).running(line_no=row_number(), clock=running_max("ts")).result()
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from shelfline.operators import joins
from shelfline.operators.slicing import SliceBoundaries, find_slice_boundaries
from shelfline.session import get_shuffle_partitions
from shelfline.sources.scratch import materialize

SLICE_COLUMN = "_slice"

_FORKED_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how to compute a running aggregate within a slice and combine it across slices."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _to_column(value: Column | str) -> Column:
    return expr(value) if isinstance(value, str) else value


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _make_running_aggregate(
    value: Column | str, aggregate: Callable, combine: Callable
) -> RunningAggregate:
    value = _to_column(value)
    return RunningAggregate(
        lambda window: aggregate(value).over(_cumulative_frame(window, 0)),
        lambda sort_key: aggregate(value),
        lambda summary, window: aggregate(summary).over(_cumulative_frame(window, -1)),
        combine,
    )


def _last_non_null(value: Column | str, frame_end: int) -> RunningAggregate:
    value = _to_column(value)
    return RunningAggregate(
        lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window, frame_end)
        ),
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        lambda summary, window: last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
        coalesce,
    )


def total(value: Column | str) -> RunningAggregate:
    """Compute the sum up to and including the current row, or 0 if all values are null."""
    return _make_running_aggregate(
        value, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def row_number() -> RunningAggregate:
    """Compute a 64-bit row number within each key, starting at 1."""
    return total("1")


def running_xor(value: Column | str) -> RunningAggregate:
    """Compute the bitwise XOR of the integers up to and including the current row."""
    return _make_running_aggregate(
        value,
        bit_xor,
        lambda local, carry: zeroifnull(local).bitwiseXOR(zeroifnull(carry)),
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Compute the maximum up to and including the current row."""
    return _make_running_aggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Compute the minimum up to and including the current row."""
    return _make_running_aggregate(value, F.min, least)


def last_value(value: Column | str) -> RunningAggregate:
    """Get the last non-null value up to and including the current row."""
    return _last_non_null(value, 0)


def previous_value(value: Column | str) -> RunningAggregate:
    """Get the last non-null value before the current row."""
    return _last_non_null(value, -1)


def next_value(value: Column | str) -> RunningAggregate:
    """Get the value in the next row. It must never be null; wrap nullable values in a struct."""
    value = _to_column(value)
    return RunningAggregate(
        lambda window: lead(value).over(window),
        lambda sort_key: min_by(value, sort_key),
        lambda summary, window: lead(summary).over(window),
        coalesce,
    )


@dataclass(frozen=True)
class Sequenced:
    """A DataFrame with one ordered sequence of rows per key. Chained operations share one shuffle."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: SliceBoundaries | None
    partitions: int | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], forks: int = 0
    ) -> "Sequenced":
        """Order ``df`` by the ``order`` columns, ascending, within ``keys``. No two rows of a key may tie.

        Hot key detection reads these columns eagerly, so materialize an expensive input first.

        Spark sizes tasks by shuffle bytes and does not account for the fan-out of a later ``fork``. Pass the expected
        number of ``forks`` to size tasks and slices by the forked row count, so they stay small as the input grows.
        """
        num_partitions = None
        if forks:
            min_partitions = math.ceil(df.count() * forks / _FORKED_ROWS_PER_TASK)
            num_partitions = max(
                min_partitions, get_shuffle_partitions(df.sparkSession)
            )
        boundaries = find_slice_boundaries(df, keys, order, num_partitions)
        sequence = cls(
            boundaries.with_slice(df, SLICE_COLUMN) if boundaries else df,
            keys,
            order,
            boundaries,
            num_partitions,
        )
        return replace(sequence, rows=sequence._shuffled()) if forks else sequence

    @property
    def groups(self) -> list[str]:
        """The partitioning columns: the keys, plus the slice column if there are hot keys."""
        return [*self.keys, SLICE_COLUMN] if self.cuts else [*self.keys]

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(*self.order)

    @property
    def hot_rows(self) -> DataFrame:
        return self.rows.where(self.cuts.is_hot())

    def result(self) -> DataFrame:
        return self.rows.drop(SLICE_COLUMN)

    def where(self, condition: Column | str) -> "Sequenced":
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column | str) -> "Sequenced":
        exprs = {name: _to_column(value) for name, value in columns.items()}
        return replace(self, rows=self.rows.withColumns(exprs))

    def drop(self, *columns: str) -> "Sequenced":
        return replace(self, rows=self.rows.drop(*columns))

    def settled(self) -> "Sequenced":
        """Materialize the rows if there are hot keys, since the next step would otherwise compute them twice."""
        return replace(self, rows=materialize(self.rows)) if self.cuts else self

    def lookup(self, per_key: DataFrame, how: str = "inner") -> "Sequenced":
        """Join a lookup table with one row per key, replicating a hot key's row across its slices to avoid skew."""
        if self.cuts:
            # Hot keys are identified by a type-dependent hash, so the key types must match.
            key_casts = {
                key: col(key).try_cast(self.rows.schema[key].dataType)
                for key in self.keys
            }
            per_key = per_key.withColumns(key_casts).withColumn(
                SLICE_COLUMN, explode(self.cuts.slices_of_key())
            )
        return replace(self, rows=self.rows.join(per_key, self.groups, how))

    def fork(self, name: str, variants: Column) -> "Sequenced":
        """Create a separate sequence for each element of a short array. Rows are exploded after the shuffle."""
        exploded = self._shuffled().withColumn(name, explode(variants))
        return replace(self, rows=exploded, keys=[*self.keys, name])

    def running(self, **aggregates: RunningAggregate) -> "Sequenced":
        """Add or replace one column for each running aggregate."""
        window = self.window
        local_exprs = {
            name: agg.within_slice(window) for name, agg in aggregates.items()
        }
        if not self.cuts:
            final_exprs = {
                name: aggregates[name].combine(value, lit(None))
                for name, value in local_exprs.items()
            }
            return self.with_columns(**final_exprs)

        carry_aggs = {f"_carry_{name}": agg for name, agg in aggregates.items()}
        sort_key = struct(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        carry_df = (
            self.hot_rows.groupBy(self.groups)
            .agg(
                *(
                    agg.slice_summary(sort_key).alias(name)
                    for name, agg in carry_aggs.items()
                )
            )
            .withColumns(
                {
                    name: agg.across_slices(col(name), slice_window)
                    for name, agg in carry_aggs.items()
                }
            )
        )
        final_exprs = {
            name: aggregates[name].combine(local_exprs[name], col(f"_carry_{name}"))
            for name in aggregates
        }
        return replace(
            self,
            rows=self.with_slice_values(carry_df)
            .withColumns(final_exprs)
            .drop(*carry_aggs),
        )

    def with_slice_values(self, per_slice: DataFrame) -> DataFrame:
        """Broadcast-join a table with one row per hot key slice. The number of slices bounds its size."""
        return joins.lookup(self.rows, broadcast(per_slice), self.groups, "left")

    def _shuffled(self) -> DataFrame:
        if self.partitions:
            return self.rows.repartition(self.partitions, *self.groups)
        return self.rows.repartition(*self.groups)


def with_row_number(
    df: DataFrame, name: str, order: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1, within ``keys`` or over the whole table.

    Without keys, the table is sorted and materialized once. Each row number is the row's position in its file plus
    the row count of all preceding files. These offsets, one per file, are broadcast.
    """
    if keys:
        return Sequenced.of(df, keys, order).running(**{name: row_number()}).result()
    sorted_df = materialize(df.orderBy(*order))
    indexed = sorted_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place"
    )
    row_counts = dict(indexed.groupBy("_file").count().collect())
    files = sorted(
        row_counts, key=lambda file: list(map(int, re.findall("[0-9]+", file)))
    )
    first_row_numbers = list(accumulate(map(row_counts.get, files), initial=1))[:-1]
    offsets = pa.table(
        {
            "_file": pa.array(files, pa.string()),
            "_first": pa.array(first_row_numbers, pa.int64()),
        }
    )
    joined = indexed.join(broadcast(df.sparkSession.createDataFrame(offsets)), "_file")
    return joined.withColumn(name, expr("_first + _place")).drop(
        "_file", "_place", "_first"
    )
