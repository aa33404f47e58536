"""Track a running level that each row decrements and that is refilled whenever it falls below a floor.

Examples include stock under a reorder rule and the remaining capacity of a truck. A refill discards the
shortfall below the floor, so each refill depends on the previous one and no window function can compute them.

The computation uses cumulative *supply*: the level plus the total drawn so far. Supply is constant between
refills, so each row reduces to "if supply is below ``threshold``, set it to ``target``".

Hot keys are split into slices and processed with a parallel scan. For any entry level, a slice's first refill
determines all later ones, so its exit level is a step function of its entry level. The step functions are
built in parallel, a short sequential pass over them computes each slice's actual entry level, and the slices
are then scanned in parallel like any other key.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    row_number,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shelfline.operators.sequenced import SLICE_COLUMN, Sequenced
from shelfline.sources.scratch import materialize

_INPUT_COLUMNS = ("_draw", "_floor", "_refill", "_reset")
_INFINITY = 1 << 62


def draw_down(
    sequence: Sequenced,
    name: str,
    *,
    opening: Column,
    draw: Column,
    floor: Column,
    refill: Column,
    reset: Column | None = None,
    sparse: bool = False,
) -> Sequenced:
    """Add a column ``name`` with the level just before each row's draw.

    Each key starts at ``opening``. Each row subtracts ``draw`` from the level, and if the result is below
    ``floor`` the level is set to ``refill``. A null ``floor`` never triggers a refill. A non-null ``reset``
    overrides the level before the draw. All columns are serialized to Python, so select only those needed.

    With ``sparse``, the result is only guaranteed to contain rows that refill, reset or have no floor, the rows
    immediately before the latter two kinds, and the first and last row of each key.
    """
    sequence = sequence.with_columns(
        _opening=zeroifnull(opening).cast("long"),
        _draw=zeroifnull(draw).cast("long"),
        _floor=coalesce(floor.cast("long"), lit(-_INFINITY)),
        _refill=zeroifnull(refill).cast("long"),
        _reset=(lit(None) if reset is None else reset).cast("long"),
    )
    df, start_level = sequence.rows, col("_opening")
    if sequence.cuts:
        df = sequence.with_slice_values(_compute_entry_levels(sequence))
        start_level = coalesce("_entry", start_level)
    is_first = row_number().over(sequence.window) == 1
    sorted_df = (
        df.withColumn("_reset", coalesce("_reset", when(is_first, start_level)))
        .drop("_opening", "_entry")
        .sortWithinPartitions(*sequence.groups, *sequence.order)
    )
    result = sorted_df.mapInArrow(
        partial(_scan_rows, sparse=sparse),
        _extend_schema(sorted_df.drop(*_INPUT_COLUMNS), "_level bigint"),
    )
    return replace(sequence, rows=result.withColumnRenamed("_level", name))


def _compute_entry_levels(sequence: Sequenced) -> DataFrame:
    """Compute the starting level of each slice of a hot key."""
    group_cols = sequence.groups
    order_cols = list(sequence.order)
    hot_df = sequence.hot_rows.select(
        *group_cols, *order_cols, "_opening", *_INPUT_COLUMNS
    )

    def summarise_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(column, "ascending") for column in order_cols], null_placement="at_start"
        )
        summary = table.select([*group_cols, "_opening"]).slice(0, 1)
        for column, value in zip(
            ("drawn", "limits", "exits"), _build_step_function(table)
        ):
            summary = summary.append_column(column, pa.array([value]))
        return summary

    step_ddl = "drawn bigint, limits array<bigint>, exits array<bigint>"
    schema = _extend_schema(hot_df.select(*group_cols, "_opening"), step_ddl)
    steps = replace(
        sequence,
        rows=materialize(
            hot_df.groupBy(group_cols).applyInArrow(summarise_slice, schema)
        ),
    )
    sorted_steps = (
        _prune_unreachable_steps(steps)
        .repartition(*sequence.keys)
        .sortWithinPartitions(*group_cols)
    )
    return sorted_steps.mapInArrow(
        _scan_slices, _extend_schema(hot_df.select(*group_cols), "_entry bigint")
    )


def _prune_unreachable_steps(steps: Sequenced) -> DataFrame:
    """Drop the steps for entry levels that the preceding slices cannot produce.

    Each slice keeps about one step per unit between the floor and the refill level.
    """
    slice_window = Window.partitionBy(*steps.keys).orderBy(SLICE_COLUMN)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    drawn_before = zeroifnull(F.sum("drawn").over(preceding_window))
    drawn_after = col("drawn_before") + col("drawn")
    min_supply = least(
        "_opening", F.min(col("low") + drawn_after).over(preceding_window)
    )
    max_supply = greatest(
        "_opening", F.max(col("high") + drawn_after).over(preceding_window)
    )
    bounds = (
        steps.rows.withColumns({"low": array_min("exits"), "high": array_max("exits")})
        .withColumn("drawn_before", drawn_before)
        .select(
            *steps.groups,
            when(row_number().over(slice_window) == 1, col("_opening")).alias("start"),
            (min_supply - col("drawn_before")).alias("lowest"),
            (max_supply - col("drawn_before")).alias("highest"),
        )
    )
    start_index = expr("size(filter(limits, step -> step <= lowest)) + 1")
    length = expr("size(filter(limits, step -> step > lowest AND step <= highest)) + 1")
    reachable = [
        F.slice(column, start_index, length).alias(column)
        for column in ("limits", "exits")
    ]
    return steps.with_slice_values(bounds).select(
        *steps.groups, "start", "drawn", *reachable
    )


def _extend_schema(df: DataFrame, ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(ddl)])


def _to_cumulative_supply(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's cumulative draw, supply threshold and supply target. Resets have an infinite threshold."""
    draw, floor, refill, reset = (
        rows[column].fill_null(0).to_numpy() for column in _INPUT_COLUMNS
    )
    is_reset = np.asarray(rows["_reset"].is_valid())
    cumulative_draw = np.cumsum(draw)
    level_after = np.where(is_reset & (reset - draw >= floor), reset - draw, refill)
    return (
        cumulative_draw,
        np.where(is_reset, _INFINITY, cumulative_draw + floor),
        cumulative_draw + level_after,
    )


def _scan_rows(
    batches: Iterator[pa.RecordBatch], sparse: bool = False
) -> Iterator[pa.RecordBatch]:
    """Compute levels over sorted rows in constant memory. The first row of each key or slice must have a reset."""
    level = 0
    for batch in batches:
        cumulative_draw, thresholds, targets = _to_cumulative_supply(batch)
        supply = level
        rows = zip(thresholds.tolist(), targets.tolist())
        supplies = np.array(
            [level]
            + [
                supply := (target if supply < threshold else supply)
                for threshold, target in rows
            ]
        )
        levels = supplies - np.append(0, cumulative_draw)
        level = int(levels[-1])
        result = batch.drop_columns(_INPUT_COLUMNS).append_column(
            "_level", batch["_reset"].fill_null(pa.array(levels[:-1]))
        )
        if sparse:
            has_no_floor = batch["_floor"].to_numpy() == -_INFINITY
            may_be_last = np.append(
                (thresholds[1:] == _INFINITY) | has_no_floor[1:], True
            )
            result = result.filter(
                (supplies[:-1] < thresholds) | has_no_floor | may_be_last
            )
        yield result


def _build_step_function(rows: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """Return a slice's step function: the total drawn, ascending breakpoints and the exit level below each.

    An entry level at or above the last breakpoint triggers no refill. Rows are scanned in reverse with a
    monotonic stack of those that could trigger the first refill, each with the resulting end-of-slice supply.
    """
    cumulative_draw, thresholds, targets = _to_cumulative_supply(rows)
    negated_thresholds, exit_supplies = [], []
    for threshold, target in zip(
        reversed(memoryview(thresholds)), reversed(memoryview(targets))
    ):
        num_above_target = bisect_left(negated_thresholds, -target)
        exit_supply = (
            exit_supplies[num_above_target - 1] if num_above_target else target
        )
        while negated_thresholds and negated_thresholds[-1] >= -threshold:
            negated_thresholds.pop()
            exit_supplies.pop()
        if not exit_supplies or exit_supplies[-1] != exit_supply:
            negated_thresholds.append(-threshold)
            exit_supplies.append(exit_supply)
    return (
        int(cumulative_draw[-1]),
        -np.array(negated_thresholds[::-1]),
        np.array(exit_supplies[::-1]) - cumulative_draw[-1],
    )


def _scan_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate the level across sorted slices. The first slice of each key must have a non-null ``start``."""
    columns = ["start", "drawn", "limits", "exits"]
    level = 0
    for batch in batches:
        entry_levels = []
        for start_level, total_draw, breakpoints, exit_levels in zip(
            *batch.select(columns).columns
        ):
            level = start_level.as_py() if start_level.is_valid else level
            entry_levels.append(level)
            step = int(
                np.searchsorted(breakpoints.values.to_numpy(), level, side="right")
            )
            level = (
                exit_levels[step].as_py()
                if step < len(exit_levels)
                else level - total_draw.as_py()
            )
        yield batch.drop_columns(columns).append_column(
            "_entry", pa.array(entry_levels, pa.int64())
        )
