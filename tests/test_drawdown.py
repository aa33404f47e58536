"""Test that levels computed in slices match a sequential row-by-row scan."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfline.operators import drawdown
from shelfline.operators.sequenced import Sequenced
from shelfline.session import configured
from tests.support import collect_sorted_rows

SMALL_INTS = st.integers(-6, 12)
ROWS = st.lists(
    st.tuples(
        SMALL_INTS, SMALL_INTS, SMALL_INTS, st.sampled_from([None] * 9 + [-1, 7])
    ),
    min_size=1,
    max_size=40,
)


def simulate_levels(level, rows):
    """Return the level before each row and the final level."""
    levels_before = []
    for draw, floor, refill, reset in rows:
        levels_before.append(level if reset is None else reset)
        level = (
            refill
            if floor is not None and levels_before[-1] - draw < floor
            else levels_before[-1] - draw
        )
    return levels_before, level


def to_arrow_table(rows) -> pa.Table:
    return pa.table(
        [pa.array(column, pa.int64()) for column in zip(*rows)],
        names=drawdown._INPUT_COLUMNS,
    )


@settings(deadline=None, database=None, max_examples=300)
@given(ROWS)
def test_step_function_predicts_final_level_from_any_initial_level(rows):
    total_drawn, breakpoints, final_levels = drawdown._build_step_function(
        to_arrow_table(rows)
    )
    for level in range(-30, 300):
        step = np.searchsorted(breakpoints, level, side="right")
        assert (
            final_levels[step] if step < len(final_levels) else level - total_drawn
        ) == simulate_levels(level, rows)[1]


@settings(deadline=None, database=None, max_examples=300)
@given(ROWS, st.integers(1, 10))
def test_scan_is_independent_of_batch_size(rows, batch_rows):
    scanned = pa.Table.from_batches(
        drawdown._scan_rows(to_arrow_table(rows).to_batches(batch_rows))
    )
    assert scanned["_level"].to_pylist() == simulate_levels(0, rows)[0]


@settings(deadline=None, database=None, max_examples=300)
@given(ROWS, st.integers(1, 40))
def test_sparse_scan_keeps_every_refill_and_last_row(rows, batch_rows):
    indexed = to_arrow_table(rows).append_column("n", pa.array(range(len(rows))))
    scanned = pa.Table.from_batches(
        drawdown._scan_rows(indexed.to_batches(batch_rows), sparse=True)
    )
    output_indices = scanned["n"].to_pylist()
    levels_before = simulate_levels(0, rows)[0]
    refill_indices = {
        n for n, (draw, floor, *_) in enumerate(rows) if levels_before[n] - draw < floor
    }
    assert {*refill_indices, len(rows) - 1} <= set(output_indices)
    assert scanned["_level"].to_pylist() == [levels_before[n] for n in output_indices]


# Each scenario has an opening level and a factory for (draw, floor, refill, reset) rows.
PATTERNS = {
    "varied": (35, lambda choice: (choice(range(-3, 12)), 20, 40, None)),
    "all ones, so that no two starting levels ever meet": (
        33,
        lambda choice: (1, 20, 40, None),
    ),
    "refills rarer than slices": (
        900,
        lambda choice: (choice(range(-3, 12)), 700, 1_400, None),
    ),
    "a large opening that runs out": (
        1_200,
        lambda choice: (choice([1, 5]), 5, 10, None),
    ),
    "mostly returns": (0, lambda choice: (choice(range(-9, 10)), 5, 10, None)),
    "a refill below the floor": (
        9,
        lambda choice: (choice(range(-6, 6)), -4, -8, None),
    ),
    "beyond 32 bits": (
        0,
        lambda choice: (choice([1, 2**31 - 1, -(2**30)]), 2**31 - 1, 2**32 - 2, None),
    ),
    "changing rules": (
        5,
        lambda choice: (
            choice(range(9)),
            choice([None, 3, 30]),
            choice([9, 60]),
            choice([None] * 99 + [50]),
        ),
    ),
}


@pytest.mark.parametrize("partitions", ["2", "24"])
def test_levels_match_sequential_simulation(spark, sliced, partitions):
    choice = random.Random(2).choice
    input_rows, expected = [], []
    for key, (opening, make_row) in PATTERNS.items():
        rows = [make_row(choice) for _ in range(600)]
        input_rows += [(key, n, opening, *row) for n, row in enumerate(rows)]
        expected += [
            (key, n, level) for n, level in enumerate(simulate_levels(opening, rows)[0])
        ]
    input_columns = ["opening", "draw", "floor", "refill", "reset"]
    log_df = spark.createDataFrame(
        input_rows[::-1],
        f"key string, n int, {', '.join(f'{name} long' for name in input_columns)}",
    )

    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        sequence = Sequenced.of(log_df, ["key"], ["n"])
        assert (sequence.cuts is not None) == (partitions == "24")
        levels = drawdown.draw_down(
            sequence, "level", **{name: col(name) for name in input_columns}
        )
        assert collect_sorted_rows(levels.result(), "key", "n", "level") == sorted(
            expected
        )
