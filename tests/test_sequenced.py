"""Tests that running aggregates over sliced hot keys match standard window functions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from shelfline.operators import sequenced
from shelfline.operators.sequenced import SLICE_COLUMN, Sequenced, with_row_number
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 8 + [None] * 5 + list("abcdefg")
    values = [None] * 30 + [-4, 0, 9]
    data = [
        (rng.choice(keys), rng.choice([1, 1, 1, 2]), n, rng.choice(values))
        for n in range(2_000)
    ]
    return spark.createDataFrame(
        data, "key string, day int, n bigint, value int"
    ).cache()


def _with_all_measures(sequence: Sequenced):
    return sequence.running(
        number=sequenced.row_number(),
        total=sequenced.total("value"),
        checksum=sequenced.running_xor("value"),
        greatest=sequenced.running_max("value"),
        least=sequenced.running_min("value"),
        latest=sequenced.last_value("value"),
        previous=sequenced.previous_value("value"),
        following=sequenced.next_value("n"),
    ).result()


def _with_reference_window_measures(df):
    window_spec = "PARTITION BY key ORDER BY day, n"
    return df.selectExpr(
        "*",
        f"row_number() OVER ({window_spec})",
        f"zeroifnull(sum(value) OVER ({window_spec}))",
        f"zeroifnull(bit_xor(value) OVER ({window_spec}))",
        f"max(value) OVER ({window_spec})",
        f"min(value) OVER ({window_spec})",
        f"last(value, true) OVER ({window_spec})",
        f"last(value, true) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"lead(n) OVER ({window_spec})",
    )


def test_small_inputs_are_not_sliced(rows):
    sequence = Sequenced.of(rows, ["key"], ["day", "n"])
    assert sequence.cuts is None
    assert collect_sorted_rows(_with_all_measures(sequence)) == collect_sorted_rows(
        _with_reference_window_measures(rows)
    )


def test_sliced_keys_match_window_functions(rows, sliced):
    sequence = Sequenced.of(rows, ["key"], ["day", "n"])
    assert collect_sorted_rows(sequence.hot_rows.select("key").distinct()) == [
        (None,),
        ("hot",),
    ]
    assert collect_sorted_rows(_with_all_measures(sequence)) == collect_sorted_rows(
        _with_reference_window_measures(rows)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_join(spark, rows, sliced, no_broadcasts, how):
    labels_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("absent", 3)], "key string, label int"
    )
    actual_df = Sequenced.of(rows, ["key"], ["n"]).lookup(labels_df, how).result()
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        rows.join(labels_df, "key", how)
    )


def test_lookup_matches_hot_keys_with_narrower_join_key_type(spark, sliced):
    log_df = spark.range(100).selectExpr("7L AS key", "id")
    assert (
        Sequenced.of(log_df, ["key"], ["id"])
        .lookup(spark.sql("SELECT 7 AS key"))
        .result()
        .count()
        == 100
    )


def test_forks_are_aggregated_independently(rows, sliced):
    forks = Sequenced.of(rows, ["key"], ["n"]).fork("step", lit([1, 10]))
    totals_df = forks.running(
        number=sequenced.row_number(), total=sequenced.total("step")
    ).result()
    assert totals_df.where("total = number * step").count() == 2 * rows.count()


def test_partitions_are_sized_for_forked_rows_with_one_shuffle(
    spark, no_broadcasts, capsys
):
    log_df = spark.range(600_000).selectExpr(
        "if(id % 10 = 0, 0, id % 1000) AS key", "id AS seq"
    )
    joined = Sequenced.of(log_df, ["key"], ["seq"], forks=40).lookup(
        spark.range(1000).toDF("key")
    )
    forked_df = joined.fork("step", lit(list(range(40)))).result()
    forked_df.explain()
    # One exchange for the log and one for the lookup table.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            forked_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(sizes) == 24_000_000 and max(sizes) < 2_000_000


def test_global_row_numbers_have_no_gaps(rows):
    expected = [
        (row_number, *row)
        for row_number, row in enumerate(collect_sorted_rows(rows, "day", "n"), start=1)
    ]
    assert (
        collect_sorted_rows(
            with_row_number(rows, "place", ["day", "n"]), "place", "day", "n"
        )
        == expected
    )
    assert with_row_number(rows.where("n < 0"), "place", ["n"]).count() == 0


def test_slicing_bounds_group_size_for_skewed_key(spark):
    log_df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id * id AS seq"
    )
    group_sizes_df = (
        Sequenced.of(log_df, ["key"], ["seq"]).rows.groupBy("key", SLICE_COLUMN).count()
    )
    assert group_sizes_df.agg(F.max("count")).first()[0] < 600_000 / 16
