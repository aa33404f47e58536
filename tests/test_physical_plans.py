"""Physical plans have the structure needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from shelfline.operators.evaluation import repartition_small_input
from shelfline.operators.joins import lookup
from shelfline.operators.sequenced import with_row_number
from shelfline.plans import (
    dispatch,
    frames,
    intake,
    pricing,
    replenishment,
    sales_reports,
    words,
)
from shelfline.session import configured
from shelfline.sources.dataset import load
from tests.support import collect_sorted_rows


@pytest.fixture
def table(spark, odd_data, sliced, no_broadcasts):
    return lambda name: load(spark, odd_data, name)


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_physical_plan


def test_stock_join_and_replay_share_one_sliced_shuffle(table, plan):
    ledger_plan = plan(
        replenishment.ledger(table("sale_log"), table("warehouse_stock"))
    )
    # One exchange for the sales and one for the stock.
    assert (
        ledger_plan.count("Exchange hashpartitioning(shop_id, product_id, _slice") == 2
    )
    assert "FileScan parquet [seq,shop_id,product_id,quantity]" in ledger_plan


def test_as_of_join_only_joins_slice_summaries(table, plan):
    valuation_plan = plan(
        pricing.compute_order_values(table("delivery_log"), table("sale_log"))
    )
    assert re.findall(r"\w+Join\b|Cartesian", valuation_plan) == ["BroadcastHashJoin"]
    assert "GreaterThan(price,0.0)" in valuation_plan


def test_aqe_splits_skewed_key_in_lookup_between_aggregations(
    spark, no_broadcasts, plan
):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, -1, id % 100) AS key", "xxhash64(id) AS value"
    )
    spark_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, spark_conf):
        joined_df = (
            lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"], "left")
            .groupBy("key")
            .max("value", "count")
        )
        joined_df.collect()
    assert "skew=true" in plan(joined_df)


def test_global_row_number_avoids_single_partition(spark, table, plan):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(table("sale_log"), "place", ["seq"])
    assert len(numbered_df.inputFiles()) == 8 and not re.search(
        "Window|SinglePartition", plan(numbered_df)
    )
    assert [
        row_number for _, row_number in collect_sorted_rows(numbered_df, "seq", "place")
    ] == list(range(1, 901))


def test_single_file_is_repartitioned_only_when_small(spark, table, plan):
    is_repartitioned = "RoundRobinPartitioning" in plan(
        repartition_small_input(table("sale_log"))
    )
    assert is_repartitioned == (spark.sparkContext.defaultParallelism > 1)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        assert "Exchange" not in plan(repartition_small_input(table("sale_log")))


def test_top_products_limit_is_applied_before_shuffle(table, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan(sales_reports.rank_top_products_per_shop(table("sale_log"))),
    )


def test_parsing_encoding_batching_and_counting_avoid_python_udfs(table, plan):
    intake_plan = plan(
        intake.get_accepted_sales(intake.validate_requests(table("sale_requests")))
    )
    encoding_plan = plan(frames.encode_frames(table("batch_log"), frames.BATCHES))
    batching_plan = plan(
        dispatch.build_batch_records(dispatch.assign_periods(table("delivery_log")))
    )
    word_count_plan = plan(words.word_counts(table("documents"), "text"))
    assert not re.search(
        "Python|Arrow|Pandas",
        intake_plan + encoding_plan + batching_plan + word_count_plan,
    )
    assert intake_plan.count("from_json") == 1
    assert "partial_count" in word_count_plan
