"""Tests for processing-time dispatch, standalone and as the last stage of the streaming chain."""

import time
from threading import Event

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfline.plans.dispatch import explode_lines
from shelfline.queries.dispatch import (
    stream_chain_with_edits,
    stream_job_monitoring,
    stream_sales_to_dispatch,
    stream_timer_dispatch,
)
from shelfline.queries.replenishment import ORDERS_UNDER_EDITS_SQL
from shelfline.session import configured
from shelfline.sources.dataset import get_table_paths
from shelfline.streaming.chain import start_chain
from shelfline.streaming.intake import start_intake
from shelfline.streaming.monitoring import job_metrics, supervise
from shelfline.streaming.runtime import CATCH_UP, Pace
from shelfline.streaming.timer_dispatch import start_timer_dispatch, waiting_orders
from tests import plain
from tests.support import (
    TableFeeder,
    assert_consecutive_batches,
    crashing_at,
    collect_sorted_rows,
    run_sql,
)


def _wait_for(condition, timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_each_order_is_dispatched_exactly_once(spark, odd_data):
    assert_consecutive_batches(
        stream_timer_dispatch(spark, odd_data), plain.read(odd_data, "delivery_log")
    )


def test_open_batches_survive_restart_and_dispatch_on_timer_without_new_input(
    spark, odd_data, tmp_path, output
):
    orders = TableFeeder(odd_data, "delivery_log", tmp_path, parts=2)
    sink_calls = []
    # Timers fire at multiples of the period since the epoch, so this leaves time to restart before the first one.
    first_tick = int(time.time()) + 45

    def start_job():
        def record_sink_call(records_df):
            sink_calls.append((time.time(), records_df.count()))

        return start_timer_dispatch(
            spark,
            orders.path,
            output,
            first_tick,
            Pace(trigger_seconds=1),
            record_sink_call,
        )

    orders.send()
    job = start_job()
    _wait_for(lambda: job.query.lastProgress)
    job.stop()
    all_orders = plain.read(odd_data, "delivery_log")
    assert collect_sorted_rows(waiting_orders(spark, output), "seq") == [
        (order["seq"],) for order in all_orders[:151]
    ]
    assert job.tables["dispatches"].read().isEmpty()

    orders.send()
    tables = start_job().finish()
    shop_count = len({order["shop_id"] for order in all_orders})
    assert_consecutive_batches(explode_lines(tables["dispatches"].read()), all_orders)
    assert collect_sorted_rows(
        tables["dispatch_counts"].read(), "order_count", "batch_count"
    ) == [(len(all_orders), shop_count)]
    assert [
        (called_at >= first_tick, batch_count) for called_at, batch_count in sink_calls
    ] == [(True, shop_count)]


def test_timer_dispatch_limits_state_partitions(spark, odd_data, output):
    cores = spark.sparkContext.defaultParallelism
    with configured(spark, {"spark.sql.shuffle.partitions": str(3 * cores)}):
        job = start_timer_dispatch(
            spark, *get_table_paths(odd_data, "delivery_log"), output, 1
        )
        tables = job.finish()
    (state_operator,) = job.query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions <= max(2, cores // 4)
    assert_consecutive_batches(
        explode_lines(tables["dispatches"].read()), plain.read(odd_data, "delivery_log")
    )


def test_chain_dispatches_expected_orders(spark, small_data):
    assert_consecutive_batches(
        stream_sales_to_dispatch(spark, small_data),
        plain.orders_from_requests(small_data),
    )


def test_chain_stops_on_stage_failure_and_resumes_on_restart(
    spark, odd_data, tmp_path, output
):
    requests = TableFeeder(odd_data, "sale_requests", tmp_path, parts=2)
    chain_args = (
        spark,
        requests.path,
        *get_table_paths(odd_data, "warehouse_stock"),
        output,
        1,
    )
    requests.send()
    with crashing_at("stock", skip=1):
        supervise(start_chain(*chain_args), until=Event(), poll_seconds=0.2)
    assert not spark.streams.active

    requests.send()
    jobs = start_chain(*chain_args)
    supervise(jobs)
    assert_consecutive_batches(
        explode_lines(jobs[-1].tables["dispatches"].read()),
        plain.orders_from_requests(odd_data),
    )


def _orders_under_edits(data_dir: str, work_dir) -> list[dict]:
    sales, _ = plain.intake(plain.read(data_dir, "sale_requests"))
    pq.write_table(pa.Table.from_pylist(sales), work_dir / "sale_log.parquet")
    for table_name in ("warehouse_stock", "stock_edits"):
        (work_dir / f"{table_name}.parquet").symlink_to(
            *get_table_paths(data_dir, table_name)
        )
    return run_sql(ORDERS_UNDER_EDITS_SQL, str(work_dir)).to_pylist()


def test_chain_applies_stock_edits(spark, small_data, tmp_path):
    assert_consecutive_batches(
        stream_chain_with_edits(spark, small_data),
        _orders_under_edits(small_data, tmp_path),
    )


def test_chain_resumes_and_applies_edits_while_running(
    spark, odd_data, tmp_path, output
):
    requests = TableFeeder(odd_data, "sale_requests", tmp_path / "landing", parts=2)
    edits = TableFeeder(odd_data, "stock_edits", tmp_path / "landing", parts=1)
    is_early = (
        edits.parts[0]["after_seq"].to_numpy() < requests.parts[0]["seq"][-1].as_py()
    )
    edits.parts = [edits.parts[0].filter(is_early), edits.parts[0].filter(~is_early)]
    chain_args = (
        spark,
        requests.path,
        *get_table_paths(odd_data, "warehouse_stock"),
        output,
        1,
    )
    edits.send()
    requests.send()
    with crashing_at("waiting_edits"):
        supervise(
            start_chain(*chain_args, edits=edits.path), until=Event(), poll_seconds=0.2
        )

    jobs = start_chain(*chain_args, edits=edits.path)
    edits.send()
    requests.send()
    supervise(jobs)
    assert_consecutive_batches(
        explode_lines(jobs[-1].tables["dispatches"].read()),
        _orders_under_edits(odd_data, tmp_path),
    )


def test_counters_stay_exact_despite_failures_and_missing_progress_updates(
    spark, odd_data, tmp_path, output
):
    requests = TableFeeder(odd_data, "sale_requests", tmp_path, parts=6)
    for table, published in [("sales", False), ("metrics", False), ("metrics", True)]:
        requests.send()
        with crashing_at(table, published=published):
            start_intake(spark, requests.path, output, CATCH_UP).finish()
    requests.send(3)
    with configured(spark, {"spark.sql.streaming.numRecentProgressUpdates": "1"}):
        tables = start_intake(
            spark, requests.path, output, Pace(catch_up=True, max_files_per_trigger=2)
        ).finish()
    sale_count, rejected_count = (table.read().count() for table in tables.values())
    counters = collect_sorted_rows(
        job_metrics(spark, output), "batch_id", "record_counter", "rejected_counter"
    )
    assert len(counters) == 4 and counters[-1] == (
        3,
        sale_count + rejected_count,
        rejected_count,
    )


def test_counters_are_consistent_across_stages(spark, small_data):
    totals_df = (
        stream_job_monitoring(spark, small_data)
        .groupBy("job")
        .max("record_counter", "order_counter")
    )
    requests = plain.read(small_data, "sale_requests")
    orders = plain.orders_from_requests(small_data)
    assert collect_sorted_rows(totals_df) == [
        ("intake", len(requests), 0),
        ("replenishment", len(plain.intake(requests)[0]), len(orders)),
        ("timer_dispatch", len(orders), len(orders)),
        ("word_counts", len(plain.read(small_data, "text_lines")), 0),
    ]


def test_backlog_shrinks_as_job_catches_up(spark, odd_data, tmp_path, output):
    requests = TableFeeder(odd_data, "sale_requests", tmp_path)
    first_size, second_size, third_size = map(len, requests.parts)
    for _ in range(3):
        requests.send()
        time.sleep(0.05)
    job = start_intake(
        spark,
        requests.path,
        output,
        Pace(catch_up=True, max_files_per_trigger=1, measure_backlog=True),
    )
    job.finish()

    metrics_df = job_metrics(spark, output)
    expected = [
        (0, first_size, second_size + third_size),
        (1, second_size, third_size),
        (2, third_size, 0),
    ]
    assert (
        collect_sorted_rows(metrics_df, "batch_id", "record_count", "backlog_records")
        == expected
    )
    assert (
        metrics_df.groupBy().sum("rejected_count").first()[0]
        == job.tables["refused_requests"].read().count()
    )
    for row in metrics_df.collect():
        assert row.records_per_second == pytest.approx(
            1000 * row.record_count / row.duration_ms
        )
