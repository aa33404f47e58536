"""Records are published exactly once across reruns, for large batches, and on the batch topic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import size

from shelfline import schemas
from shelfline.jobs.chain import run_chain
from shelfline.jobs.dispatch import (
    batch_orders,
    dispatch_and_publish,
    write_manifests,
    write_picking_list,
)
from shelfline.jobs.logs import compact_changelog
from shelfline.jobs.replenishment import replenish
from shelfline.jobs.words import resume_word_counts
from shelfline.plans import frames as wire
from shelfline.plans.dispatch import explode_lines
from shelfline.queries.words import LINE_WORD_COUNTS_SQL
from shelfline.sources.dataset import load, get_table_paths
from shelfline.sources.tables import Table
from shelfline.streaming import words
from shelfline.streaming.dispatch import close_open_batches, start_clock_dispatch
from shelfline.streaming.runtime import CATCH_UP, LiveJob, Pace
from shelfline.streaming.timer_dispatch import start_timer_dispatch
from tests import plain
from tests.support import (
    TableFeeder,
    assert_consecutive_batches,
    assert_matches_sql,
    collect_sorted_rows,
    send,
)

MIDNIGHT = datetime(2024, 1, 1)


def _start_log_consumer(spark, log_path: str, schema: str, output: Path) -> LiveJob:
    job = LiveJob(spark, "follower", str(output), Pace(trigger_seconds=1))
    return job.start(
        job.follow("log", log_path, schema), job.table("seen", schema).append
    )


def test_consumers_receive_orders_and_batches_exactly_once_across_reruns(
    spark, odd_data, tmp_path, output
):
    requests = TableFeeder(odd_data, "sale_requests", tmp_path, parts=2)
    (stock_path,) = get_table_paths(odd_data, "warehouse_stock")
    log_schemas = {"orders": schemas.ORDERS, "dispatches": schemas.DISPATCHES}
    requests.send()
    run_chain(spark, requests.path, stock_path, output)
    early_consumers = {
        name: _start_log_consumer(
            spark, f"{output}/{name}", log_schemas[name], tmp_path / name
        )
        for name in log_schemas
    }
    requests.send()
    run_chain(spark, requests.path, stock_path, output)
    files_before_rerun = set(Path(output).rglob("*"))
    tables = run_chain(spark, requests.path, stock_path, output)

    with pytest.raises(ValueError, match="contradicts"):
        replenish(spark, f"{output}/sales", stock_path, output, refill_factor=3)
    with pytest.raises(ValueError, match="another period"):
        batch_orders(spark, f"{output}/orders", output, period_seconds=60)
    assert set(Path(output).rglob("*")) == files_before_rerun
    for name, early_consumer in early_consumers.items():
        late_consumer = _start_log_consumer(
            spark, f"{output}/{name}", log_schemas[name], tmp_path / f"late {name}"
        )
        for consumed_df in (
            early_consumer.finish()["seen"].read(),
            late_consumer.finish()["seen"].read(),
        ):
            assert sorted(map(repr, consumed_df.collect())) == sorted(
                map(repr, tables[name].collect())
            )
    expected = [
        (order["seq"], order["quantity"])
        for order in plain.orders_from_requests(odd_data)
    ]
    assert collect_sorted_rows(tables["orders"], "seq", "quantity") == expected
    assert (
        collect_sorted_rows(explode_lines(tables["dispatches"]), "seq", "quantity")
        == expected
    )


def test_resuming_counter_in_place_counts_each_line_exactly_once(
    spark, odd_data, tmp_path, output
):
    lines = TableFeeder(odd_data, "text_lines", tmp_path)
    lines.send()
    words.start_word_counts(spark, lines.path, output, CATCH_UP).finish()
    for num_parts in (1, 0, 1):
        lines.send(num_parts)
        if not num_parts:
            compact_changelog(spark, f"{output}/changelog", output)
        resume_word_counts(spark, f"{output}/changelog", lines.path, output)
    assert_matches_sql(
        words.published_word_counts(spark, output), LINE_WORD_COUNTS_SQL, odd_data
    )
    compact_changelog(spark, f"{output}/changelog", output)
    with pytest.raises(ValueError, match="another counter"):
        words.start_word_counts(spark, lines.path, output, CATCH_UP)


@pytest.mark.parametrize("path", ["batch", "clock", "timer"])
def test_large_batch_is_published_as_single_record(
    spark, sliced, tmp_path, output, path
):
    orders = Table(spark, str(tmp_path / "orders"), schemas.ORDERS)
    columns = [
        "id AS seq",
        "'x' AS id",
        "7 AS shop_id",
        "id % 9 AS product_id",
        "id AS quantity",
    ]
    orders.append(
        spark.range(25_000).selectExpr(*columns, "timestamp_ntz'2024-01-01' AS ts")
    )
    if path == "batch":
        tables = dispatch_and_publish(spark, orders.folder.path, output)
        line_count = size(wire.decode_current_record(wire.BATCHES)["productQuantities"])
        assert collect_sorted_rows(tables["batch_frames"].select(line_count)) == [
            (25_000,)
        ]
    elif path == "clock":
        start_clock_dispatch(spark, orders.folder.path, output, pace=CATCH_UP).finish()
        close_open_batches(spark, output)
    else:
        start_timer_dispatch(
            spark, orders.folder.path, output, period_seconds=1
        ).finish()
    dispatches_df = Table(spark, f"{output}/dispatches", schemas.DISPATCHES).read()
    assert dispatches_df.count() == 1
    assert_consecutive_batches(
        explode_lines(dispatches_df), orders.read().toArrow().to_pylist()
    )


def test_five_orders_reach_batch_topic_and_depot_as_two_batches(
    spark, odd_data, tmp_path, output
):
    orders = Table(spark, str(tmp_path / "orders"), schemas.ORDERS)
    order_rows = [(1, 1, 1), (2, 1, 2), (1, 2, 3), (2, 2, 4), (1, 3, 5), (3, 1, 2**31)]
    send(
        orders,
        *((seq, MIDNIGHT, str(seq), *order) for seq, order in enumerate(order_rows)),
    )
    for _ in range(2):
        tables = dispatch_and_publish(spark, orders.folder.path, output)
    assert collect_sorted_rows(tables["batch_frames"], "seq", "key") == [
        (1, (1).to_bytes(8)),
        (2, (2).to_bytes(8)),
    ]
    assert collect_sorted_rows(tables["unencodable_batches"], "shop_id") == [(3,)]

    decoded_df = wire.decode_frames(
        tables["batch_frames"], load(spark, odd_data, "writer_schemas"), [wire.BATCHES]
    )
    batches_df = wire.extract_typed_records(decoded_df, wire.BATCHES).select(
        "record_key", "shop_id", "product_quantities"
    )
    assert sorted(batches_df.collect()) == [
        ("1", 1, [(1, 1), (2, 3), (3, 5)]),
        ("2", 2, [(1, 2), (2, 4)]),
    ]
    assert (
        write_manifests(spark, f"{output}/dispatches", output)["manifests"].count() == 3
    )
    picking_list_df = write_picking_list(spark, f"{output}/dispatches", output)[
        "picking_list"
    ]
    assert collect_sorted_rows(
        picking_list_df, "product_id", "units", "batch_count"
    ) == [(1, 3 + 2**31, 3), (2, 7, 2), (3, 5, 1)]
