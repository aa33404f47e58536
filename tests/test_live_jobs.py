"""Streaming jobs match an uninterrupted run, regardless of micro-batch boundaries and failure points."""

import os
import time
from collections.abc import Callable
from functools import partial

import pytest
from pyspark.sql.functions import lit

from shelfline import schemas
from shelfline.operators.reductions import compact
from shelfline.plans import frames as wire
from shelfline.plans.dispatch import explode_lines
from shelfline.queries import dispatch as dispatch_sql
from shelfline.queries import replenishment as replenishment_sql
from shelfline.queries import sales as sales_sql
from shelfline.queries import words as words_sql
from shelfline.queries.intake import SALES_WITHOUT_RESENDS_SQL
from shelfline.queries.logs import CURRENT_COUNTS_SQL
from shelfline.sources.dataset import load, get_table_paths
from shelfline.sources.tables import Table
from shelfline.streaming import activity, dispatch, intake, logs, replenishment, words
from shelfline.streaming.connectors import start_text_landing
from shelfline.streaming.frames import start_frame_export, start_frame_routing
from shelfline.streaming.runtime import CATCH_UP, LiveJob, batch_revision_number
from tests import plain
from tests.support import (
    TableFeeder,
    assert_consecutive_batches,
    assert_matches_sql,
    crashing_at,
    collect_sorted_rows,
    run_sql,
    send,
)


@pytest.fixture
def feed(odd_data, tmp_path):
    return lambda name, **options: TableFeeder(odd_data, name, tmp_path, **options)


def run_with_restart_and_failure(
    start_job: Callable[..., LiveJob], last_table: str, *feeders: TableFeeder
) -> LiveJob:
    """Run the job once for each of three input chunks, failing the second run's last write so the third retries it."""
    for run_index in range(3):
        for feeder in feeders:
            feeder.send()
        if run_index == 1:
            with crashing_at(last_table):
                start_job(pace=CATCH_UP).finish()
        else:
            job = start_job(pace=CATCH_UP)
            job.finish()
    return job


def test_intake(spark, odd_data, feed, output):
    requests = feed("sale_requests")
    job = run_with_restart_and_failure(
        partial(intake.start_intake, spark, requests.path, output), "sales", requests
    )
    expected_sales, expected_rejects = plain.intake(
        plain.read(odd_data, "sale_requests")
    )
    assert collect_sorted_rows(job.tables["sales"].read()) == [
        tuple(sale.values()) for sale in expected_sales
    ]
    assert (
        collect_sorted_rows(job.tables["refused_requests"].read().drop("ts"))
        == expected_rejects
    )


def test_late_file_with_old_modification_time_is_ingested(
    spark, odd_data, feed, output
):
    requests = feed("sale_requests", parts=2)
    for _ in range(2):
        requests.send()
        for late_file in requests.folder.glob("1.parquet"):
            os.utime(late_file, (0, time.time() - 100 * 86_400))
        tables = intake.start_intake(spark, requests.path, output, CATCH_UP).finish()
    assert (
        sum(table.read().count() for table in tables.values())
        == load(spark, odd_data, "sale_requests").count()
    )


def test_resend_filter_deduplicates_sales_idempotently(spark, odd_data, feed, output):
    sales = feed("sale_log")
    job = run_with_restart_and_failure(
        partial(intake.start_resend_filter, spark, sales.path, output),
        "clean_sales",
        sales,
    )
    assert_matches_sql(
        job.tables["clean_sales"].read(), SALES_WITHOUT_RESENDS_SQL, odd_data
    )
    second_pass_tables = intake.start_resend_filter(
        spark, f"{output}/clean_sales", f"{output}/again", CATCH_UP
    ).finish()
    assert_matches_sql(
        second_pass_tables["clean_sales"].read(), SALES_WITHOUT_RESENDS_SQL, odd_data
    )


def test_replenishment(spark, sliced, no_broadcasts, odd_data, feed, output):
    sales = feed("sale_log")
    start_job = partial(
        replenishment.start_replenishment,
        spark,
        sales.path,
        *get_table_paths(odd_data, "warehouse_stock"),
        output,
    )
    tables = {
        name: table.read()
        for name, table in run_with_restart_and_failure(
            start_job, "stock", sales
        ).tables.items()
    }
    for actual_df, expected_sql in [
        (
            tables["orders"].withColumnRenamed("id", "order_id"),
            replenishment_sql.RESTOCK_ORDERS_SQL,
        ),
        (
            tables["unmatched_sales"].drop("ts", "price"),
            replenishment_sql.UNMATCHED_SALES_SQL,
        ),
        (
            replenishment.current_stock(spark, output),
            replenishment_sql.SAVED_STOCK_LEVELS_SQL,
        ),
    ]:
        assert_matches_sql(actual_df, expected_sql, odd_data)
    assert_matches_sql(
        tables["stock"].drop("last_seq"),
        replenishment_sql.CLOSING_STOCK_SQL,
        odd_data,
        ("in_stock",),
    )


def test_early_edits_are_buffered_until_their_sales_arrive(
    spark, odd_data, feed, output
):
    sales = feed("sale_log")
    input_paths = [
        sales.path,
        *get_table_paths(odd_data, "warehouse_stock", "stock_edits"),
    ]
    start_job = partial(
        replenishment.start_replenishment_with_edits, spark, *input_paths, output
    )
    orders_df = (
        run_with_restart_and_failure(start_job, "waiting_edits", sales)
        .tables["orders"]
        .read()
    )
    orders_df = orders_df.select(
        "seq", *schemas.SHOP_PRODUCT_KEYS, "delivery_threshold", "quantity"
    )
    assert_matches_sql(orders_df, replenishment_sql.ORDERS_UNDER_EDITS_SQL, odd_data)


def test_late_edit_applies_to_next_sale(spark, tmp_path, output):
    input_schemas = {
        "sales": schemas.SALES,
        "stock": schemas.STOCK,
        "edits": schemas.STOCK_EDITS,
    }
    sales, stock, edits = (
        Table(spark, str(tmp_path / name), schema)
        for name, schema in input_schemas.items()
    )
    send(stock, (1, 1, 1, 100, 10))
    send(sales, (5, None, "a", 1, 1, 60, 1.0))
    send(edits)
    job = replenishment.start_replenishment_with_edits(
        spark, *(str(tmp_path / name) for name in input_schemas), output
    )
    job.drain()
    send(edits, (1, None, 0, "upsert", 1, 1, None, 50))
    job.drain()
    assert collect_sorted_rows(
        job.tables["stock"].read(), "in_stock", "delivery_threshold"
    ) == [(40, 50)]
    send(sales, (6, None, "b", 1, 1, 1, 1.0))
    job.drain()
    assert collect_sorted_rows(job.tables["stock"].read()) == [(1, 1, 1, 100, 50, 6)]
    send(
        edits,
        (2, None, 6, "delete", 1, 1, None, None),
        (3, None, 6, "upsert", 2, 1, 7, 3),
    )
    assert collect_sorted_rows(job.finish()["orders"].read(), "seq", "quantity") == [
        (6, 61)
    ]
    assert collect_sorted_rows(job.tables["stock"].read()) == [(None, 2, 1, 7, 3, None)]


def test_dispatch_by_shop_event_time(spark, odd_data, feed, output):
    orders = feed("delivery_log")
    start_job = partial(dispatch.start_clock_dispatch, spark, orders.path, output)
    run_with_restart_and_failure(start_job, "open_orders", orders)
    assert_matches_sql(
        dispatch.open_batches(spark, output), dispatch_sql.OPEN_BATCHES_SQL, odd_data
    )

    with crashing_at("open_orders"):
        dispatch.close_open_batches(spark, output)
    dispatch.close_open_batches(spark, output)
    lines_df = explode_lines(
        dispatch.close_open_batches(spark, output)["dispatches"]
    ).drop("batch_id")
    assert_matches_sql(
        lines_df, dispatch_sql.BATCH_LINES_BY_SHOP_CLOCK_SQL, odd_data, ("quantity",)
    )
    assert dispatch.open_batches(spark, output).isEmpty()


def test_dispatch_resumes_after_closing_open_batches(spark, odd_data, feed, output):
    orders = feed("delivery_log", parts=2)
    snapshots = []
    for _ in range(2):
        orders.send()
        dispatch.start_clock_dispatch(
            spark, orders.path, output, pace=CATCH_UP
        ).finish()
        snapshots.append(dispatch.close_open_batches(spark, output)["dispatches"])
    assert snapshots[0].exceptAll(snapshots[1]).isEmpty()
    assert_consecutive_batches(
        explode_lines(snapshots[1]), plain.read(odd_data, "delivery_log")
    )


def test_failed_close_does_not_duplicate_batches(spark, odd_data, feed, output):
    orders = feed("delivery_log", parts=2)
    orders.send()
    dispatch.start_clock_dispatch(spark, orders.path, output, pace=CATCH_UP).finish()
    with crashing_at("open_orders"):
        dispatch.close_open_batches(spark, output)
    orders.send()
    dispatch.start_clock_dispatch(spark, orders.path, output, pace=CATCH_UP).finish()
    dispatches_df = dispatch.close_open_batches(spark, output)["dispatches"]
    assert_consecutive_batches(
        explode_lines(dispatches_df), plain.read(odd_data, "delivery_log")
    )


def test_changelog_compaction_by_shop_preserves_cumulative_batches(
    spark, odd_data, feed, output
):
    orders = feed("delivery_log")
    start_job = partial(dispatch.start_cumulative_batches, spark, orders.path, output)
    changelog = run_with_restart_and_failure(
        start_job, "current_batches", orders
    ).tables["batch_changelog"]
    changelog.replace(compact(changelog.read(), "shop_id", "line_count"))
    lines_df = dispatch.published_batches(spark, output).drop("seq")
    assert_matches_sql(
        lines_df, dispatch_sql.CUMULATIVE_BATCHES_SQL, odd_data, ("quantity",)
    )


def test_word_counts(spark, odd_data, feed, output):
    lines = feed("text_lines", in_order=False)
    job = run_with_restart_and_failure(
        partial(words.start_word_counts, spark, lines.path, output), "changelog", lines
    )
    assert_matches_sql(
        words.published_word_counts(spark, output),
        words_sql.LINE_WORD_COUNTS_SQL,
        odd_data,
    )
    assert_matches_sql(
        words.counter_state(spark, output), words_sql.LINE_WORD_COUNTS_SQL, odd_data
    )
    metrics = job.query.lastProgress.observedMetrics
    assert metrics["lines"]["records"] == 100
    assert (
        metrics["published"]["records"]
        == job.tables["changelog"].added_in(batch_revision_number(2)).count()
    )


def test_state_is_saved_when_batch_is_written_but_not_acknowledged(
    spark, odd_data, feed, output
):
    lines = feed("text_lines", parts=2)
    start_job = partial(words.start_word_counts, spark, lines.path, output, CATCH_UP)
    lines.send()
    with crashing_at("changelog", published=True):
        start_job().finish()
    start_job().finish()
    lines.send()
    start_job().finish()
    assert_matches_sql(
        words.published_word_counts(spark, output),
        words_sql.LINE_WORD_COUNTS_SQL,
        odd_data,
    )


def test_restore_from_changelog_applies_previous_counts_exactly_once(
    spark, odd_data, feed, output
):
    lines = feed("text_lines")
    start_job = partial(
        words.start_restored_word_counts,
        spark,
        lines.path,
        *get_table_paths(odd_data, "count_changelog"),
        output,
    )
    changelog = run_with_restart_and_failure(start_job, "changelog", lines).tables[
        "changelog"
    ]
    assert (
        load(spark, odd_data, "count_changelog").exceptAll(changelog.read()).isEmpty()
    )
    for counts_df in (
        words.published_word_counts(spark, output),
        words.counter_state(spark, output),
    ):
        assert_matches_sql(
            counts_df,
            f"SELECT word, count FROM ({words_sql.RESTORED_WORD_COUNTS_SQL})",
            odd_data,
        )


def test_counter_resumes_writing_to_same_changelog_after_state_loss(
    spark, odd_data, feed, tmp_path, output
):
    lines = feed("text_lines", parts=2)
    lines.send()
    words.start_word_counts(spark, lines.path, output, CATCH_UP).finish()
    lines.send()
    words.start_restored_word_counts(
        spark, lines.path, f"{output}/changelog", str(tmp_path / "new"), CATCH_UP
    ).finish()
    assert_matches_sql(
        words.published_word_counts(spark, output),
        words_sql.LINE_WORD_COUNTS_SQL,
        odd_data,
    )
    with pytest.raises(ValueError, match="another counter"):
        words.start_word_counts(spark, lines.path, output, CATCH_UP)


def test_daily_top_words(spark, odd_data, feed, output):
    lines = feed("text_lines", in_order=False)
    job = run_with_restart_and_failure(
        partial(words.start_daily_top_words, spark, lines.path, output),
        "top_words",
        lines,
    )
    assert_matches_sql(
        job.tables["top_words"].read(), words_sql.DAILY_TOP_WORDS_SQL, odd_data
    )


def test_frequent_words_meet_error_bounds_with_bounded_state(
    spark, odd_data, feed, output
):
    lines = feed("text_lines", in_order=False)
    start_job = partial(
        words.start_frequent_words, spark, lines.path, output, counters=24
    )
    assert (
        run_with_restart_and_failure(start_job, "word_summary", lines)
        .tables["word_summary"]
        .read()
        .count()
        <= 25
    )

    exact_counts = {
        row["word"]: row["count"]
        for row in run_sql(words_sql.LINE_WORD_COUNTS_SQL, odd_data).to_pylist()
    }
    total = sum(exact_counts.values())
    reported = collect_sorted_rows(words.frequent_words(spark, output, min_share=0.05))
    assert len(exact_counts) > 100
    assert {word for word, count in exact_counts.items() if count >= 0.05 * total} <= {
        word for word, *_ in reported
    }
    for word, estimate, reported_total in reported:
        assert (
            reported_total == total
            and abs(estimate - exact_counts[word]) <= total / 25
            and exact_counts[word] >= 0.01 * total
        )


def test_frame_routing(spark, odd_data, feed, output):
    frames = feed("frame_archive", in_order=False)
    start_job = partial(
        start_frame_routing,
        spark,
        frames.path,
        *get_table_paths(odd_data, "writer_schemas"),
        output,
    )
    tables = run_with_restart_and_failure(start_job, "word_counts", frames).tables
    routed_df = tables["bad_frames"].read().select("topic", "seq")
    for topic in wire.TOPICS.values():
        routed_df = routed_df.union(
            tables[topic.table].read().select(lit(topic.name), "seq")
        )
    assert collect_sorted_rows(routed_df) == collect_sorted_rows(
        load(spark, odd_data, "frame_archive").select("topic", "seq").distinct()
    )


def test_streaming_word_counts_round_trip_through_export_and_routing(
    spark, odd_data, output
):
    lines_path, writer_schemas_path = get_table_paths(
        odd_data, "text_lines", "writer_schemas"
    )
    words.start_word_counts(spark, lines_path, output, CATCH_UP).finish()
    start_frame_export(
        spark, f"{output}/changelog", output, "word-counts", pace=CATCH_UP
    ).finish()
    routed_table = start_frame_routing(
        spark, f"{output}/frames", writer_schemas_path, output, CATCH_UP
    ).finish()["word_counts"]
    counts_df = routed_table.read().selectExpr("word", "word_count AS count")
    assert_matches_sql(counts_df, words_sql.LINE_WORD_COUNTS_SQL, odd_data)


def test_changelog_mirror_handles_out_of_order_and_duplicate_records(
    spark, odd_data, feed, output
):
    changes = feed("count_changelog", parts=2, in_order=False)
    changes.parts.append(changes.parts[0])
    start_job = partial(logs.start_changelog_mirror, spark, changes.path, output)
    current_df = (
        run_with_restart_and_failure(start_job, "current_counts", changes)
        .tables["current_counts"]
        .read()
    )
    assert_matches_sql(
        current_df.select("word", "word_count", "seq", "ts"),
        CURRENT_COUNTS_SQL,
        odd_data,
    )


def test_sales_velocity(spark, odd_data, feed, output):
    sales = feed("sale_log", in_order=False)
    start_job = partial(activity.start_sales_velocity, spark, sales.path, output)
    windows_df = (
        run_with_restart_and_failure(start_job, "sales_windows", sales)
        .tables["sales_windows"]
        .read()
    )
    assert_matches_sql(windows_df, sales_sql.SALES_VELOCITY_SQL, odd_data)


def test_late_sales_merge_trading_sessions(spark, odd_data, feed, output):
    sales = feed("sale_log", in_order=False)
    run_with_restart_and_failure(
        partial(activity.start_trading_sessions, spark, sales.path, output),
        "sessions",
        sales,
    )
    assert_matches_sql(
        activity.trading_sessions(spark, output),
        sales_sql.TRADING_SESSIONS_SQL,
        odd_data,
    )


def test_order_demand_is_independent_of_stream_interleaving(
    spark, odd_data, feed, output
):
    orders = feed("delivery_log")
    sales = feed("sale_log", in_order=False)
    start_job = partial(
        activity.start_order_demand, spark, orders.path, sales.path, output
    )
    demand_df = (
        run_with_restart_and_failure(start_job, "order_demand", orders, sales)
        .tables["order_demand"]
        .read()
    )
    assert_matches_sql(
        demand_df.drop("ts"), sales_sql.ORDER_RECENT_DEMAND_SQL, odd_data, ("quantity",)
    )


def test_text_files_are_ingested_in_order_and_can_be_tailed(
    spark, tmp_path, output, capfd
):
    input_dir = tmp_path / "dropped"
    input_dir.mkdir()
    lines = [f"line {n}" for n in range(90)]
    for file_stems in ("ab", "c"):
        for stem in file_stems:
            offset = 30 * "abc".index(stem)
            (input_dir / f"{stem}.txt").write_text(
                "\n".join(lines[offset : offset + 30])
            )
        landing_table = start_text_landing(
            spark, str(input_dir), output, "line", CATCH_UP
        ).finish()["landed"]
    assert collect_sorted_rows(landing_table.read(), "seq", "line") == list(
        enumerate(lines, start=1)
    )

    logs.start_watching(
        spark, f"{output}/landed", "line string", output, 5, CATCH_UP
    ).finish()
    assert collect_sorted_rows(spark.read.json(f"{output}/watched/*")) == sorted(
        zip(lines)
    )
    assert "|line " in capfd.readouterr().out


def test_job_rejects_existing_tables_without_checkpoint(spark, odd_data, output):
    Table(spark, f"{output}/sales", schemas.SALES).append(
        load(spark, odd_data, "sale_log")
    )
    with pytest.raises(ValueError, match="no checkpoint"):
        intake.start_intake(spark, *get_table_paths(odd_data, "sale_requests"), output)
