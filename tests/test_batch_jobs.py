"""Test that batch jobs account for every input row and can be rerun after a failure at any stage."""

from pathlib import Path

import pytest

from shelfline import schemas
from shelfline.jobs.chain import run_chain
from shelfline.jobs.dispatch import write_manifests
from shelfline.jobs.frames import decode_topic, encode_topic
from shelfline.jobs.intake import ingest_sales
from shelfline.jobs.ledger_reports import (
    check_order_log,
    check_shelf_counts,
    write_stock_reports,
)
from shelfline.jobs.logs import backfill_log, check_entries
from shelfline.jobs.replenishment import catch_up, close_stock, write_ledger
from shelfline.jobs.stock import load_stock, merge_stock_edits
from shelfline.jobs.words import resume_word_counts
from shelfline.queries import stock_reports
from shelfline.queries.replenishment import (
    CLOSING_STOCK_SQL,
    RESTOCK_ORDERS_SQL,
    UNMATCHED_SALES_SQL,
)
from shelfline.sources.dataset import load, get_table_paths
from shelfline.sources.tables import Table, read_table
from tests import plain
from tests.support import (
    TableFeeder,
    assert_matches_sql,
    crashing_at,
    collect_sorted_rows,
)


def _snapshot_tables(tables) -> dict[str, str]:
    return {name: repr(collect_sorted_rows(df)) for name, df in tables.items()}


def test_intake_appends_only_new_requests(spark, odd_data, tmp_path, output):
    feeder = TableFeeder(odd_data, "sale_requests", tmp_path, parts=2, in_order=False)
    for parts in (1, 1, 0):
        feeder.send(parts)
        tables = ingest_sales(spark, feeder.path, output)
    sales, rejected = plain.intake(plain.read(odd_data, "sale_requests"))
    assert collect_sorted_rows(tables["sales"]) == [
        tuple(sale.values()) for sale in sales
    ]
    assert collect_sorted_rows(tables["refused_requests"].drop("ts")) == rejected


def test_run_chain_recovers_from_failure_at_every_stage(
    spark, odd_data, tmp_path, output
):
    input_paths = get_table_paths(odd_data, "sale_requests", "warehouse_stock")
    for table_name in ("sales", "orders", "stock", "dispatches"):
        with crashing_at(table_name):
            run_chain(spark, *input_paths, output)
    assert _snapshot_tables(run_chain(spark, *input_paths, output)) == _snapshot_tables(
        run_chain(spark, *input_paths, str(tmp_path / "ok"))
    )


def test_interrupted_catch_up_replays_same_input_after_log_grows(
    spark, odd_data, tmp_path, output
):
    feeder = TableFeeder(odd_data, "sale_log", tmp_path)
    args = (spark, feeder.path, *get_table_paths(odd_data, "warehouse_stock"), output)
    feeder.send()
    catch_up(*args)
    feeder.send()
    with crashing_at("stock"):
        catch_up(*args)
    feeder.send()
    for _ in range(3):
        tables = catch_up(*args)
    assert_matches_sql(
        tables["orders"].withColumnRenamed("id", "order_id"),
        RESTOCK_ORDERS_SQL,
        odd_data,
    )
    assert_matches_sql(tables["stock"], CLOSING_STOCK_SQL, odd_data, ("in_stock",))
    assert_matches_sql(
        tables["unmatched_sales"].drop("ts", "price"), UNMATCHED_SALES_SQL, odd_data
    )
    assert collect_sorted_rows(tables["run_totals"].select("run_no").distinct()) == [
        (1,),
        (2,),
        (3,),
    ]


def test_close_stock_recovers_from_failure_and_is_idempotent(spark, odd_data, output):
    input_paths = get_table_paths(odd_data, "sale_log", "warehouse_stock")
    with crashing_at("stock", skip=1):
        close_stock(spark, *input_paths, output)
    opening_df = load(spark, odd_data, "warehouse_stock")
    assert collect_sorted_rows(
        read_table(spark, f"{output}/stock", schemas.STOCK)
    ) == collect_sorted_rows(opening_df)
    close_stock(spark, *input_paths, output)
    assert_matches_sql(
        close_stock(spark, *input_paths, output)["stock"],
        CLOSING_STOCK_SQL,
        odd_data,
        ("in_stock",),
    )


def test_check_entries_reads_only_current_rows_of_keyed_table(spark, odd_data, output):
    sales_path, stock_path = get_table_paths(odd_data, "sale_log", "warehouse_stock")
    closing_rows = collect_sorted_rows(
        close_stock(spark, sales_path, stock_path, output)["stock"], "id", "in_stock"
    )
    changed_rows = [
        row
        for row in collect_sorted_rows(
            load(spark, odd_data, "warehouse_stock"), "id", "in_stock"
        )
        if row not in closing_rows
    ]
    tables = check_entries(
        spark, stock_path, f"{output}/stock", "id bigint, in_stock bigint", output
    )
    assert (
        changed_rows and collect_sorted_rows(tables["missing_entries"]) == changed_rows
    )


def test_reports_from_shared_ledger_match_sql(spark, odd_data, output):
    sales_path, stock_path, counts_path, orders_path = get_table_paths(
        odd_data, "sale_log", "warehouse_stock", "stock_counts", "delivery_log"
    )
    write_ledger(spark, sales_path, stock_path, output)
    ledger_path = f"{output}/ledger"
    reports = write_stock_reports(
        spark, ledger_path, sales_path, stock_path, output
    ) | {
        "stock_reconciliation": check_shelf_counts(
            spark, counts_path, ledger_path, stock_path, output
        )["count_differences"],
        "order_log_reconciliation": check_order_log(
            spark, orders_path, ledger_path, output
        )["order_differences"],
    }
    for name, report_df in reports.items():
        assert_matches_sql(
            report_df,
            getattr(stock_reports, f"{name.upper()}_SQL"),
            odd_data,
            ("in_stock",),
        )


def test_load_stock_loads_or_rejects_every_line_and_is_idempotent(
    spark, odd_data, output
):
    first_run = load_stock(spark, *get_table_paths(odd_data, "stock_upload"), output)
    lines_df = (
        first_run["stock"]
        .select("line_no")
        .union(first_run["refused_lines"].select("line_no"))
    )
    assert collect_sorted_rows(lines_df) == collect_sorted_rows(
        load(spark, odd_data, "stock_upload"), "line_no"
    )
    assert _snapshot_tables(
        load_stock(spark, *get_table_paths(odd_data, "stock_upload"), output)
    ) == _snapshot_tables(first_run)


def test_invalid_stock_edits_are_quarantined(spark, sliced, odd_data, output):
    stock_path, edits_path = get_table_paths(odd_data, "warehouse_stock", "stock_edits")
    tables = merge_stock_edits(spark, stock_path, edits_path, output)

    stock_keys = [
        (row["shop_id"], row["product_id"])
        for row in plain.read(odd_data, "warehouse_stock")
    ]
    existing_keys, rejected = set(stock_keys), []
    for edit in plain.read(odd_data, "stock_edits"):
        key = edit["shop_id"], edit["product_id"]
        can_insert = edit["op"] == "upsert" and None not in (
            edit["in_stock"],
            edit["delivery_threshold"],
        )
        if stock_keys.count(key) > 1:
            rejected.append((edit["edit_id"], "ambiguous_stock_row"))
        elif edit["op"] not in ("upsert", "delete"):
            rejected.append((edit["edit_id"], "unknown_op"))
        elif key not in existing_keys and not can_insert:
            rejected.append(
                (
                    edit["edit_id"],
                    (
                        "nothing_to_delete"
                        if edit["op"] == "delete"
                        else "incomplete_insert"
                    ),
                )
            )
        else:
            existing_keys = (
                existing_keys - {key}
                if edit["op"] == "delete"
                else existing_keys | {key}
            )
    assert collect_sorted_rows(tables["refused_edits"], "edit_id", "reason") == rejected
    assert collect_sorted_rows(
        tables["ambiguous_stock"], *schemas.SHOP_PRODUCT_KEYS
    ) == sorted(key for key in stock_keys if stock_keys.count(key) > 1)

    merged_rows = collect_sorted_rows(tables["stock"])
    assert len({row[0] for row in merged_rows}) == len(merged_rows)
    assert (
        collect_sorted_rows(
            merge_stock_edits(spark, f"{output}/stock", edits_path, output)["stock"]
        )
        == merged_rows
    )


def test_manifest_files_are_in_id_order(spark, odd_data, output):
    manifests_df = write_manifests(
        spark, *get_table_paths(odd_data, "batch_log"), output
    )["manifests"]
    text = "".join(
        path.read_text("utf-8")
        for path in sorted(Path(output).glob("manifest_text/*/part-*"))
    )
    assert text.splitlines() == [
        manifest
        for _, manifest in collect_sorted_rows(
            manifests_df, "sort_position", "manifest"
        )
    ]


def test_every_frame_is_decoded_or_quarantined(spark, odd_data, output):
    for _ in range(2):
        tables = decode_topic(
            spark,
            *get_table_paths(odd_data, "frame_archive", "writer_schemas"),
            output,
            "transactions",
        )
    assert len(list(Path(output).glob("*/0*"))) == 2
    archive_df = (
        load(spark, odd_data, "frame_archive")
        .where("topic = 'transactions'")
        .distinct()
    )
    assert collect_sorted_rows(
        tables["bad_frames"].drop("reason")
    ) == collect_sorted_rows(archive_df.join(tables["sales"], "seq", "left_anti"))
    reasons = {
        reason for (reason,) in collect_sorted_rows(tables["bad_frames"], "reason")
    }
    assert reasons == {
        "tombstone",
        "bad_header",
        "unknown_schema",
        "bad_body",
        "missing_field",
    }


def test_every_batch_is_exported_or_quarantined_once(spark, odd_data, output):
    for _ in range(2):
        tables = encode_topic(
            spark, *get_table_paths(odd_data, "batch_log"), output, "delivery-batch"
        )
    processed_df = (
        tables["frames"]
        .select("seq")
        .union(tables["unencodable_records"].select("seq"))
    )
    assert tables["unencodable_records"].count() > 0
    assert collect_sorted_rows(processed_df) == collect_sorted_rows(
        load(spark, odd_data, "batch_log"), "seq"
    )
    with pytest.raises(ValueError, match="contradicts"):
        encode_topic(
            spark,
            *get_table_paths(odd_data, "batch_log"),
            output,
            "delivery-batch",
            schema_id=99,
        )


def test_backfilled_log_streams_in_offset_order(spark, odd_data, tmp_path, output):
    feeder = TableFeeder(odd_data, "delivery_log", tmp_path, parts=2)
    for parts in (1, 1, 0):
        feeder.send(parts)
        backfill_log(spark, feeder.path, output, files=4)
    streamed_rows = []
    stream_df = Table(
        spark, f"{output}/log", "offset long, value struct<seq: long>"
    ).follow(max_files_per_trigger=1)
    writer = stream_df.selectExpr("offset", "value.seq").writeStream.trigger(
        availableNow=True
    )
    writer = writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
    writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(map(tuple, batch_df.collect()))
    ).start().awaitTermination()
    assert streamed_rows == list(
        enumerate(order["seq"] for order in plain.read(odd_data, "delivery_log"))
    )


@pytest.mark.parametrize("left_out", ["key", "timestamp"])
def test_backfill_writes_null_for_omitted_column(spark, odd_data, output, left_out):
    log_df = backfill_log(
        spark, *get_table_paths(odd_data, "delivery_log"), output, **{left_out: None}
    )["log"]
    assert collect_sorted_rows(log_df.select(left_out).distinct()) == [(None,)]


def test_resume_word_counts_emits_only_changed_counts(spark, odd_data, output):
    tables = resume_word_counts(
        spark, *get_table_paths(odd_data, "count_changelog", "text_lines"), output
    )
    changed_df = tables["word_counts"].where("count != restored_count")
    assert changed_df.count() < tables["word_counts"].count()
    assert collect_sorted_rows(
        tables["changelog"], "word", "word_count"
    ) == collect_sorted_rows(changed_df, "word", "count")
    assert (
        tables["changelog"].first().seq
        > plain.read(odd_data, "count_changelog")[-1]["seq"]
    )
