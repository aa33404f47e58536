"""Streaming jobs detect out-of-order records, and micro-batch cost depends only on the affected data."""

from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from shelfline import schemas
from shelfline.jobs.frames import decode_topic
from shelfline.jobs.replenishment import catch_up
from shelfline.sources import kafka
from shelfline.sources.dataset import get_table_paths
from shelfline.sources.folders import Folder
from shelfline.sources.scratch import create_scratch_folder
from shelfline.sources.tables import Table
from shelfline.streaming import activity, dispatch
from shelfline.streaming.connectors import start_frame_landing
from shelfline.streaming.monitoring import job_metrics
from shelfline.streaming.replenishment import (
    start_replenishment,
    start_replenishment_with_edits,
)
from shelfline.streaming.runtime import CATCH_UP, Pace
from tests import made_up, plain
from tests.support import collect_sorted_rows, send

NOON = datetime(2024, 1, 1, 12)


def _make_sale(seq: int, shop_id: int = 1) -> tuple:
    """Build a sale row for five units of product 1, timestamped in a different week for each shop."""
    return seq, NOON + timedelta(weeks=shop_id), "id", shop_id, 1, 5, 1.0


@pytest.fixture
def log(spark, tmp_path):
    """Return a sales log table that can also be read as an order log."""
    return Table(spark, str(tmp_path / "log"), schemas.SALES)


@pytest.fixture(scope="module")
def stock(spark, tmp_path_factory):
    table = Table(spark, str(tmp_path_factory.mktemp("stock")), schemas.STOCK)
    send(table, *((shop_id, shop_id, 1, 100, 10) for shop_id in range(12)))
    return table.folder.path


@pytest.mark.parametrize("name", ["replenishment", "edits", "clock", "cumulative"])
def test_out_of_order_record_fails_job_or_is_quarantined(
    spark, log, stock, tmp_path, output, name
):
    (tmp_path / "edits").mkdir()
    start_job, *input_paths = {
        "replenishment": (start_replenishment, stock),
        "edits": (start_replenishment_with_edits, stock, str(tmp_path / "edits")),
        "clock": (dispatch.start_clock_dispatch,),
        "cumulative": (dispatch.start_cumulative_batches,),
    }[name]
    send(log, _make_sale(1), _make_sale(5))
    send(log, _make_sale(3), _make_sale(6))
    with pytest.raises(StreamingQueryException, match="position 3 comes after 5"):
        start_job(
            spark,
            log.folder.path,
            *input_paths,
            output,
            pace=Pace(True, max_files_per_trigger=1),
        ).finish()

    tables = start_job(
        spark,
        log.folder.path,
        *input_paths,
        output,
        pace=Pace(True, quarantine_out_of_order=True),
    ).finish()
    (quarantined_df,) = (
        table.read()
        for table_name, table in tables.items()
        if table_name.startswith("out_of_order_")
    )
    assert collect_sorted_rows(quarantined_df, "seq", "reason") == [
        (3, "behind_log_position")
    ]
    assert collect_sorted_rows(
        job_metrics(spark, output), "record_counter", "rejected_counter"
    ) == [(2, 0), (4, 1)]


def test_lagging_kafka_partition_does_not_lose_sales(
    spark, odd_data, stock, tmp_path, output
):
    # Simulate the Kafka broker with a file-backed table.
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    broker = Table(spark, str(tmp_path / "broker"), kafka_schema)
    sale = {"id": "a", "shopId": 1, "productId": 1, "quantity": 5, "price": 1.0}
    frame = plain.frame(11, made_up.WRITER_SCHEMAS[11][1], sale)
    for partition, offset in [(0, 900), (1, 0)]:
        send(broker, (b"a", frame, "transactions", partition, offset, NOON))
        start_frame_landing(
            kafka.from_kafka_records(broker.follow()), output, CATCH_UP
        ).finish()
        decode_topic(
            spark,
            f"{output}/frames",
            *get_table_paths(odd_data, "writer_schemas"),
            output,
            "transactions",
        )
        stock_levels_df = catch_up(spark, f"{output}/sales", stock, output)["stock"]
    assert collect_sorted_rows(stock_levels_df.where("shop_id = 1"), "in_stock") == [
        (90,)
    ]


@pytest.mark.parametrize(
    "name", ["stock", "sessions", "cumulative", "demand", "catch_up"]
)
def test_single_shop_sale_reads_one_state_bucket(spark, log, stock, output, name):
    log_path = log.folder.path
    run_job = {
        "stock": lambda: start_replenishment(
            spark, log_path, stock, output, pace=CATCH_UP
        ).finish(),
        "sessions": lambda: activity.start_trading_sessions(
            spark, log_path, output, pace=CATCH_UP
        ).finish(),
        "cumulative": lambda: dispatch.start_cumulative_batches(
            spark, log_path, output, CATCH_UP
        ).finish(),
        "demand": lambda: activity.start_order_demand(
            spark, log_path, log_path, output, pace=CATCH_UP
        ).finish(),
        "catch_up": lambda: catch_up(spark, log_path, stock, output),
    }[name]
    send(log, *(_make_sale(shop_id, shop_id) for shop_id in range(12)))
    run_job()
    assert len({bucket.name for bucket in Path(output).rglob("_bucket=*")}) > 3

    send(log, _make_sale(20, shop_id=4))
    with mock.patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=DataFrameReader.parquet
    ) as parquet_spy:
        run_job()
    bucket_reads = [
        {Path(path).name for path in call.args[1:] if "_bucket=" in path}
        for call in parquet_spy.call_args_list
    ]
    # Ignore the batch job's final read: it returns the full table lazily, without evaluating it.
    bucket_reads = [buckets for buckets in bucket_reads if buckets][
        : 2 if name == "catch_up" else None
    ]
    assert len(set.union(*bucket_reads)) == 1


def test_scratch_space_does_not_grow_across_triggers(spark, sliced, log, stock, output):
    # Other applications may share the checkpoint directory, so give the job an isolated subdirectory.
    scratch_folder = Folder(spark, create_scratch_folder(spark))
    for start_seq in (0, 10):
        send(log, *(_make_sale(start_seq + n) for n in range(10)))
    with mock.patch(
        "shelfline.sources.scratch._shared_folder", return_value=scratch_folder
    ) as mock_shared_folder:
        start_replenishment(
            spark,
            log.folder.path,
            stock,
            output,
            pace=Pace(True, max_files_per_trigger=1),
        ).finish()
    assert mock_shared_folder.called and scratch_folder.names() == []
