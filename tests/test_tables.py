"""Tests for table storage, scratch space and the Kafka and JDBC connectors."""

import os
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, lit

from shelfline.sources import jdbc, kafka
from shelfline.sources.scratch import CHECKPOINT_DIR, materialize, create_scratch_folder
from shelfline.sources.tables import KeyedTable, Table, read_table
from tests.support import crashing_at, collect_sorted_rows

SCHEMA = "k bigint, v bigint"


@pytest.fixture
def rows(spark):
    return lambda first, last, value: spark.range(first, last + 1, 1, 1).selectExpr(
        "id AS k", f"{value} AS v"
    )


def test_append_adds_rows_and_replace_overwrites(spark, output, rows):
    table = Table(spark, output, SCHEMA)
    table.append(rows(1, 1, 10))
    table.append(rows(2, 2, 20), position=-7)
    table.replace(rows(3, 3, 30))
    assert collect_sorted_rows(table.read()) == [(3, 30)]
    assert collect_sorted_rows(table.read(before=2)) == [(1, 10), (2, 20)]
    assert collect_sorted_rows(table.read(before=0)) == []
    assert (table.position(before=2), table.position()) == (-7, None)
    with pytest.raises(ValueError, match="rewritten"):
        table.follow()


def test_append_is_idempotent_per_revision(spark, output, rows):
    table = Table(spark, output, SCHEMA)
    table.append(rows(1, 1, 10), 4)
    table.append(rows(1, 1, 10), 4)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.added_in(4))
        == [(1, 10)]
    )


def test_failed_write_leaves_table_unchanged(spark, output, rows):
    table = Table(spark, f"{output}/levels", SCHEMA)
    table.replace(rows(1, 1, 10))
    with crashing_at("levels"):
        table.replace(rows(1, 5, 99))
    assert collect_sorted_rows(table.read()) == [(1, 10)]


def test_read_table_raises_on_missing_input(spark, output):
    with pytest.raises(AnalysisException):
        read_table(spark, output, SCHEMA)


def test_keyed_table_compaction_preserves_upserts_and_deletes(spark, output, rows):
    KeyedTable(spark, output, SCHEMA, ["k"]).seed(rows(0, 9, 0))
    table = KeyedTable(spark, output, SCHEMA, ["k"], compact_every=2)
    table.grace_seconds = 0
    expected = dict.fromkeys(range(10), 0)
    for revision in range(1, 8):
        table.upsert(
            rows(revision, revision + 4, revision),
            revision,
            deleted=col("k") == revision + 2,
        )
        expected |= dict.fromkeys(range(revision, revision + 5), revision)
        del expected[revision + 2]
        assert collect_sorted_rows(read_table(spark, output, SCHEMA)) == sorted(
            expected.items()
        )
    assert collect_sorted_rows(table.read(matching=rows(0, 1, 0).select("k"))) == [
        (0, 0),
        (1, 1),
    ]
    # This instance deletes its own old revisions but keeps the pre-existing seed revision.
    assert {int(name[:10]) for name in os.listdir(output) if name[0] != "_"} == {
        0,
        5,
        6,
        7,
    }


def test_keyed_table_reads_and_compacts_only_affected_buckets(spark, output, rows):
    KeyedTable(spark, output, SCHEMA, ["k"], "k DIV 10").seed(rows(0, 39, 0))
    table = KeyedTable(spark, output, SCHEMA, ["k"], "k DIV 7", compact_every=1)
    table.upsert(rows(10, 19, 1), deleted=lit(True))
    table.upsert(rows(21, 21, 2))
    table.upsert(rows(21, 22, 3))
    assert (
        collect_sorted_rows(read_table(spark, output, "v bigint"))
        == [(0,)] * 28 + [(3,)] * 2
    )
    files = table.read(matching=rows(21, 25, 0).select("k")).inputFiles()
    assert {path.split("/")[-2] for path in files} == {"_bucket=2"}
    compacted = sorted(
        (path.parts[-3][9], path.name)
        for path in Path(output).glob("*-added/rows/_bucket=*")
    )
    assert compacted == [("2", "_bucket=1"), ("3", "_bucket=2")]


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    (path,) = materialize(rows(1, 3, 0)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(path).path.startswith(urlparse(checkpoint_dir).path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = mock.Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        create_scratch_folder(mock_spark)


def test_kafka_records_round_trip_through_frames(spark):
    sent_at = datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc)
    records_df = spark.createDataFrame(
        [
            (b"k", b"\x02", "t", 0, 1, sent_at),
            (None, None, "t", 1, 0, sent_at),
            (b"k", b"\x01", "t", 0, 0, sent_at),
        ],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    frames_df = kafka.from_kafka_records(records_df)
    assert collect_sorted_rows(frames_df, "seq", "frame") == [
        (0, b"\x01"),
        (1, None),
        (kafka.MAX_PARTITIONS, b"\x02"),
    ]
    assert frames_df.first().ts == sent_at.replace(tzinfo=None)
    assert [
        row.value for row in kafka.to_kafka_records(frames_df).collect() if row.key
    ] == [b"\x01", b"\x02"]


def test_batch_keys_round_trip_as_eight_byte_shop_ids(spark):
    shop_ids = [-(2**63), -1, 2, 2**63 - 1]
    keys = [shop_id.to_bytes(8, signed=True) for shop_id in shop_ids]
    records_df = spark.createDataFrame(
        [
            (key, b"", "delivery-batch", 0, offset, None)
            for offset, key in enumerate(keys)
        ],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    assert [
        key
        for _, key in collect_sorted_rows(
            kafka.from_kafka_records(records_df), "seq", "record_key"
        )
    ] == list(map(str, shop_ids))
    assert collect_sorted_rows(
        kafka.to_kafka_records(kafka.from_kafka_records(records_df)), "key"
    ) == sorted(zip(keys))


def test_jdbc_read_is_partitioned_by_id_range(spark):
    # Mock results for the two JDBC queries.
    id_range_df = spark.createDataFrame([(3, 900)])
    stock_df = spark.sql(
        "SELECT 3 ID, 1 SHOP_ID, 2 PRODUCT_ID, 50 DELIVERY_THRESHOLD, 9 IN_STOCK"
    )
    with mock.patch.object(
        DataFrameReader, "jdbc", side_effect=[id_range_df, stock_df]
    ) as mock_jdbc:
        assert collect_sorted_rows(
            jdbc.read_stock(spark, "jdbc:none", "warehouse", 4)
        ) == [(3, 1, 2, 9, 50)]
    assert mock_jdbc.call_args.args == ("jdbc:none", "warehouse", "id", 3, 900, 4)
