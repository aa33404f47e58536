"""Test framed Avro records against the Apache Avro library bundled with Spark."""

import json
import struct
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from shelfline import schemas
from shelfline.functions.avro_decoding import decode_avro
from shelfline.jobs.frames import migrate_archive
from shelfline.plans import frames as wire
from shelfline.queries import frames as queries
from shelfline.sources.dataset import load, get_table_paths
from tests import made_up, plain
from tests.support import assert_same_rows, collect_sorted_rows

SALE_FIELDS = ["id", "shopId", "productId", "quantity", "price"]
DEFAULTS = {
    "delivery": {"id": "id"},
    "delivery-batch": {"id": "id", "shopId": -1, "productQuantities": []},
}


@pytest.fixture(scope="module")
def archive(spark, any_data):
    """Return the deduplicated frames, each with its schema ID, decode status and decoded record."""
    avro = spark._jvm.org.apache.avro
    decoder_factory = avro.io.DecoderFactory.get()
    readers = {
        (row["topic"], row["schema_id"]): avro.generic.GenericDatumReader(
            avro.Schema.parse(row["schema_json"])
        )
        for row in plain.read(any_data, "writer_schemas")
    }

    def decode_frame(topic, frame):
        if frame is None or len(frame) < 5 or frame[0]:
            return -1, "tombstone" if frame is None else "bad_header", None
        schema_id = int.from_bytes(frame[1:5])
        if (topic, schema_id) not in readers:
            return schema_id, "unknown_schema", None
        try:
            record_json = (
                readers[topic, schema_id]
                .read(None, decoder_factory.binaryDecoder(frame[5:], None))
                .toString()
            )
        except (Py4JJavaError, PySparkException):
            return schema_id, "bad_body", None
        # The Java library replaces invalid UTF-8 instead of raising an error.
        if "�" in record_json:
            return schema_id, "bad_body", None
        return schema_id, "ok", DEFAULTS.get(topic, {}) | json.loads(record_json)

    rows_by_key = {
        (row["topic"], row["seq"]): row for row in plain.read(any_data, "frame_archive")
    }
    result_fields = ("schema_id", "status", "record")
    return [
        row | dict(zip(result_fields, decode_frame(row["topic"], row["frame"])))
        for row in rows_by_key.values()
    ]


def _expected_records(archive, topic, fields):
    valid_rows = (
        row
        for row in archive
        if row["topic"] == topic and set(fields) <= set(row["record"] or ())
    )
    return [
        (
            row["seq"],
            row["ts"],
            row["record_key"],
            *(row["record"][name] for name in fields),
        )
        for row in valid_rows
    ]


def test_frame_audit_reports_counts_and_sizes(spark, any_data, archive):
    counts, sizes = Counter(), Counter()
    for row in archive:
        counts[row["topic"], row["schema_id"], row["status"]] += 1
        sizes[row["topic"], row["schema_id"], row["status"]] += len(row["frame"] or b"")
    assert collect_sorted_rows(queries.frame_audit(spark, any_data)) == sorted(
        (*key, counts[key], sizes[key]) for key in counts
    )


def test_decodes_sales_and_orders(spark, any_data, archive):
    assert_same_rows(
        queries.decode_sale_frames(spark, any_data),
        _expected_records(archive, "transactions", SALE_FIELDS),
    )
    assert_same_rows(
        queries.decode_order_frames(spark, any_data),
        _expected_records(archive, "delivery", SALE_FIELDS[:4]),
    )


def test_decodes_batches(spark, any_data, archive):
    expected = [
        (
            seq,
            batch_id,
            shop_id,
            len(lines),
            ",".join(f"{line['productId']}:{line['quantity']}" for line in lines),
        )
        for seq, _, _, batch_id, shop_id, lines in _expected_records(
            archive, "delivery-batch", DEFAULTS["delivery-batch"]
        )
    ]
    assert_same_rows(queries.decode_batch_frames(spark, any_data), expected)


def test_routes_multi_topic_stream(spark, any_data, archive):
    def summarize_topic(topic, fields, summarize):
        return [
            (topic, seq, *summarize(*values))
            for seq, _, _, *values in _expected_records(archive, topic, fields)
        ]

    def summarize_batch(batch_id, shop_id, lines):
        return batch_id, shop_id, sum(line["quantity"] for line in lines)

    expected = [
        *summarize_topic(
            "transactions",
            SALE_FIELDS,
            lambda sale_id, shop_id, _, quantity, price: (sale_id, shop_id, quantity),
        ),
        *summarize_topic(
            "delivery",
            SALE_FIELDS[:4],
            lambda order_id, shop_id, _, quantity: (order_id, shop_id, quantity),
        ),
        *summarize_topic("delivery-batch", DEFAULTS["delivery-batch"], summarize_batch),
        *summarize_topic(
            "word-counts", ["word", "count"], lambda word, count: (word, None, count)
        ),
    ]
    assert_same_rows(queries.stream_frame_routing(spark, any_data), expected)


def _frame_hex(schema_id: int, values) -> str:
    schema = made_up.WRITER_SCHEMAS[schema_id][1]
    return plain.frame(
        schema_id,
        schema,
        dict(zip((field["name"] for field in schema["fields"]), values)),
    ).hex()


@pytest.mark.parametrize(
    ("query", "log", "schema_id"),
    [
        (queries.encode_sale_frames, "sale_log", 11),
        (queries.encode_order_frames, "delivery_log", 21),
    ],
)
def test_encodes_sales_and_orders(spark, any_data, query, log, schema_id):
    rows = (list(row.values()) for row in plain.read(any_data, log))
    assert collect_sorted_rows(query(spark, any_data)) == [
        (row[0], row[2], _frame_hex(schema_id, row[2:])) for row in rows
    ]


def test_encodes_batches(spark, any_data):
    expected = []
    for row in plain.read(any_data, "batch_log"):
        row = {"id": "id", "shop_id": -1} | {
            name: value for name, value in row.items() if value is not None
        }
        lines = row.get("product_quantities", [])
        if all(line and None not in line.values() for line in lines):
            lines = [
                {"productId": line["product_id"], "quantity": line["quantity"]}
                for line in lines
            ]
            expected.append(
                (
                    row["seq"],
                    row["shop_id"],
                    _frame_hex(31, [row["id"], row["shop_id"], lines]),
                )
            )
    assert collect_sorted_rows(queries.encode_batch_frames(spark, any_data)) == expected


def test_migrates_archive_to_current_schemas(spark, any_data, archive):
    expected = []
    for row in (row for row in archive if row["topic"] in wire.TOPICS):
        topic, metadata = wire.TOPICS[row["topic"]], [
            row[name] for name in ("topic", "seq", "ts", "record_key")
        ]
        values = [(row["record"] or {}).get(field.wire_name) for field in topic.fields]
        if row["frame"] is None:
            expected.append((*metadata, None, None))
        elif None not in values:
            expected.append(
                (*metadata, row["schema_id"], _frame_hex(topic.schema_id, values))
            )
    assert_same_rows(queries.frame_archive_migration(spark, any_data), expected)


def test_every_frame_is_migrated_or_quarantined_once(spark, odd_data, output):
    for _ in range(2):
        tables = migrate_archive(
            spark, *get_table_paths(odd_data, "frame_archive", "writer_schemas"), output
        )
    processed_df = (
        tables["frames"]
        .select("topic", "seq")
        .union(tables["bad_frames"].select("topic", "seq"))
    )
    assert collect_sorted_rows(processed_df) == collect_sorted_rows(
        load(spark, odd_data, "frame_archive").select("topic", "seq").distinct()
    )


def test_defaults_apply_to_absent_fields_but_not_nulls(spark):
    writer_schema = json.dumps(plain.record_schema("Batch", id=["null", "string"]))
    schemas_df = spark.createDataFrame(
        [(1, "delivery-batch", 1, writer_schema)], schemas.WRITER_SCHEMAS
    )
    rows = [
        (n, "delivery-batch", None, None, b"\0\0\0\0\1" + body)
        for n, body in enumerate([b"\0", b"\2\2a"])
    ]
    decoded_df = wire.decode_frames(
        spark.createDataFrame(rows, schemas.FRAMES), schemas_df, [wire.BATCHES]
    )
    assert collect_sorted_rows(
        wire.extract_typed_records(decoded_df, wire.BATCHES)
    ) == [(1, None, None, "a", -1, [])]
    assert collect_sorted_rows(
        wire.bad_frames(decoded_df, [wire.BATCHES]), "seq", "reason"
    ) == [(0, "missing_field")]


def test_dispatched_batches_are_published_as_frames(spark, any_data):
    batches = {}
    for order in plain.read(any_data, "delivery_log"):
        window_start = order["ts"].replace(
            minute=order["ts"].minute // 5 * 5, second=0, microsecond=0
        )
        line = {"productId": order["product_id"], "quantity": order["quantity"]}
        batches.setdefault((order["shop_id"], window_start), []).append(line)
    actual = collect_sorted_rows(queries.dispatch_to_batch_frames(spark, any_data))
    assert [row[:2] for row in actual] == sorted(batches) and len(
        {row[2] for row in actual}
    ) == len(actual)
    for shop_id, window_start, batch_id, line_count, key, head, tail in actual:
        assert (line_count, key) == (
            len(batches[shop_id, window_start]),
            shop_id.to_bytes(8, signed=True).hex(),
        )
        assert head == "000000001f" + plain.avro("string", batch_id).hex()
        assert head + tail == _frame_hex(
            31, [batch_id, shop_id, batches[shop_id, window_start]]
        )


@pytest.mark.parametrize(
    ("topic", "record", "body"),
    [
        (
            wire.SALES,
            ("t1", 1, 1, 150, 2.5),
            "04 74 31 02 02 ac 02 00 00 00 00 00 00 04 40",
        ),
        (wire.ORDERS, ("3", 1, 2, 3), "02 33 02 04 06"),
        (wire.BATCHES, ("2", 2, [(1, 2), (2, 4)]), "02 32 04 04 02 04 04 08 00"),
        (wire.BATCHES, (None, None, None), "04 69 64 01 00"),
        (wire.WORD_COUNTS, ("hello", 2), "0a 68 65 6c 6c 6f 04"),
    ],
)
def test_encoding_matches_known_bytes(spark, topic, record, body):
    records_df = spark.createDataFrame([(1, None, None, *record)], topic.table_schema)
    assert wire.encode_frames(records_df, topic, 300).first().frame == bytes.fromhex(
        f"00 00 00 01 2c {body}"
    )


def test_round_trips_all_varint_lengths_and_special_doubles(spark, odd_data):
    prices = [-0.0, 5e-324, 1.7976931348623157e308, float("-inf"), float("nan"), 0.1]
    rows = [
        (bits, None, "é" * bits, 2**bits - 1, -(2**bits), -bits, prices[bits % 6])
        for bits in range(64)
    ]
    frames_df = wire.encode_frames(
        spark.createDataFrame(rows, schemas.SALES), wire.SALES
    )
    decoded_df = wire.decode_frames(
        frames_df, load(spark, odd_data, "writer_schemas"), [wire.SALES]
    )
    assert repr(
        collect_sorted_rows(
            wire.extract_typed_records(decoded_df, wire.SALES).drop("record_key")
        )
    ) == repr(rows)


def test_order_with_int32_quantity_overflow_is_quarantined(spark):
    orders_df = spark.createDataFrame(
        [(1, None, "a", 1, 1, 2**31), (2, None, "b", 1, 1, 5)], schemas.ORDERS
    )
    assert collect_sorted_rows(
        wire.unencodable_records(orders_df, wire.ORDERS), "seq"
    ) == [(1,)]
    assert collect_sorted_rows(wire.encode_frames(orders_df, wire.ORDERS), "seq") == [
        (2,)
    ]


def test_decoder_skips_extra_fields_and_returns_null_on_type_mismatch(spark):
    evolved_schema = plain.record_schema(
        "Sale",
        note=["null", "string"],
        till={"type": "enum", "name": "shop.Till", "symbols": ["staffed", "self"]},
        other_till="shop.Till",
        tags={"type": "map", "values": "boolean"},
        digest={"type": "fixed", "name": "Digest", "size": 2},
        weight="float",
        quantity={"type": "int", "logicalType": "date"},
    )
    rows = [
        (
            1,
            b"\x02\x02a"
            + b"\x02\x00"
            + b"\x02\x02k\x01\x00"
            + b"xy"
            + struct.pack("<f", 1)
            + b"\x06",
            evolved_schema,
        ),
        (2, b"\x01", evolved_schema),
        (3, b"\x02a", plain.record_schema("Sale", quantity="string")),
    ]
    rows = [(n, body, json.dumps(schema)) for n, body, schema in rows]
    bodies_df = spark.createDataFrame(rows, "n int, b binary, s string")
    decoded_df = bodies_df.coalesce(1).select(
        "n", decode_avro(col("b"), col("s"), "quantity int")
    )
    assert collect_sorted_rows(decoded_df) == [
        (1, {"quantity": 3}),
        (2, None),
        (3, {"quantity": None}),
    ]
