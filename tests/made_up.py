"""Generate a small retail test dataset covering edge cases. All data, including the corrupted records, is synthetic.

The data is skewed: one (shop, product) key accounts for over a third of every log. Many records share a timestamp,
columns include boundary values, and each table is split across several files in random order.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import plain

INT_MAX = 2**31 - 1
HOT_PAIR = (7, 70)

# The logs span the start of daylight saving time in the test session's time zone.
_START = datetime(2024, 3, 7, 23, 40)
_BURST_TIME = datetime(2024, 3, 10, 2, 30)

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_LOG_TYPES = {"seq": _LONG, "ts": _TIME}
_PAIR_TYPES = {"shop_id": _LONG, "product_id": _LONG}
_STOCK_LEVEL_TYPES = {"in_stock": _INT, "delivery_threshold": _INT}
_LINES_TYPE = pa.list_(pa.struct({"product_id": _LONG, "quantity": _INT}))

TEXTS = [
    None,
    "",
    " ",
    "!!!",
    "Hello, world!",
    " lead",
    "a_b 42",
    "don't",
    "café crème",
    "Élan",
    "привет мир",
    "İx",
    "\u212aelvin",
    "two\nlines\t",
    "\n",
    "go go GO go",
    "😀 go",
    "go",
]

REQUEST_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"id":"a"}]',
    "{bad",
    "{}",
    '{"id":"a"',
    '{"id":"a",}',
    '{"id":"a"} x',
    '{"id":"a"}{"id":"b"}',
    '{"id":"a"},{"id":"b"}',
    '{"id":"a","_end":"end"}}',
    '{"id":"a"}]}',
    '{"id":"a"},{"_end":"end"}',
    '{"id":"a}',
    '{"id":"a\\\\}',
    '{"id":"a","x":{}',
    " { } ",
    "{}{}",
    "{,}",
    "{'id':'a'}",
    '{id:"a"}',
    '{"id":"a"/**/}',
    '\ufeff{"id":"a"}',
    '{"id":"a\tb"}',
    '{"id":"a","x":"\\q"}',
    '{"id":"a","x":[01]}',
    '{"id":"a","x":tru}',
    '{"id":"a","price":NaN}',
    '{"id":"a","x":[Infinity]}',
    '{"id":"a","quantity":01}',
    '{"id":"a","quantity":+1}',
    '{"id":"a","quantity":1.}',
    '{"id":"a","price":.5}',
    ' \r\n{ "id" :\t"a" }\n',
    '{"id":""}',
    '{"id":" é\\u00e9\\n\\"\\\\:$1 "}',
    '{"\\u0069d":"escaped"}',
    '{"id":"[\\"a\\"]"}',
    '{"id":"null"}',
    '{"id":null}',
    '{"id":["a"]}',
    '{"id":{"a":1,"a":2}}',
    '{"ID":"a"}',
    '{"id":7}',
    '{"id":1.50}',
    '{"id":-0}',
    '{"id":1E+3}',
    '{"id":true}',
    '{"id":false}',
    '{"id":"a","id":null}',
    '{"id":null,"id":"b"}',
    '{"id":"a","quantity":"x","quantity":2}',
    '{"id":"a","_error":"x","_end":"end"}',
    '{"till":{"id":"t","quantity":9,"tags":[1,{"a":2}]},"id":"a"}',
    '{"till":{"id":"t"}}',
    *(
        f'{{"id":"a","{name}":{value}}}'
        for name in ("shopId", "quantity", "price")
        for value in (
            "null",
            "true",
            "[]",
            "{}",
            "2.9",
            "-2.9",
            "-0.5",
            "2.99999999999999999999",
            "5e1",
            "25E-1",
            "1e-400",
            "0e999999999999",
            "1e400",
            "0.000001e6",
            "2147483647.9",
            "2147483648",
            "-2147483648",
            "-2147483649",
            "9223372036854775807",
            "9223372036854775808",
            "-9223372036854775808.5",
            "92233720368547758.07e2",
            '""',
            '"  "',
            '" 12 "',
            '"+3"',
            '"-007"',
            '"2.9"',
            '"1e2"',
            '".5"',
            '"5."',
            '"1 2"',
            '"3\\n"',
            '"٣"',
            '"null"',
            '"NaN"',
            '"Infinity"',
            '"1e999"',
            '"1d"',
            '"0x1F"',
            '"-"',
            '":3"',
            '"3:"',
            '"3 pcs"',
        )
    ),
]

_LINE_RECORD = plain.record_schema("Line", productId="long", quantity="int")
_LINE_ARRAY = {"type": "array", "items": _LINE_RECORD}
_ORDER_FIELDS = {"shopId": "long", "productId": "long", "quantity": "int"}

WRITER_SCHEMAS = {
    11: (
        "transactions",
        plain.record_schema("Sale", id="string", **_ORDER_FIELDS, price="double"),
    ),
    12: ("delivery", plain.record_schema("Order", **_ORDER_FIELDS)),
    13: ("delivery-batch", plain.record_schema("Batch", id="string")),
    14: ("word-counts", plain.record_schema("Count", word="string", count="long")),
    21: ("delivery", plain.record_schema("Order", id="string", **_ORDER_FIELDS)),
    31: (
        "delivery-batch",
        plain.record_schema(
            "Batch", id="string", shopId="long", productQuantities=_LINE_ARRAY
        ),
    ),
    40: ("transactions", plain.record_schema("Sale", id="string", **_ORDER_FIELDS)),
    41: ("returns", plain.record_schema("Return", id="string")),
    2**32
    - 2: (
        "transactions",
        plain.record_schema(
            "Sale", count="string", price="double", **_ORDER_FIELDS, id="string"
        ),
    ),
}


class _RetailDataGenerator:
    """Seeded test data generator. Each method named after a table returns that table's column types and rows."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def pair(self) -> tuple[int, int]:
        if self.random.random() < 0.4:
            return HOT_PAIR
        return self.pick([-1, 0, 2, 7, 10]), self.pick(
            [0, 1, 2, 3, 70, 4_006_381_333_931]
        )

    def log(self, num_rows: int):
        """Yield (seq, ts) with gaps in seq. Timestamps mostly increase but are often late, tied or on a boundary."""
        seq, clock = -50, _START
        for _ in range(num_rows):
            seq += self.pick([1, 1, 5, 2**33 // num_rows])
            clock += timedelta(
                seconds=self.pick([0, 0, 60, 300, 600, 1_800]) * (900 // num_rows)
            )
            delay = timedelta(
                seconds=self.pick([0] * 8 + [1e-6, 60, 301, 3_600, 200_000])
            )
            yield seq, (
                _BURST_TIME
                if clock > _BURST_TIME and self.random.random() < 0.5
                else clock - delay
            )

    def quantity(self) -> int:
        return (
            self.pick([INT_MAX, -INT_MAX - 1])
            if self.random.random() < 0.01
            else self.random.randint(-3, 12)
        )

    def sale_log(self):
        rows = []
        for seq, ts in self.log(900):
            pair = self.pair()
            quantity = (
                self.random.randint(-2, 9) if pair == HOT_PAIR else self.quantity()
            )
            price = self.pick(
                [2.5] * 12
                + [0.0, -0.0, -1.0, 0.004, 3.125, 1e9, float("inf"), float("nan")]
            )
            sale = (
                self.pick(["", "  ", "\t", "a", "A", "a "] + [f"s{seq}"] * 9),
                *pair,
                quantity,
                price,
            )
            rows.append(
                (
                    seq,
                    ts,
                    *(
                        self.pick(rows)[2:]
                        if rows and self.random.random() < 0.1
                        else sale
                    ),
                )
            )
        return {
            **_LOG_TYPES,
            "id": _TEXT,
            **_PAIR_TYPES,
            "quantity": _INT,
            "price": pa.float64(),
        }, rows

    def sale_requests(self):
        field_names = ["id", "shopId", "productId", "quantity"]
        sales = [
            json.dumps(dict(zip(field_names, ["r", *self.pair(), self.quantity()])))
            for _ in range(250)
        ]
        bodies = self.random.sample(REQUEST_BODIES + sales, len(REQUEST_BODIES + sales))
        return {**_LOG_TYPES, "body": _TEXT}, [
            (*seq_ts, body) for seq_ts, body in zip(self.log(len(bodies)), bodies)
        ]

    def warehouse_stock(self):
        pairs = [
            *sorted({self.pair() for _ in range(70)} - {HOT_PAIR}),
            (99, 70),
            (99, 98),
            (98, 5),
            (98, 5),
        ]
        rows = [
            (
                *pair,
                self.pick([-5, 0, 8, 30, 30, INT_MAX]),
                self.pick([-4, 0, 1, 5, 10, 20, INT_MAX]),
            )
            for pair in pairs + pairs[:2]
        ]
        return {"id": _LONG, **_PAIR_TYPES, **_STOCK_LEVEL_TYPES}, [
            (n, *row) for n, row in enumerate([*rows, (*HOT_PAIR, 35, 20)])
        ]

    def stock_upload(self):
        invalid_values = [
            None,
            "",
            " ",
            "x",
            "1.0",
            "1e2",
            "٣",
            "+",
            "1\n",
            "\t1",
            "2147483648",
            "9223372036854775808",
        ]
        valid_values = [
            "1",
            "01",
            " +1 ",
            "2",
            "-0",
            "0",
            "-3",
            "2147483647",
            "0" * 30 + "4",
        ]
        rows = [
            (3 * n, *(self.pick(valid_values * 8 + invalid_values) for _ in range(4)))
            for n in range(150)
        ]
        return {
            "line_no": _LONG,
            **dict.fromkeys([*_PAIR_TYPES, *_STOCK_LEVEL_TYPES], _TEXT),
        }, rows

    def stock_edits(self):
        after_seqs = [-100, 2**40, *(seq for seq, *_ in self.sales[::7])]
        ops = ["upsert"] * 9 + ["delete", "delete", "UPSERT", None]
        rows = [
            (*seq_ts, self.pick(after_seqs), self.pick(ops), *self.pair())
            + (self.pick([None, 0, 25, 60]), self.pick([None, -2, 10, 10, 30]))
            for seq_ts in self.log(220)
        ]
        return {
            "edit_id": _LONG,
            "ts": _TIME,
            "after_seq": _LONG,
            "op": _TEXT,
            **_PAIR_TYPES,
            **_STOCK_LEVEL_TYPES,
        }, rows

    def stock_counts(self):
        rows = [
            (
                n,
                *(
                    None if self.random.random() < 0.03 else value
                    for value in (ts, *self.pair(), units)
                ),
            )
            for n, (_, ts, *_) in enumerate(self.sales[::9])
            for units in [self.pick([0, 30, 40])]
        ]
        return {
            "count_id": _LONG,
            "counted_at": _TIME,
            **_PAIR_TYPES,
            "counted_units": _INT,
        }, rows + rows[:9]

    def delivery_log(self):
        quantities = [-5, 0, 0, 1, 40, 60, 100, 100, 200, 201, INT_MAX]
        rows = [
            (*seq_ts, self.pick(["id", "o", "ö"]), *self.pair(), self.pick(quantities))
            for seq_ts in self.log(300)
        ]
        pre_epoch_row = (
            2**41,
            datetime(1969, 12, 31, 23, 59, 59, 999_500),
            "old",
            2,
            1,
            5,
        )
        return {**_LOG_TYPES, "id": _TEXT, **_PAIR_TYPES, "quantity": _INT}, [
            *rows,
            pre_epoch_row,
        ]

    def batch_log(self):
        def generate_line_items():
            base_product_id = self.pick([0, 0, 10, 20, 30])
            typical_items = [
                (base_product_id + self.random.randrange(6), self.quantity())
                for _ in range(self.random.randrange(7))
            ]
            return self.pick(
                [typical_items] * 15
                + [None, [None, (1, 1)], [(None, 1), (2, None)], [(99, 1)]]
            )

        large_batches = [
            [(product_id, 1) for product_id in self.random.sample(range(70), 35)]
            for _ in range(4)
        ]
        ids = [None, None, "id", "", "10", "2", 'say "é"\\\n', "～", "😀"]
        rows = [
            (
                *seq_ts,
                self.pick(ids),
                self.pick([None, -1, 7, 2**40]),
                large_batches.pop() if large_batches else generate_line_items(),
            )
            for seq_ts in self.log(150)
        ]
        return {
            **_LOG_TYPES,
            "id": _TEXT,
            "shop_id": _LONG,
            "product_quantities": _LINES_TYPE,
        }, rows

    def text_lines(self):
        def generate_line():
            return " ".join(
                f"go w{int(self.random.paretovariate(0.4))}" for _ in range(4)
            )

        rows = [
            (*seq_ts, None, self.pick([generate_line(), self.pick(TEXTS)]))
            for seq_ts in self.log(300)
        ]
        return {**_LOG_TYPES, "record_key": _TEXT, "line": _TEXT}, rows

    def count_changelog(self):
        words = [None, "", "Go", "go ", "\u00e9", "e\u0301", "w1", "w2", "gone"] + [
            "go"
        ] * 6
        rows = [
            (*seq_ts, self.pick(words), self.pick([None, 0, 3, 2**40]))
            for seq_ts in self.log(100)
        ]
        return {**_LOG_TYPES, "word": _TEXT, "word_count": _LONG}, rows

    def value(self, schema):
        match schema:
            case {"fields": fields}:
                return {field["name"]: self.value(field["type"]) for field in fields}
            case {"items": items}:
                return [self.value(items) for _ in range(self.pick([0, 1, 2, 70]))]
        longs = [0, -1, 64, 2**63 - 1, -(2**63)]
        return self.pick(
            {"string": ["", "é😀", "x" * 70], "long": longs, "double": [2.5]}.get(
                schema, [-65, INT_MAX]
            )
        )

    def frame_archive(self):
        rows = []
        for seq, ts in self.log(300):
            schema_id = self.pick(list(WRITER_SCHEMAS))
            topic, schema = WRITER_SCHEMAS[schema_id]
            valid_frame = plain.frame(
                schema_id, schema, self.value(schema), block_size=self.pick([None, 16])
            )
            corrupted_frames = [
                None,
                b"",
                valid_frame[:4],
                valid_frame[:5],
                valid_frame[:-1],
                b"\x01" + valid_frame[1:],
                b"\0\0\0\0\x63" + valid_frame[5:],
            ]
            corrupted_frames += [
                valid_frame[:5] + body
                for body in (b"\x02\xff" * 9, b"\xff" * 30, b"\x01" * 30)
            ]
            frame = self.pick(
                [valid_frame] * 20 + [valid_frame + b"trailing", *corrupted_frames]
            )
            rows.append(
                (
                    seq,
                    self.pick([topic] * 15 + ["delivery"]),
                    ts,
                    self.pick([None, "k"]),
                    frame,
                )
            )
        column_types = {
            "seq": _LONG,
            "topic": _TEXT,
            "ts": _TIME,
            "record_key": _TEXT,
            "frame": pa.binary(),
        }
        return column_types, rows + rows[::10] + rows[:1] * 150

    def writer_schemas(self):
        rows = [
            (schema_id, topic, 1, json.dumps(schema))
            for schema_id, (topic, schema) in WRITER_SCHEMAS.items()
        ]
        return {
            "schema_id": _LONG,
            "topic": _TEXT,
            "schema_version": _INT,
            "schema_json": _TEXT,
        }, rows

    def documents(self):
        return {"doc_id": _LONG, "text": _TEXT}, list(
            enumerate([*TEXTS, *TEXTS, "-" * 50_000 + " end" * 9_000])
        )

    def tables(self):
        column_types, self.sales = self.sale_log()
        yield "sale_log", column_types, self.sales
        for generate_table in (
            self.sale_requests,
            self.warehouse_stock,
            self.stock_upload,
            self.stock_edits,
            self.stock_counts,
            self.delivery_log,
            self.batch_log,
            self.text_lines,
            self.count_changelog,
            self.frame_archive,
            self.writer_schemas,
            self.documents,
        ):
            yield generate_table.__name__, *generate_table()


def write_tables(output_dir: Path, seed: int = 0, files: int = 3) -> None:
    generator = _RetailDataGenerator(seed)
    for name, column_types, rows in generator.tables():
        shuffled = generator.random.sample(rows, len(rows))
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(files):
            records = [
                dict(zip(column_types, row, strict=True))
                for row in shuffled[part::files]
            ]
            table = pa.Table.from_pylist(records, pa.schema(column_types))
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
