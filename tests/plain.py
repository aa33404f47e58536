"""Pure-Python, row-by-row reference implementations used to verify the Spark results."""

import json
import math
import re
import struct
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq


def read(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


class _RawJsonNumber(str):
    """The original text of a JSON number literal."""


def _reject_constant(_):
    raise ValueError


def _parse_number(value, bits: int | None):
    pattern = (
        r"[+-]?[0-9]+" if bits else r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    )
    if value is None:
        value = "0"
    if not isinstance(value, str):
        raise ValueError
    if not isinstance(value, _RawJsonNumber):
        value = value.strip(" ") or "0"
        if not re.fullmatch(pattern, value):
            raise ValueError
    if not math.isfinite(float(value)):
        raise ValueError
    number = int(Decimal(value)) if bits else float(value)
    if bits and not -(2 ** (bits - 1)) <= number < 2 ** (bits - 1):
        raise ValueError
    return number


def parse_request(body: str | None) -> dict | str:
    """Parse a request body into a sale, or return the rejection reason."""
    try:
        payload = json.loads(
            body,
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=_reject_constant,
        )
    except (TypeError, ValueError):
        return "malformed"
    if not isinstance(payload, dict):
        return "malformed"
    sale_id = payload.get("id")
    if not isinstance(sale_id, (str, bool)):
        return "bad_id"
    try:
        return {
            "id": json.dumps(sale_id) if isinstance(sale_id, bool) else str(sale_id),
            "shop_id": _parse_number(payload.get("shopId"), 64),
            "product_id": _parse_number(payload.get("productId"), 64),
            "quantity": _parse_number(payload.get("quantity"), 32),
            "price": _parse_number(payload.get("price"), None),
        }
    except ValueError:
        return "bad_number"


def intake(requests: list[dict]) -> tuple[list[dict], list[tuple]]:
    """Return the accepted sales and a ``(seq, reason, body)`` tuple for each rejected request."""
    sales, rejected = [], []
    for request in requests:
        parsed = parse_request(request["body"])
        if isinstance(parsed, dict):
            sales.append({"seq": request["seq"], "ts": request["ts"], **parsed})
        else:
            rejected.append((request["seq"], parsed, request["body"]))
    return sales, rejected


def replenish(sales: list[dict], stock: list[dict]) -> list[dict]:
    """Return the restock orders triggered by ``sales``, which must be in log order."""
    stock_by_key = {(row["shop_id"], row["product_id"]): dict(row) for row in stock}
    row_counts = Counter((row["shop_id"], row["product_id"]) for row in stock)
    orders = []
    for sale in sales:
        key = sale["shop_id"], sale["product_id"]
        if row_counts[key] == 1:
            row = stock_by_key[key]
            row["in_stock"] -= sale["quantity"]
            if row["in_stock"] < row["delivery_threshold"]:
                orders.append(
                    {
                        **sale,
                        "quantity": 2 * row["delivery_threshold"] - row["in_stock"],
                    }
                )
                row["in_stock"] += orders[-1]["quantity"]
    return orders


def orders_from_requests(data_dir: str) -> list[dict]:
    return replenish(
        intake(read(data_dir, "sale_requests"))[0], read(data_dir, "warehouse_stock")
    )


def record_schema(name: str, **fields) -> dict:
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": key, "type": avro_type} for key, avro_type in fields.items()
        ],
    }


def avro(schema, value, block_size: int | None = None) -> bytes:
    """Encode a value as Avro binary. With ``block_size``, split arrays into blocks that include their byte size."""
    match schema:
        case "int" | "long":
            zigzag = 2 * value if value >= 0 else -2 * value - 1
            groups = [
                zigzag >> shift & 127 for shift in range(0, zigzag.bit_length() or 1, 7)
            ]
            return bytes([*(group + 128 for group in groups[:-1]), groups[-1]])
        case "double":
            return struct.pack("<d", value)
        case "string":
            return avro("long", len(value.encode())) + value.encode()
        case {"fields": fields}:
            return b"".join(
                avro(field["type"], value[field["name"]], block_size)
                for field in fields
            )
    encoded, step = b"", block_size or len(value) or 1
    for block in (value[start : start + step] for start in range(0, len(value), step)):
        items = b"".join(avro(schema["items"], item) for item in block)
        counts = [-len(block), len(items)] if block_size else [len(block)]
        encoded += b"".join(avro("long", count) for count in counts) + items
    return encoded + b"\0"


def frame(
    schema_id: int, schema: dict, value: dict, block_size: int | None = None
) -> bytes:
    return struct.pack(">BI", 0, schema_id) + avro(schema, value, block_size)
