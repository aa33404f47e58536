"""Avro binary encoding as column expressions, so exports need neither a connector nor Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr, unhex

# The frame header is a zero magic byte followed by the four-byte big-endian writer schema id.
MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5


def long_hex(value: str) -> str:
    """Return SQL that hex-encodes an integer as a zigzag varint: 7 bits per byte plus a continuation bit, LSB first."""
    zigzag = f"(shiftleft(bigint({value}), 1) ^ shiftright(bigint({value}), 63))"
    encoded = "'01'"
    for shift in range(56, -1, -7):
        shifted = f"shiftrightunsigned({zigzag}, {shift})"
        encoded = f"if({shifted} & -128 = 0, lpad(hex({shifted}), 2, '0'), hex({shifted} & 127 | 128) || {encoded})"
    return encoded


def string_hex(value: str) -> str:
    """Return SQL that hex-encodes a string as its byte length followed by its UTF-8 bytes."""
    return f"{long_hex(f'octet_length({value})')} || hex({value})"


def double_hex(value: str) -> str:
    """Return SQL that hex-encodes a double as eight little-endian IEEE 754 bytes."""
    bits = f"lpad(hex(bigint(reflect('java.lang.Double', 'doubleToRawLongBits', {value}))), 16, '0')"
    return f"regexp_replace({bits}, '{'(..)' * 8}', '$8$7$6$5$4$3$2$1')"


def encode_array_hex(values: str, encode_item: Callable[[str], str]) -> str:
    """Return SQL that hex-encodes an array as one count-prefixed block (omitted if empty) and a zero terminator."""
    items = f"array_join(transform({values}, item -> {encode_item('item')}), '')"
    return (
        f"if(size({values}) > 0, {long_hex(f'size({values})')} || {items}, '') || '00'"
    )


def encode_record_hex(*fields: str) -> str:
    """Return SQL that concatenates hex-encoded fields into a record."""
    return f"concat({', '.join(fields)})"


def frame(schema_id: int, *fields: str) -> Column:
    """Build a binary frame from a schema id and ``fields`` encoded with the functions above."""
    header = MAGIC_BYTE + schema_id.to_bytes(HEADER_BYTES - 1, "big")
    return unhex(expr(encode_record_hex(f"'{header.hex()}'", *fields)))
