"""Decode Avro binary records with a per-row writer schema.

Spark's ``from_avro`` requires an extra package and accepts one writer schema per call, so a log with mixed schema
versions would be scanned once per version. This decoder keeps a cursor for each record in an Arrow batch and reads
one field at a time, vectorized across all records that share a writer schema.
"""

import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_INTEGER_BITS = {"int": 32, "long": 64}
_FLOATS = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}
_SKIP_TYPE = pa.null()

# Matches well-formed UTF-8 byte sequences as defined in RFC 3629.
_UTF8_PATTERN = (
    r"\A(?:[\x00-\x7F]|(?:[\xC2-\xDF]|\xE0[\xA0-\xBF]|\xED[\x80-\x9F]"
    r"|(?:[\xE1-\xEC\xEE\xEF]|\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF])[\x80-\xBF])*\z"
)


def decode_avro(
    payload: Column,
    schema_json: Column,
    reader_schema: str,
    defaults: Mapping | None = None,
) -> Column:
    """Decode an Avro payload into a ``reader_schema`` struct, matching fields by name.

    Fields missing from the writer schema take their value from the nested ``defaults`` mapping, or null if there is
    none. Values that do not fit the reader type become null. The whole result is null if ``payload`` or
    ``schema_json`` is null, or if the payload is truncated or invalid. Trailing bytes are ignored.
    """
    record_type = StructType.fromDDL(reader_schema)
    arrow_type = to_arrow_type(record_type)

    @arrow_udf(record_type)
    def decode(payloads: pa.Array, schemas: pa.Array) -> pa.Array:
        decoder = _BatchDecoder(payloads)
        versions = schemas.dictionary_encode()
        writer_schemas = [
            _resolve_schema(json.loads(text), {})
            for text in versions.dictionary.to_pylist()
        ]
        schema_indices = versions.indices.fill_null(-1).to_numpy()
        all_rows = np.arange(len(payloads))
        records = decoder.read_one_of(
            writer_schemas, schema_indices, all_rows, arrow_type, defaults or {}
        )
        return records.take(pa.array(all_rows, mask=~decoder.is_sound))

    # Mark the UDF nondeterministic so that a filter on the result does not decode every record twice.
    return decode.asNondeterministic()(payload, schema_json)


def _resolve_schema(schema: str | list | dict, named_types: dict[str, dict]) -> dict:
    """Normalize a schema to nested dicts that each have a string ``type``, resolving named type references."""
    match schema:
        case str():
            return named_types.get(schema.rpartition(".")[2], {"type": schema})
        case list():
            return {
                "type": "union",
                "branches": [_resolve_schema(branch, named_types) for branch in schema],
            }
        case {"type": "array", "items": items}:
            return {"type": "array", "items": _resolve_schema(items, named_types)}
        case {"type": "map", "values": values}:
            entry_fields = {
                "key": {"type": "string"},
                "value": _resolve_schema(values, named_types),
            }
            return {
                "type": "array",
                "items": {"type": "record", "fields": entry_fields},
            }
        case {"type": "record" | "enum" | "fixed"}:
            named_types[schema.get("name", "").rpartition(".")[2]] = resolved = dict(
                schema
            )
            resolved["fields"] = {
                field["name"]: _resolve_schema(field["type"], named_types)
                for field in schema.get("fields", ())
            }
            return resolved
    return _resolve_schema(schema["type"], named_types)


class _BatchDecoder:
    """Vectorized Avro decoder with one cursor per payload. Reads return one value for each index in ``rows``.

    ``is_sound`` is set to False when a row is found to be invalid; its decoded values are undefined from then on.
    """

    def __init__(self, payloads: pa.Array):
        filled = payloads.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64)[filled.offset :][: len(payloads) + 1]
        self.data = np.append(np.frombuffer(data, np.uint8), np.uint8(0))
        self.at = offsets[:-1].copy()
        self.ends = offsets[1:]
        self.is_sound = np.array(payloads.is_valid())
        # A varint ends at the first byte whose continuation bit is clear.
        is_stop_byte = self.data < 128
        self.stops = np.flatnonzero(is_stop_byte)
        self.stops_before = np.cumsum(is_stop_byte, dtype=np.int32) - is_stop_byte

    def read(
        self,
        schema: dict,
        rows: np.ndarray,
        target_type: pa.DataType,
        defaults: Mapping,
    ) -> pa.Array:
        if not len(rows) or schema["type"] == "null":
            return pa.nulls(len(rows), target_type)
        match schema["type"]:
            case "record":
                field_types = {
                    field.name: field.type
                    for field in (
                        target_type if pa.types.is_struct(target_type) else ()
                    )
                }
                fields = {
                    name: self.read(
                        field,
                        rows,
                        field_types.get(name, _SKIP_TYPE),
                        defaults.get(name) or {},
                    )
                    for name, field in schema["fields"].items()
                }
                return _record(fields, len(rows), target_type, defaults)
            case "union":
                return self.read_one_of(
                    schema["branches"], self._integer(rows), rows, target_type, defaults
                )
            case "array":
                return self._array(schema["items"], rows, target_type)
            case "int" | "long":
                return _promote_type(
                    pa.array(self._integer(rows, _INTEGER_BITS[schema["type"]])),
                    target_type,
                )
            case "float" | "double":
                dtype = _FLOATS[schema["type"]]
                return _promote_type(
                    pa.array(self._fixed(rows, dtype.itemsize).view(dtype).ravel()),
                    target_type,
                )
            case "boolean":
                flags = self._fixed(rows, 1).ravel()
                self.is_sound[rows[flags > 1]] = False
                return _promote_type(pa.array(flags == 1), target_type)
            case "enum":
                index = self._integer(rows)
                self.is_sound[rows[(index < 0) | (index >= len(schema["symbols"]))]] = (
                    False
                )
                return _promote_type(
                    pa.array(schema["symbols"]).take(
                        pa.array(index, mask=~self.is_sound[rows])
                    ),
                    target_type,
                )
            case "fixed":
                return _promote_type(
                    self._bytes(rows, np.full(len(rows), schema["size"])), target_type
                )
            case "bytes":
                return _promote_type(
                    self._bytes(rows, self._integer(rows)), target_type
                )
            case "string":
                strings = _promote_type(
                    self._bytes(rows, self._integer(rows)), pa.string()
                )
                self.is_sound[rows[np.array(strings.is_null())]] = False
                return _promote_type(strings, target_type)
        self.is_sound[rows] = False
        return pa.nulls(len(rows), target_type)

    def read_one_of(
        self,
        schemas: list[dict],
        schema_indices: np.ndarray,
        rows: np.ndarray,
        target_type: pa.DataType,
        defaults: Mapping,
    ) -> pa.Array:
        self.is_sound[rows[(schema_indices < 0) | (schema_indices >= len(schemas))]] = (
            False
        )
        schema_indices = np.where(self.is_sound[rows], schema_indices, -1)
        chunks = [
            self.read(schema, rows[schema_indices == index], target_type, defaults)
            for index, schema in enumerate(schemas)
        ]
        values_by_schema = pa.concat_arrays(
            [pa.nulls(np.count_nonzero(schema_indices < 0), target_type), *chunks]
        )
        return values_by_schema.take(
            np.argsort(np.argsort(schema_indices, kind="stable"))
        )

    def _array(
        self, item_schema: dict, rows: np.ndarray, target_type: pa.DataType
    ) -> pa.Array:
        """Read a block-encoded array per row. A negative item count is followed by the block size in bytes."""
        item_type = (
            target_type.value_type if pa.types.is_list(target_type) else _SKIP_TYPE
        )
        fields = item_schema["fields"] if item_schema["type"] == "record" else {}
        bits = [_INTEGER_BITS.get(field["type"]) for field in fields.values()]
        parent_rows = [rows[:0]]
        chunks = [pa.nulls(0, item_type)]
        active_rows = rows
        while len(active_rows):
            counts = self._integer(active_rows)
            size_prefixed_rows = active_rows[counts < 0]
            self.is_sound[size_prefixed_rows[self._integer(size_prefixed_rows) < 0]] = (
                False
            )
            remaining_bytes = self.ends[active_rows] - self.at[active_rows]
            self.is_sound[
                active_rows[(counts > remaining_bytes) | (counts < -remaining_bytes)]
            ] = False
            has_items = self.is_sound[active_rows] & (counts != 0)
            active_rows = active_rows[has_items]
            counts = np.abs(counts[has_items])
            if bits and all(bits):
                # Fast path: integer-only records, such as truck batch lines, are decoded without a per-item loop.
                values = self._integers(
                    active_rows, counts * len(bits), np.tile(bits, counts.sum())
                ).reshape(-1, len(bits))
                parent_rows.append(np.repeat(active_rows, counts))
                chunks.append(
                    _record(
                        dict(zip(fields, map(pa.array, values.T))),
                        len(values),
                        item_type,
                        {},
                    )
                )
                continue
            for index in range(counts.max(initial=0)):
                parent_rows.append(
                    active_rows[(counts > index) & self.is_sound[active_rows]]
                )
                chunks.append(self.read(item_schema, parent_rows[-1], item_type, {}))
        if not pa.types.is_list(target_type):
            return pa.nulls(len(rows), target_type)
        parent_rows = np.concatenate(parent_rows)
        sort_order = np.argsort(parent_rows, kind="stable")
        offsets = np.append(
            np.searchsorted(parent_rows[sort_order], rows), len(parent_rows)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(chunks).take(sort_order), target_type
        )

    def _advance(
        self, rows: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the cursors by ``sizes`` and return their previous offsets and the number of bytes consumed.

        A row whose size is out of bounds is marked invalid and does not advance.
        """
        starts = self.at[rows]
        self.is_sound[rows[(sizes < 0) | (sizes > self.ends[rows] - starts)]] = False
        sizes = np.where(self.is_sound[rows], sizes, 0)
        self.at[rows] = starts + sizes
        return starts, sizes

    def _fixed(self, rows: np.ndarray, size: int) -> np.ndarray:
        starts, _ = self._advance(rows, np.full(len(rows), size))
        return self.data.take(starts[:, None] + np.arange(size), mode="clip")

    def _bytes(self, rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
        starts, sizes = self._advance(rows, sizes)
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        data = self.data[_concat_ranges(starts, sizes)]
        return pa.Array.from_buffers(
            pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        )

    def _integer(self, rows: np.ndarray, bits: int = 64) -> np.ndarray:
        return self._integers(
            rows, np.ones(len(rows), np.int64), np.full(len(rows), bits)
        )

    def _integers(
        self, rows: np.ndarray, counts: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        """Read the next ``counts`` zigzag varints from each row and return them as a flat array in row order."""
        stops = self.stops.take(
            _concat_ranges(self.stops_before[self.at[rows]], counts), mode="clip"
        )
        starts = np.roll(stops + 1, 1)
        last_indices = np.cumsum(counts) - 1
        starts[last_indices + 1 - counts] = self._advance(
            rows, stops[last_indices] + 1 - self.at[rows]
        )[0]
        remaining_bits = bits - 7 * (stops - starts)
        is_overflow = (remaining_bits <= 0) | (
            self.data[stops] >> remaining_bits.clip(0, 7) > 0
        )
        self.is_sound[np.repeat(rows, counts)[is_overflow]] = False
        zigzag = self.data[stops].astype(np.uint64)
        pending = np.flatnonzero((starts < stops) & ~is_overflow)
        while len(pending):
            stops[pending] -= 1
            zigzag[pending] = zigzag[pending] << 7 | self.data[stops[pending]] & 127
            pending = pending[starts[pending] < stops[pending]]
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into a single array."""
    return np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _record(
    fields: Mapping[str, pa.Array],
    num_rows: int,
    target_type: pa.DataType,
    defaults: Mapping,
) -> pa.Array:
    if not pa.types.is_struct(target_type):
        return pa.nulls(num_rows, target_type)
    columns = [
        (
            _promote_type(fields[field.name], field.type)
            if field.name in fields
            else pa.repeat(pa.scalar(defaults.get(field.name), field.type), num_rows)
        )
        for field in target_type
    ]
    return pa.StructArray.from_arrays(columns, fields=list(target_type))


def _promote_type(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast ``values`` to ``target_type``, returning null for incompatible values.

    Integers convert to any numeric type they fit in, floats to doubles, and bytes to and from strings.
    """
    source_type = values.type
    if source_type == target_type or (source_type, target_type) == (
        pa.string(),
        pa.binary(),
    ):
        return values.cast(target_type)
    if pa.types.is_floating(target_type) and (
        pa.types.is_integer(source_type) or pa.types.is_floating(source_type)
    ):
        return values.cast(target_type, safe=False)
    if pa.types.is_integer(source_type) and pa.types.is_integer(target_type):
        narrowed = values.cast(target_type, safe=False)
        return pc.if_else(pc.equal(narrowed, values), narrowed, None)
    if (source_type, target_type) == (pa.binary(), pa.string()):
        return pc.if_else(
            pc.match_substring_regex(values, _UTF8_PATTERN), values, None
        ).cast(target_type)
    return pa.nulls(len(values), target_type)
