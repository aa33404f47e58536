"""Convert between typed tables and the logs of framed Avro records exchanged by the retail chain's services."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    format_string,
    lit,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfline import schemas
from shelfline.functions import avro_encoding as avro
from shelfline.functions.avro_decoding import decode_avro
from shelfline.operators.evaluation import repartition_small_input


@dataclass(frozen=True)
class Field:
    """A column, its wire name and type, and the default used when the writer schema lacks it."""

    column: str
    wire_name: str
    wire_type: str
    default: object = None


@dataclass(frozen=True)
class Topic:
    """A topic's reader schema and the id under which that schema is registered.

    Frames are exported from a log of ``log_schema``, keyed by its column ``key``, and imported into ``table``.
    """

    name: str
    table: str
    log_schema: str
    schema_id: int
    key: str
    fields: Sequence[Field]

    @property
    def wire_schema(self) -> str:
        return f"struct<{', '.join(f'{field.wire_name}: {field.wire_type}' for field in self.fields)}>"

    @property
    def table_schema(self) -> str:
        columns = (f"{field.column} {_column_type(field)}" for field in self.fields)
        return f"seq bigint, ts timestamp_ntz, record_key string, {', '.join(columns)}"


# Record schemas of the four topics. Field names, types, order and defaults match the services' definitions.
_LINES_TYPE = "array<struct<productId: bigint, quantity: int>>"
_ID_FIELD_WITH_DEFAULT = Field("id", "id", "string", schemas.DEFAULT_ID)
_ORDER_FIELDS = (
    Field("shop_id", "shopId", "bigint"),
    Field("product_id", "productId", "bigint"),
    Field("quantity", "quantity", "int"),
)
_SALE_FIELDS = (
    Field("id", "id", "string"),
    *_ORDER_FIELDS,
    Field("price", "price", "double"),
)
_BATCH_FIELDS = (
    _ID_FIELD_WITH_DEFAULT,
    Field("shop_id", "shopId", "bigint", schemas.DEFAULT_SHOP_ID),
    Field("product_quantities", "productQuantities", _LINES_TYPE, ()),
)
_COUNT_FIELDS = (
    Field("word", "word", "string"),
    Field("word_count", "count", "bigint"),
)

SALES = Topic("transactions", "sales", schemas.SALES, 11, "id", _SALE_FIELDS)
ORDERS = Topic(
    "delivery",
    "orders",
    schemas.ORDERS,
    21,
    "id",
    (_ID_FIELD_WITH_DEFAULT, *_ORDER_FIELDS),
)
BATCHES = Topic(
    "delivery-batch", "batches", schemas.BATCHES, 31, "shop_id", _BATCH_FIELDS
)
WORD_COUNTS = Topic(
    "word-counts", "word_counts", schemas.COUNT_CHANGELOG, 14, "word", _COUNT_FIELDS
)
TOPICS = {topic.name: topic for topic in (SALES, ORDERS, BATCHES, WORD_COUNTS)}

_FRAME_COLUMNS = ["seq", "topic", "ts", "record_key", "frame"]
_BODY = f"substr(frame, {avro.HEADER_BYTES + 1})"


def get_topic(name: str, key: str | None = None) -> Topic:
    """Look up a topic by name, optionally overriding its ``key`` column."""
    if name not in TOPICS:
        raise ValueError(f"there is no topic {name!r}; choose from {', '.join(TOPICS)}")
    return replace(TOPICS[name], key=key or TOPICS[name].key)


def encode_key() -> Column:
    """Serialize a frame's key: eight big-endian bytes for a batch's shop id, otherwise UTF-8 text."""
    numeric_key = f"if(topic = '{BATCHES.name}', try_cast(record_key AS bigint), NULL)"
    return expr(
        f"coalesce(unhex(lpad(hex({numeric_key}), 16, '0')), binary(record_key))"
    )


def decode_key(key: str) -> Column:
    """Deserialize a binary key into its ``record_key``."""
    halves = [
        f"bigint(conv(hex(substr({key}, {start}, 4)), 16, 10))" for start in (1, 5)
    ]
    numeric_key = f"shiftleft({halves[0]}, 32) | {halves[1]}"
    return expr(
        f"if(topic = '{BATCHES.name}' AND length({key}) = 8, string({numeric_key}), string({key}))"
    )


def _column_type(field: Field) -> str:
    return (
        schemas.PRODUCT_QUANTITIES
        if field.wire_type == _LINES_TYPE
        else field.wire_type
    )


def _is_complete_sql(field: Field, value: str) -> str:
    """Build a SQL predicate that checks whether ``value`` fits the field's non-nullable wire type."""
    if field.wire_type == _LINES_TYPE:
        is_valid_line = (
            "line.product_id IS NOT NULL AND try_cast(line.quantity AS int) IS NOT NULL"
        )
        return f"forall({value}, line -> {is_valid_line}) IS TRUE"
    return f"try_cast({value} AS {field.wire_type}) IS NOT NULL"


def _field_value_sql(topic: Topic, field: Field) -> str:
    """Build a SQL expression that extracts a field from a decoded record."""
    return f"cast(record.`{topic.name}`.{field.wire_name} AS {_column_type(field)})"


def decode_frames(
    frames: DataFrame, writer_schemas: DataFrame, topics: Sequence[Topic] = ()
) -> DataFrame:
    """Add ``schema_id`` and ``status`` to each frame, and decode those in ``topics`` for ``extract_typed_records``.

    The status is the first match among ``tombstone``, ``bad_header``, ``unknown_schema``, ``bad_body``
    and ``ok``. All topics and schema versions are decoded in one pass.
    """
    has_header = f"length(frame) >= {avro.HEADER_BYTES} AND startswith(frame, X'{avro.MAGIC_BYTE.hex()}')"
    schema_id = expr(
        f"if({has_header}, bigint(conv(hex(substr(frame, 2, 4)), 16, 10)), -1)"
    )
    # A single-field record has the same encoding as its field, so wrapping gives each topic its own output field.
    wrapper = '{"type": "record", "fields": [{"type": %s, %s]}'
    field_name = substr(to_json(struct(col("topic").alias("name"))), lit(2))
    wrapped_schemas = writer_schemas.select(
        "topic",
        "schema_id",
        format_string(wrapper, "schema_json", field_name).alias("writer"),
    )
    reader_fields = [f"`{topic.name}` {topic.wire_schema}" for topic in topics]
    defaults = {
        topic.name: {field.wire_name: field.default for field in topic.fields}
        for topic in topics
    }
    record = decode_avro(
        expr(_BODY),
        col("writer"),
        ", ".join(reader_fields) or "_unread boolean",
        defaults,
    )
    status = """CASE
        WHEN frame IS NULL THEN 'tombstone'
        WHEN schema_id < 0 THEN 'bad_header'
        WHEN writer IS NULL THEN 'unknown_schema'
        WHEN record IS NULL THEN 'bad_body'
        ELSE 'ok'
    END"""
    return (
        frames.withColumn("schema_id", schema_id)
        .join(wrapped_schemas, ["topic", "schema_id"], "left")
        .withColumn("record", record)
        .select(*_FRAME_COLUMNS, "schema_id", expr(status).alias("status"), "record")
    )


def decode_current_record(topic: Topic) -> Column:
    """Decode a ``frame`` written with the topic's current schema, as produced by this library."""

    def to_avro_type(data_type: DataType) -> str | dict:
        if isinstance(data_type, StructType):
            fields = [
                {"name": field.name, "type": to_avro_type(field.dataType)}
                for field in data_type
            ]
            return {"type": "record", "fields": fields}
        if isinstance(data_type, ArrayType):
            return {"type": "array", "items": to_avro_type(data_type.elementType)}
        return data_type.simpleString().replace("bigint", "long")

    writer_schema = json.dumps(to_avro_type(StructType.fromDDL(topic.wire_schema)))
    return decode_avro(expr(_BODY), lit(writer_schema), topic.wire_schema)


def _is_readable(topic: Topic) -> Column:
    field_checks = (
        _is_complete_sql(field, _field_value_sql(topic, field))
        for field in topic.fields
    )
    return expr(
        f"topic = '{topic.name}' AND record.`{topic.name}` IS NOT NULL AND {' AND '.join(field_checks)}"
    )


def extract_typed_records(
    decoded: DataFrame, topic: Topic, *passthrough_cols: str
) -> DataFrame:
    """Extract a topic's valid records, with defaults for fields missing from the writer schema."""
    values = (
        f"{_field_value_sql(topic, field)} AS {field.column}" for field in topic.fields
    )
    valid = decoded.where("status = 'ok'").where(_is_readable(topic))
    return valid.selectExpr("seq", "ts", "record_key", *values, *passthrough_cols)


def bad_frames(decoded: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Return frames that yield no valid record for any of ``topics``, with their raw bytes and a ``reason``."""
    reason = when(col("status") != "ok", col("status"))
    for topic in topics:
        reason = reason.when(
            col("topic") == topic.name, when(~_is_readable(topic), "missing_field")
        )
    validated = decoded.select(
        *_FRAME_COLUMNS, reason.otherwise("unknown_topic").alias("reason")
    )
    return validated.where("reason IS NOT NULL")


def audit_frames(frames: DataFrame, writer_schemas: DataFrame) -> DataFrame:
    """Count deduplicated frames and their bytes per topic, schema and status."""
    return (
        decode_frames(frames.distinct(), writer_schemas)
        .groupBy("topic", "schema_id", "status")
        .agg(
            expr("count(*) AS frame_count"),
            expr("zeroifnull(sum(length(frame))) AS byte_count"),
        )
    )


def _encode_field_sql(field: Field) -> str:
    def encode_line_hex(line: str) -> str:
        return avro.encode_record_hex(
            avro.long_hex(f"{line}.product_id"), avro.long_hex(f"{line}.quantity")
        )

    if field.wire_type == _LINES_TYPE:
        return avro.encode_array_hex(field.column, encode_line_hex)
    encoders = {"string": avro.string_hex, "double": avro.double_hex}
    return encoders.get(field.wire_type, avro.long_hex)(field.column)


def _with_encodable_flag(records: DataFrame, topic: Topic) -> DataFrame:
    filled_cols = {
        field.column: coalesce(
            field.column,
            array() if field.wire_type == _LINES_TYPE else lit(field.default),
        )
        for field in topic.fields
    }
    is_encodable = " AND ".join(
        _is_complete_sql(field, field.column) for field in topic.fields
    )
    return records.withColumns(filled_cols).withColumn("fits", expr(is_encodable))


def encode_frames(
    records: DataFrame,
    topic: Topic,
    schema_id: int | None = None,
    *passthrough_cols: str,
) -> DataFrame:
    """Encode records that conform to the topic's schema as a keyed log of frames, keeping ``passthrough_cols``."""
    frame = avro.frame(
        topic.schema_id if schema_id is None else schema_id,
        *map(_encode_field_sql, topic.fields),
    )
    encodable = repartition_small_input(
        _with_encodable_flag(records, topic).where("fits")
    )
    frame_cols = {
        "topic": lit(topic.name),
        "record_key": col(topic.key).cast("string"),
        "frame": frame,
    }
    return encodable.withColumns(frame_cols).select(*_FRAME_COLUMNS, *passthrough_cols)


def unencodable_records(records: DataFrame, topic: Topic) -> DataFrame:
    """Return records that cannot be encoded because of a null with no default or a numeric overflow."""
    rejected = _with_encodable_flag(records, topic).where("NOT fits")
    return rejected.select(*records.columns, lit("does_not_fit_schema").alias("reason"))


def is_tombstone(topics: Iterable[Topic]) -> Column:
    return col("topic").isin([topic.name for topic in topics]) & col("frame").isNull()


def migrate_decoded_frames(
    decoded: DataFrame, schema_ids: Mapping[Topic, int]
) -> DataFrame:
    """Re-encode valid frames with their topic's schema, recording ``source_schema_id``. Tombstones pass through."""
    with_source_id = decoded.withColumn(
        "source_schema_id", when(col("status") == "ok", col("schema_id"))
    )
    parts = [
        with_source_id.where(is_tombstone(schema_ids)).select(
            *_FRAME_COLUMNS, "source_schema_id"
        )
    ]
    for topic, schema_id in schema_ids.items():
        records = extract_typed_records(with_source_id, topic, "source_schema_id")
        parts.append(
            encode_frames(
                records, replace(topic, key="record_key"), schema_id, "source_schema_id"
            )
        )
    return reduce(DataFrame.unionByName, parts)
