"""Read and write web pages as dictionary-compressed WARC archives.

An archive (``.warc.zst``) starts with a skippable Zstandard frame that holds a dictionary trained on the records.
Each record is a separate frame, which allows random access by offset while still compressing well. Payloads are
deduplicated: each is stored in one response record, and other pages with that payload get a revisit record for it.
"""

import base64
import hashlib
import io
import math
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    sha2,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.llm.texts import BATCH_BYTES, limit_arrow_batch_size, in_sample
from shelfline.operators.joins import lookup
from shelfline.sources.folders import Folder
from shelfline.sources.scratch import materialize

RECORDS_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, refers_to_id string, "
    "page_id long, url string, captured_at string, payload_digest string, payload binary"
)

_SUFFIX = ".warc.zst"
_SAMPLE_BYTES = 16 << 10
_READ_BYTES = 16 << 10

# Zstandard frames start with a magic number. In skippable frames, including the dictionary frame, a length follows.
_FRAME_HEADER_FORMAT = "<II"
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 32 << 20,
    dictionary_bytes: int = 110 << 10,
    dictionary_records: int = 2_000,
    level: int = 3,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new ``folder``.

    Among identical payloads of at least ``min_revisit_bytes``, the smallest ``page_id`` gets the response record.
    Archives roll over on reaching ``archive_bytes``. The dictionary is trained on prefixes of at most
    ``dictionary_records`` records. Output is staged, so the folder appears only once the write is complete.

    Null html becomes an empty payload, and long payloads are not truncated. A null url is written as ``about:blank``,
    and characters not allowed in a URI are percent-encoded. Null ids sort last, and the url breaks ties. Duplicate
    rows produce duplicate records. Empty input produces no records. Other columns are ignored.
    """
    spark = pages.sparkSession
    if Folder(spark, folder).exists():
        raise FileExistsError(f"{folder} exists already")
    limit_arrow_batch_size(spark)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _mark_revisits(pages, min_revisit_bytes)
    sampled_captures = captures.where(
        in_sample(dictionary_records / max(1, pages.count()), "page_id", "url")
    )
    dictionary = _train_dictionary(
        sampled_captures, date, dictionary_records, dictionary_bytes, level
    )

    def encode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _record(capture, date) for batch in batches for capture in batch.to_pylist()
        )
        for archive in _build_archives(records, dictionary, date, archive_bytes, level):
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    # Spark's text writer writes bytes unchanged to any file system, and commits once per task even with retries.
    # It requires a line separator, so each archive ends with an empty skippable frame, which readers ignore.
    staging_dir = Folder(spark, f"{folder.rstrip('/')}.pending-{uuid.uuid4().hex}")
    writer = (
        captures.mapInArrow(encode_archives, "archive binary")
        .selectExpr("string(archive)")
        .write
    )
    separator = struct.pack(_FRAME_HEADER_FORMAT, _SKIPPABLE_FRAME_MAGIC, 0).decode(
        "ascii"
    )
    writer.option("maxRecordsPerFile", 1).text(
        staging_dir.path, compression="none", lineSep=separator
    )
    for name in staging_dir.names():
        if name.endswith(".txt"):
            (staging_dir / name).rename(
                staging_dir / f"{name.removesuffix('.txt')}{_SUFFIX}"
            )
    staging_dir.rename(Folder(spark, folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record from the archives in ``folder``, with the ``offset`` and ``length`` of its compressed bytes.

    ``payload`` is the body after the HTTP headers. Reading fails if a response payload does not match its digest, or
    if an archive is corrupt or truncated.
    """
    limit_arrow_batch_size(spark)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, length, record in _iter_frames(
                    memoryview(content.as_buffer())
                ):
                    rows.append(
                        {
                            "archive": path,
                            "offset": offset,
                            "length": length,
                            **_parse_record(record),
                        }
                    )
                    buffered_bytes += len(record)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(decode_archives, RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame, **response_columns: Column) -> DataFrame:
    """Return one row per response or revisit, with ``response_columns`` from the record or the response it references.

    Only the requested values are materialized and shuffled, so include ``payload`` only if it is needed.
    """
    response_struct = F.struct(
        *(column.alias(name) for name, column in response_columns.items())
    )
    captures = materialize(
        records.where(col("record_type").isin("response", "revisit")).select(
            "page_id",
            "url",
            "record_type",
            coalesce("refers_to_id", "record_id").alias("response_id"),
            when(col("record_type") == "response", response_struct).alias("response"),
        )
    )
    responses = (
        captures.select("response_id", "response")
        .dropna()
        .dropDuplicates(["response_id"])
    )
    resolved = lookup(captures.drop("response"), responses, ["response_id"], "left")
    return resolved.select("page_id", "url", "record_type", "response.*")


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the pages with ``original`` set on each revisit. Only hashes are shuffled to find duplicate payloads."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    page_key = F.struct(isnull("page_id").alias("is_nameless"), "page_id", "url")
    groups = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = (
        groups.agg(F.min(page_key).alias("original"), count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    joined = lookup(hashed_pages, materialize(duplicates), ["content"], "left")
    return joined.withColumn(
        "original", when(col("original") != page_key, col("original"))
    )


def _train_dictionary(
    sampled_captures: DataFrame,
    date: str,
    max_records: int,
    dictionary_bytes: int,
    level: int,
) -> bytes:
    truncated = sampled_captures.withColumn(
        "payload", substring("payload", 1, _SAMPLE_BYTES)
    )
    sample = (
        truncated.orderBy("content", "page_id", "url")
        .limit(max_records)
        .toArrow()
        .to_pylist()
    )
    records = [
        _build_warcinfo_record(date, b""),
        *(_record(capture, date) for capture in sample),
    ]
    # Dictionary training fails with too few records, so repeat small samples.
    records *= math.ceil(32 / len(records))
    return zstandard.train_dictionary(
        dictionary_bytes, records, k=256, d=8, level=level
    ).as_bytes()


def _build_archives(
    records: Iterator[bytes],
    dictionary: bytes,
    date: str,
    archive_bytes: int,
    level: int,
) -> Iterator[bytes]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    ).compress
    for first_record in records:
        archive = io.BytesIO()
        archive.write(
            struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(dictionary))
            + dictionary
        )
        archive.write(
            compress(_build_warcinfo_record(date, first_record))
            + compress(first_record)
        )
        while archive.tell() < archive_bytes and (record := next(records, None)):
            archive.write(compress(record))
        yield archive.getvalue()


def _compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )


def _build_warcinfo_record(date: str, first_record: bytes) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(_compute_payload_digest(first_record)),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: shelfline\r\nformat: WARC File Format 1.1\r\n"
    )


def _record(capture: dict, date: str) -> bytes:
    payload = capture["payload"]
    original = capture["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(
            capture["page_id"], capture["url"], capture["content"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{_compute_payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], capture["content"], date
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _serialize_record(
        fields, http_header.encode() + (b"" if original else payload)
    )


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, length = struct.unpack_from(_FRAME_HEADER_FORMAT, archive, offset)
        if magic & ~0xF == _SKIPPABLE_FRAME_MAGIC:
            offset += struct.calcsize(_FRAME_HEADER_FORMAT) + length
            if magic == _DICTIONARY_FRAME_MAGIC:
                frame_data = bytes(archive[offset - length : offset])
                dictionary = (
                    zstandard.decompress(frame_data)
                    if frame_data.startswith(zstandard.FRAME_HEADER)
                    else frame_data
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        end = offset
        while not frame_decoder.eof:
            chunk = archive[end : end + _READ_BYTES]
            if not chunk:
                raise ValueError(
                    f"the archive is cut off in the record at offset {offset}"
                )
            parts.append(frame_decoder.decompress(chunk))
            end += len(chunk)
        end -= len(frame_decoder.unused_data)
        yield offset, end - offset, b"".join(parts)
        offset = end


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or len(body) != int(
        fields["content-length"]
    ) + len(_BLANK_LINE):
        raise ValueError("a frame does not hold exactly one WARC record")
    block = body[: -len(_BLANK_LINE)]
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if (
        fields["warc-type"] == "response"
        and algorithm == "sha1"
        and digest != _compute_payload_digest(payload)
    ):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} contradicts its digest"
        )
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_id": fields.get("warc-refers-to"),
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "captured_at": fields["warc-date"],
        "payload_digest": digest or None,
        "payload": payload,
    }
