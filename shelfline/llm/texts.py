"""Shared helpers for document operators: tokenization, Arrow batch size limits, row keys and hash-based sampling."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumerics and non-ASCII bytes. Only A to Z are lowercased."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def apply_text_udf(func: Callable[[bytes], object], result_type: str) -> Column:
    """Apply ``func`` to the UTF-8 bytes of the ``text`` column. Nulls are passed as empty bytes."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array([func(text or b"") for text in texts.to_pylist()], arrow_type)

    return scan_texts(col("text").cast("binary"))


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Only rows with the same id and text share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def in_sample(fraction: float, *columns: Column | str) -> Column:
    """Return a predicate sampling about ``fraction`` of the distinct values, deterministic across runs and retries."""
    return pmod(xxhash64(*columns), lit(1 << 52)) < fraction * (1 << 52)
