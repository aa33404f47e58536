"""Classify the candidate spans of each text and redact those that are PII."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    upper,
)

from shelfline.llm.pii.candidates import KINDS, candidates, extract_features
from shelfline.llm.pii.training import Detector
from shelfline.llm.spans import let, merge_overlapping, replace_spans, running


def find_pii(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add ``pii_spans``: structs with ``kind``, ``start``, ``end`` in code points, ``is_base`` and ``probability``.

    Base spans, which match a kind's standard format and pass its validation, are always kept. Other candidates are
    kept if they meet the detector's threshold and are not contained in another span. Spans may overlap and are sorted
    by kind and start.

    Null and empty texts have no spans, and long texts are not truncated. All rows are kept, including duplicates, and
    no id column is required. An existing ``pii_spans`` column is overwritten.
    """
    return _unpack_rows_with_column(
        _with_spans(documents, detector), "pii_spans", col("spans")
    )


def redact_pii(documents: DataFrame, detector: Detector) -> DataFrame:
    """Replace the spans that ``find_pii`` detects in ``text`` with markers such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's marker. Null texts stay null, and other columns are unchanged.
    """
    merged = merge_overlapping(
        _sort_spans(col("spans"), lambda span: (span["start"], -span["end"]))
    )
    redacted = replace_spans(
        make_valid_utf8("row.text"), merged, _build_redaction_marker
    )
    return _unpack_rows_with_column(_with_spans(documents, detector), "text", redacted)


def _unpack_rows_with_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Set the field ``name`` to ``value`` in the ``row`` struct and expand the struct into columns.

    Using a generator expression stops Spark from re-evaluating the detection in downstream filters.
    """
    return df.select(inline_outer(array(col("row").withField(name, value))))


def _build_redaction_marker(span: Column) -> Column:
    return concat(lit("["), upper(span["kind"]), lit("]"))


def _with_spans(documents: DataFrame, detector: Detector) -> DataFrame:
    """Return the detected ``spans``, with the input columns nested in a ``row`` struct to avoid name collisions."""
    thresholds = ", ".join(
        f"'{kind}', {threshold}D" for kind, threshold in detector.thresholds.items()
    )
    scored = f"struct(c.kind, c.start, c.end, c.is_base, {detector.probability} AS probability)"
    is_selected = f"c.is_base OR c.probability >= map({thresholds})[c.kind]"
    return (
        documents.select(
            struct("*").alias("row"), candidates(make_valid_utf8("text")).alias("spans")
        )
        .withColumn("spans", extract_features("spans"))
        .withColumn(
            "spans",
            expr(f"filter(transform(spans, c -> {scored}), c -> {is_selected})"),
        )
        .withColumn("spans", _sort_by_kind(_drop_contained_spans(col("spans"))))
    )


def _sort_spans(spans: Column, key: Callable[[Column], tuple[Column, ...]]) -> Column:
    return sort_array(
        transform(spans, lambda span: struct(*key(span), span.alias("span")))
    )["span"]


def _drop_contained_spans(spans: Column) -> Column:
    def drop_contained(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, i: span["is_base"]
            | (i == 0)
            | (span["end"] > get(max_ends, i - 1)),
        )

    sorted_spans = _sort_spans(
        spans, lambda span: (span["start"], -span["end"], ~span["is_base"])
    )
    return let(
        sorted_spans,
        lambda ordered: let(
            running(ordered["end"], greatest),
            lambda max_ends: drop_contained(ordered, max_ends),
        ),
    )


def _sort_by_kind(spans: Column) -> Column:
    return _sort_spans(
        spans, lambda span: (array_position(lit(KINDS), span["kind"]), span["start"])
    )
