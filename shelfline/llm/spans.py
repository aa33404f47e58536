"""Column expressions over arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``.

They operate within a single row, and their cost stays near linear even for long texts with many spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

_CHUNK_SIZE = 1_024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how many times ``body`` references it."""
    return transform(array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-negative integer array, using a prefix scan with a doubling stride."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        )

    return let(values, scan)


def merge_overlapping(spans: Column) -> Column:
    """Merge overlapping spans, which must be sorted by start. Other fields come from the first span of each merge."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda span, i: (i == 0) | (span["start"] >= get(max_ends, i - 1)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: coalesce(
                get(sorted_spans, i + 1)["start"] >= end, lit(True)
            ),
        )
        return zip_with(first_spans, ends, lambda span, end: span.withField("end", end))

    return let(
        spans,
        lambda arr: let(
            running(arr["end"], greatest), lambda max_ends: merge(arr, max_ends)
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace sorted, non-overlapping spans of ``text``, given as code point offsets.

    ``substr`` scans a string from its start, so the unchanged parts are extracted from short chunks of the text.
    """

    def slice_text(chunks: Column, start: Column, end: Column) -> Column:
        first = (start / _CHUNK_SIZE).cast("int")
        last = (end / _CHUNK_SIZE).cast("int")
        return array_join(F.slice(chunks, first + 1, last - first + 1), "").substr(
            start % _CHUNK_SIZE + 1, end - start
        )

    def rebuild_text(sorted_spans: Column, chunks: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(sorted_spans, i - 1)["end"], lit(0))
            return concat(
                slice_text(chunks, prev_end, span["start"]), replacement(span)
            )

        suffix = slice_text(chunks, element_at(sorted_spans, -1)["end"], length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def replace(sorted_spans: Column) -> Column:
        chunked = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
        return when(
            size(sorted_spans) > 0,
            let(chunked, lambda chunks: rebuild_text(sorted_spans, chunks)),
        ).otherwise(text)

    return let(spans, replace)
