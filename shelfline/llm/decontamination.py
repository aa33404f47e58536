"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

A *window* is a word n-gram of a benchmark item. A text can contain a window only if it contains all its shingles, so
with shingles ordered by frequency the prefix filter needs only the rarest one. That shingle is the join key; length
and position filters prune most candidate pairs, and the rest are verified word by word.

The corpus is read once and never shuffled. A size-capped Bloom filter reduces each text to the candidate *passages*
that benchmark shingles could cover, and passages are deduplicated across documents before the join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
)

from shelfline.llm.spans import merge_overlapping
from shelfline.llm.texts import apply_text_udf, row_key, tokenize_words
from shelfline.operators.joins import lookup
from shelfline.sources.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5

# Caps the Bloom filter at 32 MB. If a benchmark saturates it, more false positives reach the exact join.
_MOST_FILTER_CELLS = 1 << 22

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """A blocked Bloom filter where each shingle sets three bits in one cell. Short items add narrower shingles."""

    cells: np.ndarray
    widths: Sequence[int]
    shortest_window: int

    def probes(
        self, words: list[bytes]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shingle width with the cell index and bit mask of the shingle at every position."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingle_hashes = np.zeros(len(words) + 1, np.uint64)
        for width in range(1, min(max(self.widths, default=0), len(words)) + 1):
            shingle_hashes = shingle_hashes[:-1] * _MIX + word_hashes[width - 1 :]
            if width in self.widths:
                masks = (
                    1 << (shingle_hashes >> 58)
                    | 1 << (shingle_hashes >> 52 & 63)
                    | 1 << (shingle_hashes >> 46 & 63)
                )
                yield width, shingle_hashes >> 24 & len(self.cells) - 1, masks.view(
                    np.int64
                )

    def entry(self, shingle: bytes) -> tuple[int, int]:
        *_, (_, cell_indices, masks) = self.probes(tokenize_words(shingle))
        return cell_indices.item(), masks.item()

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, bytes]]]:
        """Return the word count and the passages covered by matching shingles that are long enough for a window."""
        words = tokenize_words(text)
        is_covered = np.zeros(len(words) + 2, bool)
        for width, cell_indices, masks in self.probes(words):
            match_positions = np.flatnonzero(self.cells[cell_indices] & masks == masks)
            is_covered[match_positions[:, None] + np.arange(1, width + 1)] = True
        spans = (
            np.flatnonzero(is_covered[1:] != is_covered[:-1]).reshape(-1, 2).tolist()
        )
        candidate_spans = (
            span for span in spans if span[1] - span[0] >= self.shortest_window
        )
        return len(words), [
            (start, b" ".join(words[start:end])) for start, end in candidate_spans
        ]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Find overlaps with ``benchmark`` (``item_id``, ``text``) for each row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (the number of words covered by a matching window),
    ``hit_spans`` as word offsets, and the ids of the matched ``items`` as sorted strings. An item shorter than
    ``window_words`` words forms a single window. ``shingle_words`` affects performance only, not the result.

    Null and empty texts have zero words, and long texts are not truncated. Duplicate rows and null ids are processed
    like any other row. Items that share an id count as one; an item with a null id produces hits but is not listed.
    An empty benchmark produces no hits, and an empty corpus returns no rows. Other columns are ignored.
    """
    if min(window_words, shingle_words) < 1:
        raise ValueError("windows and shingles need at least one word")
    windows_df = materialize(_build_benchmark_windows(benchmark, window_words))
    shingles_df = _extract_window_shingles(windows_df, shingle_words)
    bloom_filter = _build_bloom_filter(shingles_df, shingle_words)
    scan_col = apply_text_udf(
        bloom_filter.scan,
        "n_words bigint, passages array<struct<first_word: int, passage: binary>>",
    )
    scanned_df = materialize(
        documents.select(row_key().alias("key"), scan_col.alias("scan")).select(
            "key", "scan.*"
        )
    )

    occurrences_df = scanned_df.select("key", inline("passages")).withColumn(
        "passage_id", unhex(sha2("passage", 256))
    )
    passages_df = materialize(
        occurrences_df.groupBy("passage_id", "passage").agg(count("*").alias("copies"))
    )
    postings_df = _build_postings(passages_df, bloom_filter.widths, window_words)
    matches_df = _find_window_matches(
        postings_df, _select_rarest_shingles(shingles_df, postings_df)
    )
    hits_df = _aggregate_document_hits(
        occurrences_df.drop("passage").distinct(),
        _aggregate_passage_hits(matches_df, windows_df),
    )
    spans = coalesce("hit_spans", array())
    return lookup(scanned_df.drop("passages"), hits_df, ["key"], "left").select(
        "key.*",
        "n_words",
        aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_hit"),
        spans.alias("hit_spans"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain a benchmark window. Preserves all columns, duplicate rows and null texts."""
    contaminated_df = find_contamination(documents, benchmark, window_words).where(
        "n_hit > 0"
    )
    contaminated_keys_df = materialize(
        contaminated_df.select(struct("doc_id", "text_hash").alias("key")).distinct()
    )
    return documents.join(
        contaminated_keys_df, row_key() == contaminated_keys_df["key"], "left_anti"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    normalized_text = apply_text_udf(
        lambda text: b" ".join(tokenize_words(text)), "binary"
    ).cast("string")
    return (
        benchmark.select(
            col("item_id").cast("string"),
            array_remove(split(normalized_text, " "), "").alias("words"),
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS first",
        )
        .select("item_id", F.slice("words", "first", window_words).alias("window"))
        .where("size(window) > 0")
        .distinct()
    )


def _extract_window_shingles(windows_df: DataFrame, shingle_words: int) -> DataFrame:
    offsets_sql = (
        f"explode(sequence(0, greatest(size(window) - {shingle_words}, 0))) AS offset"
    )
    shingle = expr(f"array_join(slice(window, offset + 1, {shingle_words}), ' ')")
    return (
        windows_df.select("window")
        .distinct()
        .selectExpr("window", offsets_sql)
        .withColumn("shingle", shingle)
    )


def _build_bloom_filter(
    shingles_df: DataFrame, shingle_words: int
) -> _ShingleBloomFilter:
    counts_by_window_length = dict(
        shingles_df.groupBy(size("window")).count().collect()
    )
    cells = np.zeros(
        min(
            _MOST_FILTER_CELLS, 1 << sum(counts_by_window_length.values()).bit_length()
        ),
        np.int64,
    )
    widths = sorted({min(length, shingle_words) for length in counts_by_window_length})
    bloom_filter = _ShingleBloomFilter(
        cells, widths, min(counts_by_window_length, default=1)
    )
    entry_col = apply_text_udf(bloom_filter.entry, "cell int, bits bigint").alias(
        "entry"
    )
    entries_df = shingles_df.selectExpr("shingle AS text").distinct().select(entry_col)
    cell_masks = (
        entries_df.groupBy("entry.cell")
        .agg(bit_or("entry.bits").alias("bits"))
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bloom_filter


def _build_postings(
    passages_df: DataFrame, widths: Sequence[int], window_words: int
) -> DataFrame:
    """Explode passages into shingles, each with the context words (``around``) that a window could span."""
    return (
        passages_df.selectExpr(
            "passage_id", "copies", "split(string(passage), ' ') AS words"
        )
        .withColumn("width", explode(lit(list(widths)).cast("array<int>")))
        .selectExpr("*", "explode(sequence(0, size(words) - 1)) AS position")
        .where("position + width <= size(words)")
        .withColumn("lead", expr(f"least(position, {window_words} - width)"))
        .selectExpr(
            "passage_id",
            "copies",
            "position",
            "lead",
            "array_join(slice(words, position + 1, width), ' ') AS shingle",
            f"slice(words, position - lead + 1, lead + {window_words}) AS around",
        )
    )


def _select_rarest_shingles(
    shingles_df: DataFrame, postings_df: DataFrame
) -> DataFrame:
    """Select each window's prefix: its least frequent shingle in the corpus, breaking ties by benchmark frequency."""
    counts_df = postings_df.selectExpr("shingle", "copies", "0 AS windows").union(
        shingles_df.selectExpr("shingle", "0", "1")
    )
    frequencies_df = counts_df.groupBy("shingle").agg(
        F.sum("copies").alias("in_corpus"), F.sum("windows").alias("in_benchmark")
    )
    rarest = F.min(struct("in_corpus", "in_benchmark", "shingle", "offset")).alias(
        "rarest"
    )
    prefixes_df = (
        lookup(shingles_df, frequencies_df, ["shingle"]).groupBy("window").agg(rarest)
    )
    return prefixes_df.where("rarest.in_corpus > 0").select(
        "window", "rarest.shingle", "rarest.offset"
    )


def _find_window_matches(postings_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    start_in_bounds = col("offset") <= col("lead")
    end_in_bounds = col("lead") - col("offset") + size("window") <= size("around")
    is_exact_match = F.slice(
        "around", col("lead") - col("offset") + 1, size("window")
    ) == col("window")
    matches_df = postings_df.join(prefixes_df, "shingle").where(
        when(start_in_bounds & end_in_bounds, is_exact_match)
    )
    start = col("position") - col("offset")
    span = struct(start.alias("start"), (start + size("window")).alias("end"))
    return matches_df.select("passage_id", "window", span.alias("span"))


def _aggregate_passage_hits(matches_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Aggregate each passage's spans and items separately to avoid join fan-out when many items share a window."""
    materialized_df = materialize(matches_df)
    spans_df = materialized_df.groupBy("passage_id").agg(
        merge_overlapping(sort_array(collect_list("span"))).alias("spans")
    )
    matched_items_df = (
        materialized_df.select("passage_id", "window")
        .distinct()
        .transform(lookup, windows_df, ["window"])
    )
    return spans_df.join(
        matched_items_df.groupBy("passage_id").agg(
            collect_set("item_id").alias("items")
        ),
        "passage_id",
    )


def _aggregate_document_hits(
    occurrences_df: DataFrame, passage_hits_df: DataFrame
) -> DataFrame:
    document_spans = expr(
        "transform(spans, span -> (span.start + first_word AS start, span.end + first_word AS end))"
    )
    return (
        lookup(occurrences_df, passage_hits_df, ["passage_id"])
        .groupBy("key")
        .agg(
            sort_array(flatten(collect_list(document_spans))).alias("hit_spans"),
            sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
        )
    )
