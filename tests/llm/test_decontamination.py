"""Test benchmark decontamination against a brute-force search."""

import hashlib
import random
import re
from collections import defaultdict
from unittest import mock

from shelfline.llm import decontamination, queries
from tests import plain
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def _tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def _brute_force_overlaps(docs, items, ngram_size=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = _tokenize(text)
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    for doc_id, text in docs:
        words = _tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def _assert_matches_brute_force(spark, docs, items, **options):
    actual = decontamination.find_contamination(
        documents(spark, docs), documents(spark, items, ITEMS_SCHEMA), **options
    )
    hit_positions_sql = (
        "flatten(transform(hit_spans, span -> sequence(span.start, span.end - 1)))"
    )
    expected = [
        (*row, len(row[2]))
        for row in _brute_force_overlaps(docs, items, options.get("window_words", 10))
    ]
    assert_same_rows(
        actual.selectExpr("doc_id", "n_words", hit_positions_sql, "items", "n_hit"),
        expected,
    )


def test_sample_corpus_matches_brute_force(spark, small_data):
    docs = [(row["doc_id"], row["text"]) for row in plain.read(small_data, "documents")]
    items = [tuple(row.values()) for row in plain.read(small_data, "benchmark")]
    expected = [
        (
            doc_id,
            num_words,
            len(hit_positions),
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            bool(hit_positions),
        )
        for doc_id, num_words, hit_positions, matched_ids in _brute_force_overlaps(
            docs, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, small_data), expected)


def test_edge_cases_match_brute_force(spark):
    item_words = generate_text(1, 30).split()
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (3, "Été"),
        (3, "one, two"),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (None, "no name at all"),
        (6, "la " * 12),
        (6, "la " * 12),
        (7, "a b c d e f g"),
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, " ".join(item_words[:9])),
        (4, "_".join(item_words[:10]).upper()),
        (5, "été ÉTÉ"),
    ]
    docs += [(6, "Été ONE\ttwo")] * 2 + [
        (6, "other text"),
        (None, "no name at all"),
        (None, "la " * 5_000),
    ]
    docs += [
        (7, f"{generate_text(2, 80_000)} {' '.join(item_words)}"),
        (8, "a b c d e f x a b c d e f g"),
        (9, "b c d e f g"),
    ]
    _assert_matches_brute_force(spark, docs, items)


def test_no_false_negatives_with_small_vocabulary_and_saturated_filter(spark):
    rng = random.Random(5)
    docs = [(n, " ".join(rng.choices("abc", k=rng.randrange(40)))) for n in range(150)]
    items = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(4, 12)))) for n in range(12)
    ]
    with mock.patch.object(decontamination, "_MOST_FILTER_CELLS", 1):
        _assert_matches_brute_force(spark, docs, items, window_words=6, shingle_words=2)


def test_empty_benchmark_finds_no_contamination(spark):
    _assert_matches_brute_force(spark, [(1, "some words")], [])
