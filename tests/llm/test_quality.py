"""Tests for quality classifier accuracy on held-out labels and for site-level score shrinkage."""

import numpy as np
import pytest

from shelfline.llm import quality, queries
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "doc_id long, text string, url string"


def test_held_out_accuracy(spark, large_data, tmp_path):
    # The smaller samples have too few labels to learn the rarer toxic words from.
    labels_df = queries.table(spark, large_data, "labels")
    labels_df.where("doc_id % 4 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{large_data}/documents.parquet")
    results_by_id = {
        row.doc_id: row
        for row in queries.document_quality(spark, str(tmp_path)).collect()
    }
    assert len(results_by_id) == queries.table(spark, large_data, "documents").count()
    held_out = collect_sorted_rows(labels_df.where("doc_id % 4 = 0"))
    for expected in (True, False):
        predictions = [
            results_by_id[doc_id].keep
            for doc_id, is_high_quality, is_toxic in held_out
            if bool(is_high_quality and not is_toxic) == expected
        ]
        assert predictions.count(expected) >= 0.9 * len(predictions)


def test_detects_unseen_forms_of_toxic_stem(spark):
    # The toxic words are synthetic, and each word form occurs only once.
    def make_text(doc_id: int) -> str:
        stem = "grmblx" if doc_id % 4 == 0 else generate_text(doc_id, 1)
        return f"{generate_text(doc_id, 80)} {' '.join(stem + generate_text(3 * doc_id + n, 3).replace(' ', '') for n in range(3))}"

    docs_df = documents(
        spark, [(n, make_text(n), None) for n in range(300)], PAGES_SCHEMA
    )
    labels_df = documents(
        spark, [(n, int(n % 4 == 0)) for n in range(200)], "doc_id long, toxic int"
    )
    classifiers = quality.train_classifiers(docs_df, labels_df, ["toxic"])
    scored_df = quality.score_documents(
        docs_df.where("doc_id >= 200"), classifiers, "host", "path"
    )
    assert collect_sorted_rows(scored_df.where("toxic.score >= 0.5"), "doc_id") == [
        (n,) for n in range(200, 300, 4)
    ]


def _make_case_classifier() -> quality.Classifier:
    """Return a classifier that scores lowercase text high and uppercase text low."""
    return quality.Classifier(np.array([5, -5] + [0] * 13), {}, 0, 0)


def test_sparse_site_scores_shrink_towards_parent_scores(spark):
    text_by_site = {
        "good.test/a": "good",
        "good.test/b": "good",
        "good.test/ads": "BAD",
    }
    text_by_site |= {"bad.test/a": "BAD", "bad.test/b": "BAD"}
    rows = [
        (None, text, f"https://www.{site}/{n}")
        for site, text in text_by_site.items()
        for n in range(40)
    ]
    rows += [(None, "good", "http://fine.test/")] * 40 + [
        (None, "BAD", "http://rare.test/a/1")
    ]
    neutral_text_sites = [
        "good.test/a",
        "good.test/new",
        "new.test/a",
        "rare.test/a",
        "good.test/ads",
        "bad.test/a",
    ]
    rows += [
        (n, "evEN", f"http://{site}/x") for n, site in enumerate(neutral_text_sites)
    ]
    pages_df = documents(spark, rows, PAGES_SCHEMA)
    scored_df = quality.score_documents(
        pages_df,
        {"q": _make_case_classifier()},
        quality.extract_host("url"),
        quality.extract_section("url"),
    )
    _, text_scores, scores = zip(
        *collect_sorted_rows(
            scored_df.dropna(subset="doc_id"), "doc_id", "q.text", "q.score"
        )
    )
    assert text_scores == pytest.approx([0.5] * len(neutral_text_sites))
    assert (
        list(scores) == sorted(scores, reverse=True)
        and scores[0] > 0.9 > 0.1 > scores[-2]
    )
    assert scores[2] == pytest.approx(0.5, abs=0.02)


def test_small_site_table_is_broadcast_without_shuffling_documents(spark, capsys):
    pages_df = documents(
        spark,
        [(n, "good", f"http://site{n % 3}.test/") for n in range(60)],
        PAGES_SCHEMA,
    )
    quality.score_documents(
        pages_df, {"q": _make_case_classifier()}, quality.extract_host("url"), "path"
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_edge_case_rows_and_single_class_labels(spark):
    rows = [
        (1, None, None),
        (2, "", "not a url"),
        (None, generate_text(1, 100_000), "http://a.test/"),
        *[(3, "x", None)] * 2,
    ]
    docs_df = documents(spark, rows, PAGES_SCHEMA)
    labels_df = documents(
        spark,
        [(1, 1), (1, 0), (2, None), (None, 0), (3, 1), (99, 0)],
        "doc_id long, quality int",
    )
    classifiers = quality.train_classifiers(docs_df, labels_df)
    scored_df = quality.score_documents(
        docs_df, classifiers, quality.extract_host("url"), "path"
    )
    actual = collect_sorted_rows(scored_df, "doc_id", "quality.score")
    assert actual == [(doc_id, pytest.approx(0.75)) for doc_id in (None, 1, 2, 3, 3)]


def test_empty_tables(spark):
    docs_df = documents(spark, [], PAGES_SCHEMA)
    classifiers = quality.train_classifiers(
        docs_df, documents(spark, [], "doc_id long, quality int")
    )
    assert quality.score_documents(docs_df, classifiers, "host", "path").isEmpty()
