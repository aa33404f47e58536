"""Tests for SimHash near-duplicate grouping against an all-pairs reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from shelfline.llm import queries, simhash
from shelfline.operators import joins
from shelfline.sources.scratch import materialize
from tests import plain
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows


def _reference_simhash(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def _reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def test_sample_corpus_matches_reference(spark, small_data):
    fingerprints = {
        row["doc_id"]: _reference_simhash(row["text"])
        for row in plain.read(small_data, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = _reference_connected_components(fingerprints, edges)
    assert edges
    assert collect_sorted_rows(queries.near_duplicates(spark, small_data)) == [
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in fingerprints
    ]


@pytest.mark.parametrize(
    "text",
    ["", " \t\n", "One", "a\vB\fc", "É x y z w", "a b " * 3, generate_text(1, 70_000)],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == _reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "crowd", "tile"),
    [(4, 1_000, 1_000), (4, 3, 40), (3, 8, 1_000), (0, 0, 1_000)],
)
def test_spanning_edges_preserve_components_for_joined_and_tiled_buckets(
    spark, distance, crowd, tile
):
    rng = random.Random(distance)
    nodes = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(300 if distance else 10):
        nodes.append(
            rng.choice(nodes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed_nodes = sorted({node - (node >> 63 << 64) for node in nodes})
    reference_edges = [
        (a, b)
        for a, b in combinations(signed_nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    edges_df = simhash.find_spanning_edges(
        spark.createDataFrame(zip(signed_nodes), "node long"), distance, crowd, tile
    )
    assert _reference_connected_components(
        signed_nodes, collect_sorted_rows(edges_df)
    ) == _reference_connected_components(signed_nodes, reference_edges)


def test_deduplication_keeps_one_row_per_group_with_edge_cases(spark):
    long_text = generate_text(1, 20_000)
    rows = [
        (5, long_text),
        (4, f"{long_text} more"),
        (None, long_text),
        (7, None),
        (6, ""),
        (8, " "),
    ]
    rows += [(1, generate_text(2, 50))] * 3 + [
        (1, generate_text(3, 50)),
        (None, generate_text(4, 50)),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (None, generate_text(4, 50)),
        *sorted([(1, generate_text(2, 50)), (1, generate_text(3, 50))]),
        rows[1],
        (6, ""),
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


@pytest.mark.parametrize("crowd", [simhash.HOT_BUCKET_THRESHOLD, 0])
def test_exploded_signatures_are_not_broadcast_even_for_small_input(
    spark, capsys, crowd
):
    nodes_df = materialize(spark.range(200).selectExpr("xxhash64(id) AS node"))
    simhash.find_spanning_edges(nodes_df, 4, crowd).explain()
    broadcasts = re.findall(
        "BroadcastExchange.*?FileScan", capsys.readouterr().out, re.DOTALL
    )
    assert broadcasts and not any("Generate" in subplan for subplan in broadcasts)


def test_deduplication_avoids_broadcast_above_row_threshold(spark, capsys, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    rows = [(n, generate_text(n % 2, 50)) for n in range(6)] * 2
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    deduplicated_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == rows[:2]


def test_component_ids_are_assigned_without_broadcasting_corpus(spark, capsys):
    groups_df = simhash.find_near_duplicate_groups(
        documents(spark, [(n, generate_text(n % 2, 50)) for n in range(6)])
    )
    groups_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (n, n % 2) for n in range(6)
    ]
