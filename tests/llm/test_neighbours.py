"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from shelfline.llm import neighbours, queries
from shelfline.llm.hnsw import Graph
from tests import plain
from tests.llm.support import documents
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_exact_scores_on_sample_data(spark, large_data):
    rows = plain.read(large_data, "embeddings")
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows])
    scores = {
        query_id: dict(zip(ids, vectors @ vectors[i]))
        for i, query_id in enumerate(ids)
        if query_id % 20 == 0
    }
    expected_pairs = {
        (q, n)
        for q, query_scores in scores.items()
        for n in sorted(query_scores.keys() - {q}, key=query_scores.get, reverse=True)[
            :20
        ]
    }
    actual = collect_sorted_rows(queries.embedding_neighbours(spark, large_data))
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in scores for rank in range(1, 21)
    ]
    assert [score for *_, score in actual] == pytest.approx(
        [scores[q][n] for q, _, n, _ in actual], abs=1e-12
    )
    assert len(
        expected_pairs
        & {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in actual}
    ) >= 0.95 * len(expected_pairs)


@pytest.mark.parametrize("shape", ["sphere", "clusters", "uneven lengths", "outliers"])
def test_recall_when_graph_is_much_larger_than_beam_width(shape):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3_100, 48))
    if shape == "clusters":
        points += 6 * rng.normal(size=(20, 48))[rng.integers(20, size=len(points))]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if shape == "uneven lengths":
        points *= rng.lognormal(0, 0.5, size=(len(points), 1))
    if shape == "outliers":
        points[[500, 1_500, 2_500]] *= [[1e30], [1e-30], [1e200]]
    query_vectors = points[:100]
    index_vectors = points[100:]
    built_graph = Graph.build(index_vectors, 16, 80)
    graph = Graph.restore(
        index_vectors,
        [len(layer) for layer in built_graph.layers],
        built_graph.flat_neighbours(),
    )
    pairs = zip(
        graph.search(query_vectors, 160)[:, :20],
        np.argsort(-query_vectors @ index_vectors.T)[:, :20],
    )
    assert (
        len(graph.layers) == 3
        and np.mean([len(set(actual) & set(expected)) for actual, expected in pairs])
        >= 19
    )


def test_invalid_vectors_ties_and_heavily_duplicated_vector(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [math.nan, 9.0],
        [math.inf, 9.0],
    ]
    rows = (
        [(n, [1.0, 0.0]) for n in range(100, 700)]
        + list(enumerate(invalid_vectors, start=10))
        + [(None, [9.0, 9.0])]
    )
    rows += [
        (1, [2.0]),
        (2, [0.5, 3.0, 4.0]),
        (2, [0.5, 3.0, 4.0]),
        (3, [-1.0, 1.0]),
        (3, [-5.0, 1.0]),
    ]
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    index = neighbours.build_index(vectors_df, min_shards=3)
    neighbours_df = neighbours.find_nearest_neighbours(
        index, vectors_df.where("vec_id BETWEEN 2 AND 100"), count=3, block_rows=2
    )
    assert collect_sorted_rows(neighbours_df) == [
        *[(2, 1, 3, 2.5), (2, 2, 1, 1.0), (2, 3, 100, 0.5)],
        *[(3, 1, 2, 2.5), (3, 2, 100, -1.0), (3, 3, 101, -1.0)],
        *[(100, 1, 1, 2.0), (100, 2, 101, 1.0), (100, 3, 102, 1.0)],
    ]


@pytest.mark.parametrize("size", [0, 15])
def test_small_index_returns_all_candidates(spark, size):
    vectors_df = documents(
        spark, [(n, [math.cos(n), math.sin(n)]) for n in range(size)], VECTORS_SCHEMA
    )
    neighbours_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors_df, min_shards=1), vectors_df
    )
    assert neighbours_df.count() == size * (size - 1)
