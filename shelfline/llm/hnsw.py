"""Per-shard hierarchical navigable small world (HNSW) graph for inner product search (Malkov and Yashunin, 2018).

Nodes are numbered from the top level down, so node 0 is the entry point and each layer holds a prefix of the node IDs.
A layer is a matrix of neighbour IDs, padded with -1. Searches and insertions traverse the graph in vectorized batches.
"""

from dataclasses import dataclass

import numpy as np

_NO_NODE = -1
_SEARCH_BATCH_SIZE = 256
_BACKLINK_BATCH_SIZE = 4
_PAIR_BATCH_SIZE = 1_024

# Each search step expands enough nodes to process a full beam in roughly this many steps.
_STEPS_PER_BEAM = 24

# Vectors are scaled by the median magnitude, and outliers are scaled down to this limit, so products fit in float32.
_MAX_COMPONENT_VALUE = 1e15

# A beam entry is packed into an int64 that sorts nearest first: the score, then the node ID, then an "expanded" bit.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, max_links: int, beam_width: int) -> "Graph":
        """Build a graph from distinct, randomly ordered vectors. Each layer has 1/``max_links`` of the nodes below."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * max_links:
            layer_sizes.append(layer_sizes[-1] // max_links)
        graph = cls.restore(
            vectors,
            layer_sizes,
            np.full(
                max_links * (sum(layer_sizes) + layer_sizes[0]), _NO_NODE, np.int32
            ),
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            # Nodes in the same batch cannot link to each other, so keep each batch small relative to the graph.
            batch_size = min(
                1 + num_inserted // 8, _SEARCH_BATCH_SIZE, len(vectors) - num_inserted
            )
            graph._insert(
                np.arange(num_inserted, num_inserted + batch_size),
                max_links,
                beam_width,
            )
            num_inserted += batch_size
        return graph

    @classmethod
    def restore(
        cls, vectors: np.ndarray, layer_sizes: list[int], neighbours: np.ndarray
    ) -> "Graph":
        """Restore a graph whose layers are views of a flat neighbour array. The bottom layer has twice the degree."""
        max_links = len(neighbours) // (sum(layer_sizes) + layer_sizes[0])
        flat_layers = np.split(
            neighbours,
            max_links * (np.cumsum(layer_sizes[:-1], dtype=np.int64) + layer_sizes[0]),
        )
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        scaled_vectors = (
            vectors / np.maximum(np.median(max_abs), max_abs / _MAX_COMPONENT_VALUE)
        ).astype(np.float32)
        return cls(
            scaled_vectors,
            [
                flat_layer.reshape(size, -1)
                for flat_layer, size in zip(flat_layers, layer_sizes)
            ],
        )

    def flat_neighbours(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` approximate nearest neighbours per query, sorted nearest first and padded with -1."""
        max_abs = np.abs(queries).max(axis=1, keepdims=True)
        queries = (queries / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)
        candidates = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            layer = self.layers[level]
            candidates = self._search_layer(
                layer, queries, candidates, layer.shape[1] // 2 if level else beam_width
            )
        return candidates

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search on one layer. Each step expands the nearest few unexpanded nodes in each beam."""
        # One flag per query and node, plus a sentinel column for the -1 padding.
        unvisited = np.ones((len(queries), len(layer) + 1), bool)
        unvisited[:, _NO_NODE] = False
        beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
        active_queries = np.arange(len(queries))
        frontier = entry_points[:, None]
        while len(active_queries):
            flat_indices = frontier + unvisited.shape[1] * active_queries[:, None, None]
            is_new = np.empty(frontier.shape, bool)
            for i in range(frontier.shape[1]):
                is_new[:, i] = unvisited.take(flat_indices[:, i])
                unvisited.put(flat_indices[:, i], False)
            new_indices = np.flatnonzero(is_new)
            new_entries = np.full((len(active_queries), frontier[0].size), _EMPTY_SLOT)
            new_entries.put(
                new_indices,
                self._scored(
                    frontier.take(new_indices),
                    queries,
                    active_queries[new_indices // new_entries.shape[1]],
                ),
            )

            top_entries = np.sort(
                np.hstack([beams[active_queries], new_entries]), axis=1
            )[:, :beam_width]
            slots_to_expand = np.argsort(
                (top_entries & 1).astype(bool), axis=1, kind="stable"
            )[:, : 1 + beam_width // _STEPS_PER_BEAM]
            selected_entries = np.take_along_axis(top_entries, slots_to_expand, axis=1)
            np.put_along_axis(
                top_entries, slots_to_expand, selected_entries | 1, axis=1
            )
            beams[active_queries] = top_entries
            is_unexpanded = selected_entries & 1 == 0
            expanded_entries = np.where(
                is_unexpanded, selected_entries, selected_entries[:, :1]
            )[is_unexpanded[:, 0]]
            active_queries = active_queries[is_unexpanded[:, 0]]
            frontier = layer[expanded_entries.astype(np.int32) >> 1]
        return beams.astype(np.int32) >> 1

    def _scored(
        self, nodes: np.ndarray, queries: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Return the packed beam entry for each node-query pair. Pairs are scored in batches that fit the CPU cache."""
        scores = np.empty(len(nodes), np.float32)
        for start in range(0, len(nodes), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            scores[batch] = np.vecdot(
                self.vectors.take(nodes[batch], axis=0),
                queries.take(query_indices[batch], axis=0),
            )
        score_bits = (-scores).view(np.int32).astype(np.int64)
        return (score_bits ^ (score_bits >> 31 & 0x7FFFFFFF)) << 32 | nodes << 1

    def _insert(self, nodes: np.ndarray, max_links: int, beam_width: int) -> None:
        candidates = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            layer_nodes = nodes[nodes < len(layer)]
            layer_beam_width = (
                min(beam_width, nodes[0]) if len(layer_nodes) else max_links // 2
            )
            candidates = self._search_layer(
                layer, self.vectors[nodes], candidates, layer_beam_width
            )
            if len(layer_nodes):
                neighbours = self._choose(
                    layer_nodes, candidates[: len(layer_nodes)], max_links
                )
                layer[layer_nodes, : neighbours.shape[1]] = neighbours
                rows, columns = np.nonzero(neighbours != _NO_NODE)
                self._link_back(layer, neighbours[rows, columns], layer_nodes[rows])

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add a backlink from each source to its target, pruning neighbour lists that exceed the maximum degree."""
        order = np.argsort(sources, kind="stable")
        sources, targets = sources[order], targets[order]
        batch_ids, slots = np.divmod(
            np.arange(len(sources)) - np.searchsorted(sources, sources),
            _BACKLINK_BATCH_SIZE,
        )
        max_degree = layer.shape[1]
        for batch_id in range(batch_ids.max() + 1):
            in_batch = batch_ids == batch_id
            updated_nodes, rows = np.unique(sources[in_batch], return_inverse=True)
            new_neighbours = np.full(
                (len(updated_nodes), _BACKLINK_BATCH_SIZE), _NO_NODE, np.int32
            )
            new_neighbours[rows, slots[in_batch]] = targets[in_batch]
            candidates = -np.sort(
                -np.hstack([layer[updated_nodes], new_neighbours]), axis=1
            )
            layer[updated_nodes] = candidates[:, :max_degree]
            overflow_rows = np.flatnonzero(candidates[:, max_degree] != _NO_NODE)
            for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
                rows_to_prune = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
                layer[updated_nodes[rows_to_prune]] = self._choose(
                    updated_nodes[rows_to_prune], candidates[rows_to_prune], max_degree
                )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, num_neighbours: int
    ) -> np.ndarray:
        """Select neighbours using the HNSW diversity heuristic.

        Prefers candidates that are closer to the node than to any already selected neighbour, then fills the
        remaining slots with the nearest pruned candidates.
        """
        rows = np.arange(len(nodes))
        candidate_vectors = self.vectors[candidates]
        scores = np.where(
            candidates == _NO_NODE,
            -np.inf,
            (candidate_vectors @ self.vectors[nodes, :, None])[:, :, 0],
        )
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
            > scores[:, None, :]
        )
        remaining_scores = scores.copy()
        is_selected = np.zeros(candidates.shape, bool)
        for _ in range(num_neighbours):
            nearest = remaining_scores.argmax(axis=1)
            has_candidate = remaining_scores[rows, nearest] > -np.inf
            if not has_candidate.any():
                break
            is_selected[rows, nearest] |= has_candidate
            remaining_scores[dominates[rows, nearest]] = remaining_scores[
                rows, nearest
            ] = -np.inf
        return np.take_along_axis(
            candidates, np.lexsort((-scores, ~is_selected))[:, :num_neighbours], axis=1
        )
