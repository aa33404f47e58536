"""Group near-duplicate documents by SimHash fingerprint, using deletion-variant signatures to find candidate pairs.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one segment differs
by at most one bit. Each segment is therefore indexed once per bit, with that bit as a wildcard; fingerprints that
share such a *signature* are joined, and their exact distance is verified.

Identical fingerprints are deduplicated first. Hot signatures, shared by many distinct fingerprints, skip the pairwise
self-join: their members are split into tiles of bounded size, and each tile emits only a spanning forest of its edges.
"""

from functools import partial, reduce
from itertools import count, pairwise
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    inline,
    isnull,
    sequence,
    struct,
)

from shelfline.llm.texts import apply_text_udf, row_key
from shelfline.operators.components import connected_components
from shelfline.operators.joins import lookup, avoid_broadcast_if_large
from shelfline.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# A segment value with more fingerprints than this is a hot bucket. Both sizes affect performance only, not results.
HOT_BUCKET_THRESHOLD = 32
TILE_SIZE = 16_384

_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingle_count = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, shingle_count, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(words[start + i : start + i + _SHINGLE_BATCH_SIZE] for i in range(width))
        )
        hashes = b"".join(
            [xxhash.xxh64_digest(shingle, SEED) for shingle in map(b" ".join, shingles)]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``fingerprint`` and near-duplicate group of each row in ``documents`` (``doc_id``, ``text``).

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. ``is_first`` flags the row with that id; ``text_hash`` breaks ties.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle forms a single shingle,
    and long texts are not truncated. Null, empty and blank texts have fingerprint zero and are matched like any other.
    Duplicate rows each get the same result. Null ids sort last, so ``component_id`` is null only if all ids in the
    group are. Empty input returns no rows. Other columns are ignored.
    """
    fingerprint_col = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    fingerprints = materialize(
        documents.select(row_key().alias("key"), fingerprint_col.alias("node"))
    )
    sort_key = struct(isnull("key.doc_id").alias("is_nameless"), "key")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(nodes, find_spanning_edges(nodes, max_distance))
    # Force sort-merge joins: these tables grow with the corpus, but duplicates compress enough to look broadcastable.
    members = materialize(nodes.hint("merge").join(components, "node"))
    representatives = members.groupBy("component").agg(F.min("first").alias("first"))
    labeled_nodes = lookup(
        members.drop("first").hint("merge"), representatives, ["component"]
    )
    return lookup(fingerprints.hint("merge"), labeled_nodes, ["node"]).selectExpr(
        "key.*",
        "node AS fingerprint",
        "first.key.doc_id AS component_id",
        "key = first.key AS is_first",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, even if it is duplicated. Preserves all columns."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    key_counts = groups.groupBy(
        struct("doc_id", "text_hash").alias("key"), "is_first"
    ).count()
    duplicate_keys = materialize(key_counts.where("NOT is_first OR count > 1"))
    unique_docs = documents.join(
        avoid_broadcast_if_large(duplicate_keys),
        row_key() == duplicate_keys["key"],
        "left_anti",
    )
    repeated_first_keys = duplicate_keys.where("is_first")
    if repeated_first_keys.isEmpty():
        return unique_docs
    keyed_rows = documents.select(row_key().alias("key"), struct("*").alias("row"))
    repeated_rows = keyed_rows.join(
        avoid_broadcast_if_large(repeated_first_keys), "key", "left_semi"
    )
    return unique_docs.union(repeated_rows.dropDuplicates(["key"]).select("row.*"))


def find_spanning_edges(
    nodes: DataFrame,
    max_distance: int,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``node`` fingerprints, preserving their connected components."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    segments = _get_segment_ranges(max_distance)
    segment_values = nodes.select(
        "node", inline(_build_segment_table(segments))
    ).withColumn("value", expr("node & mask"))
    hot_buckets = (
        segment_values.groupBy("low", "high", "value")
        .count()
        .where(col("count") > hot_threshold)
    )
    num_parts = ceil(F.sum("count") / tile_size).alias("parts")
    hot_signatures = materialize(
        _with_signatures(hot_buckets).groupBy("wildcard", "variant").agg(num_parts)
    )
    hot_signatures = avoid_broadcast_if_large(hot_signatures)

    # Spark estimates a fingerprint's 64 signatures as one row, so every join must prevent it from broadcasting them.
    signatures = _with_signatures(segment_values).select("wildcard", "variant", "node")
    non_hot_signatures = lookup(
        signatures, hot_signatures, ["wildcard", "variant"], "left_anti"
    )
    tiles = (
        lookup(signatures, hot_signatures, ["wildcard", "variant"], "left")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), parts) AS own",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .selectExpr(
            "wildcard",
            "variant",
            "least(own, other) * parts + greatest(own, other) AS tile",
            "node",
        )
        .groupBy("wildcard", "variant", "tile")
    )
    forest_edges = tiles.applyInArrow(
        lambda members: _build_spanning_forest(members, segments, max_distance),
        "a long, b long",
    )
    return (
        _find_verified_pairs(non_hot_signatures, segments, max_distance)
        .union(forest_edges)
        .distinct()
    )


def _get_segment_ranges(max_distance: int) -> list[range]:
    num_segments = max_distance // 2 + 1
    return [
        range(*bounds)
        for bounds in pairwise(64 * i // num_segments for i in range(num_segments + 1))
    ]


def _build_bitmask(bits) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << 63) if bit == 63 else 1 << bit for bit in bits)


def _build_segment_table(segments: list[range]) -> Column:
    rows = (
        f"({bits[0]} AS low, {bits[-1]} AS high, {_build_bitmask(bits)}L AS mask)"
        for bits in segments
    )
    return expr(f"array({', '.join(rows)})")


def _with_signatures(segment_values: DataFrame) -> DataFrame:
    wildcards = segment_values.withColumn("wildcard", explode(sequence("low", "high")))
    return wildcards.withColumn("variant", expr("value & ~shiftleft(1L, wildcard)"))


def _find_verified_pairs(
    signatures: DataFrame, segments: list[range], max_distance: int
) -> DataFrame:
    """Self-join on signature and verify distance. Equal segments share all signatures, so only the first is used."""
    conditions = [
        col("a") < col("b"),
        expr("bit_count(a ^ b)") <= max_distance,
        expr("getbit(a ^ b, wildcard) = 1")
        | col("wildcard").isin([bits[0] for bits in segments]),
    ]
    left, right = (signatures.withColumnRenamed("node", side) for side in "ab")
    return (
        left.join(right.hint("merge"), ["wildcard", "variant"])
        .where(reduce(and_, conditions))
        .select("a", "b")
    )


def _build_spanning_forest(
    members: pa.Table, segments: list[range], max_distance: int
) -> pa.Table:
    """Connect each fingerprint to the smallest one in its connected component within the tile.

    Fingerprints within ``max_distance`` match on at least one of any ``max_distance + 1`` disjoint bit sets, so these
    serve as blocking keys. This keeps a tile cheap when its signature is hot only because the corpus is large.
    """
    nodes = np.sort(members["node"].to_numpy())
    wildcard = members["wildcard"][0].as_py()
    required_diff_mask = (
        0
        if any(wildcard == bits[0] for bits in segments)
        else _build_bitmask([wildcard])
    )
    varying_mask = int(np.bitwise_or.reduce(nodes ^ nodes[0]))
    varying_bits = [bit for bit in range(64) if varying_mask >> bit & 1]
    roots = np.arange(len(nodes))
    for band in range(max_distance + 1):
        keys = nodes & _build_bitmask(varying_bits[band :: max_distance + 1])
        order = np.argsort(keys)
        run_ends = np.searchsorted(keys[order], keys[order], side="right")
        positions = np.arange(len(nodes))
        for offset in count(1):
            positions = positions[positions + offset < run_ends[positions]]
            if not len(positions):
                break
            a, b = order[positions], order[positions + offset]
            diff_bits = nodes[a] ^ nodes[b]
            within_distance = (
                np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
            )
            is_edge = within_distance & (
                diff_bits & required_diff_mask == required_diff_mask
            )
            roots = _union_roots(roots, a[is_edge], b[is_edge])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
