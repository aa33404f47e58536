"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

The index is a regular table with one row per shard, storing the graph as flat arrays. Queries are replicated to every
shard in blocks of bounded size, and the per-shard results are merged by exact score.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, expr, forall, lit, pmod, xxhash64

from shelfline.llm.hnsw import Graph
from shelfline.operators.reductions import top_per_key
from shelfline.sources.scratch import materialize

# Duplicate vectors share a node. The ``vec_ids`` of node ``n`` start at ``id_offsets[n]``, in ascending order.
INDEX_SCHEMA = (
    "shard long, vectors array<double>, id_offsets array<long>, vec_ids array<long>, "
    "layer_sizes array<long>, neighbours array<int>"
)

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 256


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 32_768,
    min_shards: int = 8,
    num_links: int = 16,
    beam_width: int = 80,
) -> DataFrame:
    """Index the valid rows of ``embeddings`` (``vec_id``, ``embedding``). The result can be saved like any table.

    Rows are hash-partitioned by id into shards of up to roughly ``shard_rows``, so duplicate vectors are distributed
    evenly. Each new node links to ``num_links`` neighbours chosen from its ``beam_width`` nearest candidates.

    Rows are dropped if their id is null, or if their vector is null, empty, all zeros or has a null or non-finite
    component. Ids are deduplicated, keeping the lexicographically greatest vector. Vectors of different lengths are
    compared as if zero-padded. Empty input produces an empty index. Other columns are ignored.
    """
    if not 2 <= num_links <= beam_width:
        raise ValueError(
            "a node needs at least two links, and a beam that is no narrower"
        )

    def build_shard(rows: pa.Table) -> pa.Table:
        unique_vectors, inverse = np.unique(
            _to_matrix(rows["embedding"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        vectors = unique_vectors[permutation]
        nodes = np.argsort(permutation)[inverse]
        ids = rows["vec_id"].to_numpy()
        graph = Graph.build(vectors, num_links, beam_width)
        arrays = {
            "vectors": vectors.ravel(),
            "id_offsets": np.append(0, np.cumsum(np.bincount(nodes))),
            "vec_ids": ids[np.lexsort((ids, nodes))],
            "layer_sizes": np.array([len(layer) for layer in graph.layers]),
            "neighbours": graph.flat_neighbours(),
        }
        return pa.table(
            {
                "shard": rows["shard"][:1],
                **{name: [values] for name, values in arrays.items()},
            }
        )

    num_shards = max(min_shards, math.ceil(embeddings.count() / shard_rows))
    sharded_df = _clean_embeddings(embeddings).withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards))
    )
    # Shards are small but slow to build, so repartition explicitly to stop AQE from coalescing several into one task.
    return materialize(
        sharded_df.repartition(4 * num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard, INDEX_SCHEMA)
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    count: int = 20,
    beam_width: int = 256,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find the top ``count`` neighbours for each row of ``queries`` (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product of the
    original vectors. Ties go to the smaller id. A larger ``beam_width`` improves recall. Queries are validated with
    the same rules as indexed rows. Invalid queries or an empty index produce no rows.
    """

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table(
                {
                    "query_id": np.zeros(0, int),
                    "vec_id": np.zeros(0, int),
                    "score": np.zeros(0),
                }
            )
        searcher = _IndexShard(shard)
        batches = (
            block.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, len(block), _QUERY_BATCH_SIZE)
        )
        return pa.concat_tables(
            searcher.answer(batch, count, max(beam_width, 2 * (count + 1)))
            for batch in batches
        )

    valid_queries = materialize(_clean_embeddings(queries))
    num_blocks = max(1, math.ceil(valid_queries.count() / block_rows))
    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    graphs = index.withColumn("block", expr(f"explode(sequence(0L, {num_blocks - 1}))"))
    shard_queries = valid_queries.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
        f"explode(sequence(0L, {num_shards - 1})) AS shard",
    )
    num_partitions = 4 * min(
        num_shards * num_blocks,
        max(num_shards, index.sparkSession.sparkContext.defaultParallelism),
    )
    graphs, shard_queries = (
        df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
        for df in (graphs, shard_queries)
    )
    shard_results = graphs.cogroup(shard_queries).applyInArrow(
        search_shard, _RESULT_SCHEMA
    )
    merged = top_per_key(
        shard_results, ["query_id"], [desc("score"), "vec_id"], count, "rank"
    )
    return merged.select("query_id", "rank", "vec_id", "score")


class _IndexShard:
    """A searchable shard, deserialized from one row of the index."""

    def __init__(self, row: pa.Table):
        arrays = {
            name: row[name][0].values.to_numpy()
            for name in row.column_names
            if name not in ("shard", "block")
        }
        layer_sizes = arrays["layer_sizes"].tolist()
        self.vectors = arrays["vectors"].reshape(layer_sizes[0], -1)
        self.id_offsets = arrays["id_offsets"]
        self.vec_ids = arrays["vec_ids"]
        self.graph = Graph.restore(self.vectors, layer_sizes, arrays["neighbours"])

    def answer(self, queries: pa.Table, count: int, beam_width: int) -> pa.Table:
        query_vectors = _to_matrix(queries["embedding"], self.vectors.shape[1])
        query_ids = queries["vec_id"].to_numpy()
        # The graph search uses single precision, so fetch extra candidates and rerank them by exact score.
        candidates = self.graph.search(query_vectors, beam_width)[:, : 2 * (count + 1)]
        query_idx = np.nonzero(candidates >= 0)[0]
        nodes = candidates[candidates >= 0]
        scores = np.zeros(len(nodes))
        for dim in range(query_vectors.shape[1]):
            scores += query_vectors[query_idx, dim] * self.vectors[nodes, dim]

        # Duplicate vectors tie on score, so only a node's smallest ids can appear in the top results.
        id_counts = np.minimum(
            self.id_offsets[nodes + 1] - self.id_offsets[nodes], count + 1
        )
        positions = np.arange(id_counts.sum()) + np.repeat(
            self.id_offsets[nodes] - np.cumsum(id_counts) + id_counts, id_counts
        )
        query_idx = np.repeat(query_idx, id_counts)
        scores = np.repeat(scores, id_counts)
        ids = self.vec_ids[positions]
        order = np.lexsort((ids, -scores, query_idx))
        order = order[(ids != query_ids[query_idx])[order]]
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < count
        ]
        return pa.table(
            {
                "query_id": query_ids[query_idx[order]],
                "vec_id": ids[order],
                "score": scores[order],
            }
        )


def _clean_embeddings(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = vectors.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int | None = None) -> np.ndarray:
    """Stack the vectors into a zero-padded matrix, with exactly ``dimensions`` columns if given.

    Truncation does not affect inner products, as the dropped components would only be multiplied by zero padding.
    """
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), dimensions or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]
