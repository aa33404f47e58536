"""Connected components of an undirected graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from shelfline.operators.joins import lookup, avoid_broadcast_if_large
from shelfline.sources.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``, given the edges ``a``, ``b``.

    Uses randomised contraction: each iteration merges every node into whichever of itself and its neighbours
    has the lowest salted hash. This removes a constant fraction of the nodes for any topology, so even a long
    chain takes O(log n) iterations, and the edge count never grows (Bögeholz, Brand and Todor, 2020).
    """
    edges = materialize(edges.select("a", "b").where("a != b"))
    mappings = []
    for salt in count():
        if edges.isEmpty():
            break
        min_endpoint = f"if(xxhash64({salt}, a) <= xxhash64({salt}, b), a, b)"
        neighbours = edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_endpoint} AS neighbour"
        )
        representative = min_by("neighbour", xxhash64(lit(salt), "neighbour"))
        mapping = avoid_broadcast_if_large(
            materialize(
                neighbours.groupBy("node").agg(representative.alias("component"))
            )
        )
        mappings.append(mapping)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping), "b", mapping
        ).where("a != b")
        edges = materialize(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )

    # Later iterations produce smaller mappings, so compose them in reverse order.
    levels = [nodes.selectExpr("node", "node AS component"), *mappings]
    labels = levels.pop()
    while levels:
        labels = _relabel_nodes(levels.pop(), "component", labels)
    return labels


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.selectExpr(f"node AS {column}", "component AS merged")
    return (
        lookup(df, labels, [column], "left")
        .withColumn(column, coalesce("merged", column))
        .drop("merged")
    )
