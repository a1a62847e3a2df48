"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and the number of iterations is logarithmic, rather than linear, in the length of the longest chain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    named_struct,
    when,
)

from quotelab.scaling.joins import skew_safe_join
from quotelab.scaling.workspace import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, returned as ``peer``.

    Each row of ``edges`` must have ``peer < node``. The minimum node of a component has no output row.
    """
    graph = materialize(
        edges.select("node", "peer", lit(True).alias("moved")), n_moved=count("*")
    )
    while graph.figures["n_moved"]:
        # Each step's lookup table has at most one row per edge endpoint.
        max_lookup_bytes = 2 * graph.n_bytes
        next_edges = _small_star(
            _large_star(graph.table, max_lookup_bytes), max_lookup_bytes
        )
        graph = materialize(next_edges, n_moved=count_if("moved"))
    return graph.table.select("node", "peer")


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("peer").alias("least"), count("*").alias("n_rows")
    )


def _edge(node: Column | str, peer: Column | str) -> Column:
    return named_struct(lit("node"), node, lit("peer"), peer)


def _large_star(edges: DataFrame, max_lookup_bytes: int) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if the neighbor is smaller."""
    symmetric_edges = edges.select(
        inline(array(_edge("node", "peer"), _edge("peer", "node")))
    )
    min_neighbors = _min_neighbors(symmetric_edges).withColumnRenamed("node", "peer")
    return skew_safe_join(
        edges.select("node", "peer"),
        min_neighbors,
        ["peer"],
        max_bytes=max_lookup_bytes,
    ).select(
        "node",
        least("peer", "least").alias("peer"),
        (col("least") < col("peer")).alias("moved"),
    )


def _small_star(edges: DataFrame, max_lookup_bytes: int) -> DataFrame:
    """Connect each node, and all of its other peers, to the node's minimum peer."""
    is_non_min_peer = col("peer") != col("least")
    return (
        skew_safe_join(
            edges, _min_neighbors(edges), ["node"], max_bytes=max_lookup_bytes
        )
        .select(
            when(is_non_min_peer, col("peer")).otherwise(col("node")).alias("node"),
            col("least").alias("peer"),
            (col("moved") | is_non_min_peer).alias("moved"),
        )
        .groupBy("node", "peer")
        .agg(bool_or("moved").alias("moved"))
    )
