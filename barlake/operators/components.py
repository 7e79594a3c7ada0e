"""Connected components by alternating large-star and small-star passes.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, a chain of
any length converges in a logarithmic number of passes, and adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.joins import join_salted
from barlake.sources.scratch import pin, workspace


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its connected component.

    Roots, including isolated nodes, have no row of their own in the result.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    with workspace(edge_list.sparkSession) as materialize:
        edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
        while not _is_star_forest(edges):
            edges = materialize(_small_star(materialize(_large_star(edges))))
        return pin(edges)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_salted(edges, min_neighbours, ["root"], "left", spread_by=["node"])
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_salted(edges, _min_neighbours(edges), ["node"], spread_by=["root"])
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node points to exactly one root, and no root points to another node."""
    with_self_loops = edges.union(edges.select("root", "root"))
    root_bounds = with_self_loops.groupBy("node").agg(
        F.min("root").alias("least"), F.max("root").alias("greatest")
    )
    return root_bounds.filter(F.col("least") != F.col("greatest")).isEmpty()
