"""Distributed connected components using the large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from fieldmart.operators.joins import lookup_join
from fieldmart.runtime import materialize_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two integer columns and should be cheap to re-read. Large-star and
    small-star steps alternate until every component is a star. A chain of n nodes converges in
    roughly log(n) steps.
    """
    edges = _orient_edges(edges)
    for step in cycle([_large_star, _small_star]):
        edges = materialize_table(_orient_edges(step(edges)).distinct())
        if _is_star_forest(edges):
            break
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        edges, _min_neighbours(edges, "node"), "node", deal_by="root"
    )
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return joined_df.select(source_node, "smallest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges, _min_neighbours(edges, "root"), "root", deal_by="node"
    )
    return joined_df.select("node", coalesce("smallest", "root"))


def _orient_edges(pairs: DataFrame) -> DataFrame:
    """Drop self-loops and direct each edge from the larger node to the smaller."""
    non_loop_edges = pairs.toDF("a", "b").filter(col("a") != col("b"))
    return non_loop_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(key_col, "smallest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both incoming and outgoing edges."""
    endpoints_df = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    role_counts_df = endpoints_df.groupBy("node").agg(
        (F.sum("points") + 1 - F.min("points")).alias("roles")
    )
    return role_counts_df.select(count_if(col("roles") > 1)).first()[0] == 0
