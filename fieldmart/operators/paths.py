"""Shortest paths over existing truck routes, weighted by cost per ton."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from fieldmart.operators.joins import lookup_join
from fieldmart.runtime import materialize_table

_COST_TYPE = "decimal(20,2)"


def build_route_edges(deliveries: DataFrame) -> DataFrame:
    """Build directed route edges with trip count and price per ton, excluding self-loops."""
    valid_deliveries = deliveries.filter(
        (col("source") != col("destination"))
        & (col("cost_usd") > 0)
        & (col("volume_ton") > 0)
    )
    return valid_deliveries.groupBy("source", "destination").agg(
        count("*").alias("trips"),
        F.round(F.sum("cost_usd") / F.sum("volume_ton"), 2)
        .cast(_COST_TYPE)
        .alias("price"),
    )


def find_busiest_source(edges: DataFrame) -> DataFrame:
    """Return the source with the most outbound trips as ``origin``, breaking ties by name."""
    sources = edges.groupBy(col("source").alias("origin")).agg(
        F.sum("trips").alias("trips")
    )
    return sources.orderBy(desc("trips"), "origin").limit(1).select("origin")


def find_cheapest_paths(deliveries: DataFrame) -> DataFrame:
    """Find the lowest cost per ton from the busiest source to each reachable location.

    Uses Bellman-Ford: each iteration extends the newly improved paths by one edge, until no path
    improves. Ties on cost go to the path with fewer edges, so cycles and zero-cost edges are
    handled safely.
    """
    edges = materialize_table(build_route_edges(deliveries))
    best_paths = materialize_table(
        find_busiest_source(edges).select(
            "origin",
            col("origin").alias("place"),
            lit(0).cast(_COST_TYPE).alias("cost_per_ton"),
            lit(0).alias("legs"),
            lit(True).alias("improved"),
        )
    )
    while not best_paths.filter("improved").isEmpty():
        best_paths = materialize_table(_relax_edges(best_paths, edges))
    return best_paths.drop("improved")


def _relax_edges(best_paths: DataFrame, edges: DataFrame) -> DataFrame:
    frontier = best_paths.filter("improved").withColumnRenamed("place", "source")
    candidate_paths = lookup_join(
        edges, frontier, "source", "inner", deal_by="destination"
    ).select(
        "origin",
        col("destination").alias("place"),
        (col("cost_per_ton") + col("price")).cast(_COST_TYPE).alias("cost_per_ton"),
        (col("legs") + 1).alias("legs"),
        "improved",
    )
    # False sorts first, so a candidate that ties with the current best is not marked as improved.
    return (
        best_paths.withColumn("improved", lit(False))
        .unionByName(candidate_paths)
        .groupBy("origin", "place")
        .agg(F.min(struct("cost_per_ton", "legs", "improved")).alias("path"))
        .select("origin", "place", "path.*")
    )
