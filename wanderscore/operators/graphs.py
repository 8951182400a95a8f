"""Connected components of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wanderscore.operators.joins import lookup_join
from wanderscore.sources.scratch import Workspace, materialize

# Spark estimates broadcast size from compressed files, but edges are many times larger in memory.
# Force a sort-merge join for graphs with more edges than this.
_MOST_LINKS_TO_BROADCAST = 10_000


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` in ``links`` with its ``component``, identified by its smallest node.

    Alternates large-star and small-star steps until each component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The iteration count is logarithmic in
    path length, the edge count never grows, and a high-degree node's neighbours are never
    collected in one task. Each iteration writes once and releases the previous iteration's output.
    """
    endpoints = [
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    ]
    distinct_edges = materialize(
        links.na.drop(subset=[src_col, dst_col]).select(endpoints).distinct()
    )
    is_large = distinct_edges.count() > _MOST_LINKS_TO_BROADCAST

    edges = distinct_edges.where(F.col("high") != F.col("low"))
    workspace, converged = Workspace(), False
    while not converged:
        observation = Observation()
        updated_edges = _small_star(_large_star(edges, is_large), is_large)
        observed_edges = updated_edges.observe(
            observation, F.count_if("moved").alias("moves")
        )
        edges = workspace.supersede(observed_edges.drop("moved"))
        converged = not observation.get["moves"]

    nodes = distinct_edges.select(
        F.explode(F.array("high", "low")).alias("node")
    ).distinct()
    roots = _with_join_hint(edges.withColumnRenamed("high", "node"), is_large)
    return nodes.join(roots, "node", "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )


def _with_join_hint(table: DataFrame, is_large: bool) -> DataFrame:
    return table.hint("merge") if is_large else table


def _large_star(links: DataFrame, is_large: bool) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy(F.col("high").alias("_node")).agg(
        F.min("low").alias("_least")
    )
    edges_by_node = links.withColumnRenamed("low", "_node")
    return lookup_join(
        edges_by_node, _with_join_hint(min_neighbours, is_large), ["_node"]
    ).select(
        "high",
        F.coalesce("_least", "_node").alias("low"),
        F.col("_least").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame, is_large: bool) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("_least"))
    is_min_neighbour = F.col("low") == F.col("_least")
    new_high = F.when(is_min_neighbour, F.col("high")).otherwise(F.col("low"))
    return (
        lookup_join(links, _with_join_hint(min_neighbours, is_large), ["high"])
        .withColumn("moved", F.col("moved") | ~is_min_neighbour)
        .groupBy(new_high.alias("high"), F.col("_least").alias("low"))
        .agg(F.bool_or("moved").alias("moved"))
    )
