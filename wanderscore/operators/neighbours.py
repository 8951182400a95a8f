"""k-nearest-neighbour search that avoids a full cross join.

Points are partitioned into Voronoi cells around random pivots, and oversized cells are split
recursively. Each point first searches its own cell to get an upper bound on its k-th neighbour
distance, and then searches only the cells whose boundary is within that radius (Lu et al.,
"Efficient Processing of k Nearest Neighbor Joins using MapReduce", 2012).

The NumPy routines are nested functions so that Spark serializes them to the executors by value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wanderscore.operators.joins import lookup_join
from wanderscore.operators.latest import top_n_per_key
from wanderscore.operators.numbering import number_rows
from wanderscore.sources.scratch import materialize

_MAX_PIVOTS = 256

# Only near-identical points can leave a cell oversized at this depth; it is searched in blocks.
_MAX_LEVELS = 8


def find_nearest_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    vector_col: str,
    k: int,
    tolerance: float = 1.0,
    block_rows: int = 2048,
) -> DataFrame:
    """Return ``k`` rows per point: ``rank``, neighbour keys (``other``) and Euclidean ``distance``.

    Each distance is at most ``tolerance`` times that of the true neighbour of the same rank. The
    default is exact; higher values search fewer cells. Cells are split until they hold at most
    ``block_rows`` distinct vectors, and each task compares them with about as many query points.
    """
    numbered = number_rows(
        points.select(*keys, F.col(vector_col).alias("vector")), keys, "point"
    )
    all_points = numbered.select("point", "vector", F.lit(0).cast("long").alias("cell"))
    assigned, levels = split_cells(all_points, block_rows)
    # Cap duplicate vectors at k + 1, which is enough to supply k neighbours for any point.
    candidates = materialize(
        top_n_per_key(assigned, ["vector"], [-F.col("point")], k + 1).drop("rank")
    )

    nearest = _nearest(_search_cells(assigned, candidates, k, block_rows), k)
    if levels:
        same_cell_pairs = materialize(nearest)
        kth_distances = same_cell_pairs.where(F.col("rank") == k).select(
            "point", "distance"
        )
        radius = F.coalesce(F.col("distance") / tolerance, F.lit(math.inf)).alias(
            "reach"
        )
        queries = all_points.join(kth_distances, "point", "left").select(
            *all_points.columns, radius
        )
        for pivots in levels:
            queries = materialize(_route_to_child_cells(queries, pivots, block_rows))
        cross_cell_queries = queries.join(assigned, ["point", "cell"], "left_anti")
        cross_cell_pairs = _search_cells(cross_cell_queries, candidates, k, block_rows)
        nearest = _nearest(
            same_cell_pairs.drop("rank").unionByName(cross_cell_pairs), k
        )

    other_keys = numbered.select(
        F.col("point").alias("neighbour"), F.struct(*keys).alias("other")
    )
    joined = lookup_join(
        nearest.join(numbered.drop("vector"), "point"), other_keys, ["neighbour"]
    )
    return joined.select(*keys, "rank", "other", "distance")


def split_cells(points: DataFrame, max_rows: int) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each ``point`` to a ``cell`` with at most ``max_rows`` distinct ``vector`` values.

    Also returns the pivots used to split the cells at each level.
    """
    assigned = points.withColumn("reach", F.lit(-1.0))
    levels = []
    for level in range(_MAX_LEVELS):
        vectors = assigned.groupBy("cell", "vector").agg(F.min("point").alias("point"))
        oversized = materialize(
            vectors.groupBy("cell").count().where(F.col("count") > max_rows)
        )
        if oversized.isEmpty():
            break
        random_order = [F.xxhash64("vector", F.lit(level)), "point"]
        candidates = lookup_join(vectors, oversized, ["cell"], "inner")
        sampled = top_n_per_key(candidates, ["cell"], random_order, _MAX_PIVOTS)
        pivots = sampled.where(F.col("rank") <= F.sqrt("count") + 1).select(
            points.columns
        )
        levels.append(materialize(pivots))
        assigned = materialize(_route_to_child_cells(assigned, levels[-1], max_rows))
    return assigned.drop("reach"), levels


def _route_to_child_cells(
    queries: DataFrame, pivots: DataFrame, block_rows: int
) -> DataFrame:
    """Route each query in a split cell to the nearest child cell and any within its ``reach``."""

    def route_block(query_pdf: pd.DataFrame, pivot_pdf: pd.DataFrame) -> pd.DataFrame:
        origin = pivot_pdf["vector"].iloc[0]
        vectors = np.stack(query_pdf["vector"]) - origin
        centres = np.stack(pivot_pdf["vector"]) - origin
        sq_norms = (centres**2).sum(axis=1)
        partial_sq_dist = sq_norms - 2 * vectors @ centres.T
        row_idx = np.arange(len(vectors))
        nearest = partial_sq_dist.argmin(axis=1)

        # The boundary between two child cells is the hyperplane halfway between their pivots.
        pivot_dist = (
            np.sqrt(
                (sq_norms[:, None] + sq_norms - 2 * centres @ centres.T).clip(min=0)
            )
            + 1e-6
        )
        boundary_dist = (
            partial_sq_dist - partial_sq_dist[row_idx, nearest][:, None]
        ) / (2 * pivot_dist[nearest])
        in_radius = boundary_dist <= query_pdf["reach"].to_numpy()[:, None]
        in_radius[row_idx, nearest] = True
        query_idx, pivot_idx = np.nonzero(in_radius)
        return query_pdf.iloc[query_idx][columns].assign(
            pivot=pivot_pdf["point"].to_numpy()[pivot_idx]
        )

    columns = ["point", "vector", "cell", "reach"]
    schema = "point long, vector array<double>, cell long, reach double, pivot long"
    routed = _apply_to_block_pairs(
        queries, pivots, block_rows, _MAX_PIVOTS, route_block, schema
    )
    unsplit = lookup_join(
        queries, pivots.select("cell").distinct(), ["cell"], "left_anti"
    )
    return (
        routed.withColumn("cell", F.xxhash64("cell", "pivot"))
        .drop("pivot")
        .unionByName(unsplit)
    )


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Find each query point's ``k`` nearest candidates in every block of the cell it searches."""

    def search_block(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        query_vecs = np.stack(query_pdf["vector"])
        candidate_vecs = np.stack(candidate_pdf["vector"])
        # Take k + 1, since a query point may match itself.
        n_nearest = min(k + 1, len(candidate_vecs))
        partial_sq_dist = (candidate_vecs**2).sum(
            axis=1
        ) - 2 * query_vecs @ candidate_vecs.T
        nearest = np.argpartition(partial_sq_dist, n_nearest - 1, axis=1)[:, :n_nearest]
        return pd.DataFrame(
            {
                "point": query_pdf["point"].to_numpy().repeat(n_nearest),
                "neighbour": candidate_pdf["point"].to_numpy()[nearest].ravel(),
                "distance": np.linalg.norm(
                    candidate_vecs[nearest] - query_vecs[:, None], axis=2
                ).ravel(),
            }
        )

    schema = "point long, neighbour long, distance double"
    pairs = _apply_to_block_pairs(
        queries, candidates, block_rows, block_rows, search_block, schema
    )
    return pairs.where(F.col("point") != F.col("neighbour"))


def _apply_to_block_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    query_block_rows: int,
    candidate_block_rows: int,
    func: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every pair of query and candidate blocks within each cell."""

    def count_blocks(df: DataFrame, block_rows: int, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias(name))

    block_counts = count_blocks(queries, query_block_rows, "visitor_block").join(
        count_blocks(candidates, candidate_block_rows, "resident_block"), "cell"
    )

    def group_blocks(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salted = (
            lookup_join(df, block_counts, ["cell"], "inner")
            .withColumn(salt_col, F.pmod(F.xxhash64("point"), F.col(salt_col)))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
        )
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        return salted.toDF(*salted.columns).groupBy(*block_counts.columns)

    def apply_if_nonempty(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame()
        return func(query_pdf, candidate_pdf.sort_values("point", ignore_index=True))

    return (
        group_blocks(queries, salt_col="visitor_block", replica_col="resident_block")
        .cogroup(
            group_blocks(
                candidates, salt_col="resident_block", replica_col="visitor_block"
            )
        )
        .applyInPandas(apply_if_nonempty, schema)
    )


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(pairs, ["point"], [-F.col("distance"), -F.col("neighbour")], k)
