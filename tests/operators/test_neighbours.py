"""Tests for nearest neighbour search against brute-force pairwise distances."""

import numpy as np
import pytest

from tests.support import make_df, values
from wanderscore.operators.neighbours import find_nearest_neighbours, split_cells


def generate_skewed_points() -> np.ndarray:
    """Generate a wide cluster, a tight cluster, a few distant outliers and many duplicates of one point."""
    rng = np.random.default_rng(19)
    clusters = [
        rng.normal(0, 1, (200, 6)),
        rng.normal(3, 0.01, (100, 6)),
        rng.normal(0, 50, (4, 6)),
    ]
    return np.concatenate([*clusters, np.ones((150, 6))])


def search(
    spark, points: np.ndarray, k: int, **options
) -> tuple[np.ndarray, np.ndarray]:
    """Run the search and return the actual and expected neighbour distances, one row per point."""
    points_df = make_df(
        spark, "id int, position array<double>", list(enumerate(points.tolist()))
    )
    neighbours_df = find_nearest_neighbours(points_df, ["id"], "position", k, **options)
    rows = values(neighbours_df, "id", "rank", "other.id", "distance")

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    assert len(
        {(point_id, neighbour_id) for point_id, _, neighbour_id, _ in rows}
    ) == len(rows)
    assert [row[3] for row in rows] == pytest.approx(
        [distances[row[0], row[2]] for row in rows]
    )
    expected = np.sort(distances, axis=1)[:, : min(k, len(points) - 1)]
    return np.reshape([row[3] for row in rows], expected.shape), expected


@pytest.mark.parametrize("block_rows", [16, 2048])
def test_search_is_exact_regardless_of_block_size(spark, block_rows):
    actual, expected = search(spark, generate_skewed_points(), 5, block_rows=block_rows)
    assert actual == pytest.approx(expected)


def test_oversized_cells_are_split_until_within_max_rows(spark):
    rows = [
        (n, position, 0) for n, position in enumerate(generate_skewed_points().tolist())
    ]
    points_df = make_df(spark, "point long, vector array<double>, cell long", rows)
    assignments_df, levels = split_cells(points_df, max_rows=24)
    assert len(levels) > 1 and assignments_df.count() == len(rows)
    assert (
        max(
            values(
                assignments_df.drop("point").distinct().groupBy("cell").count(), "count"
            )
        )
        <= 24
    )


def test_approximate_distances_are_within_tolerance(spark):
    actual, expected = search(
        spark, generate_skewed_points(), 5, tolerance=3, block_rows=128
    )
    assert (actual <= 3 * expected + 1e-9).all()


@pytest.mark.parametrize("n_points", [1, 4])
def test_returns_all_other_points_when_fewer_than_k(spark, n_points):
    actual, expected = search(spark, generate_skewed_points()[:n_points], 5)
    assert actual == pytest.approx(expected)
