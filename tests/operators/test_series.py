"""Tests for moving means and run-length encoding."""

import random
from statistics import fmean

import pytest
from pyspark.sql import Window

from tests.support import assert_same_rows, make_df, values
from wanderscore.operators.series import (
    collapse_runs,
    moving_means_by_date,
    with_moving_means,
)


def compute_expected_means(series: list, sizes) -> dict:
    frames = {
        size: [value for value in series[-size:] if value is not None] for size in sizes
    }
    return {
        f"mv{size}": fmean(frame) if frame else None for size, frame in frames.items()
    }


def test_moving_means_match_per_frame_averages(spark):
    rng, sizes = random.Random(7), (1, 5, 50, 60, 170)
    series = [rng.choice([None, rng.uniform(1, 2000)]) for _ in range(400)]
    df = make_df(spark, "step int, value double", list(enumerate(series)))
    result_df = with_moving_means(df, Window.orderBy("step"), "value", sizes).drop(
        "value"
    )
    expected = [
        {"step": step, **compute_expected_means(series[: step + 1], sizes)}
        for step in range(400)
    ]
    assert_same_rows(result_df, expected)


def test_extreme_value_outside_window_does_not_affect_mean(spark):
    df = make_df(
        spark, "step int, value double", list(enumerate([1e300] + [1.5] * 100))
    )
    last_row_df = with_moving_means(df, Window.orderBy("step"), "value", [100]).where(
        "step = 100"
    )
    assert values(last_row_df, "mv100") == [1.5]


@pytest.mark.parametrize("block_rows", [1, 97, 10_000])
def test_moving_means_by_date_are_independent_of_block_size(spark, block_rows):
    rng, sizes = random.Random(11), (3, 60)
    rows = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            rng.choice([None, 40, rng.randrange(80), rng.randrange(80)]),
            row_id,
            rng.choice([None, rng.uniform(1, 9), rng.uniform(1, 9)]),
        )
        for row_id in range(2000)
    ]
    valid_rows = sorted(row for row in rows if None not in row[:2])
    expected = []
    for key, day in {row[:2] for row in valid_rows}:
        series = [
            value
            for row_key, row_day, _, value in valid_rows
            if row_key == key and row_day <= day
        ]
        expected.append(
            {
                "key": key,
                "day": day,
                "value": series[-1],
                **compute_expected_means(series, sizes),
            }
        )

    df = make_df(spark, "key string, day int, id int, value double", rows)
    assert_same_rows(
        moving_means_by_date(df, "key", "day", "id", "value", sizes, block_rows),
        expected,
    )


def test_non_consecutive_repeated_value_starts_new_run(spark):
    rows = [
        ("a", 1, None),
        ("a", 2, "x"),
        ("a", 9, "x"),
        ("a", 10, "y"),
        ("a", 11, "x"),
    ]
    df = make_df(spark, "key string, day int, value string", [*rows, ("b", 12, "x")])
    assert values(
        collapse_runs(df, ["key"], "day", "value"), "first", "last", "length"
    ) == [
        (1, 1, 1),
        (2, 9, 2),
        (10, 10, 1),
        (11, 11, 1),
        (12, 12, 1),
    ]
