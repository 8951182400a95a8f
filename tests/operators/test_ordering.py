"""Tests for latest-row selection and row numbering."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, settings, values
from wanderscore.operators.latest import (
    get_latest_per_key,
    get_latest_row,
    top_n_per_key,
)
from wanderscore.operators.numbering import number_rows, number_stored_rows

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_timestamped_df(spark):
    rows = [
        ("a", 2, 1, "x"),
        ("a", 2, 2, None),
        ("a", None, 9, "y"),
        (None, None, 3, "z"),
    ]
    return make_df(spark, "key string, time int, id int, payload string", rows)


def test_latest_returns_whole_row_and_treats_null_as_oldest(spark):
    latest_df = get_latest_per_key(make_timestamped_df(spark), ["key"], ["time", "id"])
    assert values(latest_df, "key", "id", "payload") == [(None, 3, "z"), ("a", 2, None)]
    assert values(get_latest_row(make_timestamped_df(spark), ["time", "id"]), "id") == [
        2
    ]


def test_top_n_ranks_in_descending_order(spark):
    top_df = top_n_per_key(make_timestamped_df(spark), ["key"], ["time", "id"], 2)
    assert values(top_df, "key", "rank", "id") == [
        (None, 1, 3),
        ("a", 1, 2),
        ("a", 2, 1),
    ]


def test_top_n_rejects_n_above_window_group_limit_threshold(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_n_per_key(make_timestamped_df(spark), ["key"], ["time"], 1001)


def test_row_numbers_are_consecutive_across_partitions(spark):
    items = random.Random(5).sample(range(100_000), 3000)
    df = make_df(spark, "item int", [(item,) for item in items])
    with settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = number_rows(df, [F.desc("item")], "number")
        assert len(numbered_df.inputFiles()) == 13
        assert values(numbered_df, "number", "item") == list(
            enumerate(sorted(items)[::-1], 1)
        )


def test_row_numbers_restart_per_group_and_are_null_for_null_keys(spark):
    rows = [("hot", item) for item in range(500)] + [
        ("a", 7),
        ("z", 9),
        ("z", 8),
        (None, 1),
    ]
    with settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = number_rows(
            make_df(spark, "g string, item int", rows), ["item"], "n", ["g"]
        )
        assert values(numbered_df, "g", "item", "n") == [
            (None, 1, None),
            ("a", 7, 1),
            *(("hot", item, item + 1) for item in range(500)),
            ("z", 8, 1),
            ("z", 9, 2),
        ]


def test_numbering_empty_input_returns_no_rows(spark):
    assert (
        values(
            number_rows(make_df(spark, "item int", []), ["item"], "number"), "number"
        )
        == []
    )
    assert (
        values(number_stored_rows(make_df(spark, "item int", []), ["item"], "n"), "n")
        == []
    )


def test_stored_rows_are_numbered_in_balanced_range_partitions(spark):
    rng = random.Random(6)
    groups = [None, "", "hot", "hot", "hot", "Z", 'a "b"', "é", "힣"]
    rows = [(rng.choice(groups), rng.choice([None, *range(400)])) for _ in range(3000)]
    df = make_df(spark, "g string, item int", rows)
    with settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = number_stored_rows(df, ["g", "item"], "n")
        assert values(numbered_df, "n", "g", "item") == [
            (row_number, *row)
            for row_number, row in enumerate(values(df, "g", "item"), 1)
        ]
        row_partitions = values(
            numbered_df.withColumn("task", F.spark_partition_id()), "n", "task"
        )
        assert (
            max(Counter(partition_id for _, partition_id in row_partitions).values())
            < len(rows) / 3
        )
