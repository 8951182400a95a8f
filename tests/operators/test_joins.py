"""Tests for lookup, scalar and as-of joins."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, make_df, settings, values
from wanderscore.operators.joins import asof_join, attach_scalar, lookup_join

# Disable auto-broadcast and lower the AQE thresholds so a few thousand rows trigger a skew join.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    "spark.sql.shuffle.partitions": "16",
}


def test_null_join_keys_do_not_match(spark):
    df = make_df(spark, "id int, key string", [(1, "a"), (2, None), (3, "b")])
    lookup_df = make_df(spark, "key string, found int", [("a", 10), (None, 20)])
    assert values(lookup_join(df, lookup_df, ["key"]), "id", "found") == [
        (1, 10),
        (2, None),
        (3, None),
    ]


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(spark.range(1), make_df(spark, "id int", [(0,)]), ["id"])


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    df = spark.range(30_000, numPartitions=4).withColumn("key", skewed_key)
    means_df = df.groupBy("key").agg(F.avg("id").alias("mean"))
    with settings(spark, SKEW_JOIN_CONF):
        above_mean_df = (
            lookup_join(df, means_df, ["key"])
            .groupBy("key")
            .agg(F.count_if(F.expr("id > mean")))
        )
        assert "skew=true" in get_executed_plan(above_mean_df)


def test_attach_scalar_preserves_rows_when_scalar_is_empty(spark):
    df = spark.range(2)
    scalar_df = make_df(spark, "a int, b string", [(7, "x")])
    assert values(attach_scalar(df, scalar_df), "id", "a", "b") == [
        (0, 7, "x"),
        (1, 7, "x"),
    ]
    assert values(attach_scalar(df, scalar_df.limit(0)), "id", "a") == [
        (0, None),
        (1, None),
    ]


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(3)
    timestamps = [
        datetime(2024, 3, 1) + timedelta(hours=5 * step) for step in range(80)
    ] + [None]
    keys = ["a", "a", "b", None]
    changes = sorted(
        {(rng.choice(keys), rng.choice(timestamps)) for _ in range(40)}, key=repr
    )
    versions = [(*change, version) for version, change in enumerate(changes)]
    rows = [
        (row_id, rng.choice([*keys, "c"]), rng.choice(timestamps))
        for row_id in range(400)
    ]

    def get_effective_version(key, at):
        candidates = [
            (since, version)
            for version_key, since, version in versions
            if key and at and since and version_key == key and since <= at
        ]
        return max(candidates, default=(None, None))

    result_df = asof_join(
        make_df(spark, "id int, key string, at timestamp_ntz", rows),
        make_df(spark, "key string, since timestamp_ntz, version int", versions),
        ["key"],
        at="at",
        since="since",
    )
    assert values(result_df, "id", "since", "version") == [
        (row_id, *get_effective_version(key, at)) for row_id, key, at in rows
    ]
