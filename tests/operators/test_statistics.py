"""Tests for medians, imputation and stratified sampling."""

import random
from collections import Counter
from statistics import median

from pyspark.sql import functions as F

from tests.support import make_df, rows_moved, values
from wanderscore.operators import statistics
from wanderscore.operators.sampling import sample_per_group
from wanderscore.operators.statistics import column_medians, exact_median, impute_mean


def test_medians_are_exact_for_any_group_size_and_distribution(spark):
    rng = random.Random(13)
    groups = {
        f"n{n}": [rng.uniform(-5, 5) for _ in range(n)]
        for n in (1, 2, 3, 4, 2001, 120_000)
    }
    groups["crowded"] = [1 + rng.random() * 1e-12 for _ in range(999)] + [0.999, 1.001]
    groups["halves"] = [1.0, 9.0] * 15_000
    groups["mostly_one"] = [7.0] * 9000 + [
        rng.lognormvariate(0, 9) for _ in range(3000)
    ]
    rows = [(key, value) for key, group in groups.items() for value in group]
    rows += [("n2", None), ("only_null", None), (None, 1.0)]
    rng.shuffle(rows)

    df = make_df(spark, "key string, value double", rows).repartition(9)
    assert values(
        exact_median(df, ["key"], "value"), "key", "n_values", "lowest", "median"
    ) == [
        (key, len(group), min(group), median(group))
        for key, group in sorted(groups.items())
    ]


def test_weighted_median_matches_median_of_repeated_values(spark):
    rng = random.Random(14)
    rows = [
        (n % 9, 1 + rng.randrange(20) / 1000, rng.choice([1, 1, 2, 500]))
        for n in range(60)
    ]
    rows += [(9, 1.0, 7), (9, 3.0, 7)]
    groups = [
        [x for row_key, x, n in rows if row_key == key for _ in range(n)]
        for key in range(10)
    ]
    medians_df = exact_median(
        make_df(spark, "key int, x double, n long", rows), ["key"], "x", "n"
    )
    assert values(medians_df, "key", "n_values", "median") == [
        (key, len(group), median(group)) for key, group in enumerate(groups)
    ]


def test_median_of_integers_can_be_fractional(spark):
    df = spark.range(8).withColumn("half", F.col("id") >= 4)
    assert values(exact_median(df, ["half"], "id"), "median") == [1.5, 5.5]


def test_column_medians_are_exact_for_small_and_large_groups(spark, monkeypatch):
    monkeypatch.setattr(statistics, "_FITS_IN_A_TASK", 3)
    rows = [
        ("small", 1.0, None),
        ("small", 2.0, 7.0),
        *(("large", n * n, None) for n in range(6)),
    ]
    df = make_df(spark, "key string, x double, y double", rows)
    group_sizes_df = df.groupBy("key").agg(F.count("*").alias("n_rows"))
    medians_df = column_medians(df, ["key"], ("x", "y"), group_sizes_df)
    assert values(medians_df, "key", "x", "y") == [
        ("large", 6.5, None),
        ("small", 1.5, 7.0),
    ]


def test_imputes_nulls_with_global_or_group_mean(spark):
    rows = [(1, "a", 2.0), (2, "a", None), (3, "b", 8.0), (4, "c", None)]
    df = make_df(spark, "id int, g string, x double", rows)
    assert values(impute_mean(df, "x"), "id", "x") == [(1, 2), (2, 5), (3, 8), (4, 5)]
    assert values(impute_mean(df, "x", ["g"]), "id", "x") == [
        (1, 2),
        (2, 2),
        (3, 8),
        (4, None),
    ]


def a_tenth(n_rows):
    return F.ceil(n_rows / 10)


def test_sample_has_exact_size_and_depends_only_on_seed_and_content(spark):
    rows = [("large", item) for item in range(5001)] + [("single", 1), (None, 2)]
    df = make_df(spark, "g string, item int", rows)

    def draw_sample(input_df, seed):
        return values(sample_per_group(input_df, ["g"], a_tenth, seed), "g", "item")

    sample = draw_sample(df, seed=1)
    assert Counter(group for group, _ in set(sample)) == {"large": 501, "single": 1}
    assert draw_sample(df.repartition(7), seed=1) == sample
    assert draw_sample(df, seed=2) != sample


def test_duplicate_rows_are_sampled_individually(spark):
    item = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(75_000).select(F.lit("g").alias("g"), item.alias("item"))
    sample = values(sample_per_group(df, ["g"], a_tenth, seed=0), "item")
    assert len(sample) == 7500
    # Duplicates should make up a third of the sample, within four standard deviations.
    assert abs(sample.count(-1) - 2500) < 160


def test_sampling_large_group_ranks_only_rows_near_cutoff(spark):
    df = spark.range(1_000_000).select(
        F.lit("g").alias("g"), (F.col("id") % 50).alias("item")
    )
    with rows_moved(spark) as row_counts:
        assert sample_per_group(df, ["g"], a_tenth, seed=0).count() == 100_000
    # About 6,400 rows fall near the cutoff. They are shuffled once to group and once to rank.
    assert row_counts["shuffled"] < 2 * 7000
