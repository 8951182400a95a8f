"""Tests that the hash prefilter loses no rows, even when it is undersized for the number of hashes."""

from pyspark.sql import functions as F

from tests.support import values
from wanderscore.llm import sieve


def test_undersized_prefilter_splits_rows_without_loss_or_duplication(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "_SIEVE_BITS", 5)
    df = spark.range(2000).withColumn("digest", F.xxhash64("id"))
    lookup_df = df.where("id < 50")
    candidate_ids = values(sieve.filter_possible_matches(df, lookup_df, "digest"), "id")
    unmatched_ids = values(
        sieve.exclude_possible_matches(df, lookup_df, "digest"), "id"
    )
    assert set(range(50)) < set(candidate_ids) and len(candidate_ids) < 200
    assert sorted(candidate_ids + unmatched_ids) == list(range(2000))
