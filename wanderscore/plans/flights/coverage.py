"""Approximate distinct offer counts from daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderscore.plans.flights.quotes import OFFER, filter_usable_quotes

# 2 ** 14 registers take 8 kB a day and have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def build_daily_sketches(quotes: DataFrame) -> DataFrame:
    """Compute each day's quote count and a HyperLogLog ``sketch`` of its offers."""
    return (
        filter_usable_quotes(quotes)
        .groupBy("write_day")
        .agg(
            F.count("*").alias("n_quotes"),
            F.hll_sketch_agg(F.xxhash64(*OFFER), _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_offers(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct offers for each day and for the rolling window ending on that day."""
    return (
        sketches.withColumn("offers_day", F.hll_sketch_estimate("sketch"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy(F.date_add("write_day", "age").alias("write_day"))
        .agg(
            F.min("age").alias("age"),
            F.min_by("n_quotes", "age").alias("n_quotes"),
            F.min_by("offers_day", "age").alias("offers_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"offers_{window_days}_days"
            ),
        )
        .where(F.col("age") == 0)
        .drop("age")
    )
