"""Compare and compact the flight job's historical snapshots."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderscore.functions.dates import month_start, timestamp_literal
from wanderscore.operators.joins import lookup_join
from wanderscore.operators.latest import get_latest_per_key
from wanderscore.operators.statistics import exact_median
from wanderscore.plans.snapshots import recency_order
from wanderscore.sources.scratch import materialize
from wanderscore.sources.table import Table

logger = logging.getLogger(__name__)


class CompactionResult(NamedTuple):
    """Counts of the snapshots kept and removed by a compaction."""

    kept: int
    removed: int


def compare_with_month_ago(history: DataFrame, lag_days: int = 30) -> DataFrame:
    """Compare each snapshot's fares with the airport's latest at least ``lag_days`` days older."""
    snapshots = history.withColumn("day", F.unix_date(F.to_date("created")))
    fares = F.struct(
        F.col("flight_price_id").alias("month_ago_id"),
        F.col("flight_today_minimum").alias("flight_month_ago_minimum"),
        F.col("flight_today_average").alias("flight_month_ago_average"),
    )
    lookback_window = Window.partitionBy("airport_id").orderBy("day")
    lookback_window = lookback_window.rangeBetween(Window.unboundedPreceding, -lag_days)
    month_ago_fares = (
        snapshots.groupBy("airport_id", "day")
        .agg(
            F.max_by(fares, F.struct(*recency_order("flight_price_id"))).alias(
                "closing"
            )
        )
        .select(
            "airport_id", "day", F.last("closing").over(lookback_window).alias("then")
        )
    )

    def compute_change(metric: str) -> Column:
        current_col = f"flight_today_{metric}"
        month_ago_col = f"then.flight_month_ago_{metric}"
        return F.try_subtract(current_col, month_ago_col).alias(f"{metric}_change")

    return lookup_join(
        snapshots, materialize(month_ago_fares), ["airport_id", "day"]
    ).select(
        "flight_price_id",
        "airport_id",
        "then.*",
        compute_change("minimum"),
        compute_change("average"),
    )


def score_against_history(history: DataFrame) -> DataFrame:
    """Score each airport by the percentage of its earlier fares at or above its current fare."""
    min_fare = F.col("flight_today_minimum")
    fares = history.select("airport_id", "flight_price_id", min_fare, "created")
    fares = fares.na.drop(subset=["airport_id", "flight_today_minimum"])
    current_fares = materialize(
        get_latest_per_key(
            fares, ["airport_id"], recency_order("flight_price_id")
        ).select(
            "airport_id",
            F.col("flight_price_id").alias("current_id"),
            min_fare.alias("current_minimum"),
        )
    )
    earlier_fares = lookup_join(fares, current_fares, ["airport_id"]).where(
        F.col("flight_price_id") != F.col("current_id")
    )
    n_at_or_above = F.count_if(min_fare >= F.col("current_minimum"))
    percentage = F.floor(100 * n_at_or_above / F.count("*"))
    scores = earlier_fares.groupBy("airport_id").agg(percentage.alias("score"))
    medians = exact_median(earlier_fares, ["airport_id"], "flight_today_minimum")
    return (
        current_fares.join(medians, "airport_id", "left")
        .join(scores, "airport_id", "left")
        .select(
            "airport_id",
            "current_minimum",
            F.zeroifnull("n_values").alias("n_earlier"),
            F.col("median").alias("usual_minimum"),
            F.coalesce("score", F.lit(100)).alias("score"),
        )
    )


def compact_history(history: Table, before: datetime) -> CompactionResult:
    """Downsample snapshots older than ``before`` to the latest per airport and month."""
    snapshots = history.read()
    n_snapshots = snapshots.count()
    is_old = F.col("created") < timestamp_literal(before)
    old_snapshots = snapshots.where(is_old).withColumn(
        "month", month_start(F.col("created"))
    )
    monthly_snapshots = get_latest_per_key(
        old_snapshots, ["airport_id", "month"], recency_order("flight_price_id")
    )
    n_kept = history.replace(
        snapshots.where(~is_old).unionByName(monthly_snapshots.drop("month"))
    )
    logger.info(
        "%s: kept %d snapshots and removed %d",
        history.name,
        n_kept,
        n_snapshots - n_kept,
    )
    return CompactionResult(n_kept, n_snapshots - n_kept)
