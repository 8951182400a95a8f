"""Point-in-time scores and job run statistics derived from the snapshot histories."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderscore.functions.dates import next_month, run_stamp, timestamp_literal
from wanderscore.functions.numbers import sum_columns
from wanderscore.operators.joins import lookup_join
from wanderscore.operators.latest import get_latest_per_key
from wanderscore.operators.numbering import number_rows
from wanderscore.operators.rows import union_all
from wanderscore.plans.places.matching import (
    SOURCE_KEY,
    SOURCES,
    Histories,
    build_score_log,
)
from wanderscore.plans.places.scores import score_places
from wanderscore.plans.snapshots import extract_run_stamp
from wanderscore.rules import PLACE_RULES, PlaceRules
from wanderscore.sources.scratch import materialize

# The grain of each job's output. Unlike in place matching, JPY and JPY(100) are different keys.
_RUN_KEYS = {
    "exchange": ("currency_unit",),
    "flight": ("airport_id",),
    "weather": ("country", "state"),
}


def month_ends(year: int) -> list[datetime]:
    """Return the last second of each month in ``year``."""
    return [
        datetime(year, month, calendar.monthrange(year, month)[1], 23, 59, 59)
        for month in range(1, 13)
    ]


def compute_scores_as_of(
    places: DataFrame,
    histories: Histories,
    clocks: Sequence[datetime],
    rules: PlaceRules = PLACE_RULES,
) -> DataFrame:
    """Score places as of each ``clock``, using only the places and snapshots that existed then.

    Refreshes overwrite ``created``, so snapshots are dated by the run timestamp in their ID.
    """
    as_of_points = F.array(*map(_clock_struct, clocks))
    recency_cols = ["built", "snapshot_id"]
    score_log = build_score_log(histories, month=None).withColumn(
        "built", extract_run_stamp("snapshot_id")
    )

    # Only the latest snapshot per key between two as-of times can be selected, so deduplicate
    # before exploding snapshots across the later as-of times.
    period = sum_columns(
        (F.col("built") > run_stamp(clock)).cast("int") for clock in clocks
    )
    latest_per_period = get_latest_per_key(
        score_log.withColumn("period", period),
        [*SOURCE_KEY, "target_month", "period"],
        recency_cols,
    )
    visible_snapshots = (
        latest_per_period.select("*", F.inline(as_of_points))
        .where(F.col("built") <= F.col("stamp"))
        .where(
            (F.col("source") != "weather") | (F.col("target_month") == F.col("month"))
        )
        .select(*SOURCE_KEY, "clock", *recency_cols, "score")
    )
    latest_scores = materialize(
        get_latest_per_key(visible_snapshots, [*SOURCE_KEY, "clock"], recency_cols)
    )

    existing_places = places.withColumn("clock", F.explode(as_of_points["clock"]))
    existing_places = existing_places.where(F.col("created") <= F.col("clock"))
    scored_places = score_places(
        existing_places, latest_scores, rules, within=["clock"]
    )
    return scored_places.select("clock", "place_id", "score")


def _clock_struct(clock: datetime) -> Column:
    return F.struct(
        timestamp_literal(clock).alias("clock"),
        F.lit(run_stamp(clock)).alias("stamp"),
        F.lit(next_month(clock)).alias("month"),
    )


def build_run_log(histories: Histories) -> DataFrame:
    """Return row and key counts for each past job run, including new and dropped keys."""
    run_cols = ["source", "run_stamp"]
    entries = materialize(
        union_all(
            _run_entries(source, history) for source, history in histories.items()
        )
    )
    has_key = F.col("key").isNotNull()
    runs = entries.groupBy(run_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(has_key, 0).otherwise(F.col("n_rows"))).alias("n_keyless"),
        F.sum("n_null_scores").alias("n_null_scores"),
        F.count("key").alias("n_keys"),
    )
    runs = number_rows(runs, run_cols, "number")
    run_number = F.col("number")

    # A key has at most one entry per run.
    last_seen = F.lag(run_number).over(
        Window.partitionBy("source", "key").orderBy(run_number)
    )
    key_churn = (
        lookup_join(entries.where(has_key), runs.select(*run_cols, "number"), run_cols)
        .select("number", last_seen.alias("last_seen"))
        .groupBy("number")
        .agg(
            F.count_if(F.col("last_seen").isNull()).alias("n_new"),
            F.count_if(F.col("last_seen") == run_number - 1).alias("n_kept"),
        )
    )
    previous_runs = runs.select(
        "source", (run_number + 1).alias("number"), F.col("n_keys").alias("n_before")
    )
    return (
        runs.join(key_churn, "number", "left")
        .join(previous_runs, ["source", "number"], "left")
        .na.fill(0)
        .withColumn("n_lost", F.col("n_before") - F.col("n_kept"))
        .select(
            *run_cols,
            "n_rows",
            "n_keyless",
            "n_null_scores",
            "n_keys",
            "n_new",
            "n_lost",
        )
    )


def _run_entries(source: str, history: DataFrame) -> DataFrame:
    """Count rows and null scores per run and key, grouping incomplete keys under one null key."""
    key_cols = _RUN_KEYS[source]
    n_missing = sum_columns(F.col(name).isNull().cast("int") for name in key_cols)
    grouped = history.groupBy(
        F.lit(source).alias("source"),
        extract_run_stamp(SOURCES[source].id_column).alias("run_stamp"),
        F.when(n_missing == 0, F.array(*key_cols)).alias("key"),
    )
    return grouped.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("score").isNull()).alias("n_null_scores"),
    )
