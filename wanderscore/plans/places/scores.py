"""The place job, which computes a weighted score for every destination."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions.dates import next_month
from wanderscore.functions.trips import weighted_score
from wanderscore.operators.statistics import impute_mean
from wanderscore.plans.places.matching import (
    KEY,
    Histories,
    get_latest_scores,
    match,
    read_histories,
)
from wanderscore.plans.snapshots import as_snapshot
from wanderscore.rules import PLACE_RULES, PlaceRules, Weights
from wanderscore.schemas import PLACE_SCORE_HISTORY, PLACE_STATIC
from wanderscore.sources.locations import read_table
from wanderscore.sources.scratch import materialize

# Component columns of a place's score, in the order they are weighted and summed.
SCORE_COMPONENTS = tuple(f"{source}_score" for source in Weights._fields)


def total_score(weights: Sequence[Column | float]) -> Column:
    """Return a place's score as the weighted sum of its three components."""
    return weighted_score([F.col(component) for component in SCORE_COMPONENTS], weights)


def join_component_score(
    places: DataFrame, current: DataFrame, source: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``<source>_snapshot`` (id) and ``<source>_found`` (score), both null if unmatched."""
    source_scores = current.where(F.col("source") == source).select(
        *KEY,
        *within,
        F.col("snapshot_id").alias(f"{source}_snapshot"),
        F.col("score").alias(f"{source}_found"),
    )
    return match(places, source, source_scores, within)


def score_places(
    places: DataFrame,
    current: DataFrame,
    rules: PlaceRules = PLACE_RULES,
    within: Sequence[str] = (),
    mean_weather: Column | None = None,
) -> DataFrame:
    """Add each place's matching snapshots, the three ``SCORE_COMPONENTS`` and its ``score``.

    Missing exchange and flight scores use the default. Missing weather scores are imputed with the
    mean over all places, so each region is weighted by its number of places. When scoring a subset,
    pass the overall mean as ``mean_weather``. ``within`` lists grouping columns present in both
    DataFrames; each group is scored independently.
    """
    scored = join_component_score(places, current, "weather", within)
    if mean_weather is None:
        scored = scored.withColumn("weather_score", F.col("weather_found"))
        scored = impute_mean(scored, "weather_score", within)
    else:
        scored = scored.withColumn(
            "weather_score", F.coalesce("weather_found", mean_weather)
        )
    for source in ("exchange", "flight"):
        score_or_default = F.coalesce(f"{source}_found", F.lit(rules.default_score))
        scored = join_component_score(scored, current, source, within).withColumn(
            f"{source}_score", score_or_default
        )
    return scored.withColumn("score", total_score(rules.weights))


def read_scored_places(
    spark: SparkSession, location: str, clock: datetime
) -> DataFrame:
    """Score the places at ``location`` from its history tables, for the month after ``clock``."""
    current = materialize(
        get_latest_scores(read_histories(spark, location), next_month(clock))
    )
    return score_places(read_table(spark, location, PLACE_STATIC), current)


def place_snapshot(
    places: DataFrame,
    histories: Histories,
    clock: datetime,
    rules: PlaceRules = PLACE_RULES,
) -> DataFrame:
    """Build the rows that a run at ``clock`` appends to the place score history."""
    current = materialize(get_latest_scores(histories, next_month(clock)))
    return snapshot_from_current(places, current, clock, rules)


def snapshot_from_current(
    places: DataFrame,
    current: DataFrame,
    clock: datetime,
    rules: PlaceRules = PLACE_RULES,
) -> DataFrame:
    """Build the same rows as ``place_snapshot`` from the precomputed latest score per key."""
    scored = score_places(places, current, rules)
    return as_snapshot(scored, PLACE_SCORE_HISTORY, ["place_id"], clock)
