"""Individual steps of the place job, for debugging a destination's score."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wanderscore.functions.dates import next_month
from wanderscore.plans.places import matching, scores
from wanderscore.plans.snapshots import with_audit_columns, with_sequence_ids
from wanderscore.rules import DEFAULT_CLOCK
from wanderscore.schemas import PLACE_SCORE_HISTORY, PLACE_STATIC
from wanderscore.sources.locations import is_database, read_table


def _select_scored_places(
    spark: SparkSession, source: str, clock: datetime, *columns: str
) -> DataFrame:
    return scores.read_scored_places(spark, source, clock).select("place_id", *columns)


def project_columns(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Project the three history tables to a common schema with only the scoring columns."""
    return matching.build_score_log(
        matching.read_histories(spark, source), next_month(clock)
    )


def latest_per_key(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the latest snapshot for each currency, airport and region."""
    return matching.get_latest_scores(
        matching.read_histories(spark, source), next_month(clock)
    )


def join_exchange_score(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each place's exchange snapshot and score, joined on currency."""
    return _select_scored_places(
        spark, source, clock, "currency_unit", "exchange_snapshot", "exchange_found"
    )


def join_flight_score(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each place's flight snapshot and score, joined on airport."""
    return _select_scored_places(
        spark, source, clock, "airport1", "flight_snapshot", "flight_found"
    )


def join_weather_score(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each place's weather snapshot and score, joined on region."""
    region_columns = ("country_code", "state_code")
    return _select_scored_places(
        spark, source, clock, *region_columns, "weather_snapshot", "weather_found"
    )


def fill_defaults(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each place's exchange and flight scores, filling nulls with the default score."""
    return _select_scored_places(spark, source, clock, "exchange_score", "flight_score")


def impute_mean(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each place's weather score, imputing nulls with the mean over all places."""
    return _select_scored_places(spark, source, clock, "weather_found", "weather_score")


def weighted_score(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each place's weighted score and its three components."""
    return _select_scored_places(
        spark, source, clock, *scores.SCORE_COMPONENTS, "score"
    )


def sequence_ids(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the snapshot id that a run assigns to each place's score."""
    places = read_table(spark, source, PLACE_STATIC).select("place_id")
    from_files = not is_database(source)
    return with_sequence_ids(
        places, PLACE_SCORE_HISTORY, ["place_id"], clock, from_files
    )


def audit_columns(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the two audit timestamps that a run adds to each place's score."""
    return with_audit_columns(
        read_table(spark, source, PLACE_STATIC).select("place_id"), clock
    )
