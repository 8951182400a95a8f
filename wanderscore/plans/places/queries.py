"""Destination jobs and reports."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions.dates import next_month, timestamp_literal
from wanderscore.functions.numbers import sum_columns
from wanderscore.plans.flights.quotes import read_quotes
from wanderscore.plans.places import (
    cleaning,
    comparison,
    history,
    profiles,
    quality,
    scores,
)
from wanderscore.plans.places.matching import (
    SOURCE_KEY,
    SOURCES,
    get_latest_scores,
    read_histories,
    build_score_log,
)
from wanderscore.plans.snapshots import (
    publish_snapshot,
    recency_order,
    read_run_snapshot,
)
from wanderscore.rules import DEFAULT_CLOCK
from wanderscore.schemas import (
    PLACE_SCORE_HISTORY,
    PLACE_STATIC,
    RAW_CLIMATE,
    RAW_EXCHANGE,
)
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.formats import JSON_LINES
from wanderscore.sources.keyed import KeyedTable
from wanderscore.sources.locations import (
    cleaned_folder,
    open_table,
    output_folder,
    read_table,
    read_incremental,
)
from wanderscore.sources.scratch import materialize


def _current_scores_table(
    spark: SparkSession, folder: str, clock: datetime
) -> KeyedTable:
    path = f"{folder}/current_scores_{next_month(clock):02d}"
    return KeyedTable(spark, path, SOURCE_KEY, F.col("source"))


def place_scores(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    current: str | None = None,
) -> DataFrame:
    """Score every destination from its latest snapshots and append to the place score history.

    If ``current`` is set, read the scores that ``current_scores_upsert`` maintains in that folder
    instead of the three source history tables.
    """
    places = read_table(spark, source, PLACE_STATIC)
    if current is None:
        build_snapshot = partial(
            scores.place_snapshot, places, read_histories(spark, source), clock
        )
    else:
        current_scores = _current_scores_table(spark, current, clock).read()
        build_snapshot = partial(
            scores.snapshot_from_current, places, current_scores, clock
        )
    table = open_table(spark, target, PLACE_SCORE_HISTORY)
    publish_snapshot(table, clock, build_snapshot)
    return read_run_snapshot(table, PLACE_SCORE_HISTORY, clock)


def place_score_breakdown(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each score's source snapshot ids, three components and imputed component count."""
    imputed_flags = (F.col(f"{name}_found").isNull().cast("int") for name in SOURCES)
    return scores.read_scored_places(spark, source, clock).select(
        "place_id",
        F.col("exchange_snapshot").alias("exchange_id"),
        F.col("weather_snapshot").alias("weather_id"),
        F.col("flight_snapshot").alias("flight_price_id"),
        *scores.SCORE_COMPONENTS,
        sum_columns(imputed_flags).alias("n_filled"),
    )


def place_ranking(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Rank all destinations by their current score, overall and within their country."""
    return comparison.rank_places(scores.read_scored_places(spark, source, clock))


def place_weight_scenarios(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Report how each country's scores would change under alternative component weights."""
    return comparison.score_weight_scenarios(
        scores.read_scored_places(spark, source, clock)
    )


def destination_frontier(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Find the destinations on each country's Pareto frontier of fare and weather score."""
    histories = read_histories(spark, source, ["flight", "weather"])
    places = read_table(spark, source, PLACE_STATIC)
    return comparison.find_pareto_frontier(places, histories, next_month(clock))


def place_cards_export(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Export each destination's current descriptions as JSON, overwriting the previous export."""
    places = read_table(spark, source, PLACE_STATIC)
    histories = read_histories(spark, source)
    path = f"{output_folder(spark, target)}/place_cards"
    export_table = FolderTable(spark, path, file_format=JSON_LINES)
    export_table.replace(profiles.place_cards(places, histories, next_month(clock)))
    return export_table.read()


def place_best_months(spark: SparkSession, source: str) -> DataFrame:
    """Return each destination's twelve-month weather calendar and best month to visit."""
    return profiles.build_weather_calendars(
        read_table(spark, source, PLACE_STATIC), read_table(spark, source, RAW_CLIMATE)
    )


def place_source_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find destination airports, currencies and regions that have no match in the raw data."""
    return quality.find_source_gaps(
        read_table(spark, source, PLACE_STATIC),
        read_table(spark, source, RAW_EXCHANGE),
        read_quotes(spark, source),
        read_table(spark, source, RAW_CLIMATE),
    )


def duplicate_places(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate destinations that differ in spelling and are therefore ranked twice."""
    return quality.find_duplicates(read_table(spark, source, PLACE_STATIC))


def place_catalog_cleaning(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Deduplicate destinations, clean their codes and report the resulting score changes.

    Overwrites the places in ``<target>/cleaned``. ``<target>/merged_places`` maps each dropped
    duplicate's id to its original id.
    """
    places = read_table(spark, source, PLACE_STATIC)
    folder = output_folder(spark, target)
    current_scores = materialize(
        get_latest_scores(read_histories(spark, source), next_month(clock))
    )
    mapping_table = FolderTable(spark, f"{folder}/merged_places")
    mapping_table.replace(cleaning.find_normalised_duplicates(places))
    cleaned_table = open_table(spark, cleaned_folder(folder), PLACE_STATIC)
    cleaned_table.replace(cleaning.clean_places(places, mapping_table.read()))
    return cleaning.score_changes(
        places, cleaned_table.read(), mapping_table.read(), current_scores
    )


def stale_place_scores(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Find scores based on a snapshot over a week old; the place job has no freshness check."""
    return quality.find_stale_components(
        scores.read_scored_places(spark, source, clock), clock
    )


def place_score_backfill(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Backfill every destination's score for each month end of the previous calendar year.

    The year is relative to ``clock``. A rerun overwrites only the dates it covers.
    """
    places = read_table(spark, source, PLACE_STATIC)
    histories = read_histories(spark, source)
    historical_scores = history.compute_scores_as_of(
        places, histories, history.month_ends(clock.year - 1)
    )
    path = f"{output_folder(spark, target)}/place_scores_by_day"
    table = KeyedTable(spark, path, ["score_day"], F.col("score_day"), max_commits=1)
    table.upsert(
        historical_scores.select(
            F.to_date("clock").alias("score_day"), "place_id", "score"
        )
    )
    return table.read()


def current_scores_upsert(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    since: datetime = datetime(2024, 1, 28),
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Incrementally upsert new snapshot files into a table of the latest score per key.

    There is one table per weather target month. Each file is merged exactly once, regardless of
    the age of its snapshots. ``since`` only splits the initial load: the table is initialized from
    the snapshots created before it.
    """
    table = _current_scores_table(spark, output_folder(spark, target), clock)
    new_batches = {
        name: read_incremental(spark, source, spec, by=table)
        for name, spec in SOURCES.items()
    }
    score_log = build_score_log(
        {name: batch.rows for name, batch in new_batches.items()}, next_month(clock)
    )
    if not table.exists():
        is_new = F.col("created") >= timestamp_literal(since)
        table.merge_latest(
            score_log.where(F.col("created").isNull() | ~is_new),
            recency_order("snapshot_id"),
        )
        score_log = score_log.where(is_new)
    receipts = [batch.receipt for batch in new_batches.values()]
    table.merge_latest(score_log, recency_order("snapshot_id"), taking=receipts)
    return table.read()


def snapshot_run_log(spark: SparkSession, source: str) -> DataFrame:
    """Audit every past summary job run: rows written and counts of total, new and dropped keys."""
    return history.build_run_log(read_histories(spark, source))
