"""Flight jobs and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions.dates import timestamp_literal
from wanderscore.functions.trips import format_trip_dates
from wanderscore.plans.flights import (
    batches,
    coverage,
    fares,
    history,
    journeys,
    round_trips,
    validation,
)
from wanderscore.plans.flights.quotes import COLUMN_ALIASES, read_quotes
from wanderscore.plans.snapshots import publish_snapshot, read_run_snapshot
from wanderscore.rules import DEFAULT_CLOCK
from wanderscore.schemas import (
    FLIGHT_PRICE_HISTORY,
    PLACE_STATIC,
    RAW_EXCHANGE,
    RAW_FLIGHT_QUOTES,
)
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.keyed import KeyedTable, date_partition, hash_partition
from wanderscore.sources.locations import (
    open_table,
    output_folder,
    read_table,
    read_incremental,
)
from wanderscore.sources.scratch import materialize


def flight_summary(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Price a one-week round trip to each airport, and append the snapshot to the flight history.

    Fails without writing if the latest batch is too small.
    """
    batch = batches.read_latest_batch(spark, source)
    table = open_table(spark, target, FLIGHT_PRICE_HISTORY)
    publish_snapshot(
        table, clock, lambda: round_trips.build_batch_snapshot(batch, clock)
    )
    return read_run_snapshot(table, FLIGHT_PRICE_HISTORY, clock)


def round_trip_pairs(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """List the return leg matched to each outbound quote, including trips the flight job drops."""
    batch = batches.read_latest_batch(spark, source)
    return round_trips.pair_round_trips(batch, timestamp_literal(clock)).select(
        "quote_id",
        F.col("destination").alias("target_airport"),
        "return_quote_id",
        format_trip_dates(F.col("departure"), F.col("return_departure")).alias(
            "round_trip_date"
        ),
        "round_trip_price",
    )


def round_trips_flexible_return(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Pair outbound quotes with a return after a week, falling back to up to three days later."""
    batch = batches.read_latest_batch(spark, source)
    trips = round_trips.pair_round_trips(batch, timestamp_literal(clock), extra_days=3)
    return trips.where(F.col("return_quote_id").isNotNull()).select(
        "quote_id",
        F.col("destination").alias("airport_id"),
        "return_quote_id",
        "stay_days",
        "round_trip_price",
    )


def flight_summary_backfill(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Backfill round-trip fares per batch, and record the batches skipped as too small or undated.

    A rerun upserts the batches in its input and leaves the others unchanged.
    """
    quotes = read_quotes(spark, source)
    folder = output_folder(spark, target)
    totals = materialize(batches.with_publishable(batches.compute_batch_totals(quotes)))
    partition = hash_partition("api_call_id", 256)
    table = KeyedTable(spark, f"{folder}/fares_by_batch", ["api_call_id"], partition)
    table.upsert(
        round_trips.fares_by_batch(quotes, totals.where("publishable")), covering=totals
    )
    skipped_batches = totals.where("NOT publishable").drop("publishable")
    FolderTable(spark, f"{folder}/skipped_batches").replace(skipped_batches)
    return table.read()


def quote_validation(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write valid quotes, quarantine invalid ones, and return each invalid quote's errors."""
    folder = output_folder(spark, target)
    clean_table = FolderTable(spark, f"{folder}/clean_quotes")
    quarantine_table = FolderTable(spark, f"{folder}/faulty_quotes")
    validation.write_clean_and_quarantined(
        read_table(spark, source, RAW_FLIGHT_QUOTES), clean_table, quarantine_table
    )
    n_faults = F.size(F.split("faults", ",")).alias("n_faults")
    return quarantine_table.read().select("quote_id", "faults", n_faults)


def quote_batch_gate(spark: SparkSession, source: str) -> DataFrame:
    """Show which batches are large enough to publish, and which one the flight job would select."""
    return batches.summarise_batches(read_quotes(spark, source))


def quote_batch_changes(spark: SparkSession, source: str) -> DataFrame:
    """Count the offers added, removed or repriced between consecutive batches."""
    return batches.count_batch_changes(read_quotes(spark, source))


def cheapest_trip_by_stay(spark: SparkSession, source: str) -> DataFrame:
    """Find the latest batch's cheapest round trip to each airport for stays of 3 to 14 days."""
    return journeys.find_cheapest_by_stay(batches.read_latest_batch(spark, source))


def cheapest_connections(spark: SparkSession, source: str) -> DataFrame:
    """Find the latest batch's cheapest sequence of one-way flights from home to each airport."""
    return journeys.find_cheapest_journeys(batches.read_latest_batch(spark, source))


def airport_networks(spark: SparkSession, source: str) -> DataFrame:
    """Group airports into connected components to find those disconnected from the home airport."""
    return journeys.find_airport_networks(read_quotes(spark, source))


def fare_price_periods(spark: SparkSession, source: str) -> DataFrame:
    """Collapse each offer's repeated quotes into a price history with validity intervals."""
    return fares.build_price_periods(read_quotes(spark, source))


def fare_booking_curve(spark: SparkSession, source: str) -> DataFrame:
    """Show how the fare to each airport varies with booking lead time in weeks."""
    return fares.compute_booking_curve(read_quotes(spark, source))


def fare_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find outlier fares far enough from their route's median to distort a summary."""
    return fares.find_outliers(read_quotes(spark, source))


def approx_fare_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p10, p50 and p90 fares for every route in a single pass."""
    return fares.estimate_quantiles(read_quotes(spark, source))


def fares_in_local_currency(spark: SparkSession, source: str) -> DataFrame:
    """Convert outbound fares to the destination's currency, using the rate as of ``write_date``."""
    return fares.convert_to_local_currency(
        read_quotes(spark, source),
        read_table(spark, source, PLACE_STATIC),
        read_table(spark, source, RAW_EXCHANGE),
    )


def approx_distinct_offers(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Store daily offer sketches, and estimate daily and rolling 30-day distinct offer counts.

    A rerun incrementally merges new files and appends. A database source or a replaced table
    triggers a full rebuild.
    """
    path = f"{output_folder(spark, target)}/offer_sketches"
    sketch_table = KeyedTable(
        spark, path, ["write_day"], date_partition("write_day", "month")
    )
    raw_quotes, checkpoint, is_full_load = read_incremental(
        spark, source, RAW_FLIGHT_QUOTES, by=sketch_table
    )
    new_sketches = coverage.build_daily_sketches(
        raw_quotes.withColumnsRenamed(COLUMN_ALIASES)
    )
    if is_full_load:
        sketch_table.rebuild(new_sketches, taking=[checkpoint])
    else:
        aggregates = {"n_quotes": F.sum, "sketch": F.hll_union_agg}
        sketch_table.accumulate(new_sketches, aggregates, taking=[checkpoint])
    return coverage.estimate_distinct_offers(sketch_table.read())


def flight_month_ago_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Return each flight snapshot's month-ago fares and the month-over-month change."""
    return history.compare_with_month_ago(
        read_table(spark, source, FLIGHT_PRICE_HISTORY)
    )


def fare_history_score(spark: SparkSession, source: str) -> DataFrame:
    """Score each airport's current fare against its history, from 0 to 100 (a record low)."""
    return history.score_against_history(
        read_table(spark, source, FLIGHT_PRICE_HISTORY)
    )


def flight_history_compaction(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Compact flight history before the month of ``clock`` to one snapshot per airport and month."""
    table = open_table(spark, target, FLIGHT_PRICE_HISTORY, copy_of=source)
    history.compact_history(table, before=datetime(clock.year, clock.month, 1))
    return table.read().drop(
        "flight_price_title", "flight_price_description", "date_to_show"
    )
