"""Streaming jobs.

Each job processes the available files for its input tables and returns its output table.
Rerun it with the same ``target`` to process only new files, or pass ``every`` to keep it polling.
A stream's ``clock`` is fixed at startup, so jobs that take one are restarted daily.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions.dates import next_month
from wanderscore.plans.climate.normals import PRECIPITATION, REGION_MONTH, TEMPERATURE
from wanderscore.plans.flights.quotes import OFFER, ROUTE, COLUMN_ALIASES
from wanderscore.plans.places.matching import SOURCES
from wanderscore.rules import DEFAULT_CLOCK, RATE_RANKS
from wanderscore.schemas import (
    RAW_CLIMATE,
    RAW_EXCHANGE,
    RAW_FLIGHT_QUOTES,
    RAW_SEOUL_WEATHER,
    WEATHER_HISTORY,
)
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.keyed import KeyedTable, date_partition, hash_partition
from wanderscore.sources.locations import open_table, output_folder
from wanderscore.sources.streams import stream_tables
from wanderscore.streaming import quotes, rates, weather
from wanderscore.streaming.places import PlaceScoreStore
from wanderscore.streaming.round_trips import RoundTripFareStore


def _run_quote_stream(
    spark: SparkSession,
    source: str,
    handle: Callable[[DataFrame, str], object],
    table: FolderTable,
    every: str | None,
) -> DataFrame:
    """Pass each micro-batch of quotes to ``handle``, then return the contents of ``table``."""

    def process_batch(raw_df: DataFrame, label: str) -> None:
        handle(raw_df.withColumnsRenamed(COLUMN_ALIASES), label)

    stream_tables(spark, source, [RAW_FLIGHT_QUOTES], process_batch, table.path, every)
    return table.read()


def stream_exchange_summary(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each currency's rates and score as new rates arrive."""
    table = KeyedTable(
        spark, f"{output_folder(spark, target)}/current_rates", ["currency_unit"]
    )
    handler = partial(rates.update_rates, table)
    stream_tables(spark, source, [RAW_EXCHANGE], handler, table.path, every)
    return table.read().select(
        "currency_unit", "n_rows", *RATE_RANKS, "mv5", "mv500", "score"
    )


def stream_flight_summary(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Publish round-trip fares from the latest collector batch that has enough quotes."""
    store = RoundTripFareStore(spark, output_folder(spark, target), clock)
    return _run_quote_stream(spark, source, store.update, store.published, every)


def stream_climate_scores(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each region's monthly weather scores without rereading older records."""
    path = f"{output_folder(spark, target)}/climate_scores"
    table = KeyedTable(spark, path, REGION_MONTH, F.col("month_of_year"))
    handler = partial(weather.update_climate_totals, table)
    stream_tables(spark, source, [RAW_CLIMATE], handler, path, every)
    return weather.climate_scores(table.read()).select(
        *REGION_MONTH,
        "n_rows",
        F.col(TEMPERATURE).alias("mean_temp"),
        F.col(PRECIPITATION).alias("mean_precipitation"),
        "score",
        "reason_bad",
    )


def stream_weather_refresh(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Refresh the weather history whenever a newer valid reading arrives from Seoul."""
    folder = output_folder(spark, target)
    history = open_table(spark, folder, WEATHER_HISTORY, copy_of=source)
    latest_reading_table = FolderTable(spark, f"{folder}/newest_seoul_reading")
    handler = partial(
        weather.refresh_for_readings, history, latest_reading_table, clock
    )
    stream_tables(
        spark, source, [RAW_SEOUL_WEATHER], handler, f"{folder}/{history.name}", every
    )
    return history.read().select(
        "weather_id", "seoul_today", "compare_temp_seoul", "description"
    )


def stream_place_scores(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Update place scores for the month after ``clock`` as snapshots arrive.

    Snapshots may arrive as landing files or be committed to the source by the summary jobs.
    """
    store = PlaceScoreStore(
        spark, source, output_folder(spark, target), next_month(clock)
    )
    history_specs = list(SOURCES.values())
    path = store.published.path
    stream_tables(
        spark, source, history_specs, store.update, path, every, with_replacements=True
    )
    return store.catch_up()


def stream_quote_intake(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each usable quote exactly once, partitioned by day, and quarantine the rest."""
    folder = output_folder(spark, target)
    landed = FolderTable(
        spark, f"{folder}/landed_quotes", ["write_day"], max_commits=16
    )
    quarantine = FolderTable(spark, f"{folder}/unusable_quotes")
    handler = partial(quotes.land_quotes, landed, quarantine)
    return _run_quote_stream(spark, source, handler, landed, every).select(
        *quotes.QUOTE_CONTENT_COLUMNS
    )


def stream_latest_fares(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of the latest and lowest fare for each route and departure."""
    path = f"{output_folder(spark, target)}/latest_fares"
    table = KeyedTable(spark, path, OFFER, date_partition("departure", "month"))
    handler = partial(quotes.update_latest_fares, table)
    latest_quote_columns = ("newest.quote_id", "newest.write_date", "newest.min_price")
    return _run_quote_stream(spark, source, handler, table, every).select(
        *OFFER, *latest_quote_columns, "n_quotes", "lowest_price"
    )


def stream_fare_windows(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each route's lowest and mean fare over sliding seven-day windows."""
    path = f"{output_folder(spark, target)}/fare_windows"
    keys = ["window_start", *ROUTE, "window_end"]
    table = KeyedTable(spark, path, keys, date_partition("window_start", "week"))
    handler = partial(quotes.update_fare_windows, table)
    mean_price = (F.col("price_total") / F.col("n_quotes")).alias("mean_price")
    return _run_quote_stream(spark, source, handler, table, every).select(
        *keys, "n_quotes", "lowest_price", mean_price
    )


def stream_collector_sessions(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize collector activity. Multiple sessions in one collector batch indicate a stall."""
    path = f"{output_folder(spark, target)}/collector_sessions"
    table = KeyedTable(spark, path, ["api_call_id"], hash_partition("api_call_id", 16))
    return _run_quote_stream(
        spark, source, partial(quotes.update_sessions, table), table, every
    )


def stream_fare_drop_alerts(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track days when a fare from the home airport fell at least 20% below its previous low."""
    folder = output_folder(spark, target)
    month_partition = date_partition("departure", "month")
    lows = KeyedTable(
        spark, f"{folder}/daily_fare_lows", quotes.HOME_OFFER_KEY, month_partition
    )
    alerts = KeyedTable(
        spark, f"{folder}/fare_alerts", quotes.HOME_OFFER_KEY, month_partition
    )
    return _run_quote_stream(
        spark, source, partial(quotes.update_alerts, lows, alerts), alerts, every
    )
