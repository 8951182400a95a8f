"""Micro-batch handlers for quote ingestion, fare tracking and collector monitoring."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wanderscore.plans.flights.quotes import (
    OFFER,
    ROUTE,
    compute_daily_prices,
    is_usable,
    filter_usable_quotes,
)
from wanderscore.rules import FLIGHT_RULES
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.keyed import KeyedTable
from wanderscore.sources.scratch import Workspace
from wanderscore.sources.table import Table

# Deduplication key: quotes that match on these columns are duplicates, regardless of quote ID.
QUOTE_CONTENT_COLUMNS = ("api_call_id", "write_date", *OFFER, "min_price")

HOME_OFFER_KEY = ("destination", "departure")


def land_quotes(
    landed: FolderTable, quarantine: Table, quotes: DataFrame, label: str
) -> None:
    """Deduplicate and append usable quotes, and quarantine the unusable ones.

    Quotes are deduplicated against ``landed`` itself, so no separate state is needed. Duplicates
    share a ``write_day``, so only the partitions for days in the micro-batch are read.
    """
    quotes.persist()
    try:
        quarantine.append(quotes.where(~is_usable()), label)
        usable_df = filter_usable_quotes(quotes).select(
            *QUOTE_CONTENT_COLUMNS, "write_day"
        )
        existing_df = (
            landed.read_partitions_of(usable_df)
            if landed.exists()
            else usable_df.limit(0)
        )
        landed.append(usable_df.distinct().subtract(existing_df), label)
    finally:
        quotes.unpersist()


def update_latest_fares(table: KeyedTable, quotes: DataFrame, label: str) -> int:
    """Update each offer's latest quote (``newest``), quote count and lowest price."""
    offer_stats = (
        filter_usable_quotes(quotes)
        .groupBy(*OFFER)
        .agg(
            F.max(F.struct("write_date", "quote_id", "min_price")).alias("newest"),
            F.count("*").alias("n_quotes"),
            F.min("min_price").alias("lowest_price"),
        )
    )
    merge_functions = {"newest": F.max, "n_quotes": F.sum, "lowest_price": F.min}
    return table.accumulate(offer_stats, merge_functions, label)


def update_fare_windows(
    table: KeyedTable, quotes: DataFrame, label: str, days: int = 7
) -> int:
    """Aggregate each route's fares over sliding windows of ``days`` days starting each midnight."""
    window_stats = (
        filter_usable_quotes(quotes)
        .groupBy(F.window("write_date", f"{days} days", "1 day"), *ROUTE)
        .agg(
            F.count("*").alias("n_quotes"),
            F.min("min_price").alias("lowest_price"),
            F.sum("min_price").alias("price_total"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .drop("window")
    )
    merge_functions = {"n_quotes": F.sum, "lowest_price": F.min, "price_total": F.sum}
    return table.accumulate(window_stats, merge_functions, label)


def update_sessions(
    table: KeyedTable,
    quotes: DataFrame,
    label: str,
    gap: timedelta = timedelta(minutes=10),
) -> int:
    """Sessionize quotes per collector batch, splitting on inactivity longer than ``gap``.

    Quotes in a tumbling window of that length share a session, so each window is pre-aggregated to
    an interval. New intervals and stored sessions at most ``gap`` apart are then merged.
    """
    price = F.col("min_price")
    intervals = (
        quotes.na.drop(subset=["api_call_id", "write_date"])
        .groupBy(
            "api_call_id", F.window("write_date", f"{gap.total_seconds()} seconds")
        )
        .agg(
            F.min("write_date").alias("first_write"),
            F.max("write_date").alias("last_write"),
            F.count("*").alias("n_quotes"),
            F.count_if(price.isNull() | (price <= 0)).alias("n_unpriced"),
        )
        .drop("window")
    )
    window = Window.partitionBy("api_call_id").orderBy("first_write")
    previous_end = F.max("last_write").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = (
        table.with_stored(intervals)
        .withColumn("starts_anew", F.col("first_write") - previous_end > F.lit(gap))
        .withColumn("session", F.count_if("starts_anew").over(window))
        .groupBy("api_call_id", "session")
        .agg(
            F.min("first_write").alias("first_write"),
            F.max("last_write").alias("last_write"),
            F.sum("n_quotes").alias("n_quotes"),
            F.sum("n_unpriced").alias("n_unpriced"),
        )
        .drop("session")
    )
    return table.upsert(sessions, label)


def update_alerts(
    lows: KeyedTable,
    alerts: KeyedTable,
    quotes: DataFrame,
    label: str,
    home: str = FLIGHT_RULES.home_airport,
) -> None:
    """Recompute fare drop alerts for every offer in ``quotes`` that departs from ``home``.

    A day triggers an alert if its lowest price is at least 20% below the minimum of all earlier
    days. ``lows`` stores each day's lowest price, so a late quote can also retract an alert.
    """
    new_prices = compute_daily_prices(quotes.where(F.col("origin") == home)).select(
        *HOME_OFFER_KEY, F.col("write_day").alias("alert_day"), "price"
    )
    prior_days_window = Window.partitionBy(*HOME_OFFER_KEY).orderBy("alert_day")
    prior_days_window = prior_days_window.rowsBetween(Window.unboundedPreceding, -1)
    with Workspace() as workspace:
        daily_lows = workspace.materialize(
            lows.with_stored(new_prices)
            .groupBy(*HOME_OFFER_KEY, "alert_day")
            .agg(F.min("price").alias("price"))
        )
        fare_drops = daily_lows.withColumn(
            "previous_low", F.min("price").over(prior_days_window)
        ).where(5 * F.col("price") <= 4 * F.col("previous_low"))
        lows.upsert(daily_lows, label)
        alerts.upsert(fare_drops, label, covering=daily_lows)
