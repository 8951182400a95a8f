"""Individual steps of the flight job, for tracing an airport's fare back to its source quotes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions import dates
from wanderscore.plans.flights import batches, round_trips
from wanderscore.plans.flights.quotes import read_quotes
from wanderscore.rules import DEFAULT_CLOCK, FLIGHT_RULES


def latest_batch(spark: SparkSession, source: str) -> DataFrame:
    """Return the quotes in the most recently written batch."""
    return batches.read_latest_batch(spark, source)


def require_min_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest batch, failing as the flight job would if it has too few rows."""
    return round_trips.validate_batch_size(latest_batch(spark, source))


def outbound_legs(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest batch's quotes whose destination is not the home airport."""
    return round_trips.exclude_inbound_quotes(latest_batch(spark, source))


def latest_day_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest batch's quotes written after the start of its last write day."""
    return latest_batch(spark, source).where(round_trips.written_on_last_day())


def departure_window(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the latest batch's quotes that depart about six months after ``clock``."""
    return latest_batch(spark, source).where(
        round_trips.departs_in_window(dates.timestamp_literal(clock))
    )


def pair_round_trips(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the outbound, return and round-trip prices for each outbound quote."""
    trips = round_trips.pair_round_trips(
        latest_batch(spark, source), dates.timestamp_literal(clock)
    )
    outbound_cols = ("quote_id", "destination", "min_price")
    return trips.select(
        *outbound_cols, "return_quote_id", "return_price", "round_trip_price"
    )


def drop_incomplete(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return only the round trips that have a return quote and both prices."""
    return pair_round_trips(spark, source, clock=clock).na.drop()


def fare_stats(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the round-trip count and the minimum and average price per airport."""
    fares = round_trips.compute_airport_fares(
        latest_batch(spark, source), dates.timestamp_literal(clock)
    )
    return fares.drop("api_call_id")


def fare_description(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the fare description for each airport."""
    fares = round_trips.with_texts(fare_stats(spark, source, clock=clock))
    return fares.select("airport_id", "flight_price_description")


def with_constants(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the constant columns for each airport: the null title and the score."""
    fares = round_trips.with_texts(fare_stats(spark, source, clock=clock))
    return fares.select("airport_id", "flight_price_title", "score")


def day_floor(spark: SparkSession, source: str) -> DataFrame:
    """Return each quote's write timestamp truncated to the day."""
    midnight = dates.truncate_to_day(F.col("write_date")).alias("midnight")
    return read_quotes(spark, source).select("quote_id", "write_date", midnight)


def shift_days(spark: SparkSession, source: str) -> DataFrame:
    """Return the departure time a return flight must have to match each quote."""
    return_departure = dates.add_days(F.col("departure"), FLIGHT_RULES.stay_days).alias(
        "return_departure"
    )
    return read_quotes(spark, source).select("quote_id", "departure", return_departure)


def format_timestamp(spark: SparkSession, source: str) -> DataFrame:
    """Return each quote's departure time in the format used in trip labels."""
    label = dates.format_timestamp(F.col("departure")).alias("departure_label")
    return read_quotes(spark, source).select("quote_id", label)
