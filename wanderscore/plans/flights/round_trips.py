"""The flight job: pair one-way quotes into round trips and compute fares per airport.

In this module, ``batch`` is a DataFrame of quotes with their batch's ``last_write``. It may contain
several batches; outbound and return quotes are only matched within the same batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderscore.functions.dates import truncate_to_day, add_days, timestamp_literal
from wanderscore.functions.numbers import truncate
from wanderscore.functions.trips import fare_description
from wanderscore.operators.joins import lookup_join
from wanderscore.operators.latest import get_latest_per_key
from wanderscore.operators.rows import drop_rows_with_value, require_min_rows
from wanderscore.plans.flights.batches import get_latest_batch
from wanderscore.plans.flights.quotes import OFFER
from wanderscore.plans.snapshots import as_snapshot
from wanderscore.rules import FLIGHT_RULES, FlightRules
from wanderscore.schemas import FLIGHT_PRICE_HISTORY
from wanderscore.sources.scratch import materialize

_LEG_KEYS = ["api_call_id", "destination", "departure"]


def validate_batch_size(
    batch: DataFrame, rules: FlightRules = FLIGHT_RULES
) -> DataFrame:
    """Return the raw or pre-aggregated batch, failing if it has too few quotes to be reliable."""
    weight_col = "n_quotes" if "n_quotes" in batch.columns else None
    return require_min_rows(
        batch, rules.min_batch_size, "Not Enough API Call Data", weight_col
    )


def exclude_inbound_quotes(
    batch: DataFrame, rules: FlightRules = FLIGHT_RULES
) -> DataFrame:
    """Drop quotes whose destination is the home airport, regardless of origin."""
    return drop_rows_with_value(batch, "destination", rules.home_airport)


def written_on_last_day() -> Column:
    """Return whether a quote was written strictly after 00:00 on its batch's last day."""
    return F.col("write_date") > truncate_to_day(F.col("last_write"))


def departs_in_window(as_of: Column, rules: FlightRules = FLIGHT_RULES) -> Column:
    """Return whether a quote departs in the configured window, about six months after ``as_of``."""
    window_start = add_days(truncate_to_day(as_of), rules.departs_after_days)
    window_end = add_days(truncate_to_day(as_of), rules.departs_before_days)
    return (F.col("departure") > window_start) & (F.col("departure") < window_end)


def filter_outbound_quotes(
    batch: DataFrame, as_of: Column, rules: FlightRules = FLIGHT_RULES
) -> DataFrame:
    """Filter to quotes that are eligible as the outbound leg of a round trip."""
    is_eligible = written_on_last_day() & departs_in_window(as_of, rules)
    return exclude_inbound_quotes(batch, rules).where(is_eligible)


def get_first_returns(
    batch: DataFrame, rules: FlightRules = FLIGHT_RULES, extra_days: int = 0
) -> DataFrame:
    """Select at most one return quote per outbound destination and departure.

    Picks the first stored quote, not the cheapest, that leaves the destination exactly
    ``stay_days`` later. ``extra_days`` allows stays up to that much longer, preferring the shortest.
    """
    stay_lengths = F.sequence(
        F.lit(rules.stay_days), F.lit(rules.stay_days + extra_days)
    )
    first_per_stay = (
        batch.where(F.col("origin") != rules.home_airport)
        .groupBy("api_call_id", "origin", "departure")
        .agg(
            F.min("quote_id").alias("return_quote_id"),
            F.min_by("min_price", "quote_id").alias("return_price"),
        )
        .withColumnsRenamed({"origin": "destination", "departure": "return_departure"})
        .withColumn("stay_days", F.explode(stay_lengths))
        .withColumn(
            "departure", add_days(F.col("return_departure"), -F.col("stay_days"))
        )
    )
    if not extra_days:
        return first_per_stay
    return get_latest_per_key(first_per_stay, _LEG_KEYS, [-F.col("stay_days")])


def pair_round_trips(
    batch: DataFrame,
    as_of: Column,
    rules: FlightRules = FLIGHT_RULES,
    extra_days: int = 0,
) -> DataFrame:
    """Left join each outbound quote to its return quote and add ``round_trip_price``."""
    return_quotes = materialize(get_first_returns(batch, rules, extra_days))
    trips = lookup_join(
        filter_outbound_quotes(batch, as_of, rules), return_quotes, _LEG_KEYS
    )
    return trips.withColumn(
        "round_trip_price", F.col("min_price") + F.col("return_price")
    )


def price_aggregates() -> list[Column]:
    """Return the outbound price aggregates required by ``compute_fare_stats``."""
    return [
        F.count("min_price").alias("n_priced"),
        F.sum("min_price").alias("price_total"),
        F.min("min_price").alias("lowest_price"),
    ]


def compute_fare_stats(
    outbound_totals: DataFrame, return_quotes: DataFrame
) -> DataFrame:
    """Compute the trip count and the minimum and mean fare per batch and airport.

    Only trips with both legs priced are included. Fares are truncated to whole won.
    """
    n_trips = F.col("n_priced")
    return_price = F.col("return_price")
    min_fare = F.min(F.col("lowest_price") + return_price)
    # Clamp the mean: with equal fractional fares, rounding error could put it below the minimum.
    mean_fare = F.greatest(
        F.sum(F.col("price_total") + n_trips * return_price) / F.sum(n_trips), min_fare
    )
    return (
        outbound_totals.join(return_quotes, _LEG_KEYS)
        .na.drop(subset=["price_total", "return_price"])
        .groupBy(F.col("destination").alias("airport_id"), "api_call_id")
        .agg(
            F.sum(n_trips).alias("n_trips"),
            truncate(min_fare).alias("flight_today_minimum"),
            truncate(mean_fare).alias("flight_today_average"),
        )
    )


def compute_airport_fares(
    batch: DataFrame, as_of: Column, rules: FlightRules = FLIGHT_RULES
) -> DataFrame:
    """Compute fare statistics for a batch using ``compute_fare_stats``.

    Quotes that share a return leg are aggregated before the join to avoid shuffling individual
    quotes.
    """
    outbound_totals = (
        filter_outbound_quotes(batch, as_of, rules)
        .groupBy(_LEG_KEYS)
        .agg(*price_aggregates())
    )
    return compute_fare_stats(outbound_totals, get_first_returns(batch, rules))


def preaggregate_quotes(quotes: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate quotes that are equivalent for pairing into one row that can be used as a quote.

    Each row holds its first quote's ID and price for use as a return leg, and the price aggregates
    of all its quotes for use as an outbound leg.
    """
    write_date = F.col("write_date")
    return (
        quotes.where(F.col("api_call_id").isNotNull())
        .groupBy(
            "api_call_id",
            *OFFER,
            *extra_group_cols,
            F.to_date(write_date).alias("write_day"),
            (write_date > truncate_to_day(write_date)).alias("after_midnight"),
        )
        .agg(
            F.max(write_date).alias("write_date"),
            F.min("quote_id").alias("quote_id"),
            F.min_by("min_price", "quote_id").alias("min_price"),
            F.count("*").alias("n_quotes"),
            *price_aggregates(),
        )
        .drop("write_day", "after_midnight")
    )


def compute_preaggregated_fares(
    aggregated_quotes: DataFrame, as_of: Column, rules: FlightRules = FLIGHT_RULES
) -> DataFrame:
    """Compute fare statistics from a batch's pre-aggregated quotes using ``compute_fare_stats``."""
    return compute_fare_stats(
        filter_outbound_quotes(aggregated_quotes, as_of, rules),
        get_first_returns(aggregated_quotes, rules),
    )


def with_texts(fares: DataFrame, rules: FlightRules = FLIGHT_RULES) -> DataFrame:
    """Add the fare description, a null title, and a constant score for all airports."""
    min_fare = F.col("flight_today_minimum")
    mean_fare = F.col("flight_today_average")
    return fares.withColumns(
        {
            "flight_price_title": F.lit(None).cast("string"),
            "flight_price_description": fare_description(min_fare, mean_fare),
            "score": F.lit(rules.score).cast("long"),
        }
    )


def flight_snapshot(
    quotes: DataFrame, run_time: datetime, rules: FlightRules = FLIGHT_RULES
) -> DataFrame:
    """Build the flight price history rows for ``run_time`` from the latest batch in ``quotes``."""
    return build_batch_snapshot(get_latest_batch(quotes), run_time, rules)


def build_batch_snapshot(
    batch: DataFrame, run_time: datetime, rules: FlightRules = FLIGHT_RULES
) -> DataFrame:
    """Build the snapshot for one batch.

    The batch is scanned once; the size check and both legs use its pre-aggregated quotes.
    """
    aggregated_quotes = validate_batch_size(
        materialize(preaggregate_quotes(batch, "last_write")), rules
    )
    fares = compute_preaggregated_fares(
        aggregated_quotes, timestamp_literal(run_time), rules
    )
    return as_snapshot(
        with_texts(fares, rules), FLIGHT_PRICE_HISTORY, ["airport_id"], run_time
    )


def fares_by_batch(
    quotes: DataFrame, batches: DataFrame, rules: FlightRules = FLIGHT_RULES
) -> DataFrame:
    """Compute the fares for each batch in ``batches`` as of its ``last_write``."""
    last_writes = batches.select("api_call_id", "last_write")
    batch_quotes = lookup_join(quotes, last_writes, ["api_call_id"], "inner")
    fares = compute_airport_fares(batch_quotes, F.col("last_write"), rules)
    return lookup_join(fares, last_writes, ["api_call_id"]).select(
        "api_call_id",
        "airport_id",
        F.to_date("last_write").alias("batch_day"),
        "n_trips",
        F.col("flight_today_minimum").alias("flight_minimum"),
        F.col("flight_today_average").alias("flight_average"),
    )
