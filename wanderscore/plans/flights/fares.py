"""Distributions and price changes of one-way fares across all batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wanderscore.functions.rates import currency_code, won_per_unit
from wanderscore.operators.joins import asof_join, lookup_join
from wanderscore.operators.series import collapse_runs
from wanderscore.operators.statistics import exact_median
from wanderscore.plans.exchange.summary import with_rate
from wanderscore.plans.flights.quotes import (
    OFFER,
    ROUTE,
    compute_daily_prices,
    filter_usable_quotes,
)
from wanderscore.rules import FLIGHT_RULES
from wanderscore.sources.scratch import materialize

HOME_AIRPORT = FLIGHT_RULES.home_airport


def build_price_periods(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per offer, with ``[valid_from, valid_to)`` intervals."""
    offer_window = Window.partitionBy(*OFFER).orderBy("first")
    return collapse_runs(
        compute_daily_prices(quotes), OFFER, "write_day", "price"
    ).select(
        *OFFER,
        F.col("first").alias("valid_from"),
        F.lead("first").over(offer_window).alias("valid_to"),
        "price",
        F.lag("price").over(offer_window).alias("previous_price"),
        F.col("length").alias("n_days"),
    )


def compute_booking_curve(
    quotes: DataFrame, home_airport: str = HOME_AIRPORT
) -> DataFrame:
    """Aggregate outbound fares by lead time in whole weeks, indexed to the destination's median."""
    lead_days = F.datediff("departure", "write_day")
    # Count each quote in its own week and in a sentinel bucket that rolls up all weeks.
    all_weeks_bucket = -1
    week_buckets = F.array(F.floor(lead_days / 7).cast("int"), F.lit(all_weeks_bucket))
    bucketed_quotes = (
        filter_usable_quotes(quotes)
        .where((F.col("origin") == home_airport) & (lead_days >= 0))
        .withColumn("lead_weeks", F.explode(week_buckets))
    )
    overall_median = F.first("median").over(
        Window.partitionBy("destination").orderBy("lead_weeks")
    )
    return (
        exact_median(bucketed_quotes, ["destination", "lead_weeks"], "min_price")
        .select(
            "destination",
            "lead_weeks",
            F.col("n_values").alias("n_quotes"),
            F.col("lowest").alias("lowest_price"),
            F.col("median").alias("median_price"),
            (F.col("median") / overall_median).alias("price_index"),
        )
        .where(F.col("lead_weeks") != all_weeks_bucket)
    )


def find_outliers(
    quotes: DataFrame, factor: float = 3, min_quotes: int = 10
) -> DataFrame:
    """Find quotes priced more than ``factor`` times above or below their route's median.

    Routes with fewer than ``min_quotes`` usable quotes are skipped.
    """
    usable_quotes = filter_usable_quotes(quotes)
    medians = exact_median(usable_quotes, ROUTE, "min_price").where(
        F.col("n_values") >= min_quotes
    )
    price = F.col("min_price")
    median = F.col("median")
    outlier_label = F.when(price > factor * median, "too_high").when(
        factor * price < median, "too_low"
    )
    return (
        lookup_join(usable_quotes, materialize(medians), ROUTE, "inner")
        .withColumn("verdict", outlier_label)
        .where(F.col("verdict").isNotNull())
        .select(
            "quote_id", *ROUTE, "min_price", median.alias("route_median"), "verdict"
        )
    )


def estimate_quantiles(quotes: DataFrame, accuracy: int = 250) -> DataFrame:
    """Compute each route's min, max and approximate p10, p50 and p90 prices.

    The quantiles have a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx("min_price", list(probabilities.values()), accuracy)
    return (
        filter_usable_quotes(quotes)
        .groupBy(*ROUTE)
        .agg(
            F.count("*").alias("n_quotes"),
            F.min("min_price").alias("lowest_price"),
            F.max("min_price").alias("highest_price"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def convert_to_local_currency(
    quotes: DataFrame,
    places: DataFrame,
    raw_rates: DataFrame,
    home_airport: str = HOME_AIRPORT,
) -> DataFrame:
    """Convert outbound fares to the destination's currency, using the rate as of ``write_date``."""
    rates = (
        with_rate(raw_rates)
        .where(F.col("rate") > 0)
        .withColumn("won_per_unit", won_per_unit(F.col("currency_unit"), F.col("rate")))
        .groupBy(
            currency_code(F.col("currency_unit")).alias("currency_unit"), "rate_date"
        )
        .agg(F.max_by("won_per_unit", "raw_exchange_id").alias("won_per_unit"))
    )
    outbound_quotes = filter_usable_quotes(quotes).where(
        F.col("origin") == home_airport
    )
    fares = lookup_join(
        outbound_quotes, materialize(_airport_currencies(places)), ["destination"]
    )
    return asof_join(
        fares, rates, ["currency_unit"], at="write_date", since="rate_date"
    ).select(
        "quote_id",
        "currency_unit",
        "rate_date",
        "won_per_unit",
        F.try_divide("min_price", "won_per_unit").alias("local_price"),
    )


def _airport_currencies(places: DataFrame) -> DataFrame:
    """Return the most common currency of places near each airport, breaking ties by lowest code."""
    most_common_currency = F.min_by(
        "currency_unit", F.struct(-F.col("count"), "currency_unit")
    )
    return (
        places.na.drop(subset=["airport1", "currency_unit"])
        .groupBy(F.col("airport1").alias("destination"), "currency_unit")
        .count()
        .groupBy("destination")
        .agg(most_common_currency.alias("currency_unit"))
    )
