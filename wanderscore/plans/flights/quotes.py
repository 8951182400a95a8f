"""Quote loading and definitions shared by all flight jobs.

A *route* is an origin and a destination, an *offer* is a route and a departure time, and a
*batch* is the set of quotes from one collector run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.schemas import RAW_FLIGHT_QUOTES
from wanderscore.sources.locations import read_table

ROUTE = ("origin", "destination")
OFFER = (*ROUTE, "departure")

COLUMN_ALIASES = {
    "query_origin_place": "origin",
    "query_destination_place": "destination",
    "quote_first_departure_date": "departure",
}


def read_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Read all quotes and apply the short column names used by the flight jobs."""
    return read_table(spark, source, RAW_FLIGHT_QUOTES).withColumnsRenamed(
        COLUMN_ALIASES
    )


def is_usable() -> Column:
    """Return whether a quote has a write time, a full offer key and a positive price. Never null."""
    condition = F.col("min_price") > 0
    for col_name in ("min_price", "write_date", *OFFER):
        condition &= F.col(col_name).isNotNull()
    return condition


def filter_usable_quotes(quotes: DataFrame) -> DataFrame:
    """Filter to usable quotes and add ``write_day``."""
    return quotes.where(is_usable()).withColumn("write_day", F.to_date("write_date"))


def compute_daily_prices(quotes: DataFrame) -> DataFrame:
    """Aggregate usable quotes to the lowest ``price`` and ``n_quotes`` per offer and ``write_day``."""
    return (
        filter_usable_quotes(quotes)
        .groupBy(*OFFER, "write_day")
        .agg(F.min("min_price").alias("price"), F.count("*").alias("n_quotes"))
    )
