"""Individual steps of the exchange job, exposed for debugging currency scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions import rates
from wanderscore.plans.exchange import summary
from wanderscore.plans.snapshots import publish_snapshot
from wanderscore.rules import DEFAULT_CLOCK, RATE_MOVING_AVERAGE_WINDOWS, RATE_RANKS
from wanderscore.schemas import EXCHANGE_HISTORY, RAW_EXCHANGE
from wanderscore.sources.locations import open_table, read_table


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw exchange rates with their declared schema."""
    return read_table(spark, source, RAW_EXCHANGE)


def _select_signals(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    signals_df = summary.with_signals(
        summary.compute_rate_stats(scan_table(spark, source))
    )
    return summary.with_texts(signals_df).select("currency_unit", *columns)


def parse_number(spark: SparkSession, source: str) -> DataFrame:
    """Return each row's raw basic rate and its parsed numeric value."""
    parsed_df = summary.with_rate(scan_table(spark, source))
    return parsed_df.select("raw_exchange_id", "basic_rate", "rate")


def currency_code(spark: SparkSession, source: str) -> DataFrame:
    """Return each row's three-letter currency code, used as the join key for places."""
    code = rates.currency_code(F.col("currency_unit")).alias("currency_code")
    return scan_table(spark, source).select("raw_exchange_id", "currency_unit", code)


def top_n_per_key(spark: SparkSession, source: str) -> DataFrame:
    """Return each currency's latest 500 rows, the only rows used for scoring."""
    latest_df = summary.get_latest_rates(scan_table(spark, source))
    return latest_df.select(
        "currency_unit", "rank", "raw_exchange_id", "rate_date", "rate"
    )


def trailing_means(spark: SparkSession, source: str) -> DataFrame:
    """Return the moving averages over each currency's latest 5, 10, 20, 60 and 500 rows."""
    return _select_signals(
        spark, source, *(f"mv{size}" for size in RATE_MOVING_AVERAGE_WINDOWS)
    )


def nth_latest(spark: SparkSession, source: str) -> DataFrame:
    """Return the rates published as today's, last week's and last month's."""
    return _select_signals(spark, source, *RATE_RANKS)


def lookup_name(spark: SparkSession, source: str) -> DataFrame:
    """Return each currency's name from its latest row."""
    return _select_signals(spark, source, "currency_name")


def rate_score(spark: SparkSession, source: str) -> DataFrame:
    """Return each currency's score and the two moving averages it is derived from."""
    return _select_signals(spark, source, "mv5", "mv500", "score")


def rate_level(spark: SparkSession, source: str) -> DataFrame:
    """Classify each currency's rate as low, fair or high relative to its long-term average."""
    return _select_signals(
        spark, source, "today_rate", "mv500", "rate_level", "level_text"
    )


def rate_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return each currency's trend and the three moving averages it is derived from."""
    return _select_signals(spark, source, "mv5", "mv10", "mv60", "trend", "trend_text")


def join_sentences(spark: SparkSession, source: str) -> DataFrame:
    """Return each currency's level and trend sentences and the concatenated description."""
    return _select_signals(
        spark, source, "level_text", "trend_text", "rate_description"
    )


def append_table(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Append a new snapshot to a copy of the exchange history and return the full table."""
    raw_df = scan_table(spark, source)
    table = open_table(spark, target, EXCHANGE_HISTORY, copy_of=source)
    publish_snapshot(table, clock, lambda: summary.exchange_snapshot(raw_df, clock))
    return table.read()
