"""Exchange-rate jobs and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.plans.exchange import daily, history, summary
from wanderscore.plans.exchange.feed import RateFeed
from wanderscore.plans.snapshots import publish_snapshot, read_run_snapshot
from wanderscore.rules import DEFAULT_CLOCK
from wanderscore.schemas import EXCHANGE_HISTORY, RAW_EXCHANGE
from wanderscore.sources.keyed import KeyedTable
from wanderscore.sources.locations import open_table, output_folder, read_table


def exchange_summary(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Score and describe every currency, and append the snapshot to the exchange history."""
    raw_df = read_table(spark, source, RAW_EXCHANGE)
    table = open_table(spark, target, EXCHANGE_HISTORY)
    publish_snapshot(table, clock, lambda: summary.exchange_snapshot(raw_df, clock))
    return read_run_snapshot(table, EXCHANGE_HISTORY, clock)


def load_rate_feed(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Load new JSON Lines files from ``source`` into a typed table, quarantining invalid rows."""
    feed = RateFeed(spark, output_folder(spark, target))
    feed.load(source)
    return feed.loaded()


def rate_momentum(spark: SparkSession, source: str) -> DataFrame:
    """Return each currency's moving averages and the differences between them."""
    return summary.compute_momentum(read_table(spark, source, RAW_EXCHANGE))


def recent_rate_list(spark: SparkSession, source: str) -> DataFrame:
    """List each currency's latest 20 rates for the service's chart."""
    return summary.collect_chart_rates(read_table(spark, source, RAW_EXCHANGE))


def exchange_summary_backfill(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Backfill each currency's score, level and trend for every historical date.

    A rerun overwrites the dates present in its input and leaves other dates unchanged.
    """
    path = f"{output_folder(spark, target)}/exchange_by_date"
    table = KeyedTable(spark, path, ["rate_date"], F.year("rate_date"))
    table.upsert(
        history.compute_signals_by_date(read_table(spark, source, RAW_EXCHANGE))
    )
    return table.read()


def rate_trend_spells(spark: SparkSession, source: str) -> DataFrame:
    """Find the date ranges over which a currency's trend was unchanged."""
    return history.find_trend_runs(read_table(spark, source, RAW_EXCHANGE))


def rate_signal_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest whether rates classified as low later rose and those classified as high fell."""
    return daily.backtest_levels(read_table(spark, source, RAW_EXCHANGE))


def rate_calendar_fill(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Forward-fill each currency's daily rates through the run date, with 7- and 30-day lags."""
    return daily.forward_fill_rates(
        read_table(spark, source, RAW_EXCHANGE), clock.date()
    )


def rate_monthly_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each currency's rates and the bank's transfer spread by month."""
    return daily.compute_monthly_stats(read_table(spark, source, RAW_EXCHANGE))


def rate_risk_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute each currency's volatility, maximum drawdown and correlation with USD returns."""
    return daily.compute_risk_metrics(read_table(spark, source, RAW_EXCHANGE))
