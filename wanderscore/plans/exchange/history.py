"""Point-in-time exchange-rate signals for each historical date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderscore.functions.rates import rate_trend
from wanderscore.operators.series import collapse_runs, moving_means_by_date
from wanderscore.plans.exchange.summary import with_rate, with_signals


def _compute_moving_means(raw_df: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    return moving_means_by_date(
        with_rate(raw_df),
        "currency_unit",
        "rate_date",
        "raw_exchange_id",
        "rate",
        window_sizes,
    )


def compute_signals_by_date(raw_df: DataFrame) -> DataFrame:
    """Compute each currency's score, level and trend per date, using only rows up to that date."""
    return with_signals(
        _compute_moving_means(raw_df, (5, 10, 60, 500)).withColumnRenamed(
            "rate", "today_rate"
        )
    )


def find_trend_runs(raw_df: DataFrame) -> DataFrame:
    """Find runs of consecutive rate dates with the same trend for each currency."""
    trend = rate_trend(F.col("mv5"), F.col("mv10"), F.col("mv60"))
    trends_df = _compute_moving_means(raw_df, (5, 10, 60)).withColumn("trend", trend)
    return collapse_runs(trends_df, ["currency_unit"], "rate_date", "trend").select(
        "currency_unit",
        F.col("first").alias("start_date"),
        F.col("last").alias("end_date"),
        "trend",
        F.col("length").alias("n_dates"),
    )
