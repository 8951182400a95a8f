"""Reports on daily exchange-rate time series.

Rates are deduplicated to one row per currency and day, so window partition sizes are bounded by
the number of days, regardless of how often a currency is fetched.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wanderscore.functions.dates import month_start
from wanderscore.functions.numbers import parse_number
from wanderscore.functions.rates import rate_level
from wanderscore.operators.latest import get_latest_per_key
from wanderscore.operators.series import with_moving_means
from wanderscore.plans.exchange.summary import with_rate
from wanderscore.sources.scratch import materialize


def daily_rate_window() -> WindowSpec:
    """Return a window partitioned by currency and ordered by day."""
    return Window.partitionBy("currency_unit").orderBy("rate_day")


def get_daily_rates(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the last stored positive ``rate`` per currency and day, along with ``extra_cols``."""
    valid_df = (
        with_rate(raw_df.na.drop(subset=["currency_unit", "rate_date"]))
        .where(F.col("rate") > 0)
        .withColumn("rate_day", F.to_date("rate_date"))
        .select("currency_unit", "rate_day", "raw_exchange_id", "rate", *extra_cols)
    )
    latest_df = get_latest_per_key(
        valid_df, ["currency_unit", "rate_day"], ["raw_exchange_id"]
    )
    return latest_df.drop("raw_exchange_id")


def backtest_levels(raw_df: DataFrame, horizon: int = 20) -> DataFrame:
    """Backtest the low/fair/high signal against the rate ``horizon`` daily observations later."""
    rate = F.col("rate")
    future_rate = F.col("outcome")
    return (
        with_moving_means(get_daily_rates(raw_df), daily_rate_window(), "rate", [500])
        .withColumn("outcome", F.lead("rate", horizon).over(daily_rate_window()))
        .where(future_rate.isNotNull())
        .groupBy("currency_unit", rate_level(rate, F.col("mv500")).alias("rate_level"))
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(future_rate > rate).alias("n_rose"),
            F.count_if(future_rate < rate).alias("n_fell"),
            F.avg(future_rate / rate).alias("mean_ratio"),
        )
    )


def forward_fill_rates(raw_df: DataFrame, end_date: date) -> DataFrame:
    """Forward-fill each currency's daily rates from its first rate through ``end_date``."""
    last_day = F.lit(end_date.isoformat()).cast("date")
    valid_through = F.coalesce(
        F.date_sub(F.lead("rate_day").over(daily_rate_window()), 1), last_day
    )
    calendar_window = Window.partitionBy("currency_unit").orderBy("calendar_day")
    return (
        get_daily_rates(raw_df)
        .where(F.col("rate_day") <= last_day)
        .withColumn("last_age", F.datediff(valid_through, "rate_day"))
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "last_age")))
        .withColumn("calendar_day", F.date_add("rate_day", "age_days"))
        .select(
            "currency_unit",
            "calendar_day",
            "rate",
            "age_days",
            F.lag("rate", 7).over(calendar_window).alias("week_ago_rate"),
            F.lag("rate", 30).over(calendar_window).alias("month_ago_rate"),
        )
    )


def compute_monthly_stats(raw_df: DataFrame) -> DataFrame:
    """Compute monthly open, high, low, close and mean rates and the mean spread per currency."""
    buying = F.col("buying")
    selling = F.col("selling")
    spread = F.when((buying > 0) & (selling > 0), (selling - buying) / F.col("rate"))
    monthly_df = (
        get_daily_rates(raw_df, "transfer_buying", "transfer_selling")
        .withColumn("buying", parse_number(F.col("transfer_buying")))
        .withColumn("selling", parse_number(F.col("transfer_selling")))
        .groupBy("currency_unit", month_start(F.col("rate_day")).alias("month_start"))
        .agg(
            F.count("*").alias("n_days"),
            F.min_by("rate", "rate_day").alias("open_rate"),
            F.max_by("rate", "rate_day").alias("close_rate"),
            F.min("rate").alias("low_rate"),
            F.max("rate").alias("high_rate"),
            F.avg("rate").alias("mean_rate"),
            F.avg(spread).alias("mean_spread"),
        )
    )
    monthly_window = Window.partitionBy("currency_unit").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(monthly_window) == F.add_months(
        "month_start", -1
    )
    close_ratio = F.col("close_rate") / F.lag("close_rate").over(monthly_window)
    return monthly_df.withColumn("close_ratio", F.when(is_consecutive, close_ratio))


def with_log_returns(daily_df: DataFrame) -> DataFrame:
    """Add ``move``, the log return relative to the previous daily rate."""
    return daily_df.withColumn(
        "move", F.log(F.col("rate") / F.lag("rate").over(daily_rate_window()))
    )


def compute_risk_metrics(raw_df: DataFrame, min_overlap_days: int = 20) -> DataFrame:
    """Compute each currency's volatility, maximum drawdown and correlation with USD returns."""
    drawdown = 1 - F.col("rate") / F.max("rate").over(daily_rate_window())
    returns_df = materialize(
        with_log_returns(get_daily_rates(raw_df)).withColumn("drawdown", drawdown)
    )
    usd_returns_df = returns_df.where(F.col("currency_unit") == "USD").select(
        "rate_day", F.col("move").alias("usd_move")
    )
    return (
        returns_df.join(materialize(usd_returns_df), "rate_day", "left")
        .groupBy("currency_unit")
        .agg(
            F.count("move").alias("n_moves"),
            F.stddev_samp("move").alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
            _safe_correlation("move", "usd_move", min_overlap_days).alias(
                "usd_correlation"
            ),
        )
    )


def _safe_correlation(x_col: str, y_col: str, min_pairs: int) -> Column:
    """Return the Pearson correlation, or null for too few pairs or a constant column.

    The built-in ``corr`` is avoided because it fails on constant columns.
    """
    x = F.when(F.col(y_col).isNotNull(), F.col(x_col))
    y = F.when(F.col(x_col).isNotNull(), F.col(y_col))
    is_defined = (
        (F.count(x) >= min_pairs) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    )
    return F.when(
        is_defined, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
