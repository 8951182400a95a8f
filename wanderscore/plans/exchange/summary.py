"""The exchange job: compute each currency's current rates, score and description.

Lookback windows are row-based, so a day that was fetched twice occupies two ranks. Unparseable
rates are also ranked, but are excluded from the averages.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderscore.functions.numbers import zero_if_negligible, parse_number
from wanderscore.functions.rates import rate_level, rate_score, rate_trend
from wanderscore.functions.text import join_sentences, map_label_to_text
from wanderscore.operators.latest import top_n_per_key
from wanderscore.operators.series import nth_latest, trailing_means
from wanderscore.plans.snapshots import as_snapshot
from wanderscore.rules import RATE_MOVING_AVERAGE_WINDOWS, RATE_RANKS
from wanderscore.schemas import EXCHANGE_HISTORY
from wanderscore.wording import RATE_LEVELS, RATE_TRENDS

RATE_ORDER = ("rate_date", "raw_exchange_id")


def with_rate(raw_df: DataFrame) -> DataFrame:
    """Add ``rate``, the basic rate parsed as a number, or null if parsing fails."""
    return raw_df.withColumn("rate", parse_number(F.col("basic_rate")))


def get_latest_rates(
    raw_df: DataFrame, n: int = max(RATE_MOVING_AVERAGE_WINDOWS)
) -> DataFrame:
    """Return each currency's latest ``n`` rows with ``rank`` and ``rate``, parsing only those."""
    filtered_df = raw_df.where(F.col("currency_unit").isNotNull())
    return with_rate(top_n_per_key(filtered_df, ["currency_unit"], RATE_ORDER, n))


def count_rows_per_currency(raw_df: DataFrame) -> DataFrame:
    """Return the row count per non-null currency as ``n_rows``."""
    filtered_df = raw_df.where(F.col("currency_unit").isNotNull())
    return filtered_df.groupBy("currency_unit").agg(F.count("*").alias("n_rows"))


def rate_aggregates() -> list[Column]:
    """Build aggregates for a currency's published rates and moving averages from ranked rows."""
    rate, rank = F.col("rate"), F.col("rank")
    published_rates = [
        nth_latest(rate, rank, n).alias(name) for name, n in RATE_RANKS.items()
    ]
    return published_rates + trailing_means(rate, rank, RATE_MOVING_AVERAGE_WINDOWS)


def compute_rate_stats(raw_df: DataFrame) -> DataFrame:
    """Compute each currency's latest name, published rates and moving averages in one shuffle."""
    latest_name = F.min_by("currency_name", "rank").alias("currency_name")
    return (
        get_latest_rates(raw_df)
        .groupBy("currency_unit")
        .agg(latest_name, *rate_aggregates())
    )


def with_signals(stats_df: DataFrame) -> DataFrame:
    """Add ``score``, ``rate_level`` and ``trend`` based on the current rate and moving averages."""
    mv5, mv10, mv60, mv500 = map(F.col, ("mv5", "mv10", "mv60", "mv500"))
    return stats_df.withColumns(
        {
            "score": rate_score(mv5, mv500),
            "rate_level": rate_level(F.col("today_rate"), mv500),
            "trend": rate_trend(mv5, mv10, mv60),
        }
    )


def with_texts(signals_df: DataFrame) -> DataFrame:
    """Add the level and trend sentences, the concatenated description and a null title."""
    return (
        signals_df.withColumn(
            "level_text", map_label_to_text(F.col("rate_level"), RATE_LEVELS)
        )
        .withColumn("trend_text", map_label_to_text(F.col("trend"), RATE_TRENDS))
        .withColumn(
            "rate_description", join_sentences(F.col("level_text"), F.col("trend_text"))
        )
        .withColumn("rate_title", F.lit(None).cast("string"))
    )


def exchange_snapshot(raw_df: DataFrame, run_time: datetime) -> DataFrame:
    """Build the exchange history snapshot for the run at ``run_time``."""
    summary_df = with_texts(with_signals(compute_rate_stats(raw_df)))
    return as_snapshot(summary_df, EXCHANGE_HISTORY, ["currency_unit"], run_time)


def compute_momentum(raw_df: DataFrame) -> DataFrame:
    """Compute each currency's moving averages and the differences between adjacent window sizes."""
    mean_diffs = {
        "recent_num": F.col("mv5") - F.col("mv10"),
        "month_num": F.col("mv10") - F.col("mv20"),
        "quarter_num": F.col("mv20") - F.col("mv60"),
    }
    return (
        compute_rate_stats(raw_df)
        .join(count_rows_per_currency(raw_df), "currency_unit")
        .select(
            "currency_unit",
            "n_rows",
            *(f"mv{size}" for size in RATE_MOVING_AVERAGE_WINDOWS),
            *(
                zero_if_negligible(diff).alias(name)
                for name, diff in mean_diffs.items()
            ),
        )
    )


def collect_chart_rates(raw_df: DataFrame, n: int = 20) -> DataFrame:
    """Collect each currency's latest ``n`` rates, oldest first; unparseable rates are null."""
    sorted_rates = F.sort_array(F.collect_list(F.struct("rank", "rate")), asc=False)
    return (
        get_latest_rates(raw_df, n)
        .groupBy("currency_unit")
        .agg(
            sorted_rates["rate"].alias("rate_list"),
            F.max("rank").alias("n_entries"),
            F.min("rate_date").alias("first_date"),
            F.max("rate_date").alias("last_date"),
        )
    )
