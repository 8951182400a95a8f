"""Individual steps of the weather jobs, for debugging a region's score."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions import weather
from wanderscore.operators import joins, rows
from wanderscore.plans.climate import normals
from wanderscore.plans.climate.archive import read_next_month
from wanderscore.plans.climate.normals import REGION, REGION_MONTH
from wanderscore.plans.weather import seoul, summary
from wanderscore.rules import DEFAULT_CLOCK, PENALTIES
from wanderscore.schemas import RAW_CLIMATE, RAW_SEOUL_WEATHER, WEATHER_HISTORY
from wanderscore.sources.locations import open_table, read_table
from wanderscore.sources.scratch import materialize

_PENALTIES = tuple(penalty.name for penalty in PENALTIES)


def _read_monthly_scores(spark: SparkSession, source: str) -> DataFrame:
    return normals.compute_monthly_scores(normals.read_recent_climate(spark, source))


def _described(spark: SparkSession, source: str, clock: datetime) -> DataFrame:
    seoul_today = seoul.home_temperature(seoul.read_last_poll(spark, source))
    return summary.with_texts(summary.read_outlook(spark, source, clock), seoul_today)


def scan_since(spark: SparkSession, source: str) -> DataFrame:
    """Read climate records after the cutoff date, pushing the filter down to the source."""
    return normals.read_recent_climate(spark, source)


def date_parts(spark: SparkSession, source: str) -> DataFrame:
    """Return the year and month used to group each climate record."""
    calendar_df = normals.with_calendar(read_table(spark, source, RAW_CLIMATE))
    return calendar_df.select(
        "station_id", "measure_date", "measure_year", "month_of_year"
    )


def target_month_rows(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the climate records the weather job averages: next calendar month, across years."""
    climate_df = summary.next_month_records(
        read_next_month(spark, source, clock), clock
    )
    return RAW_CLIMATE.conform(climate_df)


def climate_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return each region's climate profile (summer or normal), which sets its thresholds."""
    profile = weather.climate_profile(F.col("country"), F.col("state"))
    regions_df = read_table(spark, source, RAW_CLIMATE).select(*REGION).distinct()
    return regions_df.withColumn("profile", profile)


def hinge(spark: SparkSession, source: str) -> DataFrame:
    """Return how far each region's monthly normals fall outside each threshold."""
    penalty_cols = [
        weather.limit_penalty(limit, F.col("profile")).alias(
            f"{limit.measure}_{limit.side}"
        )
        for penalty in PENALTIES
        for limit in penalty.limits
    ]
    return _read_monthly_scores(spark, source).select(*REGION_MONTH, *penalty_cols)


def summer_penalties(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly penalties for regions with the summer profile."""
    return (
        _read_monthly_scores(spark, source)
        .where("profile = 'summer'")
        .select(*REGION_MONTH, *_PENALTIES)
    )


def normal_penalties(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly penalties for regions with the normal profile."""
    return (
        _read_monthly_scores(spark, source)
        .where("profile = 'normal'")
        .select(*REGION_MONTH, *_PENALTIES)
    )


def union_all(spark: SparkSession, source: str) -> DataFrame:
    """Union the monthly penalties of the normal and summer regions."""
    scores_df = materialize(
        _read_monthly_scores(spark, source).select(
            *REGION_MONTH, *_PENALTIES, "profile"
        )
    )
    profile_dfs = (
        scores_df.where(scores_df.profile == profile)
        for profile in ("normal", "summer")
    )
    return rows.union_all(profile_dfs).drop("profile")


def weather_score(spark: SparkSession, source: str) -> DataFrame:
    """Return the unrounded score for each region and month."""
    return _read_monthly_scores(spark, source).select(*REGION_MONTH, "score")


def weather_reason(spark: SparkSession, source: str) -> DataFrame:
    """Return the score's reason code for each region and month."""
    return _read_monthly_scores(spark, source).select(*REGION_MONTH, "reason_bad")


def row_mean(spark: SparkSession, source: str) -> DataFrame:
    """Average the mean high and low temperatures for each region and month, ignoring nulls."""
    return _read_monthly_scores(spark, source).select(
        *REGION_MONTH, weather.midrange().alias("midrange")
    )


def place_temperature(spark: SparkSession, source: str) -> DataFrame:
    """Return the temperature used in the Seoul comparison for each region and month."""
    temperature = weather.place_temperature().alias("place_average")
    return _read_monthly_scores(spark, source).select(*REGION_MONTH, temperature)


def drop_sentinel(spark: SparkSession, source: str) -> DataFrame:
    """Filter out Seoul readings whose maximum temperature is the missing-value sentinel."""
    return read_table(spark, source, RAW_SEOUL_WEATHER).where(seoul.is_valid())


def latest_value(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest valid Seoul reading, which the weather jobs use as their baseline."""
    return seoul.newest_reading(seoul.read_last_poll(spark, source))


def attach_scalar(spark: SparkSession, source: str) -> DataFrame:
    """Return each weather snapshot's stored Seoul temperature alongside the latest one."""
    history_df = read_table(spark, source, WEATHER_HISTORY).select(
        "weather_id", "seoul_today"
    )
    latest_df = latest_value(spark, source).select(
        F.col("temperature").alias("seoul_now")
    )
    return joins.attach_scalar(history_df, latest_df)


def compare_to_home(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Compare each region's expected temperature next month with Seoul's temperature today."""
    summary_df = _described(spark, source, clock)
    return summary_df.select(
        *REGION, "place_average", "seoul_today", "compare_temp_seoul"
    )


def weather_description(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each region's description with the score and labels it is derived from."""
    summary_df = _described(spark, source, clock)
    return summary_df.select(
        *REGION, "score", "reason_bad", "compare_temp_seoul", "description"
    )


def truncate_int(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Truncate each region's score, rain days and temperature to their published integers."""
    truncated_df = summary.with_whole_numbers(_described(spark, source, clock))
    return truncated_df.select(*REGION, *summary.WHOLE_NUMBERS)


def replace_table(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite a copy of the weather history in place, filling null ``rain_days`` with 0."""
    table = open_table(spark, target, WEATHER_HISTORY, copy_of=source)
    table.replace(table.read().na.fill({"rain_days": 0}))
    return table.read()
