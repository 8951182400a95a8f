"""Anomalies relative to climate normals, and long-term temperature trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderscore.functions.numbers import zero_if_negligible
from wanderscore.operators.joins import lookup_join
from wanderscore.operators.statistics import exact_median
from wanderscore.plans.climate.normals import (
    PRECIPITATION,
    REGION,
    REGION_MONTH,
    TEMPERATURE,
    get_observations,
    with_calendar,
)
from wanderscore.sources.scratch import materialize


def compute_anomalies(raw_df: DataFrame) -> DataFrame:
    """Compare each region's monthly temperature and precipitation with its climate normals."""
    monthly_df = (
        get_observations(raw_df)
        .groupBy(*REGION_MONTH, "month_start")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(TEMPERATURE).alias("temp_total"),
            F.count(TEMPERATURE).alias("temp_count"),
            F.sum(PRECIPITATION).alias("rain_total"),
            F.count(PRECIPITATION).alias("rain_count"),
        )
    )
    region_month_window = Window.partitionBy(*REGION_MONTH)

    def monthly_mean(prefix: str) -> Column:
        return F.try_divide(f"{prefix}_total", f"{prefix}_count")

    def climate_normal(prefix: str) -> Column:
        total = F.sum(f"{prefix}_total")
        count = F.sum(f"{prefix}_count")
        return F.try_divide(
            total.over(region_month_window), count.over(region_month_window)
        )

    return monthly_df.select(
        *REGION,
        "month_start",
        "n_rows",
        monthly_mean("temp").alias("mean_temp"),
        monthly_mean("rain").alias("mean_precipitation"),
        zero_if_negligible(monthly_mean("temp") - climate_normal("temp")).alias(
            "temp_anomaly"
        ),
        F.try_divide(monthly_mean("rain"), climate_normal("rain")).alias(
            "precipitation_ratio"
        ),
    )


def find_fahrenheit_suspects(raw_df: DataFrame, min_deviation: float = 15) -> DataFrame:
    """Return the records flagged by ``with_fahrenheit_check``, across all years."""
    checked_df = with_fahrenheit_check(
        raw_df.na.drop(subset=[*REGION, "measure_date"]), min_deviation
    )
    return checked_df.where("is_suspect").select(
        "station_id",
        *REGION,
        "measure_date",
        "measure",
        "stored_temp",
        "as_celsius",
        "usual_temp",
    )


def with_fahrenheit_check(raw_df: DataFrame, min_deviation: float = 15) -> DataFrame:
    """Add ``is_suspect`` to flag temperatures that were probably recorded in Fahrenheit.

    A value is flagged if it is far from the regional monthly median but much closer once converted
    to Celsius. The check uses the mean temperature, falling back to the mean maximum and then the
    mean minimum. The median is the baseline because these outliers would skew the mean.
    """
    candidates = [
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("stored_temp"))
        for name in (TEMPERATURE, "average_max_temp", "average_min_temp")
    ]
    readings = F.filter(
        F.array(*candidates), lambda reading: reading["stored_temp"].isNotNull()
    )
    records_df = with_calendar(raw_df)
    keys = [*REGION_MONTH, "measure"]
    medians_df = exact_median(
        records_df.select(*REGION_MONTH, F.inline(readings)), keys, "stored_temp"
    )

    stored_temp = F.col("stored_temp")
    median_temp = F.col("usual_temp")
    as_celsius = (stored_temp - 32) / 1.8
    deviation = F.abs(stored_temp - median_temp)
    is_suspect = (deviation > min_deviation) & (
        F.abs(as_celsius - median_temp) < deviation / 2
    )
    preferred_readings_df = records_df.select(
        "*", F.inline_outer(F.slice(readings, 1, 1))
    )
    median_lookup_df = materialize(
        medians_df.select(*keys, F.col("median").alias("usual_temp"))
    )
    return lookup_join(preferred_readings_df, median_lookup_df, keys).withColumns(
        {"as_celsius": as_celsius, "is_suspect": F.coalesce(is_suspect, F.lit(False))}
    )


def fit_warming_trend(raw_df: DataFrame) -> DataFrame:
    """Fit a least-squares temperature trend for each region over all years.

    Each month of the year has its own intercept, so the shared slope is the pooled within-month
    covariance of year and temperature divided by the pooled within-month variance of year.
    """
    year = F.col("measure_year")
    n_rows = F.col("n_rows")
    slope = F.try_divide(
        F.sum(n_rows * F.col("covariance")), F.sum(n_rows * F.col("variance"))
    )
    has_multiple_years = F.bool_or(F.col("first_year") < F.col("last_year"))
    return (
        with_calendar(raw_df.na.drop(subset=[*REGION, "measure_date", TEMPERATURE]))
        .groupBy(*REGION_MONTH)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.covar_pop(year, TEMPERATURE).alias("covariance"),
            F.var_pop(year).alias("variance"),
        )
        .groupBy(*REGION)
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            F.when(has_multiple_years, zero_if_negligible(10 * slope)).alias(
                "degrees_per_decade"
            ),
        )
    )
