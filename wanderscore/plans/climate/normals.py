"""Climate *normals* (a region's mean measures for each calendar month) and their scores.

A *region* is a (country, state) pair. All rows are weighted equally, including duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions.dates import month_start, timestamp_literal
from wanderscore.functions.weather import (
    climate_profile,
    penalties,
    weather_reason,
    weather_score,
)
from wanderscore.operators.sampling import sample_per_group
from wanderscore.rules import WEATHER_RULES, WeatherRules
from wanderscore.schemas import MEASURES, RAW_CLIMATE
from wanderscore.sources.conditions import compare
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.locations import Location, read_table

REGION = ("country", "state")
REGION_MONTH = (*REGION, "month_of_year")

TEMPERATURE = "average_monthly_temp"
PRECIPITATION = "total_monthly_precipitation"


def is_recent(rules: WeatherRules = WEATHER_RULES) -> Column:
    """Return whether a record is recent enough to represent the current climate."""
    return F.col("measure_date") > timestamp_literal(rules.measured_after)


def read_recent_climate(
    spark: SparkSession, source: Location, rules: WeatherRules = WEATHER_RULES
) -> DataFrame:
    """Read records matching ``is_recent``, pushing the filter down to database reads and counts."""
    predicate = compare("measure_date", ">", rules.measured_after)
    return read_table(spark, source, RAW_CLIMATE, predicate)


def has_any_measure() -> Column:
    """Return whether at least one measure column is non-null."""
    return F.coalesce(*MEASURES).isNotNull()


def with_calendar(raw: DataFrame) -> DataFrame:
    """Add ``measure_year``, ``month_of_year`` and ``month_start``."""
    measure_date = F.col("measure_date")
    return raw.withColumns(
        {
            "measure_year": F.year(measure_date),
            "month_of_year": F.month(measure_date),
            "month_start": month_start(measure_date),
        }
    )


def get_observations(raw: DataFrame, rules: WeatherRules = WEATHER_RULES) -> DataFrame:
    """Return the input for normals: recent records with a non-null region and calendar columns."""
    return with_calendar(raw.where(is_recent(rules)).na.drop(subset=REGION))


def compute_monthly_normals(observations: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and each measure's mean per region and month, dropping all-null groups."""
    means = [F.avg(measure).alias(measure) for measure in MEASURES]
    normals = observations.groupBy(*REGION_MONTH).agg(
        F.count("*").alias("n_rows"), *means
    )
    return normals.where(has_any_measure())


def normals_table(spark: SparkSession, folder: str) -> FolderTable:
    """Return the climate normals table under ``folder``."""
    return FolderTable(spark, f"{folder}/climate_normals")


def with_scores(normals: DataFrame, rules: WeatherRules = WEATHER_RULES) -> DataFrame:
    """Add the region's ``profile``, penalties, unrounded ``score`` and ``reason_bad``."""
    return (
        normals.withColumn(
            "profile", climate_profile(F.col("country"), F.col("state"), rules)
        )
        .withColumns(penalties(F.col("profile"), rules))
        .withColumn("score", weather_score(rules))
        .withColumn("reason_bad", weather_reason(F.col("score"), rules))
    )


def compute_monthly_scores(
    raw: DataFrame, rules: WeatherRules = WEATHER_RULES
) -> DataFrame:
    """Compute scored normals for all twelve months. Month filters are pushed down to the scan."""
    return with_scores(compute_monthly_normals(get_observations(raw, rules)), rules)


def estimate_mean_temperatures(
    raw: DataFrame, seed: int, downsample_factor: int = 10, min_samples: int = 10
) -> DataFrame:
    """Estimate the mean temperature per region and month from a stratified random sample."""

    def sample_size(n_rows: Column) -> Column:
        return F.greatest(F.ceil(n_rows / downsample_factor), F.lit(min_samples))

    temperatures = get_observations(raw).select(*REGION_MONTH, TEMPERATURE).na.drop()
    return (
        sample_per_group(temperatures, REGION_MONTH, sample_size, seed)
        .groupBy(*REGION_MONTH, "n_rows")
        .agg(F.count("*").alias("n_sampled"), F.avg(TEMPERATURE).alias("sample_mean"))
    )
