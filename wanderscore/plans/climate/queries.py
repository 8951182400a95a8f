"""Climate jobs and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions.dates import timestamp_literal
from wanderscore.functions.weather import place_temperature
from wanderscore.plans.climate import cleaning, normals, stations, trends
from wanderscore.plans.climate.normals import (
    PRECIPITATION,
    REGION,
    REGION_MONTH,
    TEMPERATURE,
)
from wanderscore.rules import DEFAULT_CLOCK, PENALTIES
from wanderscore.schemas import RAW_CLIMATE
from wanderscore.sources.locations import output_folder, read_table, read_incremental


def clean_climate_records(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Clean up NaN values, duplicates and Fahrenheit readings, and return the score changes.

    Overwrites the table in ``<target>/cleaned``, which the other climate jobs can use as a source.
    """
    raw = read_table(spark, source, RAW_CLIMATE)
    return cleaning.clean_records(raw, output_folder(spark, target)).score_changes


def climate_normals(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write the mean measures per region and month, so later runs can avoid rescanning records."""
    recent = normals.read_recent_climate(spark, source)
    means = normals.compute_monthly_normals(normals.get_observations(recent))
    table = normals.normals_table(spark, output_folder(spark, target))
    table.replace(means.withColumn("place_average", place_temperature()))
    return table.read()


def climate_penalties(spark: SparkSession, source: str) -> DataFrame:
    """Apply the weather rules to every region in all twelve months."""
    scores = normals.compute_monthly_scores(normals.read_recent_climate(spark, source))
    penalty_cols = (penalty.name for penalty in PENALTIES)
    return scores.select(*REGION_MONTH, "profile", *penalty_cols, "score", "reason_bad")


def sampled_climate_normals(
    spark: SparkSession, source: str, *, seed: int = 0
) -> DataFrame:
    """Estimate temperature normals from a 10% random sample of each region and month."""
    return normals.estimate_mean_temperatures(
        normals.read_recent_climate(spark, source), seed
    )


def climate_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report each measure's completeness. Missing measures incur no penalty and inflate scores."""
    return stations.compute_measure_coverage(read_table(spark, source, RAW_CLIMATE))


def climate_station_outages(
    spark: SparkSession, source: str, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """List each station's runs of consecutive months with no data before the month of ``clock``."""
    return stations.find_outages(read_table(spark, source, RAW_CLIMATE), clock.date())


def climate_gap_fill(spark: SparkSession, source: str) -> DataFrame:
    """Impute each station's missing monthly temperatures from station or regional means."""
    return stations.fill_gaps(read_table(spark, source, RAW_CLIMATE))


def climate_station_adjustment(spark: SparkSession, source: str) -> DataFrame:
    """Estimate regional temperatures, adjusted for changes in the set of reporting stations."""
    return stations.compute_adjusted_means(read_table(spark, source, RAW_CLIMATE))


def climate_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Report each region's monthly deviations from the normals used for scoring."""
    return trends.compute_anomalies(normals.read_recent_climate(spark, source))


def climate_fahrenheit_suspects(spark: SparkSession, source: str) -> DataFrame:
    """Find records that appear to be in Fahrenheit, which inflate regional temperatures."""
    return trends.find_fahrenheit_suspects(read_table(spark, source, RAW_CLIMATE))


def climate_warming_trend(spark: SparkSession, source: str) -> DataFrame:
    """Fit each region's warming trend per decade to identify normals that are becoming stale."""
    return trends.fit_warming_trend(read_table(spark, source, RAW_CLIMATE))
