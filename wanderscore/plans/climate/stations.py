"""Weather station coverage, outage detection and imputation of missing data.

Each report first aggregates to one row per station and period, so window partition sizes are
bounded by the number of periods, regardless of how many rows a station or region has.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderscore.functions.dates import calendar_months_between
from wanderscore.operators.joins import lookup_join
from wanderscore.plans.climate.normals import (
    REGION,
    REGION_MONTH,
    TEMPERATURE,
    has_any_measure,
    get_observations,
    with_calendar,
)
from wanderscore.schemas import MEASURES
from wanderscore.sources.scratch import materialize

STATION = (*REGION, "station_id")


def compute_measure_coverage(raw_df: DataFrame) -> DataFrame:
    """Compute record counts, station counts and min/max values per country, year and measure."""
    group_keys = ["country", "measure_year"]
    station_aggs = [
        F.expr(f"{agg_func}({name}) AS {agg_func}_{name}")
        for name in MEASURES
        for agg_func in ("count", "min", "max")
    ]
    country_aggs = [F.expr(f"""struct(
                '{name}' AS measure_name,
                sum(count_{name}) AS n_values,
                count_if(count_{name} > 0 AND station_id IS NOT NULL) AS n_stations,
                min(min_{name}) AS lowest,
                max(max_{name}) AS highest
            )""") for name in MEASURES]
    # Aggregate the measures in wide format and unpivot only the final results.
    return (
        with_calendar(raw_df.na.drop(subset=["country", "measure_date"]))
        .groupBy(*group_keys, "station_id")
        .agg(F.count("*").alias("n_rows"), *station_aggs)
        .groupBy(group_keys)
        .agg(F.sum("n_rows").alias("n_rows"), F.array(*country_aggs).alias("measures"))
        .select(*group_keys, "n_rows", F.inline("measures"))
        .select(
            *group_keys,
            "measure_name",
            "n_rows",
            "n_values",
            "n_stations",
            "lowest",
            "highest",
        )
    )


def find_outages(raw_df: DataFrame, today: date) -> DataFrame:
    """Find gaps in each station's monthly reports, from its first report to the last full month."""
    current_month = F.lit(today.replace(day=1).isoformat()).cast("date")
    report_month = F.col("month_start")
    resumed_month = F.col("resumed")
    next_report_month = F.lead(report_month).over(
        Window.partitionBy("station_id").orderBy(report_month)
    )
    return (
        with_calendar(raw_df)
        .where(
            F.col("station_id").isNotNull()
            & has_any_measure()
            & (report_month < current_month)
        )
        .select("station_id", report_month)
        .distinct()
        .withColumn("resumed", F.coalesce(next_report_month, current_month))
        .select(
            "station_id",
            F.add_months(report_month, 1).alias("first_month"),
            F.add_months(resumed_month, -1).alias("last_month"),
            (calendar_months_between(report_month, resumed_month) - 1).alias(
                "n_months"
            ),
            (resumed_month == current_month).alias("ongoing"),
        )
        .where(F.col("n_months") > 0)
    )


def _temperature_totals(raw_df: DataFrame, *keys: str) -> DataFrame:
    """Count and sum temperatures by ``keys``, excluding rows with a null station or temperature."""
    return (
        get_observations(raw_df)
        .na.drop(subset=["station_id", TEMPERATURE])
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), F.sum(TEMPERATURE).alias("total"))
    )


def fill_gaps(raw_df: DataFrame) -> DataFrame:
    """Build a continuous monthly temperature series from each station's first to last report.

    Missing months are imputed with the station's mean for that month of the year, falling back to
    the regional mean. The ``basis`` column records the source of each value.
    """
    month = F.col("month_start")
    month_offset = F.col("step")
    next_report_month = F.lead(month).over(Window.partitionBy(*STATION).orderBy(month))
    series_df = (
        _temperature_totals(raw_df, *STATION, "month_start")
        .withColumn(
            "n_missing",
            F.zeroifnull(calendar_months_between(month, next_report_month) - 1),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), "n_missing")))
        .select(
            *STATION,
            F.add_months(month, month_offset).alias("month_start"),
            F.when(month_offset == 0, F.col("total")).alias("total"),
            F.when(month_offset == 0, F.col("n_rows")).alias("n_rows"),
        )
        .withColumn("month_of_year", F.month(month))
    )

    mean = F.col("total") / F.col("n_rows")
    station_month_window = Window.partitionBy(*STATION, "month_of_year")
    station_mean = F.sum("total").over(station_month_window) / F.sum("n_rows").over(
        station_month_window
    )
    series_df = series_df.withColumns({"observed": mean, "station": station_mean})
    region_means_df = _temperature_totals(raw_df, *REGION_MONTH).select(
        *REGION_MONTH, mean.alias("region")
    )

    source_cols = ("observed", "station", "region")
    basis = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in source_cols), F.lit("none")
    )
    return lookup_join(series_df, materialize(region_means_df), REGION_MONTH).select(
        *STATION,
        "month_start",
        F.coalesce(*source_cols).alias("temperature"),
        basis.alias("basis"),
    )


def compute_adjusted_means(raw_df: DataFrame) -> DataFrame:
    """Compute regional monthly mean temperatures, adjusted for uneven station coverage.

    Each temperature is modelled as a monthly value plus a station offset, fitted by least squares
    with an L2 penalty on the offsets. A station's optimal offset is the sum of its n residuals
    divided by n + 1. Substituting it gives one linear equation per month, whose coefficients are
    sums over stations. Spark aggregates the coefficients, and each region's system of at most
    twelve equations is solved exactly.
    """
    station_window = Window.partitionBy(*STATION)
    n_rows = F.col("n_rows")
    monthly_counts = {
        f"n_{month}": F.sum(F.when(F.col("month_of_year") == month, n_rows)).over(
            station_window
        )
        for month in range(1, 13)
    }
    station_months_df = _temperature_totals(
        raw_df, *STATION, "month_of_year"
    ).withColumns(
        {
            "share": n_rows / (F.sum(n_rows).over(station_window) + 1),
            "station_total": F.sum("total").over(station_window),
            **monthly_counts,
        }
    )
    weight = F.col("share")
    overlaps = [
        F.zeroifnull(F.sum(weight * F.col(f"n_{month}"))) for month in range(1, 13)
    ]
    equations_df = station_months_df.groupBy(*REGION_MONTH).agg(
        F.sum(n_rows).alias("n_rows"),
        F.count("*").alias("n_stations"),
        (F.sum("total") / F.sum(n_rows)).alias("plain_mean"),
        F.array(*overlaps).alias("overlaps"),
        F.sum(F.col("total") - weight * F.col("station_total")).alias("constant"),
    )
    fields = [name for name in equations_df.columns if name not in REGION]
    return (
        equations_df.groupBy(*REGION)
        .agg(F.collect_list(F.struct(*fields)).alias("months"))
        .withColumn("solution", _solve_monthly_values(F.col("months")))
        .select(*REGION, "solution", F.inline("months"))
        .withColumn("adjusted_mean", F.element_at("solution", F.col("month_of_year")))
        .select(*REGION_MONTH, "n_rows", "n_stations", "plain_mean", "adjusted_mean")
    )


def _solve_monthly_values(equations: Column) -> Column:
    """Solve a region's linear system for its twelve monthly values; missing months are zero."""

    @F.pandas_udf("array<double>")
    def solve(
        months: pd.Series,
        row_counts: pd.Series,
        overlaps: pd.Series,
        constants: pd.Series,
    ) -> pd.Series:
        def flatten(arrays: pd.Series) -> np.ndarray:
            return np.concatenate(arrays.to_numpy())

        region_idx = np.repeat(np.arange(len(months)), months.str.len())
        month_idx = flatten(months) - 1
        matrices = np.tile(np.eye(12), (len(months), 1, 1))
        matrices[region_idx, month_idx, month_idx] = flatten(row_counts)
        matrices[region_idx, month_idx] -= flatten(overlaps).reshape(-1, 12)
        rhs = np.zeros((len(months), 12, 1))
        rhs[region_idx, month_idx, 0] = flatten(constants)
        return pd.Series(list(np.linalg.solve(matrices, rhs)[:, :, 0]))

    overlaps = F.flatten(equations["overlaps"])
    return solve(
        equations["month_of_year"], equations["n_rows"], overlaps, equations["constant"]
    )
