"""Point-in-time weather scores for past month ends.

The records are scanned once and pre-aggregated by region, calendar month and first eligible target
year. Later steps use only these aggregates, whose size per region is bounded by the date range.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions.dates import (
    month_start,
    calendar_months_between,
    timestamp_literal,
)
from wanderscore.plans.climate.normals import (
    REGION,
    REGION_MONTH,
    has_any_measure,
    get_observations,
    with_scores,
)
from wanderscore.rules import WEATHER_RULES, WeatherRules
from wanderscore.schemas import MEASURES
from wanderscore.sources.scratch import materialize

_TARGET_MONTH_KEY = [*REGION_MONTH, "target_year"]


def generate_score_days(
    spark: SparkSession, clock: datetime, rules: WeatherRules = WEATHER_RULES
) -> DataFrame:
    """Generate a month-end ``score_day`` for each usable month before the month of ``clock``."""
    first_month = month_start(timestamp_literal(rules.measured_after))
    current_month = month_start(timestamp_literal(clock))
    months = F.sequence(
        first_month, F.greatest(first_month, current_month), F.expr("INTERVAL 1 MONTH")
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(F.transform(months, F.last_day)).alias("score_day"))
        .where(F.col("score_day") < current_month)
    )


def scores_by_month_end(
    raw_climate: DataFrame, clock: datetime, rules: WeatherRules = WEATHER_RULES
) -> DataFrame:
    """Compute each region's next-month score as of every ``score_day``, with the observed score.

    A record is available from the later of its measurement and write dates. ``observed_score``
    uses only the target month's records, regardless of when they were written.
    """
    available_at = F.greatest("measure_date", "write_date")
    years_late = F.floor(
        calendar_months_between(F.col("measure_date"), available_at) / 12
    ).cast("int")
    totals = materialize(
        get_observations(raw_climate, rules)
        .withColumn("first_year", F.col("measure_year") + 1 + years_late)
        .groupBy(*REGION_MONTH, "measure_year", "first_year")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.sum(name).alias(f"total_of_{name}") for name in MEASURES),
            *(F.count(name).alias(f"count_of_{name}") for name in MEASURES),
        )
    )
    last_target_year = clock.year - (F.col("month_of_year") > clock.month).cast("int")
    available_totals = totals.where(F.col("first_year") <= last_target_year).withColumn(
        "target_year", F.explode(F.sequence("first_year", last_target_year))
    )
    observed = _score_totals(
        totals.withColumnRenamed("measure_year", "target_year"), rules
    )
    return (
        _score_totals(available_totals, rules)
        .join(
            observed.select(*_TARGET_MONTH_KEY, F.col("score").alias("observed_score")),
            _TARGET_MONTH_KEY,
            "left",
        )
        .select(
            (F.make_date("target_year", "month_of_year", F.lit(1)) - 1).alias(
                "score_day"
            ),
            *REGION,
            F.col("month_of_year").alias("target_month"),
            "n_rows",
            "score",
            "reason_bad",
            "observed_score",
        )
    )


def _score_totals(totals: DataFrame, rules: WeatherRules) -> DataFrame:
    means = (
        F.try_divide(F.sum(f"total_of_{name}"), F.sum(f"count_of_{name}")).alias(name)
        for name in MEASURES
    )
    normals = totals.groupBy(_TARGET_MONTH_KEY).agg(
        F.sum("n_rows").alias("n_rows"), *means
    )
    return with_scores(normals.where(has_any_measure()), rules)
