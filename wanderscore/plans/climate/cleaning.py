"""Climate record cleaning: replace NaN with null, deduplicate and convert Fahrenheit to Celsius."""

from __future__ import annotations

import logging
import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wanderscore.operators.joins import lookup_join
from wanderscore.operators.latest import top_n_per_key
from wanderscore.operators.statistics import column_medians
from wanderscore.plans.climate.archive import (
    RECORD_ORDER,
    STATION_MONTH,
    is_unplaced,
    with_finite_measures,
)
from wanderscore.plans.climate.normals import (
    REGION_MONTH,
    has_any_measure,
    is_recent,
    with_calendar,
    with_scores,
)
from wanderscore.schemas import MEASURES, RAW_CLIMATE, TEMPERATURES
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.locations import cleaned_folder
from wanderscore.sources.scratch import Workspace, materialize

logger = logging.getLogger(__name__)

# A temperature within this many degrees of its region's monthly median never triggers conversion.
_MAX_PLAUSIBLE_DEVIATION = 15

# Records are partitioned by kind so that each step scans only the partitions it needs.
_UNPLACED, _WITHOUT_TEMPERATURE, _WITH_TEMPERATURE = range(3)


class CleaningResult(NamedTuple):
    """Score changes and counts of kept, quarantined, superseded and converted rows."""

    score_changes: DataFrame
    n_rows: dict[str, int]


def clean_records(raw: DataFrame, folder: str) -> CleaningResult:
    """Clean the raw records and overwrite the cleaned and quarantine tables in ``folder``.

    Sets NaN and infinite measures to null, quarantines records missing a region or date, and keeps
    the latest record per station and month. If any temperature in a record looks like Fahrenheit,
    all of its temperatures are converted. Converted records go to a separate partition for review.
    """
    spark = raw.sparkSession
    keys = list(REGION_MONTH)
    columns = RAW_CLIMATE.schema.names
    path = f"{cleaned_folder(folder)}/{RAW_CLIMATE.name}"
    table = FolderTable(spark, path, partition_by=["converted"], rebalance=False)
    quarantine = FolderTable(spark, f"{folder}/climate_quarantine")

    records = with_calendar(with_finite_measures(raw))
    valid_metric = Observation()
    converted_metric = Observation()
    raw_scores = _score_region_months(records.where(~is_unplaced()))
    before = materialize(raw_scores.observe(valid_metric, F.sum("n_rows")))
    with Workspace() as workspace:
        latest = _deduplicate_station_months(records).select(
            *columns, "month_of_year", _classify_record()
        )
        staged = workspace.materialize(latest, partition_by="kind")
        invalid = staged.where(staged.kind == _UNPLACED)
        without_temps = staged.where(staged.kind == _WITHOUT_TEMPERATURE)
        with_temps = staged.where(staged.kind == _WITH_TEMPERATURE)

        medians = workspace.materialize(
            column_medians(with_temps, keys, TEMPERATURES, sizes=before)
        )
        corrected = _convert_suspects_to_celsius(with_temps, medians).select(
            *columns, "converted"
        )
        cleaned = corrected.unionByName(
            without_temps.select(*columns, F.lit(False).alias("converted"))
        )
        n_kept = table.replace(
            cleaned.observe(converted_metric, F.count_if("converted"))
        )
        n_quarantined = quarantine.replace(invalid.select(columns))
    after = _score_region_months(
        with_calendar(table.read()), n_converted=F.count_if("converted")
    )

    n_rows = {
        "kept": n_kept,
        "quarantined": n_quarantined,
        "superseded": _total(valid_metric) - n_kept,
        "converted": _total(converted_metric),
    }
    logger.info("climate records cleaned: %s", n_rows)
    changes = after.join(
        before.select(*keys, F.col("score").alias("raw_score")), keys, "left"
    )
    score_cols = ("raw_score", F.col("score").alias("clean_score"))
    return CleaningResult(
        changes.select(*keys, "n_rows", "n_converted", *score_cols), n_rows
    )


def _deduplicate_station_months(records: DataFrame) -> DataFrame:
    """Keep the latest record per station and month, plus any missing a station, region or date."""
    skip_dedup = is_unplaced() | F.isnull("station_id")
    versions = records.withColumn(
        "alone", F.when(skip_dedup, F.monotonically_increasing_id())
    )
    return top_n_per_key(versions, [*STATION_MONTH, "alone"], RECORD_ORDER, 1).drop(
        "alone", "rank"
    )


def _classify_record() -> Column:
    """Build the ``kind`` column. Records with no temperature skip the medians and conversion."""
    return (
        F.when(is_unplaced(), _UNPLACED)
        .when(F.coalesce(*TEMPERATURES).isNull(), _WITHOUT_TEMPERATURE)
        .otherwise(_WITH_TEMPERATURE)
        .alias("kind")
    )


def _convert_suspects_to_celsius(records: DataFrame, medians: DataFrame) -> DataFrame:
    """Convert records with an outlier temperature that is near the median if read as Fahrenheit.

    Medians are used because these outliers would bias the mean.
    """
    celsius = {name: (F.col(name) - 32) * 5 / 9 for name in TEMPERATURES}

    def is_likely_fahrenheit(name: str) -> Column:
        median = F.col("usual")[name]
        deviation = F.abs(F.col(name) - median)
        return (deviation > _MAX_PLAUSIBLE_DEVIATION) & (
            F.abs(celsius[name] - median) < deviation / 2
        )

    median_lookup = medians.select(
        *REGION_MONTH, F.struct(*TEMPERATURES).alias("usual")
    )
    is_suspect = reduce(
        operator.or_, map(is_likely_fahrenheit, TEMPERATURES)
    ).eqNullSafe(True)
    flagged = lookup_join(records, median_lookup, REGION_MONTH).withColumn(
        "converted", is_suspect
    )
    return flagged.withColumns(
        {
            name: F.when(flagged.converted, celsius[name]).otherwise(F.col(name))
            for name in celsius
        }
    )


def _score_region_months(records: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute ``n_rows`` over all years and ``score`` over recent ones, per region and month."""
    means = {name: F.avg(F.when(is_recent(), F.col(name))) for name in MEASURES}
    aggregates = {"n_rows": F.count("*"), **extra_aggs, **means}.items()
    groups = records.groupBy(*REGION_MONTH).agg(
        *(expr.alias(name) for name, expr in aggregates)
    )
    score = F.when(has_any_measure(), F.nanvl("score", F.lit(None))).alias("score")
    return with_scores(groups).select(*REGION_MONTH, "n_rows", *extra_aggs, score)


def _total(observation: Observation) -> int:
    """Return the single metric observed during a write, or 0 if there were no rows."""
    (total,) = observation.get.values()
    return total or 0
