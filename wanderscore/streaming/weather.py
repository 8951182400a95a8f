"""Incremental updates of weather scores and snapshots from climate records and Seoul readings."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderscore.operators.latest import get_latest_row
from wanderscore.plans.climate.normals import (
    REGION_MONTH,
    has_any_measure,
    get_observations,
    with_scores,
)
from wanderscore.plans.weather.seoul import READING_ORDER, is_valid
from wanderscore.plans.weather.summary import refresh_history
from wanderscore.schemas import MEASURES
from wanderscore.sources.keyed import KeyedTable
from wanderscore.sources.table import Table


def update_climate_totals(table: KeyedTable, raw: DataFrame, label: str) -> int:
    """Add new records to the running sum and count of each measure, by region and month."""
    agg_exprs = {"n_rows": F.count("*")}
    for measure in MEASURES:
        agg_exprs |= {
            f"{measure}_sum": F.sum(measure),
            f"{measure}_count": F.count(measure),
        }
    totals = get_observations(raw).groupBy(*REGION_MONTH)
    totals = totals.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    return table.accumulate(totals, dict.fromkeys(agg_exprs, F.sum), label)


def climate_scores(totals: DataFrame) -> DataFrame:
    """Compute and score climate normals from the stored sums and counts."""
    means = (
        F.try_divide(f"{name}_sum", f"{name}_count").alias(name) for name in MEASURES
    )
    return with_scores(
        totals.select(*REGION_MONTH, "n_rows", *means).where(has_any_measure())
    )


def refresh_for_readings(
    history: Table, newest: Table, clock: datetime, readings: DataFrame, label: str
) -> int:
    """Store the latest valid reading in ``newest`` and apply it to ``history`` idempotently."""
    candidates = readings.where(is_valid()).select(*READING_ORDER, "temperature")
    if newest.exists():
        candidates = candidates.unionByName(newest.read())
    newest.replace(get_latest_row(candidates, READING_ORDER), label)

    reading = newest.read().first()
    if reading is None:
        return 0
    refresh_label = (
        f"reading-{hashlib.sha256(reading.raw_weather_seoul_id.encode()).hexdigest()}"
    )
    return refresh_history(history, reading.temperature, clock, label=refresh_label)
