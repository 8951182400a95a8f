"""Repair weather history values that earlier jobs omitted or overwrote.

A refresh gives every row the same ``created``, and older runs stored no target month. Both can be
derived from the run timestamp at the end of a row's id, which records when the row was built.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wanderscore.functions.dates import truncate_to_day, parse_run_stamp
from wanderscore.functions.weather import weather_reason
from wanderscore.operators.joins import lookup_join
from wanderscore.plans.climate.normals import REGION
from wanderscore.plans.snapshots import extract_run_stamp
from wanderscore.schemas import WEATHER_HISTORY, TableSpec
from wanderscore.sources.scratch import Workspace, materialize
from wanderscore.sources.table import Table
from wanderscore.wording import POOR_SEASONS

logger = logging.getLogger(__name__)

# Rows removed from the history by a repair, stored unmodified with the rejection reason.
WEATHER_QUARANTINE = TableSpec(
    "weather_set_aside",
    StructType(list(WEATHER_HISTORY.schema)).add("reason", "string"),
    split_by=WEATHER_HISTORY.split_by,
)

_ID_COLUMN = WEATHER_HISTORY.id_column
_BUILD_KEY = (*REGION, "built")
_SUPERSEDED = "superseded"


def repair_history(history: Table, quarantine: Table) -> dict[str, int]:
    """Overwrite the history with its repaired rows and move rejected rows to ``quarantine``.

    A row counts as quarantined if it lacks a run timestamp, country or state, and as superseded if
    a row with a greater id shares all three. Returns the ``kept``, ``quarantined`` and
    ``superseded`` row counts, and the number of changed values in each repaired column.

    Rejected rows are written to ``quarantine`` before removal from the history, skipping ids that
    are already there. An interrupted or repeated repair therefore never loses or duplicates rows.
    """
    columns = WEATHER_HISTORY.schema.names
    reason = F.col("reason")
    repairs = _build_repair_expressions()
    metric_conditions = {
        "kept": reason.isNull(),
        "quarantined": reason != _SUPERSEDED,
        "superseded": reason == _SUPERSEDED,
        **{
            name: reason.isNull() & ~new_value.eqNullSafe(F.col(name))
            for name, new_value in repairs.items()
        },
    }
    with Workspace() as workspace:
        classified = _with_quarantine_reasons(
            WEATHER_HISTORY.conform(history.read()), workspace
        )
        metrics = classified.agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        ).first()

        rejected = classified.where(reason.isNotNull())
        if quarantine.exists():
            rejected = rejected.join(
                quarantine.read().select(_ID_COLUMN), _ID_COLUMN, "left_anti"
            )
        quarantine.append(rejected.select(*columns, reason))
        history.replace(
            classified.where(reason.isNull()).withColumns(repairs).select(columns)
        )
    logger.info("%s repaired: %s", history.name, metrics.asDict())
    return metrics.asDict()


def mark_current(repaired: DataFrame) -> DataFrame:
    """Add an ``is_current`` flag marking the latest build for each region and target month."""
    keys = [*REGION, "target_month"]
    latest_builds = materialize(
        repaired.groupBy(keys).agg(F.max("created").alias("newest"))
    )
    is_current = (F.col("created") == F.col("newest")).alias("is_current")
    return lookup_join(repaired, latest_builds, keys).select(
        *repaired.columns, is_current
    )


def _with_quarantine_reasons(snapshots: DataFrame, workspace: Workspace) -> DataFrame:
    """Add each row's ``built`` timestamp and quarantine ``reason`` (null for valid rows).

    The lookup holds only duplicate build keys, and computing it shuffles only keys and ids.
    """
    with_build_time = snapshots.withColumn(
        "built", parse_run_stamp(extract_run_stamp(_ID_COLUMN))
    )
    duplicate_keys = (
        with_build_time.na.drop(subset=_BUILD_KEY)
        .groupBy(*_BUILD_KEY)
        .agg(F.max(_ID_COLUMN).alias("winner"), F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    reason = (
        F.when(F.isnull("built"), "no_stamp")
        .when(F.isnull("country"), "no_country")
        .when(F.isnull("state"), "no_state")
        .when(F.col(_ID_COLUMN) != F.col("winner"), _SUPERSEDED)
    )
    return lookup_join(
        with_build_time, workspace.materialize(duplicate_keys), _BUILD_KEY
    ).withColumn("reason", reason)


def _build_repair_expressions() -> dict[str, Column]:
    built_at = F.col("built")
    target_month = F.col("target_month")
    label = F.col("reason_bad")
    is_valid_label = label.isin("good", *POOR_SEASONS)
    return {
        "created": built_at,
        "date_to_show": truncate_to_day(built_at),
        "target_month": F.when(target_month.between(1, 12), target_month).otherwise(
            F.month(built_at) % 12 + 1
        ),
        "reason_bad": F.when(is_valid_label, label).otherwise(
            weather_reason(F.col("score"))
        ),
    }
