"""Weather jobs and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions.dates import next_month, run_stamp, timestamp_literal
from wanderscore.plans.snapshots import publish_snapshot, read_run_snapshot
from wanderscore.plans.weather import repair
from wanderscore.plans.weather.history import generate_score_days, scores_by_month_end
from wanderscore.rules import DEFAULT_CLOCK
from wanderscore.schemas import RAW_CLIMATE, RAW_SEOUL_WEATHER, WEATHER_HISTORY
from wanderscore.sources.database import DatabaseTable, create_embedded_database
from wanderscore.sources.keyed import KeyedTable
from wanderscore.sources.locations import open_table, output_folder, read_table
from wanderscore.sources.scratch import scratch_folder


def weather_history_repair(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite the weather history with repaired build times, target months and labels.

    Superseded rows and rows missing a run timestamp or region are quarantined in
    ``weather_set_aside`` at the same location.
    """
    target = target or scratch_folder(spark)
    history = open_table(spark, target, WEATHER_HISTORY, copy_of=source)
    repair.repair_history(history, open_table(spark, target, repair.WEATHER_QUARANTINE))
    output_columns = (
        "country",
        "state",
        "target_month",
        "score",
        "reason_bad",
        "created",
        "date_to_show",
    )
    return repair.mark_current(
        WEATHER_HISTORY.conform(history.read()).select("weather_id", *output_columns)
    )


def weather_summary_backfill(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Backfill each region's score as of every past month end, with the next month's observed score.

    A rerun overwrites the month ends before the month of ``clock`` and preserves later ones.
    """
    historical_scores = scores_by_month_end(
        read_table(spark, source, RAW_CLIMATE), clock
    )
    path = f"{output_folder(spark, target)}/weather_by_month_end"
    table = KeyedTable(spark, path, ["score_day"], F.year("score_day"), max_commits=1)
    table.upsert(historical_scores, covering=generate_score_days(spark, clock))
    return table.read()


def database_append_and_replace(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    since: datetime = datetime(2024, 1, 27),
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Load the weather history into the service's database, and read back next month's rows.

    The table is created from the snapshots before ``since``, and later ones are appended. It is
    then overwritten with null ``rain_days`` filled with 0. ``target`` is a JDBC URL; if omitted, an
    embedded in-process database is used, which a cluster's executors cannot reach.
    """
    history = read_table(spark, source, WEATHER_HISTORY)
    url = target or create_embedded_database(spark)
    table = DatabaseTable(spark, url, WEATHER_HISTORY.name, WEATHER_HISTORY.split_by)
    is_new = F.col("created") >= timestamp_literal(since)
    table.append(history.where(~is_new), label="first-copy")
    table.append(history.where(is_new), label=f"since-{run_stamp(since)}")
    table.replace(table.read().na.fill({"rain_days": 0}))
    output_columns = (
        "country",
        "state",
        "score",
        "rain_days",
        "rain_penalty",
        "description",
        "created",
    )
    next_month_rows = table.read().where(F.col("target_month") == next_month(clock))
    return next_month_rows.select("weather_id", *output_columns)
