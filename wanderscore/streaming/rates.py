"""Incremental updates of each currency's exchange rates and score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderscore.functions.rates import rate_score
from wanderscore.plans.exchange.summary import (
    RATE_ORDER,
    get_latest_rates,
    rate_aggregates,
    count_rows_per_currency,
)
from wanderscore.rules import RATE_MOVING_AVERAGE_WINDOWS
from wanderscore.sources.keyed import KeyedTable
from wanderscore.sources.scratch import Workspace


def update_rates(table: KeyedTable, raw: DataFrame, label: str) -> int:
    """Upsert the rates and score of each currency in ``raw``.

    The ``recent`` column retains just enough rates for the longest moving average. Older rates
    can never affect the result again.
    """
    new_rates = (
        get_latest_rates(raw)
        .groupBy("currency_unit")
        .agg(F.collect_list(F.struct(*RATE_ORDER, "rate")).alias("recent"))
        .join(count_rows_per_currency(raw), "currency_unit")
    )
    with Workspace() as workspace:
        return table.upsert(
            _merge_recent_rates(table.with_stored(workspace.materialize(new_rates))),
            label,
        )


def _merge_recent_rates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge each currency's ``recent`` arrays into one row and recompute its metrics."""
    rate_struct = F.struct(*RATE_ORDER, "rate")
    newest_first = F.sort_array(F.flatten(F.collect_list("recent")), asc=False)
    return (
        partial_aggregates.groupBy("currency_unit")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.slice(newest_first, 1, max(RATE_MOVING_AVERAGE_WINDOWS)).alias("recent"),
        )
        .select(
            "currency_unit", "n_rows", F.posexplode("recent").alias("index", "entry")
        )
        .select(
            "currency_unit", "n_rows", (F.col("index") + 1).alias("rank"), "entry.*"
        )
        .groupBy("currency_unit", "n_rows")
        .agg(F.collect_list(rate_struct).alias("recent"), *rate_aggregates())
        .withColumn("score", rate_score(F.col("mv5"), F.col("mv500")))
    )
