"""Join places to their snapshots.

Scores come from three *sources*. Each has a join key of ``code`` and ``state``: the currency
code, the airport, or the country and its state. Only weather has a state; the others use an
empty string. Codes must match exactly, and null keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions.rates import currency_code
from wanderscore.operators.joins import lookup_join
from wanderscore.operators.latest import get_latest_per_key
from wanderscore.operators.rows import union_all
from wanderscore.plans.snapshots import recency_order
from wanderscore.rules import NO_STATE
from wanderscore.schemas import EXCHANGE_HISTORY, FLIGHT_PRICE_HISTORY, WEATHER_HISTORY
from wanderscore.sources.locations import read_table
from wanderscore.sources.scratch import materialize

SOURCES = {
    "exchange": EXCHANGE_HISTORY,
    "flight": FLIGHT_PRICE_HISTORY,
    "weather": WEATHER_HISTORY,
}
KEY = ("code", "state")
SOURCE_KEY = ("source", *KEY)

# Maps each source name to its snapshot history.
Histories = Mapping[str, DataFrame]


def read_histories(
    spark: SparkSession, location: str, sources: Sequence[str] = tuple(SOURCES)
) -> Histories:
    """Read the history tables for the given sources."""
    return {source: read_table(spark, location, SOURCES[source]) for source in sources}


def snapshot_key(source: str) -> dict[str, Column]:
    """Return the snapshot-side join key expressions for ``source``."""
    if source == "weather":
        return {"code": F.col("country"), "state": F.col("state")}
    code = (
        currency_code(F.col("currency_unit"))
        if source == "exchange"
        else F.col("airport_id")
    )
    return {"code": code, "state": F.lit("")}


def place_key(source: str) -> dict[str, Column]:
    """Return the place-side join key expressions for ``source``."""
    if source == "weather":
        return {
            "code": F.col("country_code"),
            "state": F.coalesce("state_code", F.lit(NO_STATE)),
        }
    code = F.col("currency_unit" if source == "exchange" else "airport1")
    return {"code": code, "state": F.lit("")}


def get_keyed_snapshots(
    history: DataFrame, source: str, month: int | None
) -> DataFrame:
    """Add the join key and drop snapshots with null keys. Filter weather to ``month``, if given."""
    if source == "weather" and month is not None:
        history = history.where(F.col("target_month") == month)
    return history.withColumns(snapshot_key(source)).na.drop(subset=KEY)


def match(
    places: DataFrame, source: str, lookup: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Left join ``places`` to ``lookup`` on the source's join key and any ``extra_keys``."""
    return lookup_join(
        places.withColumns(place_key(source)), lookup, [*KEY, *extra_keys]
    ).drop(*KEY)


def with_latest_snapshot(
    places: DataFrame,
    source: str,
    history: DataFrame,
    month: int,
    fields: Sequence[str],
) -> DataFrame:
    """Add a ``<source>_card`` struct of the latest snapshot's ID and ``fields``; null if none."""
    id_column = SOURCES[source].id_column
    card = F.max_by(F.struct(id_column, *fields), F.struct(*recency_order(id_column)))
    cards = (
        get_keyed_snapshots(history, source, month)
        .groupBy(*KEY)
        .agg(card.alias(f"{source}_card"))
    )
    return match(places, source, materialize(cards))


def build_score_log(histories: Histories, month: int | None) -> DataFrame:
    """Union all sources' snapshots, selecting the key, ``snapshot_id``, ``score`` and ``created``.

    If ``month`` is None, keep all weather snapshots and include their ``target_month``.
    """

    def select_scores(source: str) -> DataFrame:
        month_cols = ["target_month"] if source == "weather" and month is None else []
        return get_keyed_snapshots(histories[source], source, month).select(
            F.lit(source).alias("source"),
            *KEY,
            F.col(SOURCES[source].id_column).alias("snapshot_id"),
            F.col("score").cast("double"),
            "created",
            *month_cols,
        )

    return union_all(map(select_scores, histories))


def get_latest_scores(histories: Histories, month: int) -> DataFrame:
    """Return the latest score log row for each key, even if its score is null."""
    return get_latest_per_key(
        build_score_log(histories, month), SOURCE_KEY, recency_order("snapshot_id")
    )
