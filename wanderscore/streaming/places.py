"""Incremental updates of place scores as snapshots arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.operators.latest import get_latest_per_key
from wanderscore.plans.places.matching import (
    KEY,
    SOURCE_KEY,
    SOURCES,
    match,
    place_key,
    build_score_log,
)
from wanderscore.plans.places.scores import score_places
from wanderscore.plans.snapshots import recency_order
from wanderscore.schemas import PLACE_STATIC
from wanderscore.sources.delivered import LandingTable
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.keyed import KeyedTable
from wanderscore.sources.ledger import ReadCheckpoint
from wanderscore.sources.scratch import Workspace

_OUTPUT_COLUMNS = ("place_id", *(f"{source}_score" for source in SOURCES), "score")


class PlaceScoreStore:
    """Stores each place's score for one month, along with the latest snapshot per key.

    It also stores the place count per region, so the mean weather score (the fallback for regions
    without one) can be computed without scanning the places table.
    """

    def __init__(self, spark: SparkSession, source: str, folder: str, month: int):
        self._month = month
        self._places = LandingTable(spark, source, PLACE_STATIC)
        self._regions = FolderTable(spark, f"{folder}/live_regions_{month:02d}")
        self._current = FolderTable(spark, f"{folder}/live_snapshots_{month:02d}")
        self.published = KeyedTable(
            spark, f"{folder}/live_place_scores_{month:02d}", ["place_id"]
        )

    def update(
        self, exchange: DataFrame, flight: DataFrame, weather: DataFrame, label: str
    ) -> None:
        """Merge new snapshots and rescore the affected places.

        A place is affected if one of its component scores changed, including the mean weather score
        where it is the fallback. All places are rescored only when the places table has changed.
        """
        score_log = build_score_log(
            {"exchange": exchange, "flight": flight, "weather": weather}, self._month
        )
        previous_df = (
            self._current.read() if self._current.exists() else score_log.limit(0)
        )

        # Write the scores first, so a replay after a failure still sees the previous snapshots.
        with Workspace() as workspace:
            latest_df = get_latest_per_key(
                score_log.unionByName(previous_df),
                SOURCE_KEY,
                recency_order("snapshot_id"),
            )
            current_df = workspace.materialize(latest_df)
            if not self._follow_places(current_df, label):
                self.published.upsert(
                    self._moved(previous_df, current_df, workspace), label
                )
            self._current.replace(current_df, label)

    def catch_up(self) -> DataFrame:
        """Return the published scores, refreshed to cover places added since the last snapshot."""
        self._follow_places(self._current.read())
        return self.published.read()

    def _follow_places(self, snapshots: DataFrame, label: str | None = None) -> bool:
        """Rebuild all scores if the places table has changed. Return whether they were rebuilt."""
        checkpoint = ReadCheckpoint(self._places.name, None, self._places.state())
        if self.published.receipt(checkpoint.table) == checkpoint:
            return False
        places = self._places.read()
        self._regions.replace(
            places.withColumns(place_key("weather")).groupBy(*KEY).count()
        )
        scored_df = _compute_scores(places, snapshots, self._mean_weather(snapshots))
        self.published.rebuild(scored_df, [checkpoint], label)
        return True

    def _moved(
        self, previous_df: DataFrame, current_df: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Rescore the places whose component scores differ between two sets of snapshots."""
        previous_scores = previous_df.select(*SOURCE_KEY, F.col("score").alias("was"))
        changed_keys = (
            current_df.join(previous_scores, list(SOURCE_KEY), "left")
            .where(~F.col("score").eqNullSafe(F.col("was")))
            .select(*SOURCE_KEY)
        )
        is_affected = F.lit(False)
        mean_weather = self._mean_weather(current_df)
        if mean_weather != self._mean_weather(previous_df):
            unscored_df = self._region_scores(current_df).where(F.isnull("score"))
            changed_keys = changed_keys.union(
                unscored_df.select(F.lit("weather"), *KEY)
            ).distinct()
            is_affected = F.isnull("country_code")

        changed_keys = workspace.materialize(changed_keys)
        places = self._places.read()
        for source in SOURCES:
            source_keys = changed_keys.where(
                F.col("source") == source
            ).withColumnRenamed("source", source)
            places = match(places, source, source_keys)
            is_affected = is_affected | F.isnotnull(source)
        return _compute_scores(places.where(is_affected), current_df, mean_weather)

    def _region_scores(self, snapshots: DataFrame) -> DataFrame:
        """Return each region's place ``count`` and weather ``score`` (null if it has none)."""
        return self._regions.read().join(
            snapshots.where("source = 'weather'"), list(KEY), "left"
        )

    def _mean_weather(self, snapshots: DataFrame) -> float | None:
        scored_df = self._region_scores(snapshots).where(F.isnotnull("score"))
        return scored_df.agg(F.sum(F.expr("score * count")) / F.sum("count")).first()[0]


def _compute_scores(
    places: DataFrame, snapshots: DataFrame, mean_weather: float | None
) -> DataFrame:
    mean_weather_col = F.lit(mean_weather).cast("double")
    return score_places(places, snapshots, mean_weather=mean_weather_col).select(
        *_OUTPUT_COLUMNS
    )
