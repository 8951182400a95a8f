"""Destination comparisons: rankings, weight sensitivity and the Pareto frontier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wanderscore.operators.joins import lookup_join
from wanderscore.operators.numbering import number_rows
from wanderscore.plans.places.matching import Histories, with_latest_snapshot
from wanderscore.plans.places.scores import SCORE_COMPONENTS, total_score
from wanderscore.sources.scratch import materialize

_WEIGHT_COLUMNS = ("exchange_tenths", "weather_tenths", "flight_tenths")


def rank_places(scored_places: DataFrame) -> DataFrame:
    """Return each scored place's rank (shared by ties) and row number overall and per country."""
    scores = scored_places.where(F.col("score").isNotNull()).select(
        "place_id", "country_code", "score"
    )
    overall_positions = number_rows(
        scores, [F.desc("score"), "place_id"], "overall_position"
    )
    ranks = overall_positions.groupBy("score").agg(
        F.min("overall_position").alias("overall_rank")
    )
    positions = number_rows(
        overall_positions,
        ["overall_position"],
        "country_position",
        within=["country_code"],
    )
    return lookup_join(positions, materialize(ranks), ["score"]).select(
        *scores.columns, "overall_rank", "overall_position", "country_position"
    )


def score_weight_scenarios(scored_places: DataFrame) -> DataFrame:
    """Aggregate scores per country for every weighting of the three components, in steps of 0.1.

    Places with identical component scores are pre-aggregated and evaluated together.
    """
    exchange_weight, weather_weight, _ = weights = [
        F.col(name) for name in _WEIGHT_COLUMNS
    ]
    n_places = F.col("count")
    scenario_score = F.col("trial")
    baseline_score = F.col("score")
    return (
        scored_places.groupBy("country_code", *SCORE_COMPONENTS, "score")
        .count()
        .na.drop(subset=["country_code", "weather_score"])
        .withColumn("exchange_tenths", F.explode(F.sequence(F.lit(1), F.lit(8))))
        .withColumn(
            "weather_tenths", F.explode(F.sequence(F.lit(1), 9 - exchange_weight))
        )
        .withColumn("flight_tenths", 10 - exchange_weight - weather_weight)
        .withColumn("trial", total_score([weight / 10 for weight in weights]))
        .groupBy(*_WEIGHT_COLUMNS, "country_code")
        .agg(
            F.sum(n_places).alias("n_places"),
            (F.sum(scenario_score.cast("double") * n_places) / F.sum(n_places)).alias(
                "mean_score"
            ),
            F.max(scenario_score).alias("best_score"),
            F.sum(F.when(scenario_score > baseline_score, n_places).otherwise(0)).alias(
                "n_higher"
            ),
            F.sum(F.when(scenario_score < baseline_score, n_places).otherwise(0)).alias(
                "n_lower"
            ),
        )
    )


def find_pareto_frontier(
    places: DataFrame, histories: Histories, month: int
) -> DataFrame:
    """Return each country's Pareto frontier on fare and weather; flag globally optimal places."""
    candidates = with_latest_snapshot(
        places, "flight", histories["flight"], month, ["flight_today_minimum"]
    )
    candidates = with_latest_snapshot(
        candidates, "weather", histories["weather"], month, ["score"]
    )
    candidates = materialize(
        candidates.select(
            "place_id",
            "country_code",
            F.col("flight_card.flight_today_minimum").alias("fare"),
            F.col("weather_card.score").alias("weather_score"),
        ).na.drop()
    )

    # Only the lowest fare per integer score can be Pareto-optimal, and it is optimal if all higher
    # scores have higher fares. Rows with a null country represent the global frontier.
    higher_scores_window = Window.partitionBy("country_code").orderBy(
        F.desc("weather_score")
    )
    higher_scores_window = higher_scores_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    frontier = (
        candidates.withColumn(
            "country_code", F.explode(F.array("country_code", F.lit(None)))
        )
        .groupBy("country_code", "weather_score")
        .agg(F.min("fare").alias("fare"))
        .withColumn("rival", F.min("fare").over(higher_scores_window))
        .where(F.col("rival").isNull() | (F.col("fare") < F.col("rival")))
    )
    score_fare_window = Window.partitionBy("weather_score", "fare")
    on_global_frontier = F.bool_or(F.col("country_code").isNull()).over(
        score_fare_window
    )
    frontier = materialize(
        frontier.withColumn("unbeaten_worldwide", on_global_frontier)
    )
    return lookup_join(
        candidates, frontier, ["country_code", "weather_score", "fare"], "inner"
    ).select(*candidates.columns, "unbeaten_worldwide")
