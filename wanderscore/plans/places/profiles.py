"""Destination profiles: snapshot cards and monthly weather calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderscore.functions.numbers import truncate
from wanderscore.plans.climate.normals import compute_monthly_scores
from wanderscore.plans.places.matching import Histories, match, with_latest_snapshot
from wanderscore.rules import WEATHER_RULES, WeatherRules
from wanderscore.sources.scratch import materialize

# Snapshot fields that the service displays, in addition to the snapshot ID.
_CARD_FIELDS = {
    "weather": ("score", "rain_days", "description"),
    "exchange": ("today_rate", "rate_description"),
    "flight": ("flight_today_minimum", "flight_price_description"),
}


def place_cards(places: DataFrame, histories: Histories, month: int) -> DataFrame:
    """Build one nested document per place, with a card for each source with a matching snapshot."""
    for source, fields in _CARD_FIELDS.items():
        places = with_latest_snapshot(places, source, histories[source], month, fields)
    card_cols = (f"{source}_card" for source in _CARD_FIELDS)
    return places.select("place_id", "title_kor", "subtitle", *card_cols)


def build_weather_calendars(
    places: DataFrame, raw_climate: DataFrame, rules: WeatherRules = WEATHER_RULES
) -> DataFrame:
    """Return each place's twelve monthly weather scores and its best month (earliest if tied)."""
    month = F.col("month_of_year")
    score = F.col("score")
    calendars = (
        compute_monthly_scores(raw_climate, rules)
        .withColumn("score", truncate(score))
        .groupBy(F.col("country").alias("code"), "state")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(month, score))).alias("by_month")
        )
    )
    month_scores = F.col("month_scores")
    best_score = F.array_max(month_scores)
    return (
        match(places, "weather", materialize(calendars))
        .withColumn(
            "month_scores", F.array(*(F.col("by_month")[key] for key in range(1, 13)))
        )
        .select(
            "place_id",
            month_scores,
            F.array_position(month_scores, best_score).cast("int").alias("best_month"),
            best_score.alias("best_score"),
            F.size(F.filter(month_scores, lambda x: x >= rules.good_score)).alias(
                "n_good_months"
            ),
        )
    )
