"""Column expressions for scoring and describing a region's climate.

Functions that take only rules read the columns named in those rules.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wanderscore import wording
from wanderscore.functions.numbers import sum_columns, excess, row_mean
from wanderscore.functions.text import join_sentences, map_label_to_text
from wanderscore.rules import REASONS, WEATHER_RULES, Limit, WeatherRules


def climate_profile(
    country: Column, state: Column, rules: WeatherRules = WEATHER_RULES
) -> Column:
    """Return ``summer`` for a listed country or a listed state in any country, else ``normal``."""
    is_summer = country.isin(*rules.summer_countries) | state.isin(*rules.summer_states)
    return F.when(is_summer, "summer").otherwise("normal")


def limit_penalty(limit: Limit, profile: Column) -> Column:
    """Return the amount by which a measure's mean violates its limit, or zero if it is null."""
    mean = F.col(limit.measure)
    threshold = _select_by_profile(profile, limit.summer, limit.normal)
    return excess(mean, threshold) if limit.side == "above" else excess(threshold, mean)


def penalties(
    profile: Column, rules: WeatherRules = WEATHER_RULES
) -> dict[str, Column]:
    """Return the penalty expressions, keyed by name."""
    return {
        penalty.name: sum_columns(
            limit_penalty(limit, profile) for limit in penalty.limits
        )
        / _select_by_profile(profile, penalty.summer_divisor, penalty.normal_divisor)
        for penalty in rules.penalties
    }


def _select_by_profile(
    profile: Column, summer_value: float, normal_value: float
) -> Column:
    return F.when(profile == "summer", summer_value).otherwise(normal_value)


def weather_score(rules: WeatherRules = WEATHER_RULES) -> Column:
    """Subtract the penalty columns from 100. The score has no lower bound."""
    return reduce(
        operator.sub, (F.col(penalty.name) for penalty in rules.penalties), F.lit(100.0)
    )


def weather_reason(score: Column, rules: WeatherRules = WEATHER_RULES) -> Column:
    """Return ``good``, or the label of the highest-priority severe penalty, else ``justNotGood``.

    The highest-priority penalty is not necessarily the largest.
    """
    label = F.when(score >= rules.good_score, "good")
    for reason, penalty in REASONS:
        label = label.when(F.col(penalty) >= rules.severe_penalty, reason)
    return label.otherwise("justNotGood")


def midrange() -> Column:
    """Average a region's mean maximum and minimum temperatures, ignoring nulls."""
    return row_mean(F.col("average_max_temp"), F.col("average_min_temp"))


def place_temperature() -> Column:
    """Estimate a region's typical temperature from its non-null mean temperatures.

    The monthly mean has the same weight as the mean maximum and minimum combined.
    """
    return row_mean(midrange(), F.col("average_monthly_temp"))


def compare_to_home(
    home_temp: Column, place_temp: Column, rules: WeatherRules = WEATHER_RULES
) -> Column:
    """Classify a place as colder (``lowerHere``) or warmer than home; null gives ``similar``."""
    temp_diff = home_temp - place_temp
    return (
        F.when(temp_diff > rules.similar_degrees, "lowerHere")
        .when(temp_diff < -rules.similar_degrees, "higherHere")
        .otherwise("similar")
    )


def weather_description(
    score: Column,
    reason: Column,
    comparison: Column,
    rules: WeatherRules = WEATHER_RULES,
) -> Column:
    """Describe next month's weather. An unknown score or reason defaults to the best season."""
    season_text = F.when(
        score < rules.good_score, map_label_to_text(reason, wording.POOR_SEASONS)
    ).when(score < rules.best_score, wording.GOOD_SEASON)
    return join_sentences(
        F.lit(wording.WEATHER_OPENING),
        F.coalesce(season_text, F.lit(wording.BEST_SEASON)),
        map_label_to_text(comparison, wording.HOME_COMPARISONS),
    )
