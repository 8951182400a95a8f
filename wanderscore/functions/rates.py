"""Exchange rate scoring based on moving averages; ``mvN`` is the mean of the latest N rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wanderscore.functions.numbers import EPSILON


def currency_code(unit: Column) -> Column:
    """Extract the three-letter currency code from a unit, e.g. ``JPY`` from ``JPY(100)``."""
    return F.substring(unit, 1, 3)


def won_per_unit(unit: Column, rate: Column) -> Column:
    """Return the price of one unit in won; the bank quotes some currencies per 100 units."""
    return F.when(unit.endswith("(100)"), rate / 100).otherwise(rate)


def rate_score(mv5: Column, mv500: Column) -> Column:
    """Return 100 minus half a point per won by which ``mv5`` exceeds ``mv500``.

    The score is null for a currency without recent rates.
    """
    increase = mv5 - mv500
    return F.when(increase < EPSILON, 100.0).otherwise(100 - increase / 2)


def rate_level(rate: Column, long_run_mean: Column) -> Column:
    """Classify a rate against its long-run mean as ``low``, ``high`` or ``fair`` (also if null)."""
    diff = rate - long_run_mean
    return (
        F.when(diff <= -EPSILON, "low").when(diff >= EPSILON, "high").otherwise("fair")
    )


def rate_trend(mv5: Column, mv10: Column, mv60: Column) -> Column:
    """Classify a rate's short-term direction and whether it continues the longer-term trend."""
    short_diff, long_diff = mv5 - mv10, mv10 - mv60
    return (
        F.when(
            short_diff >= EPSILON,
            F.when(long_diff >= EPSILON, "keeps_rising").otherwise("rose"),
        )
        .when(
            short_diff <= -EPSILON,
            F.when(long_diff <= -EPSILON, "keeps_falling").otherwise("fell"),
        )
        .otherwise("steady")
    )
