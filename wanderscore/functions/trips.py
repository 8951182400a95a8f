"""Column expressions for describing round trips and scoring destinations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wanderscore import wording
from wanderscore.functions.dates import format_timestamp
from wanderscore.functions.numbers import sum_columns, truncate


def fare_description(min_fare: Column, avg_fare: Column) -> Column:
    """Format an airport's minimum and average fares, both integers, as a sentence."""
    return F.format_string(wording.FARE_TEMPLATE, min_fare, avg_fare)


def format_trip_dates(departure: Column, return_departure: Column) -> Column:
    """Format trip dates as ``<departure>_<return>``, or ``<departure>no`` if the return is null."""
    suffix = F.concat(F.lit("_"), format_timestamp(return_departure))
    return F.concat(format_timestamp(departure), F.coalesce(suffix, F.lit("no")))


def weighted_score(
    scores: Sequence[Column], weights: Sequence[Column | float]
) -> Column:
    """Return the truncated weighted sum, computed from left to right in double precision.

    Published scores depend on this rounding: 19, 67 and 100 give 63, whereas decimals give 64.
    """
    return truncate(
        sum_columns(
            score * weight for score, weight in zip(scores, weights, strict=True)
        )
    )
