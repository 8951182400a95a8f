"""Column expressions for parsing, comparing and rounding numbers."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for floating-point error caused by summing doubles in a different order.
EPSILON = 1e-9

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def parse_number(text: Column) -> Column:
    """Parse a string such as ``' 1,163.5'`` as a finite double, returning null if invalid.

    A cast alone would also accept ``12d``, ``0x1p3`` and ``NaN``.
    """
    cleaned = F.replace(text, F.lit(","))
    return F.when(
        cleaned.rlike(_DECIMAL_PATTERN), finite_or_null(cleaned.try_cast("double"))
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def truncate(value: Column) -> Column:
    """Truncate toward zero to a long, returning null on overflow."""
    return value.try_cast("long")


def zero_if_negligible(difference: Column) -> Column:
    """Replace a difference whose magnitude is below ``EPSILON`` with zero."""
    return F.when(F.abs(difference) < EPSILON, 0.0).otherwise(difference)


def excess(value: Column, limit: Column) -> Column:
    """Return ``value - limit``, or zero if that is negative or either input is null."""
    return F.greatest(value - limit, F.lit(0.0))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the range ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns from left to right so that floating-point rounding is deterministic."""
    return reduce(operator.add, columns)


def row_mean(*values: Column) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    n_values = sum_columns(value.isNotNull().cast("int") for value in values)
    return F.try_divide(sum_columns(map(F.zeroifnull, values)), n_values)
