"""Row filters, row count validation and unions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderscore.errors import NotEnoughDataError


def drop_rows_with_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop rows where ``column`` equals ``value``. Unlike ``!=``, this keeps nulls."""
    return df.where(~F.col(column).eqNullSafe(value))


def require_min_rows(
    df: DataFrame, min_rows: int, message: str, weight_col: str | None = None
) -> DataFrame:
    """Return ``df``, or raise if it has too few rows. Stops scanning after ``min_rows`` rows.

    If given, ``weight_col`` holds the number of rows each row represents, which must be at least 1.
    """
    if (
        sum(count for (count,) in df.select(weight_col or F.lit(1)).take(min_rows))
        < min_rows
    ):
        raise NotEnoughDataError(message)
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
