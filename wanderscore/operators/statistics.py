"""Exact statistics for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wanderscore.operators.joins import attach_scalar, lookup_join
from wanderscore.operators.rows import union_all
from wanderscore.sources.scratch import materialize

# The median's first histogram has bins about 2% wide; later passes split one bin into equal parts.
_FIRST_BIN_WIDTH = 0.02
_PARTS = 2**16

# Maximum group size, in rows, that is assumed to fit in a single task's memory.
_FITS_IN_A_TASK = 100_000


def impute_mean(df: DataFrame, column: str, within: Sequence[str] = ()) -> DataFrame:
    """Fill nulls in ``column`` with the global mean, or the group mean if ``within`` is given."""
    means = df.groupBy(*within).agg(F.avg(column).alias("_mean"))
    df = (
        lookup_join(df, materialize(means), within)
        if within
        else attach_scalar(df, means)
    )
    return df.withColumn(column, F.coalesce(column, "_mean")).drop("_mean")


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, frequency: str | None = None
) -> DataFrame:
    """Compute ``n_values``, ``lowest`` and exact ``median`` per group, ignoring null keys/values.

    Spark's ``median`` holds all of a group's values in one task's memory. This instead builds a
    histogram and subdivides the bin containing the median until its values are all equal, so a task
    only holds a group's bins. Integer KRW amounts take two passes.

    If given, ``frequency`` names a column with each row's occurrence count (at least 1).
    """
    value_col = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    weight = (F.col(frequency) if frequency else F.lit(1)).alias("_times")
    values = df.select(
        *keys, F.col(value).cast("double").alias("_value"), weight
    ).na.drop()
    sub_bin = (
        F.when(value_col < low, -1)
        .when(value_col > high, _PARTS + 1)
        .otherwise(F.floor((value_col - low) / (high - low) * _PARTS))
    )

    passes = []
    binned = values.withColumn("_bin", F.floor(F.asinh(value_col) / _FIRST_BIN_WIDTH))
    while True:
        passes.append(materialize(_locate_median_bin(binned, keys)))
        unresolved = passes[-1].where(F.col("median").isNull()).select(*keys, low, high)
        if unresolved.isEmpty():
            return union_all(passes).where(F.col("median").isNotNull()).drop(low, high)
        binned = lookup_join(values, unresolved, keys, "inner").withColumn(
            "_bin", sub_bin
        )


def column_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], sizes: DataFrame
) -> DataFrame:
    """Compute exact medians of ``columns`` per group, keeping their names. Keys must be non-null.

    ``sizes`` gives an upper bound on each group's row count in ``n_rows``. Small groups are
    aggregated together in a single pass; only large groups use ``exact_median``.
    """
    large_keys = sizes.where(F.col("n_rows") > _FITS_IN_A_TASK).select(*keys)
    medians = [F.median(name).alias(name) for name in columns]
    if large_keys.isEmpty():
        return df.groupBy(*keys).agg(*medians)
    values = lookup_join(df, large_keys, keys, "left_semi").unpivot(
        keys, columns, "_column", "_amount"
    )
    by_column = exact_median(values, [*keys, "_column"], "_amount")
    large_medians = (
        by_column.groupBy(*keys).pivot("_column", list(columns)).max("median")
    )
    return (
        lookup_join(df, large_keys, keys, "left_anti")
        .groupBy(*keys)
        .agg(*medians)
        .unionByName(large_medians)
    )


def _locate_median_bin(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``median`` if the bins determine it, or else the median bin's bounds."""
    window = Window.partitionBy(*keys)
    size = F.col("_size")
    running_count = F.col("_so_far")
    midpoint = F.col("n_values") / 2
    low, high = F.col("_low"), F.col("_high")
    bins = binned.groupBy(*keys, "_bin").agg(
        F.sum("_times").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    # The midpoint falls within one bin or between two. With two bins, max(low) and min(high)
    # are the values on either side of it.
    return (
        bins.withColumns(
            {"n_values": F.sum(size).over(window), "lowest": F.min(low).over(window)}
        )
        .withColumn("_so_far", F.sum(size).over(window.orderBy("_bin")))
        .where(midpoint.between(running_count - size, running_count))
        .groupBy(*keys, "n_values", "lowest")
        .agg(F.max(low).alias("_low"), F.min(high).alias("_high"))
        .withColumn("median", F.when(low >= high, (low + high) / 2))
    )
