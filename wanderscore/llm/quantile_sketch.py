"""Mergeable quantile sketches, stored as rows of bin counts.

Bin widths grow geometrically, so every quantile estimate has a relative error of at most one
percent (Masson et al., "DDSketch", 2019). Sketches are merged by summing their counts. Unlike
sampling-based sketches, they are deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Smaller values are treated as zero and get a null bin. Values up to 1e9 need about 2,000 bins.
_MIN_VALUE = 1e-9


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key for a non-negative column, as rows of ``bin`` and ``count``."""
    bin_index = F.when(
        F.col(value_col) >= _MIN_VALUE, F.ceil(F.log(value_col) / math.log(_GAMMA))
    )
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, bin_index.alias("bin"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bin counts."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's ``count`` and the smallest value whose CDF reaches each probability."""
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("bin")) / F.sum("count").over(
        key_window
    )
    bin_value = F.coalesce(2 * F.pow(F.lit(_GAMMA), "bin") / (_GAMMA + 1), F.lit(0.0))
    quantile_cols = [
        F.min(F.when(F.col("reached") >= probability, bin_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    cdf_df = sketches.withColumn("reached", cdf)
    return cdf_df.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
