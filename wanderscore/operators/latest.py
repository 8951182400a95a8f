"""Select the latest or top N rows. Sort columns are listed by priority; nulls sort as oldest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def get_latest_row(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the latest row according to ``order_by``; each task emits only its local top row."""
    return df.orderBy(*map(F.desc, order_by)).limit(1)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``; null keys form their own group.

    Uses an aggregation, so skewed keys are reduced to one row per task before the shuffle, and
    streaming DataFrames are supported.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return latest.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key by descending ``order_by``, with a 1-based ``rank``.

    Spark's window group limit keeps ``n`` rows per key in each task before the shuffle, but only
    up to a threshold (1000 by default). A larger ``n`` raises ``ValueError``, since all rows of a
    skewed key would be shuffled to a single task.
    """
    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_CONF)):
        raise ValueError(f"raise {_GROUP_LIMIT_CONF} to take {n} rows per key")
    rank_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return df.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= n
    )
