"""Many-to-one joins that match at most one row to each row of a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wanderscore.sources.scratch import materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key. Null keys never match.

    Spark broadcasts the lookup table if it fits within ``spark.sql.autoBroadcastJoinThreshold``;
    ``materialize`` it first for accurate size statistics. Otherwise Spark splits skewed partitions.
    It skips that optimization when an aggregation before or after the join shares its
    partitioning, so a hash of the keys is added as a join key to force a separate shuffle.
    """
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if any(df_types[key] != lookup_types[key] for key in keys):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    key_hash = F.xxhash64(*keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def attach_scalar(df: DataFrame, scalar_df: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``scalar_df`` to every row; they are null if it is empty."""
    scalar_subquery = scalar_df.select(F.struct("*")).scalar()
    return df.withColumn("_scalar", scalar_subquery).select(*df.columns, "_scalar.*")


def asof_join(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Join each row to the latest version of its key where ``since`` is at or before ``at``.

    ``versions`` must have one row per key and ``since``, with few versions per day. It is expanded
    into a daily calendar of effective versions, so ``df`` is scanned once using only equi-joins.
    """
    value_cols = [name for name in versions.columns if name not in keys]
    calendar = materialize(
        _expand_versions_by_day(
            versions.na.drop(subset=[*keys, since]), keys, since, value_cols
        )
    )
    end_dates = materialize(calendar.groupBy(*keys).agg(F.max("_day").alias("_end")))

    dated_df = lookup_join(df, end_dates, keys).withColumn(
        "_day", F.least(F.to_date(at), "_end")
    )
    eligible_versions = F.filter(
        "_in_force", lambda change: change["since"] <= F.col(at)
    )
    return (
        lookup_join(dated_df, calendar, [*keys, "_day"])
        .withColumn(
            "_version", F.try_element_at(eligible_versions, F.lit(-1))["version"]
        )
        .select(*df.columns, "_version.*")
    )


def _expand_versions_by_day(
    versions: DataFrame, keys: Sequence[str], since: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the effective versions per key and day, through the day after the key's last change."""
    change = F.struct(
        F.col(since).alias("since"), F.struct(*value_cols).alias("version")
    )
    daily_changes = versions.groupBy(*keys, F.to_date(since).alias("_changed")).agg(
        F.sort_array(F.collect_list(change)).alias("_changes")
    )
    key_window = Window.partitionBy(*keys).orderBy("_changed")
    last_change = F.slice("_changes", -1, 1)
    valid_until = F.coalesce(
        F.lead("_changed").over(key_window) - 1, F.col("_changed") + 1
    )
    changes_with_previous = F.coalesce(
        F.concat(F.lag(last_change).over(key_window), "_changes"), "_changes"
    )
    effective_versions = F.when(
        F.col("_day") == F.col("_changed"), F.col("_changes")
    ).otherwise(last_change)
    return (
        daily_changes.withColumns(
            {"_until": valid_until, "_changes": changes_with_previous}
        )
        .withColumn("_day", F.explode(F.sequence("_changed", "_until")))
        .select(*keys, "_day", effective_versions.alias("_in_force"))
    )
