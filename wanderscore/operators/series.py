"""Moving averages and run-length encoding for ordered series. An ``n``-row mean is named ``mv<n>``.

Nulls count toward the window size but are not averaged. Short series use a partial window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wanderscore.functions.numbers import sum_columns
from wanderscore.operators.latest import top_n_per_key

# Rolling sums over large windows are built from partial sums of this many rows.
_STRIDE = 50


def trailing_means(
    value: Column, rank: Column, window_sizes: Sequence[int]
) -> list[Column]:
    """Build an aggregate per window size that averages the latest rows by 1-based ``rank``."""
    return [
        F.avg(F.when(rank <= size, value)).alias(f"mv{size}") for size in window_sizes
    ]


def nth_latest(value: Column, rank: Column, n: int) -> Column:
    """Build an aggregate for the value, even if null, at the highest rank not exceeding ``n``."""
    return F.max_by(value, F.when(rank <= n, rank))


def with_moving_means(
    df: DataFrame, window: WindowSpec, value_col: str, window_sizes: Sequence[int]
) -> DataFrame:
    """Add a moving average ending at the current row for each window size.

    Spark recomputes a sliding frame's sum for every row, and subtracting cumulative sums loses
    precision, so large frames are built from a few lagged partial sums.
    """
    value_or_zero = F.coalesce(value_col, F.lit(0.0))

    def rolling_sum(size: int) -> Column:
        return F.sum(value_or_zero).over(window.rowsBetween(1 - size, 0))

    def rolling_mean(size: int) -> Column:
        remainder = size % _STRIDE
        sums = [rolling_sum(remainder)] if remainder else []
        sums += [
            F.lag("_stride", lag, 0.0).over(window)
            for lag in range(remainder, size, _STRIDE)
        ]
        return F.try_divide(
            sum_columns(sums), F.col("_seen") - F.lag("_seen", size, 0).over(window)
        )

    running_count = F.count(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumns({"_stride": rolling_sum(_STRIDE), "_seen": running_count})
        .withColumns({f"mv{size}": rolling_mean(size) for size in window_sizes})
        .drop("_stride", "_seen")
    )


def moving_means_by_date(
    df: DataFrame,
    key: str,
    date_col: str,
    tiebreak_col: str,
    value_col: str,
    window_sizes: Sequence[int],
    block_rows: int = 10_000,
) -> DataFrame:
    """Return the last value for each key and date, with the moving averages ending at that row.

    A key may have any number of rows per date. Rows outside every window are dropped, and the rest
    are positioned in the key's series using cumulative counts per date. The series is then split
    into blocks, each overlapping the end of the previous one so it can be processed independently.
    """
    max_window = max(window_sizes)
    block_rows = max(block_rows, max_window)
    df = df.na.drop(subset=[key, date_col])

    capped_count = F.least(F.col("count"), F.lit(max_window))
    date_window = Window.partitionBy(key).orderBy(date_col)
    end_offsets = (
        df.groupBy(key, date_col)
        .count()
        .select(key, date_col, F.sum(capped_count).over(date_window).alias("_end"))
    )
    position = F.col("_position")
    indexed = (
        top_n_per_key(df, [key, date_col], [tiebreak_col], max_window)
        .join(end_offsets, [key, date_col])
        .select(
            key,
            date_col,
            value_col,
            "rank",
            (F.col("_end") - F.col("rank")).alias("_position"),
        )
    )

    primary_block = F.floor(position / block_rows)
    last_block = F.floor((position + max_window - 1) / block_rows)
    blocks = indexed.withColumn(
        "_block", F.explode(F.sequence(primary_block, last_block))
    )
    return (
        with_moving_means(
            blocks,
            Window.partitionBy(key, "_block").orderBy(position),
            value_col,
            window_sizes,
        )
        .where((F.col("rank") == 1) & (F.col("_block") == primary_block))
        .drop("rank", "_position", "_block")
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Collapse each run of equal values into one row with ``first``, ``last`` and ``length``.

    ``df`` must have one row per key and date, so the date range bounds each window partition.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    changed = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(window))
    return (
        df.withColumn("_run", F.count_if(changed).over(window))
        .groupBy(*keys, "_run", value_col)
        .agg(
            F.min(date_col).alias("first"),
            F.max(date_col).alias("last"),
            F.count("*").alias("length"),
        )
        .drop("_run")
    )
