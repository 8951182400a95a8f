"""A sort-merge range join that matches keys to their prefixes.

In byte order, the keys that start with a prefix form an interval, and any two such intervals are
either nested or disjoint. A single sweep over the sorted keys and interval endpoints can therefore
push a prefix at its interval's start, pop it at the end, and read each key's prefixes off the stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# These bytes never occur in valid UTF-8, so they sort after every continuation of a prefix.
SEPARATOR = b"\xfe"
_UPPER_BOUND_SENTINEL = b"\xff"

_PUSH, _READ, _POP = 1, 0, -1
_SAMPLES_PER_RANGE = 20
_MAX_RANGES = 10_000
_BOUNDARY_BYTES = 256


def with_matching_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack``: every ``prefix`` that a row's binary ``key`` starts with, shortest first.

    The sweep is partitioned into ranges with roughly equal key counts, and each interval is
    replicated to every range it overlaps, so neither side is broadcast or collected. Keys should be
    distinct. ``df`` is scanned three times.
    """
    boundaries = _compute_range_boundaries(df)
    lower_bound = F.col("prefix").cast("binary")
    upper_bound = F.concat(lower_bound, F.lit(_UPPER_BOUND_SENTINEL))
    overlapping_ranges = F.sequence(
        _find_range_index(lower_bound, boundaries),
        _find_range_index(upper_bound, boundaries),
    )
    endpoints = F.array(
        F.struct(lower_bound.alias("key"), F.lit(_PUSH).alias("step")),
        F.struct(upper_bound.alias("key"), F.lit(_POP).alias("step")),
    )
    prefix_events = (
        prefixes.select("prefix")
        .distinct()
        .withColumn("range", F.explode(overlapping_ranges))
        .select("prefix", "range", F.inline(endpoints))
    )
    read_events = df.withColumns(
        {"range": _find_range_index(F.col("key"), boundaries), "step": F.lit(_READ)}
    )

    sweep_window = Window.partitionBy("range").orderBy("key", F.desc("step"))
    sweep_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = F.sum("step").over(sweep_window).cast("int")
    (max_depth,) = (
        prefix_events.select(depth.alias("depth")).agg(F.max("depth")).first()
    )

    def get_prefix_at_level(level: int) -> Column:
        """Return the prefix most recently pushed to this level of the stack."""
        is_push_at_level = (F.col("step") == _PUSH) & (F.col("depth") == level)
        return F.last(F.when(is_push_at_level, F.col("prefix")), ignorenulls=True).over(
            sweep_window
        )

    stack_slots = F.array(
        *(get_prefix_at_level(level + 1) for level in range(max_depth or 1))
    )
    return (
        read_events.unionByName(prefix_events, allowMissingColumns=True)
        .withColumn("depth", depth)
        .withColumn("stack", F.slice(stack_slots, 1, F.col("depth")))
        .where(F.col("step") == _READ)
        .select(*df.columns, "stack")
    )


def _compute_range_boundaries(df: DataFrame) -> list[bytes]:
    """Sample boundaries for evenly sized ranges. They affect load balance, never the result."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = _SAMPLES_PER_RANGE * min(4 * n_partitions, _MAX_RANGES)
    sampled = df.where(F.pmod(F.xxhash64("key"), df.count() // sample_size + 1) == 0)
    truncated_keys = sampled.select(F.substring("key", 1, _BOUNDARY_BYTES)).limit(
        2 * sample_size
    )
    sorted_keys = sorted({bytes(key) for (key,) in truncated_keys.collect()})
    return sorted_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _find_range_index(key: Column, boundaries: list[bytes]) -> Column:
    """Count the boundaries less than or equal to ``key`` using binary search."""
    if not boundaries:
        return F.least(F.length(key), F.lit(0))
    boundary_array = F.expr(
        f"""array({", ".join(f"X'{boundary.hex()}'" for boundary in boundaries)})"""
    )
    strides = F.lit(
        [2**exponent for exponent in reversed(range(len(boundaries).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
