"""Stratified random sampling with an exact sample size per group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderscore.operators.joins import lookup_join
from wanderscore.sources.scratch import Workspace, materialize

_COPIES_PER_CHUNK = 10_000

# A group's cutoff hash falls outside its waitlist with probability below 2 * exp(-_CONFIDENCE).
_CONFIDENCE = 50.0


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size_fn: Callable[[Column], Column], seed: int
) -> DataFrame:
    """Sample ``size_fn(n_rows)`` rows per group without replacement, adding the group's ``n_rows``.

    The rows with the lowest hashes are selected. Each hash covers the seed, the row's values and
    its index among duplicates, so the sample is independent of file layout, file names,
    partitioning and task retries. ``df`` is scanned once, to count duplicates.

    Low hashes are accepted and high ones rejected outright. Only the waitlist between them, of size
    O(sqrt(n_rows)), is sorted (Meng, "Scalable Simple Random Sampling", ICML 2013).
    """
    row_counts = (
        df.na.drop(subset=keys).groupBy(df.columns).agg(F.count("*").alias("_copies"))
    )
    hashed = _explode_duplicates(materialize(row_counts)).select(
        *df.columns, F.xxhash64(F.lit(seed), *df.columns, "_copy").alias("_ticket")
    )

    n_rows = F.col("n_rows")
    row_hash = F.col("_ticket")
    fraction = size_fn(n_rows) / n_rows
    uniform = row_hash / 2.0**64 + 0.5
    gamma_high = _CONFIDENCE / n_rows
    gamma_low = 2 * _CONFIDENCE / 3 / n_rows
    is_candidate = uniform <= fraction + gamma_high + F.sqrt(
        gamma_high * (gamma_high + 2 * fraction)
    )
    is_accepted = (fraction >= 1) | (
        uniform < fraction + gamma_low - F.sqrt(gamma_low * (gamma_low + 3 * fraction))
    )
    waitlist = F.sort_array(
        F.collect_list(F.when(is_candidate & ~is_accepted, row_hash))
    )
    cutoff = F.get(
        waitlist, (size_fn(n_rows) - F.count_if(is_accepted) - 1).cast("int")
    ).alias("_last")

    with Workspace() as workspace:
        group_sizes = workspace.materialize(
            hashed.groupBy(*keys).agg(F.count("*").alias("n_rows"))
        )
        with_sizes = lookup_join(hashed, group_sizes, keys, "inner")
        cutoffs = materialize(with_sizes.groupBy(*keys, n_rows).agg(cutoff))
    is_sampled = is_accepted | (row_hash <= F.col("_last"))
    return (
        lookup_join(hashed, cutoffs, keys, "inner")
        .where(is_sampled)
        .select(*df.columns, n_rows)
    )


def _explode_duplicates(row_counts: DataFrame) -> DataFrame:
    """Expand counts into rows numbered by ``_copy``, splitting large counts to avoid skew."""
    copies = F.col("_copies")
    start = F.col("_first")
    chunk_size = F.lit(_COPIES_PER_CHUNK)
    extra_starts = F.explode(F.sequence(chunk_size + 1, copies, chunk_size))
    extra_chunks = row_counts.where(copies > chunk_size).withColumn(
        "_first", extra_starts
    )
    n_partitions = int(row_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = extra_chunks.repartition(n_partitions, *extra_chunks.columns)
    copy_id = F.explode(F.sequence(start, F.least(start + chunk_size - 1, copies)))
    return (
        row_counts.withColumn("_first", F.lit(1))
        .union(repartitioned)
        .withColumn("_copy", copy_id)
    )
