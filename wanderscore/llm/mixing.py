"""Mix sources to target weights by sampling whole documents.

Each source is repeated for as many full epochs as fit in its target. To fill the remaining word
budget, its documents are counted by exact length, a knapsack solver (``knapsack``) decides how many
of each length get an extra copy, and a seeded hash order within each length decides which ones.
Only the length histogram is gathered in a single task, and a source of ``n`` words has fewer than
``sqrt(2 n)`` distinct lengths. The plan holds one hash cutoff per source and length, so texts are
joined against it and never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderscore.llm.documents import WORD_PATTERN, make_row_udf, wrap_rows
from wanderscore.llm.knapsack import fit_counts
from wanderscore.operators.joins import lookup_join
from wanderscore.operators.numbering import number_rows
from wanderscore.sources.scratch import Workspace, materialize

_LENGTH_KEY = ["group", "size"]

# A (source, length) group with more documents than this is searched in about sqrt(count) buckets.
_CROWDED = 256


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: the budget as a fraction of all words, and the maximum copies per document."""

    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 42


DEFAULT_MIX_CONFIG = MixConfig()


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weight_index = ((F.col("number") - 1) % len(weight_cycle)).cast("int")
    return sources.select(
        "source", F.lit(list(map(float, weight_cycle)))[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each
    row. Sizes are in words. The budget is split in proportion to each ``source``'s ``weight`` in
    ``weights``. A target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources. The result is deterministic: row order and partitioning only
    affect which of several rows with the same id and text is selected, never how many.

    A null source is treated like any other. Sources without a positive weight get no budget, and
    duplicate weights are summed. Null texts and texts without words are never selected, and long
    texts are never truncated. Duplicate rows are separate documents. Empty input returns no rows.
    """
    doc_stats = materialize(docs.select("doc_id", *_sampling_columns(config)))
    return _with_copies(doc_stats, _cuts(doc_stats, weights, config)).select(
        "doc_id", "group.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Repeat each row of ``docs`` by the number of copies that ``plan_mix`` assigns to it."""
    with Workspace() as workspace:
        cutoffs = _cuts(
            workspace.materialize(docs.select(_sampling_columns(config))),
            weights,
            config,
        )
    planned = _with_copies(wrap_rows(docs, *_sampling_columns(config)), cutoffs)
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return the source (in a struct, for null-safe joins), word count and seeded sampling hash."""
    return [
        F.struct("source").alias("group"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("ticket"),
    ]


def _with_copies(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``copies``: the number of full epochs, plus one for rows within their length's cutoff.

    Duplicate rows share a hash. When a cutoff selects only some of them, they are numbered using
    range partitions to avoid skew: even a third of all rows stays spread over as many tasks as it
    came from.
    """
    joined = lookup_join(df, cutoffs, _LENGTH_KEY)
    ranked = joined.withColumn("rank", F.lit(1))
    needs_tiebreak = F.col("n_taken") < F.col("n_tied")
    if not cutoffs.where(needs_tiebreak).isEmpty():
        is_tied = needs_tiebreak & F.col("ticket").eqNullSafe(F.col("last_ticket"))
        tied = joined.where(is_tied).withColumn("part", F.spark_partition_id())
        numbered = number_rows(tied, ["part"], "rank", within=_LENGTH_KEY).drop("part")
        ranked = ranked.where(~is_tied).unionByName(numbered)

    has_extra_copy = (F.col("ticket") <= F.col("last_ticket")) & (
        F.col("rank") <= F.col("n_taken")
    )
    copies = F.col("epochs") + F.when(has_extra_copy, 1).otherwise(0)
    return ranked.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))


def _cuts(doc_stats: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``epochs`` and the extra-copy hash cutoff, ``last_ticket``, per source and length.

    Of the ``n_tied`` rows with that hash, ``n_taken`` get an extra copy. Row counts per hash bucket
    identify the bucket containing the cutoff, so only the hashes in that bucket are sorted.
    """
    n_buckets = F.when(F.col("count") > _CROWDED, F.ceil(F.sqrt("count"))).otherwise(0)
    bucket_id = F.floor(F.col("ticket") / 2.0**64 * n_buckets)
    with Workspace() as workspace:
        length_counts = workspace.materialize(doc_stats.groupBy(_LENGTH_KEY).count())
        targets = _compute_source_targets(length_counts, weights, config, workspace)
        quotas = workspace.materialize(
            _allocate_extra_documents(length_counts, targets, config)
        )
        bucketed = lookup_join(doc_stats, quotas, _LENGTH_KEY).withColumn(
            "slice", bucket_id
        )
        cutoff_buckets = workspace.materialize(_find_quota_cutoffs(bucketed, "slice"))
        candidates = lookup_join(
            bucketed.drop("extra", "count"),
            cutoff_buckets,
            [*_LENGTH_KEY, "slice"],
            "inner",
        )
        cutoffs = _find_quota_cutoffs(candidates, "ticket").withColumnsRenamed(
            {"ticket": "last_ticket", "count": "n_tied", "extra": "n_taken"}
        )
        return materialize(
            quotas.drop("extra", "count").join(cutoffs, _LENGTH_KEY, "left")
        )


def _find_quota_cutoffs(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which the cumulative row count reaches the quota ``extra``.

    Per source and length, returns that value, its row ``count``, and as ``extra`` the quota
    remaining after all smaller values.
    """
    preceding_count = F.sum("count").over(
        Window.partitionBy(_LENGTH_KEY).orderBy(order_col)
    ) - F.col("count")
    return (
        df.groupBy(*_LENGTH_KEY, "extra", order_col)
        .count()
        .withColumn("extra", F.col("extra") - preceding_count)
        .where(F.col("extra").between(1, F.col("count")))
    )


def _compute_source_targets(
    length_counts: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    workspace: Workspace,
) -> DataFrame:
    """Compute ``source_size`` and ``target`` for each source.

    Uses water-filling: the words per unit of weight are increased until the uncapped sources absorb
    the budget left by the capped ones. Each iteration scans the sources once and collects one row.
    """
    sizes = length_counts.groupBy("group").agg(
        F.sum(F.expr("size * count")).alias("source_size")
    )
    source_weights = weights.groupBy(F.struct("source").alias("group")).agg(
        F.sum("weight").alias("weight")
    )
    sources = workspace.materialize(sizes.join(source_weights, "group", "left"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    max_words = F.col("source_size") * config.max_epochs

    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_budget = F.sum("source_size") * config.budget_share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_words_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(max_words.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _allocate_extra_documents(
    length_counts: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute full ``epochs`` and the ``extra`` quota out of ``count``, per source and size."""
    histograms = length_counts.groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("size", "count"))).alias("histogram")
    )
    target_words = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    remaining_words = target_words % source_size
    fit_udf = make_row_udf(partial(_fit_source, seed=config.seed), "array<long>")
    allocations = histograms.join(targets, "group").withColumns(
        {
            "epochs": ((target_words - remaining_words) / source_size).cast("int"),
            "size": F.col("histogram.size"),
            "count": F.col("histogram.count"),
            "extra": fit_udf(
                "histogram.size",
                "histogram.count",
                remaining_words,
                F.xxhash64("group"),
            ),
        }
    )
    by_size = F.inline(F.arrays_zip("size", "count", "extra"))
    return allocations.select("group", "source_size", "target", "epochs", by_size)


def _fit_source(
    sizes: list[int], counts: list[int], budget: int, source_hash: int, seed: int
) -> np.ndarray:
    lengths = np.array(sizes, np.int64)
    nonempty_counts = np.where(lengths > 0, counts, 0)
    rng = np.random.default_rng([seed % 2**64, source_hash % 2**64])
    return fit_counts(np.maximum(lengths, 1), nonempty_counts, budget, rng)
