"""Document quality rules with adaptive thresholds per language and source.

A fixed cutoff tuned for English prose rejects ordinary German. Instead, each ratio is summarized
in a quantile sketch per group, and a document fails if it lies far outside its group's
interquartile range (IQR). Unlike a percentile cutoff, IQR fences drop nothing from a clean group.

No fence uses a hard-coded threshold. When a ratio is mostly zero, its IQR is zero, so the spread
is derived from the quartiles of its nonzero values instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderscore.llm.documents import wrap_rows
from wanderscore.llm.quantile_sketch import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    sketch,
)
from wanderscore.llm.text_statistics import RATIOS, ratio, text_counts
from wanderscore.operators.joins import lookup_join
from wanderscore.sources.scratch import materialize


@dataclass(frozen=True)
class OutlierRule:
    """Outlier rule for one of ``text_statistics.RATIOS``, with ``spreads`` as the IQR multiplier.

    Low values fail only if ``two_sided`` is set. With ``rare_is_suspect``, nonzero values widen the
    bounds only in proportion to their frequency in the group, since the few texts that have them
    may be the low-quality ones. A text then still passes if its excess is within sampling noise,
    such as a single stray symbol.
    """

    ratio: str
    spreads: float = 6.0
    two_sided: bool = False
    rare_is_suspect: bool = False


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the outlier rules and the two base rules.

    Group thresholds are smoothed toward language thresholds, which are in turn smoothed toward
    corpus thresholds. The parent scope acts as a prior with the weight of ``prior_size`` documents.
    """

    groups: Sequence[str] = ("lang", "source")
    fences: Sequence[OutlierRule] = (
        OutlierRule("mean_word_length", two_sided=True),
        OutlierRule("symbols_per_word", spreads=3.0, rare_is_suspect=True),
        OutlierRule("dup_line_share"),
        OutlierRule("repeat_word_share"),
        OutlierRule("capital_share", rare_is_suspect=True),
    )
    prior_size: int = 10
    min_words: int = 50
    max_repeat_percent: int = 50


QUALITY_RULES = QualityRules()

# Number of standard deviations of a count to treat as sampling noise.
_CHANCE = 2


def evaluate_quality(docs: DataFrame, rules: QualityRules = QUALITY_RULES) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``failed_fences`` and ``kept`` per row.

    Texts that fail the base rules, including null or blank texts, do not affect the thresholds.
    Long texts are not truncated. A null language or source forms its own group. Duplicate rows are
    counted and evaluated individually, and empty input gives empty output. Bounds are inclusive.
    """
    metrics_df = materialize(docs.select("doc_id", *_metric_columns(rules)))
    evaluated_df = _with_verdicts(metrics_df, rules)
    return evaluated_df.select(
        "doc_id", "counts.*", "base_failed", "failed_fences", "kept"
    )


def drop_failing_documents(
    docs: DataFrame, rules: QualityRules = QUALITY_RULES
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``."""
    return (
        _with_verdicts(wrap_rows(docs, *_metric_columns(rules)), rules)
        .where("kept")
        .select("row.*")
    )


def _metric_columns(rules: QualityRules) -> list[Column]:
    group = F.array(*(F.col(name).cast("string") for name in rules.groups))
    return [group.alias("group"), text_counts().alias("counts")]


def _with_verdicts(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    thresholds = materialize(
        compute_thresholds(materialize(build_ratio_sketches(metrics_df, rules)), rules)
    )
    counts = F.col("counts")
    base_failed = _fails_base_rules(rules)

    def name_if_failed(fence: OutlierRule) -> Column:
        value = ratio(fence.ratio, counts)
        if fence.rare_is_suspect:
            occurrences = counts[RATIOS[fence.ratio][0]]
            value *= F.greatest(
                1 - F.try_divide(F.lit(_CHANCE), F.sqrt(occurrences)), F.lit(0.0)
            )
        bounds = F.col(fence.ratio)
        return F.when(~value.between(bounds["low"], bounds["high"]), fence.ratio)

    failed_fences = F.array_compact(F.array(*map(name_if_failed, rules.fences)))
    passes_rules = F.when(base_failed, False).otherwise(F.size(failed_fences) == 0)
    return lookup_join(metrics_df, thresholds, ["group"]).withColumns(
        {
            "base_failed": base_failed,
            "failed_fences": failed_fences,
            "kept": passes_rules,
        }
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = F.col("counts.n_words")
    n_repeats = F.col("counts.n_repeat_words")
    return (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )


def build_ratio_sketches(
    metrics_df: DataFrame, rules: QualityRules = QUALITY_RULES
) -> DataFrame:
    """Build a sketch per ``group`` and ``ratio`` from the ``group`` and ``counts`` columns."""
    ratio_structs = [
        F.struct(
            F.lit(fence.ratio).alias("ratio"),
            ratio(fence.ratio, F.col("counts")).alias("value"),
        )
        for fence in rules.fences
    ]
    ratios_df = metrics_df.where(~_fails_base_rules(rules)).select(
        "group", F.inline(F.array(*ratio_structs))
    )
    return sketch(ratios_df, ["group", "ratio"], "value")


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QUALITY_RULES
) -> DataFrame:
    """Compute a struct of ``low`` and ``high`` thresholds for each ``group`` and outlier rule.

    ``sketches`` may be a union of several batches. They are merged at every *scope*: corpus,
    language and group. The smaller a group, the more weight its parent scopes receive.
    """
    scopes = [F.slice("group", 1, depth) for depth in range(len(rules.groups) + 1)]
    scoped = sketches.withColumn("scope", F.explode(F.array(*scopes)))
    keys = ["scope", "ratio"]
    merged = merge(scoped, keys)
    quartiles = estimate_quantiles(merged, keys, {"lower": 0.25, "upper": 0.75})
    nonzero_quartiles = estimate_quantiles(
        merged.where("bin IS NOT NULL"), keys, {"small": 0.25, "large": 0.75}
    )
    scope_bounds = (
        quartiles.join(
            nonzero_quartiles.withColumnRenamed("count", "n_nonzero"), keys, "left"
        )
        .groupBy("scope")
        .agg(F.max("count").alias("count"), *map(_outlier_bounds, rules.fences))
    )

    def smooth_bound(name: str, side: str) -> Column:
        def blend_with_prior(prior: Column, scope: Column) -> Column:
            weight = scope["count"] / (scope["count"] + rules.prior_size)
            return F.coalesce(
                prior + weight * (scope[name][side] - prior), scope[name][side]
            )

        return F.aggregate(
            "scopes", F.lit(None).cast("double"), blend_with_prior
        ).alias(side)

    ratio_names = [fence.ratio for fence in rules.fences]
    scopes_by_depth = F.sort_array(
        F.collect_list(F.struct(F.size("scope"), "count", *ratio_names))
    )
    threshold_cols = (
        F.struct(smooth_bound(name, "low"), smooth_bound(name, "high")).alias(name)
        for name in ratio_names
    )
    return (
        lookup_join(
            scoped.select("group", "scope").distinct(), scope_bounds, ["scope"], "inner"
        )
        .groupBy("group")
        .agg(scopes_by_depth.alias("scopes"))
        .select("group", *threshold_cols)
    )


def _outlier_bounds(fence: OutlierRule) -> Column:
    """Compute a scope's unsmoothed bounds for a rule, widening quartiles by the sketch error."""
    lower = F.col("lower") / (1 + RELATIVE_ERROR)
    upper = F.col("upper") / (1 - RELATIVE_ERROR)
    nonzero_share = F.col("n_nonzero") / F.col("count")
    fallback_spread = (
        nonzero_share * F.col("small") if fence.rare_is_suspect else F.col("large")
    )
    margin = fence.spreads * (
        upper - lower + F.zeroifnull((1 - nonzero_share) * fallback_spread)
    )
    low = lower - margin if fence.two_sided else F.lit(0.0)
    bounds = F.struct(low.alias("low"), (upper + margin).alias("high"))
    return F.max(F.when(F.col("ratio") == fence.ratio, bounds)).alias(fence.ratio)
