"""Detect benchmark contamination in training documents, tolerating word substitutions.

A *spaced seed* hashes only the words at a mask's 1 positions, so substitutions at its 0 positions
do not affect it (``spaced_seeds``). Documents and benchmark items are joined on their seeds, and
each hit is verified by comparing the surrounding words. Only native Spark expressions are used.

A seed is a *hot key* if many items share it, for example through a common instruction prefix. Its
hits are not verified item by item. Instead, both sides hash every combination of words that would
count as an overlap, and each hit is joined to a single *item set* of all items with that hash.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderscore.llm.documents import DOC_KEY_COLUMNS, document_key, wrap_rows
from wanderscore.llm.sieve import filter_possible_matches
from wanderscore.llm.spaced_seeds import (
    SPACED_SEEDS,
    SeedPlan,
    SpacedSeeds,
    mask_offsets,
)
from wanderscore.operators.joins import lookup_join
from wanderscore.sources.scratch import Workspace, materialize

# Overlaps with fewer matching words are more likely coincidence than contamination.
MIN_WORDS = 5

# Words are lowercased runs of letters and digits, so matching ignores punctuation and formatting.
_WORD = r"[\p{L}\p{M}\p{N}]+"

# Maximum join fan-out, in benchmark items per document row.
_CROWDED = 16

_HIT = [*DOC_KEY_COLUMNS, "doc_id", "position"]


class Overlaps(NamedTuple):
    """Overlaps between documents and benchmark items, grouped to avoid one row per pair.

    ``matches`` has one row per document (``DOC_KEY_COLUMNS``, ``doc_id``) and overlapping
    ``item_set``, with ``first_word``, the position of the first verified hit, and
    ``matched_words``, the match count of the best window. ``members`` maps each ``item_set`` to its
    ``item_id`` values; most sets contain a single item.
    """

    matches: DataFrame
    members: DataFrame


def find_overlaps(
    docs_df: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SPACED_SEEDS
) -> Overlaps:
    """Find overlaps between full documents and the ``benchmark`` (``item_id``, ``text``).

    Documents and items may be any length, including single-word items. Positions past the end of a
    text count as substitutions. Null texts and texts without words never match, and rows with the
    same ``item_id`` are treated as one item.

    Documents are scanned once and never shuffled. Their seeds first go through a fixed-size
    prefilter with no false negatives and few false positives, and each hit includes its context.
    """
    items_df = benchmark.select("item_id", _words()).where(F.size("words") > 0)
    items_df = items_df.withColumn(
        "span", F.least(F.size("words"), F.lit(seeds.window))
    )
    plan = SeedPlan(
        seeds, (span for (span,) in items_df.select("span").distinct().collect())
    )
    context = F.array(
        *(F.get("words", F.col("position") + offset) for offset in plan.context)
    )
    min_matches = F.lit([seeds.needed(span) for span in range(seeds.window + 1)])[
        F.col("span")
    ]
    singleton_set_id = F.xxhash64("item_id").alias("item_set")

    with Workspace() as workspace:
        index_df = workspace.materialize(
            _explode_seeds(items_df, plan)
            .where(_is_valid_item_seed(plan))
            .select("seed", "mask", "item_id", "span", context.alias("context"))
            .distinct()
        )
        doc_seeds_df = _explode_seeds(
            docs_df.select(*document_key(), "doc_id", _words()), plan
        )
        hits_df = filter_possible_matches(doc_seeds_df, index_df, "seed").select(
            *_HIT, "seed", "mask", context.alias("context")
        )

        verified_dfs, members_df = [], benchmark.select(singleton_set_id, "item_id")
        hot_seeds_df = (
            index_df.groupBy("seed")
            .count()
            .where(F.col("count") > _CROWDED)
            .select("seed")
        )
        if not hot_seeds_df.isEmpty():
            hits_df, hot_seeds_df = workspace.materialize(
                hits_df
            ), workspace.materialize(hot_seeds_df)
            hot_dfs = (
                lookup_join(df, hot_seeds_df, ["seed"], "left_semi")
                for df in (hits_df, index_df)
            )
            hot_matches_df, hot_members_df = _verify_by_hashing(
                *hot_dfs, plan, workspace
            )
            verified_dfs, members_df = [hot_matches_df], members_df.union(
                hot_members_df
            )
            index_df = lookup_join(index_df, hot_seeds_df, ["seed"], "left_anti")
        verified_dfs.append(
            hits_df.join(index_df.withColumnRenamed("context", "item_context"), "seed")
            .withColumn("matched", _max_window_matches("context", "item_context", plan))
            .where(F.col("matched") >= min_matches)
            .select(*_HIT, singleton_set_id, "matched")
        )
        matches_df = (
            reduce(DataFrame.union, verified_dfs)
            .groupBy(*DOC_KEY_COLUMNS, "doc_id", "item_set")
            .agg(
                F.min("position").alias("first_word"),
                F.max("matched").alias("matched_words"),
            )
        )
        return Overlaps(materialize(matches_df), materialize(members_df.distinct()))


def flag_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SPACED_SEEDS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``matched_words`` for each input row.

    ``n_items`` counts the items that overlap the text by at least ``min_words`` words, and any such
    item marks it as contaminated. ``matched_words`` is the best overlap, even below that threshold.

    Each row is evaluated on its own text, including duplicates and null or non-unique IDs. Empty
    input gives empty output, and an empty benchmark flags nothing. See ``find_overlaps``.
    """
    matches_df, members_df = find_overlaps(docs_df, benchmark, seeds)
    max_overlap_df = matches_df.groupBy(DOC_KEY_COLUMNS).agg(
        F.max("matched_words").alias("matched_words")
    )
    counts_df = _count_items(
        matches_df.where(F.col("matched_words") >= min_words), members_df
    )
    stats_df = materialize(max_overlap_df.join(counts_df, DOC_KEY_COLUMNS, "left"))
    return lookup_join(
        docs_df.select("doc_id", *document_key()), stats_df, DOC_KEY_COLUMNS
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("matched_words", F.lit(0)).alias("matched_words"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SPACED_SEEDS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag."""
    matches_df = find_overlaps(docs_df, benchmark, seeds).matches.where(
        F.col("matched_words") >= min_words
    )
    contaminated_df = materialize(matches_df.select(DOC_KEY_COLUMNS).distinct())
    return lookup_join(
        wrap_rows(docs_df, *document_key()),
        contaminated_df,
        DOC_KEY_COLUMNS,
        "left_anti",
    ).select("row.*")


def _words() -> Column:
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    return F.transform(words, lambda word: F.xxhash64(word)).alias("words")


def _explode_seeds(df: DataFrame, plan: SeedPlan) -> DataFrame:
    """Explode the hashed ``words`` into one ``seed`` row per ``position`` and ``mask``."""
    last_pos = F.size("words") - min(map(len, plan.masks))

    def hash_seed(mask_index: int, mask: str) -> Column:
        selected_words = (
            F.get("words", F.col("position") + offset) for offset in mask_offsets(mask)
        )
        return F.xxhash64(F.lit(mask_index), *selected_words)

    seeds = F.posexplode(
        F.array(*(hash_seed(*indexed_mask) for indexed_mask in enumerate(plan.masks)))
    )
    positions_df = df.withColumn(
        "position", F.explode(F.when(last_pos >= 0, F.sequence(F.lit(0), last_pos)))
    )
    return positions_df.select("*", seeds.alias("mask", "seed"))


def _is_valid_item_seed(plan: SeedPlan) -> Column:
    """Check that a seed is within its item's bounds and uses a mask defined for the item's span."""
    mask, span = F.col("mask"), F.col("span")
    end = F.col("position") + F.lit(list(map(len, plan.masks)))[mask]
    mask_conditions = (
        (span == length) & mask.isin(masks) for length, masks in plan.masks_of.items()
    )
    return (end <= F.size("words")) & reduce(operator.or_, mask_conditions)


def _max_window_matches(left_col: str, right_col: str, plan: SeedPlan) -> Column:
    """Return the maximum number of matching words in any window of two aligned contexts."""
    match_bits = (
        F.when(F.col(left_col)[pos] == F.col(right_col)[pos], 1 << pos)
        .otherwise(0)
        .cast("long")
        for pos in range(len(plan.context))
    )

    def get_max_bit_count(match_mask: Column) -> Column:
        windows = (
            F.shiftright(match_mask, start).bitwiseAND((1 << plan.window) - 1)
            for start in range(len(plan.context) - plan.window + 1)
        )
        return F.array_max(F.array(*map(F.bit_count, windows)))

    return F.transform(F.array(reduce(operator.add, match_bits)), get_max_bit_count)[0]


def _verify_by_hashing(
    hits_df: DataFrame, index_df: DataFrame, plan: SeedPlan, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the verified hits with their ``item_set`` and ``matched`` count, and the set members.

    A set's ID is a hash of its members, so all variants of a shared passage map to the same set.
    """
    variants_df = _explode_variants(index_df, plan).where(
        F.array_contains("spans", F.col("span"))
    )
    variants_df = workspace.materialize(
        variants_df.select("variant", "item_id").distinct()
    )
    set_id = F.bit_xor(F.xxhash64("item_id")).alias("item_set")
    sets_df = workspace.materialize(variants_df.groupBy("variant").agg(set_id))
    representatives_df = sets_df.groupBy("item_set").agg(
        F.min("variant").alias("variant")
    )

    matches_df = lookup_join(
        filter_possible_matches(_explode_variants(hits_df, plan), sets_df, "variant"),
        sets_df,
        ["variant"],
        "inner",
    )
    return (
        matches_df.select(*_HIT, "item_set", F.bit_count("pattern").alias("matched")),
        lookup_join(variants_df, representatives_df, ["variant"], "inner").select(
            "item_set", "item_id"
        ),
    )


def _explode_variants(seeds_df: DataFrame, plan: SeedPlan) -> DataFrame:
    """Explode each seed into one row per mask ``pattern``, hashing its words as ``variant``."""
    patterns_sql = ", ".join(
        f"struct({mask} AS anchor, {pattern}L AS pattern, array({str(spans)[1:-1]}) AS spans)"
        for mask, pattern, spans in plan.patterns
    )
    words_by_bit = {1 << pos: F.col("context")[pos] for pos in range(len(plan.context))}
    missing_bits = (
        F.when(word.isNull(), bit).otherwise(0) for bit, word in words_by_bit.items()
    )
    selected_words = (
        F.when(F.col("pattern").bitwiseAND(bit) != 0, word)
        for bit, word in words_by_bit.items()
    )
    return (
        seeds_df.withColumn("missing", reduce(operator.add, missing_bits))
        .select("*", F.inline(F.expr(f"array({patterns_sql})")))
        .where("anchor = mask AND pattern & missing = 0")
        .withColumn("variant", F.xxhash64("pattern", *selected_words))
    )


def _count_items(matches_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Count the distinct items across each document's matched sets as ``n_items``.

    The union of large sets is computed once per distinct combination (``blend``) and shared by all
    documents with that combination. Only small sets are expanded per document.
    """
    members_df = members_df.select("item_set", F.struct("item_id").alias("item"))
    large_sets_df = (
        members_df.groupBy("item_set")
        .count()
        .where(F.col("count") > _CROWDED)
        .select("item_set")
    )
    small_sets_df = lookup_join(members_df, large_sets_df, ["item_set"], "left_anti")
    doc_items_df = (
        matches_df.join(small_sets_df, "item_set")
        .select(*DOC_KEY_COLUMNS, "item")
        .distinct()
    )
    if large_sets_df.isEmpty():
        return doc_items_df.groupBy(DOC_KEY_COLUMNS).agg(F.count("*").alias("n_items"))

    combinations_df = materialize(
        lookup_join(matches_df, large_sets_df, ["item_set"], "left_semi")
        .groupBy(DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("item_set")).alias("sets"))
        .withColumn("blend", F.xxhash64("sets"))
    )
    exploded_df = combinations_df.dropDuplicates(["blend"]).select(
        "blend", F.explode("sets").alias("item_set")
    )
    unions_df = materialize(
        exploded_df.join(members_df, "item_set").select("blend", "item").distinct()
    )
    union_counts_df = lookup_join(
        combinations_df, unions_df.groupBy("blend").count(), ["blend"]
    ).select(*DOC_KEY_COLUMNS, "count")
    remaining_items_df = lookup_join(
        lookup_join(doc_items_df, combinations_df, DOC_KEY_COLUMNS),
        unions_df,
        ["blend", "item"],
        "left_anti",
    )
    counts_df = union_counts_df.union(
        remaining_items_df.groupBy(DOC_KEY_COLUMNS).count()
    )
    return counts_df.groupBy(DOC_KEY_COLUMNS).agg(F.sum("count").alias("n_items"))
