"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

Two fingerprints *match* if their Hamming distance is at most ``d``. When split into ``d // 2 + 1``
segments, matching fingerprints have a segment that differs in at most one bit, and is identical
once that bit is a wildcard. An equi-join on these variants therefore has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderscore.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    make_row_udf,
    encode_utf8,
    wrap_rows,
)
from wanderscore.llm.sieve import filter_possible_matches, exclude_possible_matches
from wanderscore.operators.graphs import connected_components
from wanderscore.operators.joins import lookup_join
from wanderscore.sources.scratch import Workspace, materialize

BITS = 64
_HASH_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long, by strict bitwise majority of its XXH64 shingle hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank text has a fingerprint of zero.
    """
    return make_row_udf(partial(_simhash, shingle_words=shingle_words), "long")(
        encode_utf8(text)
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum id in the row's connected component, and is null only if all ids
    in the component are null. Texts without words are matched like any others, and long texts are
    not truncated. Duplicate rows are preserved, and empty input gives empty output.
    """
    return _with_representatives(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group: the one with the minimum id.

    A bitmap prefilter lets most retained rows skip the shuffle. Full rows are aggregated only
    when the retained document itself has duplicate rows.
    """
    is_representative = (F.col("doc") == F.col("leader.doc")) & (
        F.col("tie") == F.col("leader.tie")
    )
    grouped = _with_representatives(docs, shingle_words, max_distance).groupBy(
        *DOC_KEY_COLUMNS, is_representative.alias("leads")
    )
    duplicate_keys = materialize(grouped.count().where("NOT leads OR count > 1"))
    keyed_docs = wrap_rows(docs, *document_key())
    repeated_representatives = duplicate_keys.where("leads")
    candidates = filter_possible_matches(keyed_docs, duplicate_keys, "tie")
    deduplicated = exclude_possible_matches(
        keyed_docs, duplicate_keys, "tie"
    ).unionByName(lookup_join(candidates, duplicate_keys, DOC_KEY_COLUMNS, "left_anti"))
    if not repeated_representatives.isEmpty():
        # For rows with the same id and text, hash the other columns as a deterministic tiebreaker.
        selected_row = F.min_by(
            "row", F.xxhash64(F.to_json(F.col("row").dropFields("text")))
        ).alias("row")
        deduplicated = deduplicated.unionByName(
            lookup_join(
                candidates, repeated_representatives, DOC_KEY_COLUMNS, "left_semi"
            )
            .groupBy(DOC_KEY_COLUMNS)
            .agg(selected_row)
        )
    return deduplicated.select("row.*")


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_size: int = 1024
) -> DataFrame:
    """Label each distinct ``fingerprint`` that has a match with its connected ``component``.

    A component is identified by its minimum fingerprint. Candidates are verified per bucket, and
    each bucket emits a spanning forest instead of all matching pairs. Buckets with more than
    ``max_bucket_size`` fingerprints are split without losing matches.
    """
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"max_distance must lie between 0 and {BITS // 4 - 1}")
    bit_ranges = _even_cuts(BITS, max_distance // 2 + 1)

    with Workspace() as workspace:
        members = workspace.materialize(_generate_candidates(fingerprints, bit_ranges))
        free_bits = BITS - min(high - low for low, high in bit_ranges)
        levels = _split_oversized_buckets(
            members, free_bits, max_distance, max_bucket_size, workspace
        )
        buckets = (
            reduce(DataFrame.unionByName, levels)
            .groupBy("bucket")
            .agg(F.collect_list("fingerprint").alias("member"))
        )
        components = connected_components(
            _build_verified_edges(buckets, max_distance), "member", "least"
        )
    return components.withColumnRenamed("node", "fingerprint")


def _build_verified_edges(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Build edges from each ``member`` to ``least``, the minimum reachable within its bucket.

    Only verified matches are followed, and self-loops are dropped. Most buckets contain two
    fingerprints and are verified without a Python UDF.
    """
    size = F.size("member")
    distance = F.bit_count(F.col("member").bitwiseXOR(F.col("least")))
    pair_edges = (
        buckets.where(size == 2)
        .select(
            F.array_max("member").alias("member"), F.array_min("member").alias("least")
        )
        .where(distance <= max_distance)
    )
    min_reachable_udf = make_row_udf(
        partial(_min_reachable_fingerprints, max_distance=max_distance), "array<long>"
    )
    large_bucket_edges = (
        buckets.where(size > 2)
        .withColumn("least", min_reachable_udf("member"))
        .select(F.inline(F.arrays_zip("member", "least")))
    )
    return pair_edges.unionByName(large_bucket_edges).where(
        F.col("member") != F.col("least")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its group's first document as ``leader``.

    Identical fingerprints are deduplicated before the search. The joined tables can have up to
    one row per document, so they use sort-merge joins and are never broadcast.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(docs.select("doc_id", *document_key(), fingerprint_col))
    first_docs = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
        )
    )
    components = find_fingerprint_components(
        first_docs.select("fingerprint"), max_distance
    )
    with_components = first_docs.join(
        components.hint("merge"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = with_components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    representative_lookup = lookup_join(
        with_components, representatives.hint("merge"), ["component"]
    )
    return lookup_join(
        hashed_docs, representative_lookup.hint("merge"), ["fingerprint"]
    )


def _generate_candidates(
    fingerprints: DataFrame, bit_ranges: list[tuple[int, int]]
) -> DataFrame:
    """Return rows of ``bucket``, ``fingerprint`` and ``rest`` (bits outside the bucket's segment).

    Variants are indexed per distinct segment value, not per fingerprint. At most two values can
    share a variant (wildcard bit clear and set), so the join has no hot keys.

    Both joins are hinted as sort-merge joins. Spark estimates the size of exploded rows from their
    source files, and would otherwise broadcast dozens of rows per fingerprint.
    """
    bits = F.col("fingerprint")
    segments = [
        F.struct(
            F.lit(low).alias("low"),
            F.lit(high).alias("high"),
            _mask_bit_range(bits, low, high).alias("value"),
            _remove_bit_range(bits, low, high).alias("rest"),
        )
        for low, high in bit_ranges
    ]
    segmented = fingerprints.select("fingerprint", F.inline(F.array(*segments)))
    value_counts = segmented.groupBy("low", "high", "value").count()

    bit_mask = F.expr("shiftleft(1L, wildcard)")
    wildcards = F.explode(F.sequence("low", F.col("high") - 1)).alias("wildcard")
    variants = value_counts.select("low", "value", wildcards).select(
        "low",
        "wildcard",
        F.col("value").bitwiseOR(bit_mask).alias("variant"),
        (F.col("value").bitwiseAND(bit_mask) != 0).alias("is_set"),
    )
    signature_cols = ["low", "wildcard", "variant"]
    unset_variants = variants.where("NOT is_set").hint("merge")
    shared_variants = variants.where("is_set").join(
        unset_variants, signature_cols, "left_semi"
    )

    both_values = F.explode(
        F.array("variant", F.col("variant").bitwiseXOR(bit_mask))
    ).alias("value")
    one_bit_matches = shared_variants.select(
        "low", both_values, F.xxhash64(*signature_cols).alias("bucket")
    )
    exact_matches = value_counts.where(F.col("count") > 1).select(
        "low", "value", F.xxhash64("low", "value").alias("bucket")
    )
    buckets = (
        one_bit_matches.unionByName(exact_matches)
        .groupBy("low", "value")
        .agg(F.collect_list("bucket").alias("buckets"))
    )
    return lookup_join(
        segmented, buckets.hint("merge"), ["low", "value"], "inner"
    ).select(F.explode("buckets").alias("bucket"), "fingerprint", "rest")


def _split_oversized_buckets(
    members: DataFrame,
    free_bits: int,
    max_distance: int,
    max_bucket_size: int,
    workspace: Workspace,
) -> Iterator[DataFrame]:
    """Yield the members of buckets small enough to verify, repeatedly splitting oversized ones.

    When the free bits are split into ``max_distance + 1`` blocks, matching members share at least
    one, so an oversized bucket is replaced by one bucket per block and value. Once few free bits
    remain, the bucket size is inherently bounded.
    """
    while free_bits > max_distance:
        oversized_buckets = workspace.materialize(
            members.groupBy("bucket").count().where(f"count > {max_bucket_size}")
        )
        if oversized_buckets.isEmpty():
            break
        yield lookup_join(members, oversized_buckets, ["bucket"], "left_anti")

        bit_ranges = _even_cuts(free_bits, max_distance + 1)
        remaining_bits = F.col("rest")
        blocks = [
            F.struct(
                F.xxhash64(
                    "bucket", F.lit(low), _mask_bit_range(remaining_bits, low, high)
                ).alias("bucket"),
                _remove_bit_range(remaining_bits, low, high).alias("rest"),
            )
            for low, high in bit_ranges
        ]
        members_to_split = lookup_join(
            members, oversized_buckets, ["bucket"], "left_semi"
        )
        members = workspace.materialize(
            members_to_split.select("fingerprint", F.inline(F.array(*blocks)))
        )
        free_bits -= min(high - low for low, high in bit_ranges)
    yield members


def _even_cuts(n_bits: int, n_parts: int) -> list[tuple[int, int]]:
    return list(pairwise(n_bits * part // n_parts for part in range(n_parts + 1)))


def _mask_bit_range(value: Column, low: int, high: int) -> Column:
    """Clear all bits of ``value`` outside the range ``[low, high)``."""
    mask = (1 << high) - (1 << low)
    return value.bitwiseAND(
        F.lit(mask - (1 << BITS) if high == BITS else mask).cast("long")
    )


def _remove_bit_range(value: Column, low: int, high: int) -> Column:
    """Remove bits ``[low, high)`` from ``value`` and shift the higher bits down."""
    low_bits = _mask_bit_range(value, 0, low)
    if high == BITS:
        return low_bits
    return low_bits.bitwiseOR(F.shiftleft(F.shiftrightunsigned(value, high), low))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _min_reachable_fingerprints(bucket: list[int], max_distance: int) -> np.ndarray:
    """Return the minimum fingerprint in each member's connected component within the bucket."""
    members, inverse_indices = np.unique(
        np.array(bucket, np.int64), return_inverse=True
    )
    bits = members.view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(members))
    while True:
        new_labels = np.where(adjacency, labels, len(members)).min(axis=1)
        if np.array_equal(new_labels, labels):
            return members[labels][inverse_indices]
        labels = new_labels[new_labels]
