"""Build a prefix trie of conversation turns and compute the savings from prefix sharing.

Each conversation is encoded as a *path*, the concatenated digests of its turns. Sorting the paths
makes every subtree contiguous, so Spark's range partitioning splits the trie into balanced
*shards*, even if a third of all conversations share a prefix or are identical. Each shard is encoded
as balanced parentheses (``parentheses``), and its subtree statistics are computed from rank queries
and prefix sums.

Only a shard's *spines*, the nodes on its first and last path, can span multiple shards. Their
partial rows are merged by aggregation; all other nodes are fully computed within their shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderscore.llm.conversations import fill_null_turns
from wanderscore.llm.documents import (
    WORD_PATTERN,
    chunk_batches,
    concat_ranges,
    prefix_sums,
)
from wanderscore.llm.parentheses import BalancedParenthesesTree
from wanderscore.operators.joins import lookup_join
from wanderscore.sources.scratch import Workspace, materialize

_DIGEST_BYTES = 16
_DIGEST_DTYPE = np.dtype(f"V{_DIGEST_BYTES}")

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = (
    "node",
    "parent",
    "conv_id",
    "parent_conv_id",
    "depth",
    "n_tokens",
    *_SUM_COLUMNS,
)
_PARTIAL_NODE_SCHEMA = """shard long, on_spine boolean, node binary, parent binary, conv_id long,
    parent_on_spine boolean, parent_conv_id long, depth long, n_tokens long, n_convs long,
    n_children long, n_leaves long, saved_tokens long, conv_ids array<long>"""


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, and the ``endings`` that map conversations to their terminal nodes.

    ``nodes`` has one row per distinct prefix of turns, including the empty prefix:

    - ``node``, a deterministic digest of the prefix, and ``parent``, the parent's digest;
    - ``depth`` in turns, and ``n_tokens``, the word count of the last turn;
    - ``n_convs``, the number of conversations with this prefix, their minimum ``conv_id``, and the
      ``parent_conv_id``;
    - ``n_children``, and ``n_leaves``, the number of leaves in the subtree;
    - ``saved_tokens``, the words saved in the subtree by processing each node only once.

    ``endings`` lists the ``conv_ids`` that end at each ``node`` in ascending order, nulls last. Long
    lists are split across multiple rows, ordered by ``shard``.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(conversations: DataFrame, shard_turns: int = 2**16) -> PrefixTrie:
    """Build a trie from rows of ``conv_id`` and ``turns``, as returned by ``collect_turns``.

    Turns are compared by 128-bit digests of their role and full text, regardless of length. A null
    role or text is treated as empty, and a conversation without turns ends at the root. Every row
    counts as a conversation, including duplicate rows and ids. A node's minimum id is null only if
    all of its ids are null. Empty input produces no nodes, not even a root.

    ``shard_turns`` limits how much a task holds in memory and does not affect the result.
    """
    encode = partial(_encode_shards, shard_bytes=shard_turns * _DIGEST_BYTES)
    with Workspace() as workspace:
        paths = workspace.materialize(_build_paths(conversations))
        sorted_paths = paths.orderBy("path", F.asc_nulls_last("conv_id"))
        partial_nodes = materialize(
            sorted_paths.mapInArrow(encode, _PARTIAL_NODE_SCHEMA)
        )
    spine_nodes = materialize(_merge_spines(partial_nodes.where("on_spine")))

    non_spine_nodes = partial_nodes.where("NOT on_spine")
    spines_and_children = spine_nodes.unionByName(
        non_spine_nodes.where("parent_on_spine").select(spine_nodes.columns)
    )
    parents = spine_nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    nodes = lookup_join(spines_and_children, parents, ["parent"]).select(*_NODE_COLUMNS)
    return PrefixTrie(
        nodes.unionByName(
            non_spine_nodes.where("NOT parent_on_spine").select(*_NODE_COLUMNS)
        ),
        partial_nodes.where(F.size("conv_ids") > 0).select("node", "shard", "conv_ids"),
    )


def _build_paths(conversations: DataFrame) -> DataFrame:
    """Return each ``conv_id`` with its ``path`` and per-turn ``n_tokens``."""

    def hash_turn(turn: Column) -> Column:
        serialized = F.concat_ws(
            ":", F.octet_length(turn["role"]), turn["role"], turn["text"]
        )
        return F.substring(F.sha2(serialized, 256), 1, 2 * _DIGEST_BYTES)

    def count_words(turn: Column) -> Column:
        return F.regexp_count(turn["text"], F.lit(WORD_PATTERN)).cast("long")

    return conversations.select(
        F.col("conv_id").cast("long"),
        F.unhex(F.array_join(F.transform(fill_null_turns(), hash_turn), "")).alias(
            "path"
        ),
        F.transform(fill_null_turns(), count_words).alias("n_tokens"),
    )


def _merge_spines(partial_nodes: DataFrame) -> DataFrame:
    """Merge partial rows from consecutive shards into one row per spine node.

    Adjacent shards share a path starting at the root. The later shard double-counts each edge of
    that path as a child and its words as processed, so both are corrected. If the path ends in a
    leaf of the earlier shard, the later shard determines whether it is a leaf of the full trie.
    """
    shard_ranges = partial_nodes.groupBy("node").agg(
        F.min("shard").alias("from"), F.max("shard").alias("to")
    )
    in_previous_shard = F.col("shard") > F.col("from")
    in_next_shard = F.col("shard") < F.col("to")
    bottom_up_window = Window.partitionBy("shard").orderBy(F.desc("depth"))

    def sum_over_shared_path(is_shared: Column, value: Column) -> Column:
        return F.when(
            is_shared, F.sum(F.when(is_shared, value)).over(bottom_up_window)
        ).otherwise(0)

    duplicate_children = (sum_over_shared_path(in_previous_shard, F.lit(1)) > 1).cast(
        "long"
    )
    deferred_leaves = sum_over_shared_path(
        in_next_shard, (F.col("n_children") == 0).cast("long")
    )
    duplicate_tokens = sum_over_shared_path(in_previous_shard, F.col("n_tokens"))
    adjusted_counts = {
        "n_children": F.col("n_children") - duplicate_children,
        "n_leaves": F.col("n_leaves") - deferred_leaves,
        "saved_tokens": F.col("saved_tokens") + duplicate_tokens,
    }
    return (
        lookup_join(partial_nodes, shard_ranges, ["node"], "inner")
        .withColumns(adjusted_counts)
        .groupBy("node", "parent", "depth", "n_tokens")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )


def _encode_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, paths in enumerate(
        chunk_batches(batches, "path", shard_bytes), first_shard_id
    ):
        yield _build_shard_nodes(paths, shard_id)


def _build_shard_nodes(paths: pa.RecordBatch, shard_id: int) -> pa.RecordBatch:
    """Build the trie nodes for one shard of sorted paths, in preorder."""
    lengths = pc.list_value_length(paths["n_tokens"]).to_numpy().astype(np.int64)
    turn_digests = np.frombuffer(b"".join(paths["path"].to_pylist()), _DIGEST_DTYPE)
    shared_lengths = _common_prefix_lengths(turn_digests, lengths)
    new_turn_indices = concat_ranges(
        prefix_sums(lengths)[:-1] + shared_lengths, lengths - shared_lengths
    )
    n_tokens = np.append(0, paths["n_tokens"].flatten().to_numpy()[new_turn_indices])

    # Each path opens a parenthesis per new node, then closes those not shared with the next path.
    run_lengths = np.column_stack(
        [lengths - shared_lengths, lengths - np.append(shared_lengths[1:], 0)]
    ).ravel()
    is_open = np.concatenate(
        [[True], np.repeat(np.tile([True, False], len(paths)), run_lengths), [False]]
    )
    tree = BalancedParenthesesTree(is_open)
    starts = np.flatnonzero(is_open)
    ends = tree.find_close(starts)
    start_ranks = tree.rank(starts)
    end_ranks = tree.rank(ends)
    parents = np.append(0, tree.rank(tree.enclose(starts[1:])))

    # Each path ends at the most recently opened node, so the paths in a subtree are contiguous.
    path_offsets = np.searchsorted(
        np.cumsum(lengths - shared_lengths), np.arange(len(starts) + 1)
    )
    path_starts = path_offsets[start_ranks]
    path_ends = path_offsets[end_ranks]
    cumulative_savings = prefix_sums((path_ends - path_starts - 1) * n_tokens)
    on_spine = (path_starts == 0) | (path_ends == len(paths))
    node_digests = _compute_node_digests(turn_digests[new_turn_indices], parents[1:])
    min_conv_ids = _least(paths["conv_id"], path_starts, path_ends)
    parent_indices = pa.array(parents, mask=start_ranks == 0)
    return pa.record_batch(
        {
            "shard": np.full(len(starts), shard_id),
            "on_spine": on_spine,
            "node": node_digests,
            "parent": node_digests.take(parent_indices),
            "conv_id": min_conv_ids,
            "parent_on_spine": on_spine[parents],
            "parent_conv_id": min_conv_ids.take(parent_indices),
            "depth": tree.excess(starts),
            "n_tokens": n_tokens,
            "n_convs": path_ends - path_starts,
            "n_children": np.bincount(parents[1:], minlength=len(starts)),
            "n_leaves": tree.leaf_rank(ends) - tree.leaf_rank(starts),
            "saved_tokens": cumulative_savings[end_ranks]
            - cumulative_savings[start_ranks],
            "conv_ids": pa.ListArray.from_arrays(path_offsets, paths["conv_id"]),
        }
    )


def _common_prefix_lengths(turn_digests: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the length in turns of each path's longest common prefix with the previous path."""
    starts = prefix_sums(lengths)[:-1]
    previous_lengths = np.append(0, lengths[:-1])
    min_lengths = np.minimum(lengths, previous_lengths)
    positions = concat_ranges(starts, min_lengths)
    is_mismatch = (
        turn_digests[positions]
        != turn_digests[positions - np.repeat(previous_lengths, min_lengths)]
    )
    mismatches = np.append(positions[is_mismatch], len(turn_digests))
    return np.minimum(
        mismatches[np.searchsorted(mismatches, starts)] - starts, min_lengths
    )


def _compute_node_digests(turn_digests: np.ndarray, parents: np.ndarray) -> pa.Array:
    """Hash each node from its parent's digest and its last turn. The root's digest is all zeros."""
    node_digests = [bytes(_DIGEST_BYTES)]
    for turn_digest, parent in zip(turn_digests.tolist(), parents.tolist()):
        node_digests.append(
            blake2b(
                node_digests[parent] + turn_digest, digest_size=_DIGEST_BYTES
            ).digest()
        )
    return pa.array(node_digests, pa.binary())


def _least(ids: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the minimum id in each range, or null if the range contains only nulls."""
    sentinel = np.iinfo(np.int64).max
    filled_ids = np.append(ids.fill_null(sentinel).to_numpy(), sentinel)
    min_ids = np.minimum.reduceat(filled_ids, np.column_stack([starts, ends]).ravel())[
        ::2
    ]
    non_null_counts = prefix_sums(ids.is_valid().to_numpy(zero_copy_only=False))
    return pa.array(min_ids, mask=non_null_counts[starts] == non_null_counts[ends])
