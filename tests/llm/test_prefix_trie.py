"""Tests for the prefix trie against a dictionary of all prefixes. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    conversations,
    generate_text,
    load_sample_chats,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_records, settings, values
from wanderscore.llm.conversations import collect_turns
from wanderscore.llm.parentheses import BalancedParenthesesTree
from wanderscore.llm.prefix_trie import build_prefix_trie
from wanderscore.llm.queries import prefix_sharing_report, read_corpus_table

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def build_expected_trie_report(chats: list[tuple]) -> list[dict]:
    """Build the expected report from (id, turns) rows by listing the conversations for each prefix."""
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    subtrees = defaultdict(list)
    for conv_id, turns in chats:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        terminal_ids[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    for prefix in ids_by_prefix:
        for depth in range(len(prefix) + 1):
            subtrees[prefix[:depth]].append(prefix)

    def sort_non_null(ids: list) -> list[int]:
        return sorted(conv_id for conv_id in ids if conv_id is not None)

    def count_saved_tokens(prefix: tuple) -> int:
        return (
            (len(ids_by_prefix[prefix]) - 1) * len(split_words(prefix[-1][1]))
            if prefix
            else 0
        )

    return [
        {
            "conv_id": min(sort_non_null(ids), default=None),
            "depth": len(prefix),
            "parent_conv_id": (
                min(sort_non_null(ids_by_prefix[prefix[:-1]]), default=None)
                if prefix
                else None
            ),
            "n_convs": len(ids),
            "n_children": sum(
                len(node) == len(prefix) + 1 for node in subtrees[prefix]
            ),
            "n_leaves": sum(len(subtrees[node]) == 1 for node in subtrees[prefix]),
            "saved_tokens": sum(map(count_saved_tokens, subtrees[prefix])),
            "ends_sha256": sha256(
                ",".join(map(str, sort_non_null(terminal_ids[prefix]))).encode()
            ).hexdigest(),
        }
        for prefix, ids in ids_by_prefix.items()
    ]


def generate_branching_chats(seed: int, count: int) -> list[tuple]:
    """Generate conversations with random ids from a small set of turns. A third are identical."""
    rng = random.Random(seed)
    turns = [("user", "a"), ("user", "b b"), ("assistant", "a"), ("user", "c c c")]
    chats = [
        rng.choices(turns, (6, 2, 1, 1), k=rng.randint(0, 7)) for _ in range(count)
    ]
    chats[::3] = [turns[:3]] * len(chats[::3])
    return list(zip(rng.sample(range(-50, 5000), count), chats))


def test_sample_conversations_match_reference_trie(spark, medium_data):
    conversations_df = collect_turns(
        read_corpus_table(spark, medium_data, "conversations")
    )
    assert_same_rows(
        prefix_sharing_report(conversations_df),
        build_expected_trie_report(load_sample_chats(medium_data)),
    )


@pytest.mark.parametrize("shard_turns", [1, 7, 60])
def test_shared_prefixes_merge_across_shard_boundaries(spark, shard_turns):
    chats = generate_branching_chats(shard_turns, 400)
    expected = build_expected_trie_report(chats)
    for node in expected:
        del node["ends_sha256"]
    with settings(spark, NO_COALESCE_CONF):
        nodes, endings = build_prefix_trie(conversations(spark, chats), shard_turns)
    assert_same_rows(nodes.select(*expected[0]), expected)

    depths = endings.join(nodes, "node").select(
        F.explode("conv_ids").alias("member"), "depth"
    )
    assert values(depths, "member", "depth") == sorted(
        (n, len(turns)) for n, turns in chats
    )
    unsharded_nodes = build_prefix_trie(conversations(spark, chats)).nodes
    assert values(nodes, "node", "parent") == values(unsharded_nodes, "node", "parent")


def test_heavily_duplicated_conversation_is_split_across_tasks(spark):
    chats = [
        (n, [("user", "hello"), ("assistant", "hi" if n % 9 else str(n))])
        for n in range(900)
    ]
    with settings(spark, NO_COALESCE_CONF):
        endings = build_prefix_trie(conversations(spark, chats)).endings
        report = collect_records(prefix_sharing_report(conversations(spark, chats)))
    assert max(map(len, values(endings, "conv_ids"))) < 400
    assert_same_rows(report, build_expected_trie_report(chats))


def test_edge_case_conversations_match_reference_trie(spark):
    long_text = generate_text(1, 60_000)
    many_turns = [("user", f"turn {n % 3}") for n in range(300)]
    chats = [
        (1, None),
        (2, []),
        (3, [(None, None)]),
        (4, [("", "")]),
        (5, [("ab", "c")]),
        (6, [("a", "bc")]),
        (7, [("user", long_text), ("assistant", "x")]),
        (8, [("user", long_text)]),
        (9, [("user", f"{long_text}!")]),
        (10, many_turns),
        (11, many_turns[:200]),
        *[(12, [("user", "Ünï\u00a0CÖDÉ 😀\x00")])] * 2,
        (12, [("user", "the same id")]),
        (None, [("user", "no id"), ("user", "at all")]),
        (2**63 - 1, [("user", "no id")]),
    ]
    assert_same_rows(
        prefix_sharing_report(conversations(spark, chats)),
        build_expected_trie_report(chats),
    )


@pytest.mark.parametrize("chats", [[], [(5, [])]])
def test_empty_input_has_no_nodes_and_empty_conversation_has_only_root(spark, chats):
    assert_same_rows(
        prefix_sharing_report(conversations(spark, chats)),
        build_expected_trie_report(chats),
    )


def test_collect_turns_sorts_and_preserves_ties_and_duplicates(spark):
    rows = [
        (1, 10, "user", "b"),
        (1, 10, "user", "a"),
        *[(1, 9, None, None)] * 2,
        (1, None, "system", "z"),
        (None, 0, "user", "stray"),
    ]
    turns = make_df(spark, "conv_id long, turn long, role string, text string", rows)
    records = collect_records(collect_turns(with_conflicting_columns(turns)))
    assert {
        row["conv_id"]: [tuple(turn.values()) for turn in row["turns"]]
        for row in records
    } == {
        1: [("system", "z"), ("", ""), ("", ""), ("user", "a"), ("user", "b")],
        None: [("user", "stray")],
    }


@pytest.mark.parametrize("n_nodes", [1, 2, 8, 9, 16, 700])
@pytest.mark.parametrize("descends", [0.1, 0.5, 1.0])
def test_balanced_parentheses_match_stack_reference(n_nodes, descends):
    rng = random.Random(n_nodes)
    is_open = [True]
    stack = [0]
    parents = {}
    close_positions = {}
    while stack:
        should_descend = len(parents) + 1 < n_nodes and (
            len(stack) == 1 or rng.random() < descends
        )
        if should_descend:
            parents[len(is_open)] = stack[-1]
            stack.append(len(is_open))
        else:
            close_positions[stack.pop()] = len(is_open)
        is_open.append(should_descend)

    tree = BalancedParenthesesTree(np.array(is_open))
    nodes = np.flatnonzero(is_open)
    assert tree.find_close(nodes).tolist() == [close_positions[node] for node in nodes]
    assert tree.enclose(nodes[1:]).tolist() == list(parents.values())
    leaves = [node for node in nodes if close_positions[node] == node + 1]
    assert tree.leaf_rank(nodes).tolist() == np.searchsorted(leaves, nodes).tolist()
