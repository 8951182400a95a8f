"""Tests for substring deduplication against a brute-force reference that tracks every seen window."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    changed,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_records, run_sql, values
from wanderscore.llm import kmer_edges, sql, substring_dedup
from wanderscore.llm.kmer_edges import EdgeHash
from wanderscore.llm.queries import repeated_passage_removal
from wanderscore.llm.substring_dedup import remove_repeated_passages

# With a multiplier of zero, all windows in a task that end in the same word collide.
COLLIDING_HASH = EdgeHash(seed=0, multiplier=0)


def assert_matches_brute_force(spark, rows: list[tuple], window: int) -> None:
    seen, expected = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0] or 0)
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            removed_positions.update(
                range(start, start + window) if passage in seen else ()
            )
            seen.add(passage)
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            remaining_words,
        )

    records = collect_records(remove_repeated_passages(documents(spark, rows), window))
    assert Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            tuple(split_words(row["text"])),
        )
        for row in records
    ) == Counter(expected[row[:2]] for row in rows)


def test_sample_document_removals_match_sql_reference(spark, medium_data):
    expected = run_sql(medium_data, sql.REPEATED_PASSAGE_REMOVAL)
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_same_rows(repeated_passage_removal(spark, medium_data), expected)


def test_handles_window_boundaries_cycles_skew_and_edge_cases(spark):
    passage = generate_text(1, 90)
    words = split_words(passage)
    rows = [
        (7, passage),
        (8, " ".join(words[:19])),
        (9, " ".join(words[:20])),
        (10, passage.upper()),
        (11, "again " * 5000),
        (12, "tick tock " * 50),
        (13, " ".join(words[60:] + words[:30])),
        (None, passage),
        (14, passage),
        (14, passage),
        *(
            (n, f"{generate_text(n, 5)} {changed(passage, n % 90)}")
            for n in range(100, 400)
        ),
    ]
    assert_matches_brute_force(spark, rows[::-1] + make_edge_case_rows(), 20)


@pytest.mark.parametrize("window", [1, 7])
def test_highly_branched_graph_across_many_batches(spark, monkeypatch, window):
    monkeypatch.setattr(kmer_edges, "_LOAD_BYTES", 300)
    monkeypatch.setattr(kmer_edges, "_GATHER_BYTES", 200)
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 90)))) for n in range(60)]
    rng.shuffle(rows)
    assert_matches_brute_force(spark, rows, window)


@pytest.mark.parametrize("n_passages", [16_000, 64_000])
def test_long_documents_sharing_many_disjoint_passages(spark, n_passages):
    rng = random.Random(n_passages)
    passages = [rng.randbytes(44).hex(" ", 2) for _ in range(n_passages)]
    assert_matches_brute_force(
        spark, [(1, " ".join(passages)), (2, " x ".join(passages))], 20
    )


def test_preserves_whitespace_and_reports_removed_range(spark):
    docs = documents(spark, [(1, "a b c"), (2, "x\n\ny  a\tb c z\nw")])
    (row,) = collect_records(remove_repeated_passages(docs, 3).where("doc_id = 2"))
    assert (row["text"], row["removed"]) == ("x\n\ny  z\nw", [{"start": 2, "end": 5}])


def test_hash_collisions_do_not_cause_false_removals(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_EDGE_HASHES", [COLLIDING_HASH, EdgeHash(1)])
    docs = documents(spark, [(1, "a b end"), (2, "c d end"), (3, "a b end")])
    deduplicated_df = remove_repeated_passages(docs.coalesce(1), 3)
    assert values(deduplicated_df.where(F.col("n_removed") > 0), "doc_id") == [3]


def test_fallback_hash_finds_duplicates_masked_by_collisions(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_EDGE_HASHES", [COLLIDING_HASH, EdgeHash(1)])
    rng = random.Random(2)
    rows = [(n, " ".join(rng.choices("abcd", k=rng.randint(0, 30)))) for n in range(40)]
    collision_free_rows = [(50, "v w x y z"), (51, "v w x y z")]
    assert_matches_brute_force(spark, rows + collision_free_rows, 4)


def test_raises_when_every_hash_fails_verification(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_EDGE_HASHES", [COLLIDING_HASH])
    docs = documents(spark, [(1, "a b end"), (2, "c d end")])
    with pytest.raises(RuntimeError, match="every hash"):
        remove_repeated_passages(docs.coalesce(1), 3)
