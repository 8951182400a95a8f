"""Test benchmark overlap detection against a brute-force sliding-window reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_columns_preserved,
    changed,
    documents,
    make_edge_case_rows,
    generate_text,
    sample,
    with_conflicting_columns,
)
from tests.support import make_df, rows_moved, values
from wanderscore.llm import decontamination
from wanderscore.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from wanderscore.llm.queries import benchmark_contamination
from wanderscore.llm.spaced_seeds import SpacedSeeds


def benchmark(spark, items: list[tuple]):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", items))


def find_overlapping_pairs(docs_df, items_df):
    matches_df, members_df = find_overlaps(docs_df, items_df)
    grouped_pairs = matches_df.join(members_df, "item_set").groupBy("doc_id", "item_id")
    return grouped_pairs.agg(F.max("matched_words").alias("matched_words"))


@pytest.fixture(params=[16, 0], ids=["compared", "hashed"])
def either_way(request, monkeypatch):
    """Run a test with the default threshold, then with every seed treated as a hot key."""
    monkeypatch.setattr(decontamination, "_CROWDED", request.param)


def find_overlaps_brute_force(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return the (doc_id, item_id) pairs in which at least 11 of 13 aligned words match.

    Items of 7 to 12 words allow one mismatch, and shorter items must match exactly.
    """
    inverted_index, min_matches = {}, {}
    for item_id, text in items:
        words = re.findall(r"[^\W_]+", text.lower())
        min_matches[item_id] = min(11, len(words) - (len(words) >= 7))
        for pos, word in enumerate(words):
            inverted_index.setdefault(word, []).append((item_id, pos))
    pairs = set()
    for doc_id, text in docs:
        matches_by_alignment = {}
        for pos, word in enumerate(re.findall(r"[^\W_]+", text.lower())):
            for item_id, item_pos in inverted_index.get(word, ()):
                matches = matches_by_alignment.setdefault((item_id, pos - item_pos), [])
                matches.append(pos)
                if (
                    len(matches) >= min_matches[item_id]
                    and pos - matches[-min_matches[item_id]] < 13
                ):
                    pairs.add((doc_id, item_id))
    return sorted(pairs)


def test_sample_document_flags_match_brute_force(spark, small_data):
    docs = [(row["doc_id"], row["text"]) for row in sample(small_data, "documents")]
    items = [(row["item_id"], row["text"]) for row in sample(small_data, "benchmark")]
    matched_ids = [doc_id for doc_id, _ in find_overlaps_brute_force(docs, items)]
    actual = values(
        benchmark_contamination(spark, small_data), "doc_id", "contaminated", "n_items"
    )
    assert matched_ids and actual == sorted(
        (n, n in matched_ids, matched_ids.count(n)) for n, _ in docs
    )


def test_tolerates_any_two_substitutions_but_not_three(spark, either_way):
    item = generate_text(1, 13)
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (n, f"{generate_text(n + 9, n % 3)} {changed(item, *positions)}")
        for n, positions in enumerate(edits)
    ]
    pairs_df = find_overlapping_pairs(
        documents(spark, rows), benchmark(spark, [(1, item)])
    )
    assert values(pairs_df, "doc_id", "matched_words") == [(n, 11) for n in range(78)]


def test_small_vocabulary_overlaps_match_brute_force(spark):
    rng = random.Random(9)
    docs, items = (
        [(n, " ".join(rng.choices("abc", k=rng.randint(11, 40)))) for n in range(size)]
        for size in (150, 15)
    )
    pairs_df = find_overlapping_pairs(documents(spark, docs), benchmark(spark, items))
    assert values(pairs_df, "doc_id", "item_id") == find_overlaps_brute_force(
        docs, items
    )


@pytest.mark.parametrize("crowded", [1000, 2, 0])
def test_item_counts_match_brute_force_for_all_lengths(spark, monkeypatch, crowded):
    monkeypatch.setattr(decontamination, "_CROWDED", crowded)
    rng = random.Random(crowded)
    items = [(n, " ".join(rng.choices("ab", k=1 + n % 15))) for n in range(75)]
    docs = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 25)))) for n in range(100)]
    expected_counts = Counter(
        doc_id for doc_id, _ in find_overlaps_brute_force(docs, items)
    )
    flags_df = flag_contaminated(
        documents(spark, docs), benchmark(spark, items), min_words=1
    )
    assert values(flags_df, "doc_id", "n_items") == [
        (n, expected_counts[n]) for n, _ in docs
    ]


def test_flags_short_item_but_only_reports_very_short_item(spark):
    items = [(1, generate_text(1, 6)), (2, generate_text(2, 2))]
    docs = [*((n, f"x {text} y") for n, text in items), (3, changed(items[0][1], 2))]
    flags_df = flag_contaminated(documents(spark, docs), benchmark(spark, items))
    assert values(flags_df, *flags_df.columns) == [
        (1, True, 1, 6),
        (2, False, 0, 2),
        (3, False, 0, 0),
    ]


def test_cost_scales_linearly_when_texts_share_a_prefix(spark):
    prefix, costs = generate_text(0, 14), []
    for n_items in (500, 2000):
        items = [(n, f"{prefix} {generate_text(n, 14)}") for n in range(1, n_items + 1)]
        docs = [
            (n, f"{prefix} {generate_text(10**6 + n, 6)}")
            for n in range(1, 10 * n_items)
        ]
        items.append((0, generate_text(-(10**7), 20)))
        docs.append((0, f"{items[0][1]} {items[-1][1]}"))
        with rows_moved(spark) as row_counts:
            flags_df = flag_contaminated(
                documents(spark, docs), benchmark(spark, items)
            )
            assert Counter(values(flags_df, "n_items")) == {
                n_items: len(docs) - 1,
                n_items + 1: 1,
            }
        costs.append(row_counts.total())
    assert costs[1] < 4.4 * costs[0]


def test_handles_edge_case_rows_short_items_and_reformatted_text(spark, either_way):
    item = generate_text(1, 30)
    short_item = generate_text(2, 7)
    items_df = benchmark(
        spark,
        [(1, item), (1, item), (None, short_item), (3, None), (4, ""), (5, "a b")],
    )
    clean = [
        *make_edge_case_rows(),
        (1, changed(short_item, 3, 5)),
        (2, "a b"),
        (3, generate_text(3, 20)),
    ]
    contaminated = [
        (3, item.upper().replace(" ", "!!\n")),
        (None, f"{generate_text(4, 30_000)} {item}"),
        (4, f"x {short_item} y"),
        (4, f"x {short_item} y"),
    ]
    docs_df = documents(spark, clean + contaminated)
    flags = values(flag_contaminated(docs_df, items_df), "contaminated", "doc_id")
    assert len(flags) == len(clean + contaminated)
    assert [doc_id for flag, doc_id in flags if flag] == [None, 3, 4, 4]
    result_df = drop_contaminated(docs_df, items_df)
    assert values(result_df, "doc_id", "text") == values(
        documents(spark, clean), "doc_id", "text"
    )
    assert_columns_preserved(result_df, docs_df)
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == len(
        clean + contaminated
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("111111",))
    with pytest.raises(ValueError, match="both ends"):
        SpacedSeeds(masks=("0111",))
