"""Test mixing targets against exact fractions and the knapsack solver against exhaustive search."""

from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    sample,
    split_words,
)
from tests.support import get_executed_plan, make_df, collect_records, values
from wanderscore.llm.knapsack import fit_counts
from wanderscore.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
)
from wanderscore.llm.queries import source_mix


def compute_exact_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets = {}
    while weights:
        share = Fraction(sizes.total() - sum(targets.values()), sum(weights.values()))
        capped = [
            name for name, weight in weights.items() if weight * share > 3 * sizes[name]
        ]
        if not capped:
            break
        targets |= {name: 3 * sizes[name] for name in capped}
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
    return targets | {name: float(weight * share) for name, weight in weights.items()}


def test_sample_source_totals_are_as_close_as_possible_to_targets(spark, medium_data):
    docs = {row["doc_id"]: row for row in sample(medium_data, "documents")}
    actual = collect_records(source_mix(spark, medium_data))
    sizes, mixed_sizes = Counter(), Counter()
    for row in actual:
        assert row["size"] == len(split_words(docs.pop(row["doc_id"])["text"]))
        assert row["taken"] in {copies * row["size"] for copies in range(4)}
        sizes[row["source"]] += row["size"]
        mixed_sizes[row["source"]] += row["taken"]
    assert not docs
    targets = compute_exact_targets(sizes)
    for row in actual:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]], rel=1e-12)

    for name, target in targets.items():
        sums = {round(target) // sizes[name] * sizes[name]}
        for size in (row["size"] for row in actual if row["source"] == name):
            sums |= {total + size for total in sums}
        assert abs(mixed_sizes[name] - round(target)) == min(
            abs(total - round(target)) for total in sums
        )
        assert mixed_sizes[name] == pytest.approx(target, rel=0.005)


def test_knapsack_matches_exhaustive_search_for_small_budgets():
    rng = np.random.default_rng(1)
    for _ in range(300):
        lengths, counts = rng.choice(60, 4, replace=False) + 1, rng.integers(0, 5, 4)
        budget = int(rng.integers(0, lengths @ counts + 5))
        selected = fit_counts(lengths, counts, budget, rng)
        candidates = np.array(list(product(*(range(count + 1) for count in counts))))
        assert (
            abs(lengths @ selected - budget)
            == np.abs(candidates @ lengths - budget).min()
        )
        assert np.all((selected >= 0) & (selected <= counts))


def test_knapsack_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = np.full(20_000, 1_000_003)
    budget = int(lengths @ counts) * 3 // 7
    selected = fit_counts(lengths, counts, budget, np.random.default_rng(2))
    assert lengths @ selected == budget
    assert np.median(selected / counts) == pytest.approx(3 / 7, rel=1e-4)


def test_handles_edge_case_rows_and_capped_sources(spark):
    rows = make_edge_case_rows() + [
        (1, "x y", "en", "Zeta"),
        (2, None, "en", "empty"),
        (3, "z", "en", "😀"),
    ]
    docs_df = documents(spark, rows)
    weights_df = assign_round_robin_weights(docs_df, [5, 2, 1])
    sizes = Counter()
    for _, text, _, name in rows:
        sizes[name] += len(split_words(text))

    plan = collect_records(plan_mix(docs_df, weights_df))
    assert len(plan) == len(rows)
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(
        compute_exact_targets(sizes)
    )
    assert {
        row["copies"] for row in plan if row["size"] and row["source"] != "web"
    } == {3}
    assert {row["copies"] for row in plan if not row["size"]} == {0}

    mixed_df = mix_sources(docs_df, weights_df)
    expected_counts = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert Counter(values(mixed_df, "doc_id")) == expected_counts
    assert_columns_preserved(mixed_df, docs_df)


def test_knapsack_meets_feasible_budget_exactly_with_long_documents():
    for seed in range(100):
        rng = np.random.default_rng(seed)
        selected = fit_counts(
            np.array([50_000, 60_000]), np.array([2, 1]), 100_000, rng
        )
        assert selected.tolist() == [2, 0]
        lengths = rng.integers(8_000, 20_000, 12)
        budget = int(lengths @ rng.integers(0, 2, 12))
        assert lengths @ fit_counts(lengths, np.ones(12, int), budget, rng) == budget


def test_knapsack_is_optimal_for_few_lengths_with_high_counts():
    rng = np.random.default_rng(4)
    for _ in range(300):
        lengths = rng.integers(1, 9, 3) * rng.choice([1, 50, 50, 999], 3)
        counts = rng.choice([0, 1, 2, 40], 3)
        sums = np.zeros(1, int)
        for length, count in zip(lengths, counts):
            sums = np.unique(sums[:, None] + length * np.arange(count + 1))
        budget = int(rng.integers(0, sums[-1] + 1))
        selected = fit_counts(lengths, counts, budget, rng)
        assert lengths @ selected == sums[np.argmin(np.abs(sums - budget))]
        assert ((0 <= selected) & (selected <= counts)).all()


def test_knapsack_handles_trillion_scale_budget_without_large_dp_table():
    lengths = np.array([20_000, 10_000, 1])
    counts = np.array([10**9, 10**9, 1])
    selected = fit_counts(lengths, counts, 10**13 + 4_000, np.random.default_rng(0))
    assert lengths @ selected == 10**13 + 1


def test_tie_breaking_between_equal_length_documents_depends_only_on_seed(spark):
    rows = [
        (n, generate_text(0, 5), "en", "web" if n < 6000 else "unlisted")
        for n in range(8000)
    ]
    weights_df = make_df(
        spark, "source string, weight double", [("web", 1.0), ("absent", 9.0)]
    )

    def select_ids(input_rows: list[tuple], seed: int) -> list[int]:
        plan_df = plan_mix(
            documents(spark, input_rows),
            weights_df,
            MixConfig(budget_share=0.25, seed=seed),
        )
        return values(plan_df.where("copies = 1"), "doc_id")

    baseline_ids = select_ids(rows, seed=1)
    assert len(baseline_ids) == 2000 and max(baseline_ids) < 6000
    assert baseline_ids == select_ids(rows[::-1], seed=1) != select_ids(rows, seed=2)


def test_sampling_cutoff_can_split_identical_rows(spark):
    docs_df = documents(
        spark,
        [(None, generate_text(0, 5))] * 3000
        + [(n, generate_text(n, 5)) for n in range(100)],
    )
    weights_df = assign_round_robin_weights(docs_df, [1])
    config = MixConfig(budget_share=1.5)
    assert Counter(values(plan_mix(docs_df, weights_df, config), "copies")) == {
        1: 1550,
        2: 1550,
    }
    assert mix_sources(docs_df, weights_df, config).count() == 4650


def test_mixing_uses_broadcast_join_without_shuffling_texts(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    plan = get_executed_plan(
        mix_sources(docs_df, assign_round_robin_weights(docs_df, [5, 2, 1]))
    )
    assert "BroadcastHashJoin" in plan and "partitioning(" not in plan
