"""Tests for text statistics, quantile sketches, and the quality thresholds derived from them."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    sample,
    split_words,
)
from tests.support import make_df, collect_records, values
from wanderscore.llm.quality_rules import (
    QUALITY_RULES,
    drop_failing_documents,
    evaluate_quality,
)
from wanderscore.llm.quantile_sketch import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    sketch,
)
from wanderscore.llm.queries import quality_rule_verdicts, read_corpus_table
from wanderscore.llm.text_statistics import RATIOS

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(count - 1 for count in line_counts.values()),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_sample_counts_are_exact_and_verdicts_mostly_match_labels(spark, medium_data):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_records(quality_rule_verdicts(spark, medium_data))
    }
    assert {
        n: tuple(row[name] for name in BASE_COLUMNS) for n, row in results_by_id.items()
    } == {
        row["doc_id"]: compute_base_counts(row["text"])
        for row in sample(medium_data, "documents")
    }
    confusion_matrix = Counter(
        (label["quality"], results_by_id[label["doc_id"]]["kept"])
        for label in sample(medium_data, "labels")
        if not results_by_id[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_base_rules_handle_boundary_values_and_edge_cases(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    rows = [
        (1, generate_text(3, 49)),
        (2, generate_text(4, 50)),
        (3, half_repeated),
        (4, half_repeated.replace(generate_text(2, 50), generate_text(2, 49))),
        (5, "a\n \n \na\na\r\n\na a a a"),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    records = collect_records(evaluate_quality(docs))
    assert Counter(
        (row["doc_id"], *(row[name] for name in BASE_COLUMNS)) for row in records
    ) == Counter((row[0], *compute_base_counts(row[1])) for row in rows)
    assert [compute_base_counts(text)[-1] for _, text in rows[:4]] == [
        True,
        False,
        False,
        True,
    ]
    assert all(
        row["kept"] != any([row["base_failed"], row["failed_fences"]])
        for row in records
    )

    filtered_df = drop_failing_documents(docs)
    assert Counter(values(filtered_df, "doc_id")) == Counter(
        row["doc_id"] for row in records if row["kept"]
    )
    assert_columns_preserved(filtered_df, docs)


def test_thresholds_are_per_group_with_language_fallback(spark):
    def generate_long_words(seed: int) -> str:
        return " ".join(word * 2 for word in split_words(generate_text(seed, 80)))

    rows = [(n, generate_text(n, 80), "en", "web") for n in range(300)]
    rows += [(n, generate_long_words(n), "de", None) for n in range(300, 340)]
    rows += [
        (1000, generate_long_words(1000), "en", "web"),
        (1001, generate_text(1001, 80), "de", None),
        (1002, generate_long_words(1002), "de", "tiny"),
        (1003, generate_long_words(1003), None, "tiny"),
        (1004, generate_text(1004, 80).replace("e", "#"), "en", "web"),
        (
            1005,
            f"read on\n{' '.join(split_words(generate_text(1005, 80)))}\nread on",
            "en",
            "web",
        ),
    ]
    rejected_df = evaluate_quality(documents(spark, rows)).where("NOT kept")
    assert values(rejected_df, "doc_id", "failed_fences") == [
        (1000, ["mean_word_length"]),
        (1001, ["mean_word_length"]),
        (1003, ["mean_word_length"]),
        (1004, ["symbols_per_word"]),
    ]


def test_every_ratio_uses_group_specific_thresholds(spark):
    def generate_line(seed: int, n_words: int) -> str:
        return " ".join(split_words(generate_text(seed, n_words)))

    generators = {
        "mean_word_length": lambda n: " ".join(
            word * 2 for word in split_words(generate_text(n, 80))
        ),
        "symbols_per_word": lambda n: generate_text(n, 80).replace("e", "#"),
        "dup_line_share": lambda n: generate_text(n, 80).replace("\n", "\nread more\n"),
        "repeat_word_share": lambda n: f"{generate_line(n, 70)} {generate_line(n, 10)}",
        "capital_share": lambda n: generate_text(n, 80).replace("e", "E"),
    }
    assert list(generators) == [fence.ratio for fence in QUALITY_RULES.fences]
    # A few "plain" documents repeat a line and a phrase to set that group's repetition baseline.
    rows = [(n, generate_text(n, 80), "en", "plain") for n in range(100)]
    rows += [
        (n, f"ok\n{generate_text(n, 900)} {generate_text(n, 3)}\nok", "en", "plain")
        for n in range(100, 130)
    ]
    for i, (name, generate) in enumerate(generators.items()):
        rows += [(n, generate(n), name, name) for n in range(60)]
        rows += [
            (1000 + i, generate(7), "en", "plain"),
            (2000 + i, generate(7), name, name),
        ]
    result_df = evaluate_quality(documents(spark, rows)).where("doc_id >= 1000")
    failed_fences = [
        fences for _, fences in values(result_df, "doc_id", "failed_fences")
    ]
    assert failed_fences == [[name] for name in generators] + [[]] * len(generators)


def test_occasional_symbols_pass_in_otherwise_symbol_free_group(spark):
    rows = [
        *((n, generate_text(n, 80)) for n in range(50)),
        (50, f"{generate_text(50, 80)} $5 & more"),
    ]
    assert evaluate_quality(documents(spark, rows)).where("NOT kept").isEmpty()


def test_verdicts_match_exact_quantiles_within_sketch_error(spark, medium_data):
    rows = collect_records(
        evaluate_quality(read_corpus_table(spark, medium_data, "documents"))
    )
    input_rows = sample(medium_data, "documents")
    group_keys = {row["doc_id"]: (row["lang"], row["source"]) for row in input_rows}
    rows_by_scope = defaultdict(list)
    for row in rows:
        for depth in range(0 if row["base_failed"] else 3):
            rows_by_scope[group_keys[row["doc_id"]][:depth]].append(row)

    def compute_quartiles(ratios: list[float]) -> list[float]:
        ordered = sorted(ratios) or [0.0]
        return [ordered[math.ceil(level * len(ordered)) - 1] for level in (0.25, 0.75)]

    @cache
    def compute_bounds(fence, scope: tuple, error: float) -> tuple[float, ...]:
        numerator, denominator = RATIOS[fence.ratio]
        ratios = [row[numerator] / row[denominator] for row in rows_by_scope[scope]]
        nonzero = list(filter(None, ratios))
        (q1, q3), (nonzero_q1, nonzero_q3) = compute_quartiles(
            ratios
        ), compute_quartiles(nonzero)
        q1 = q1 * (1 - error)
        q3 = q3 * (1 + error)
        nonzero_rate = len(nonzero) / len(ratios)
        scale = (nonzero_rate * nonzero_q1 if fence.rare_is_suspect else nonzero_q3) * (
            1 - RELATIVE_ERROR + error
        )
        margin = fence.spreads * (q3 - q1 + (1 - nonzero_rate) * scale)
        bounds = (q1 - margin if fence.two_sided else -math.inf, q3 + margin)
        parent_bounds = compute_bounds(fence, scope[:-1], error) if scope else bounds
        return tuple(
            (len(ratios) * a + 10 * b) / (len(ratios) + 10)
            for a, b in zip(bounds, parent_bounds)
        )

    def passes_fence(row: dict, fence, error: float) -> bool:
        count, total = (row[name] for name in RATIOS[fence.ratio])
        low, high = compute_bounds(fence, group_keys[row["doc_id"]], error)
        return (
            low
            <= (count - 2 * math.sqrt(count) * fence.rare_is_suspect) / total
            <= high
        )

    def passes_all_fences(row: dict, error: float) -> bool:
        return all(passes_fence(row, fence, error) for fence in QUALITY_RULES.fences)

    outcomes = Counter(
        (
            passes_all_fences(row, 0),
            passes_all_fences(row, 2.1 * RELATIVE_ERROR),
            row["kept"],
        )
        for row in rows_by_scope[()]
    )
    assert all(strict <= actual <= lenient for strict, lenient, actual in outcomes)
    assert (
        outcomes[False, False, False] + outcomes[True, True, True]
        >= 0.99 * outcomes.total()
    )


def test_merged_sketches_estimate_global_quantiles(spark):
    rng = random.Random(5)
    samples = sorted([0.0] * 200 + [rng.lognormvariate(0, 4) for _ in range(1800)])
    rows = [(rng.randrange(7), "all", value) for value in [*samples, None]]
    partial_sketches = sketch(
        make_df(spark, "part int, key string, x double", rows), ["part", "key"], "x"
    )
    levels = {"low": 0.05, "middle": 0.5, "high": 0.99}
    (estimates,) = collect_records(
        estimate_quantiles(merge(partial_sketches, ["key"]), ["key"], levels)
    )
    assert estimates["count"] == len(samples)
    for name, level in levels.items():
        exact = samples[math.ceil(level * len(samples)) - 1]
        assert estimates[name] == pytest.approx(exact, rel=RELATIVE_ERROR)
