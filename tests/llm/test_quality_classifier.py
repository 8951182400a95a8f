"""Tests for the rule ensemble's held-out accuracy and training data exclusions."""

import math
import re

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    sample,
)
from tests.support import make_df, collect_records, values
from wanderscore.llm import quality_classifier
from wanderscore.llm.quality_classifier import (
    FEATURES,
    Condition,
    RuleEnsemble,
    drop_low_quality,
    fit_rule_ensemble,
    score_documents,
)
from wanderscore.llm.queries import fit_quality_model, quality_scores, read_corpus_table
from wanderscore.llm.text_statistics import RATIOS, text_counts

LOW_WORD_COUNT = Condition("n_words", False, 3.0)
HIGH_UPPERCASE_RATIO = Condition("capital_share", True, 0.5)
MANUAL_ENSEMBLE = RuleEnsemble(
    1.0, (((LOW_WORD_COUNT,), -1.0), ((LOW_WORD_COUNT, HIGH_UPPERCASE_RATIO), -2.0))
)


def test_predicts_held_out_labels(spark, medium_data):
    scored_by_id = {
        row["doc_id"]: row
        for row in collect_records(quality_scores(spark, medium_data))
    }
    assert scored_by_id.keys() == {
        row["doc_id"] for row in sample(medium_data, "documents")
    }
    for quality in (0, 1):
        predictions = [
            scored_by_id[label["doc_id"]]["predicted"]
            for label in sample(medium_data, "labels")
            if label["quality"] == quality and scored_by_id[label["doc_id"]]["held_out"]
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_held_out_labels_are_excluded_from_training(spark):
    # Each of these ids has CRC-32 % 3 == 1, which puts it in the held-out set.
    ids = [2, 3, 4, 5, 6]
    docs = documents(spark, [(n, generate_text(n, 10 * n)) for n in ids])
    labels = make_df(spark, "doc_id long, quality int", [(n, 0) for n in ids])
    assert fit_quality_model(docs, labels) == RuleEnsemble(0.0)


def test_capped_sample_yields_sparse_model_independent_of_row_order(spark):
    rows = [
        (n, generate_text(n, 60).upper() if n % 4 == 0 else generate_text(n, 60))
        for n in range(400)
    ]
    labels = make_df(
        spark, "doc_id long, label int", [(n, int(n % 4 > 0)) for n in range(400)]
    )
    model, refit_model = (
        fit_rule_ensemble(
            documents(spark, input_rows), labels, max_training_rows=100, n_trees=5
        )
        for input_rows in (rows, rows[::-1] + rows[:50])
    )
    assert model == refit_model == RuleEnsemble.from_json(model.to_json())
    assert 0 < len(model.rules) < 20 and "capital_share" in str(model)
    rejected_df = score_documents(documents(spark, rows), model).where("predicted = 0")
    assert values(rejected_df, "doc_id") == list(range(0, 400, 4))


def test_training_ignores_invalid_conflicting_and_unmatched_labels(spark):
    label_rows = [
        (9001, 1),
        (9001, 1),
        (9002, None),
        (9003, 7),
        (9004, 0),
        (9004, 1),
        (None, 0),
        (1, 0),
    ]
    labels = make_df(spark, "doc_id long, label int", [*label_rows, (9007, 1)])
    assert fit_rule_ensemble(
        documents(spark, make_edge_case_rows()), labels
    ) == RuleEnsemble(math.log(3))


def test_score_is_sigmoid_of_summed_rule_weights(spark):
    docs = documents(
        spark, [(1, "a b c d"), (2, "a b c"), (3, "A B C"), (4, None), (5, "")]
    )
    actual = values(
        score_documents(docs, MANUAL_ENSEMBLE), "doc_id", "score", "predicted"
    )
    assert [score for _, score, _ in actual] == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in (1, 0, -2, 0, 0)]
    )
    assert [predicted for *_, predicted in actual] == [1, 1, 0, 1, 1]


def test_drop_low_quality_preserves_edge_case_rows(spark):
    docs = documents(spark, [*make_edge_case_rows(), (1, "NO")])
    filtered_df = drop_low_quality(docs, MANUAL_ENSEMBLE)
    assert values(filtered_df, "doc_id", "text") == values(
        documents(spark, make_edge_case_rows()), "doc_id", "text"
    )
    assert_columns_preserved(filtered_df, docs)


def parse_forest_paths(forest) -> set[tuple]:
    """Parse root-to-node paths from a forest's debug string, keeping each path's tightest bounds."""
    paths, path = set(), []
    branches = re.findall(
        r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", forest.toDebugString
    )
    for indent, feature, operator, threshold in branches:
        condition = (FEATURES[int(feature)], operator == ">"), float(threshold)
        path = [*path[: len(indent) - len(branches[0][0])], condition]
        paths.add(
            tuple(
                sorted((*split_key, bound) for split_key, bound in dict(path).items())
            )
        )
    return paths


def test_scores_use_lasso_weighted_tree_paths(spark, medium_data, monkeypatch):
    return_values = {}

    def capture_return_value(owner, name: str) -> None:
        original = getattr(owner, name)
        monkeypatch.setattr(
            owner, name, lambda *args: return_values.setdefault(name, original(*args))
        )

    capture_return_value(RandomForestClassifier, "fit")
    capture_return_value(quality_classifier, "_tree_paths")
    docs, labels = (
        read_corpus_table(spark, medium_data, table)
        for table in ("documents", "labels")
    )
    model = fit_rule_ensemble(
        docs, labels.withColumnRenamed("quality", "label"), n_trees=3
    )
    candidates = return_values["_tree_paths"]
    weights = dict(model.rules)
    assert set(candidates) == parse_forest_paths(return_values["fit"]) > weights.keys()

    rows = collect_records(
        docs.select("doc_id", text_counts().alias("n")).join(labels, "doc_id", "left")
    )
    rows.sort(key=lambda row: row["doc_id"])
    counts = {name: np.array([row["n"][name] for row in rows]) for name in rows[0]["n"]}
    features = counts | {
        name: counts[a] / counts[b].clip(1) for name, (a, b) in RATIOS.items()
    }
    activations = np.array(
        [
            np.all(
                [(features[name] > bound) == above for name, above, bound in rule],
                axis=0,
            )
            for rule in candidates
        ]
    )
    coefficients = np.array([weights.get(rule, 0.0) for rule in candidates])
    scores = 1 / (1 + np.exp(-model.intercept - coefficients @ activations))
    actual = values(score_documents(docs, model), "doc_id", "score")
    assert [score for _, score in actual] == pytest.approx(scores)

    # Lasso KKT conditions: each rule's |gradient| is at most the penalty, with equality for active rules.
    # The solver stops after a fixed number of iterations, slightly before convergence.
    labeled = [i for i, row in enumerate(rows) if row["quality"] is not None]
    residuals = [rows[i]["quality"] for i in labeled] - scores[labeled]
    scaled_gradients = (
        activations[:, labeled]
        @ residuals
        / len(labeled)
        / activations[:, labeled].std(axis=1, ddof=1)
        / 0.003
    )
    assert np.abs(scaled_gradients).max() < 1.1
    assert scaled_gradients[coefficients != 0] == pytest.approx(
        np.sign(coefficients[coefficients != 0]), abs=0.1
    )
