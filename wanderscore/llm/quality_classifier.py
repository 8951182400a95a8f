"""An interpretable quality classifier based on a small ensemble of weighted rules.

Shallow trees are trained on text statistics, the decision path to each node becomes a rule, and a
lasso logistic regression selects a sparse subset of the rules (Friedman and Popescu, "Predictive
learning via rule ensembles", 2008). The model compiles to a single column expression.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderscore.llm.documents import wrap_rows
from wanderscore.llm.text_statistics import RATIOS, ratio, text_counts
from wanderscore.sources.scratch import Workspace

FEATURES = ("n_words", *RATIOS)
THRESHOLD = 0.5

# Cap the sample size because its labels are broadcast, at about 50 bytes each.
_LARGEST_SAMPLE = 1_000_000


class Condition(NamedTuple):
    """A split condition: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds are the intercept plus the weights of the rules a document matches."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def score(self, features: Column) -> Column:
        """Return the probability of label 1, given a struct of the ``FEATURES``."""
        terms = (
            _rule_indicator(rule, features) * weight for rule, weight in self.rules
        )
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        payload = json.loads(text)
        rules = (
            (tuple(map(Condition._make, rule)), weight)
            for rule, weight in payload["rules"]
        )
        return cls(payload["intercept"], tuple(rules))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        )
        return "\n".join([f"{self.intercept:+.3f} always", *rules])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    n_trees: int = 20,
    max_depth: int = 3,
    l1_penalty: float = 0.003,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit a rule ensemble on the texts of documents with a ``label`` of 0 or 1 in ``labels``.

    At most ``max_training_rows`` documents are sampled, by a seeded hash of ``doc_id``. Other
    labels, null ids and documents with conflicting labels are ignored, and rows are deduplicated.
    Unless both classes are present, the model is intercept-only and scores every text with the
    smoothed positive rate, which is 0.5 if there are no examples at all.
    """
    if not 0 < max_training_rows <= _LARGEST_SAMPLE:
        raise ValueError(f"max_training_rows must lie between 1 and {_LARGEST_SAMPLE}")
    with Workspace() as workspace:
        train_df = workspace.materialize(
            _sample_training_data(docs, labels, max_training_rows, seed, workspace)
        )
        n_rows, n_positive = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        rules = (
            _tree_paths(train_df, n_trees, max_depth, seed)
            if 0 < n_positive < n_rows
            else []
        )
        if not rules:
            return RuleEnsemble(math.log((n_positive + 1) / (n_rows - n_positive + 1)))

        regression = LogisticRegression(
            regParam=l1_penalty, elasticNetParam=1.0, maxIter=60
        )
        model = regression.fit(
            _assemble_vectors(
                train_df, [_rule_indicator(rule, train_df.features) for rule in rules]
            )
        )
    weighted_rules = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, tuple(pair for pair in weighted_rules if pair[1])
    )


def score_documents(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1], and ``predicted`` (1 if score >= 0.5).

    The score depends only on the full text. A null text is scored as an empty one. Duplicate rows
    are scored independently. Empty input returns no rows.
    """
    scored = _with_features(docs.select("doc_id", "text")).select(
        "doc_id", model.score(F.col("features")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Keep the rows for which ``score_documents`` predicts 1. Requires no shuffle."""
    features_df = _with_features(wrap_rows(docs, F.col("text")))
    return features_df.where(model.score(F.col("features")) >= THRESHOLD).select(
        "row.*"
    )


def _with_features(df: DataFrame) -> DataFrame:
    counts = F.col("counts")
    ratios = (ratio(name, counts).alias(name) for name in RATIOS)
    features = F.struct(counts["n_words"].cast("double").alias("n_words"), *ratios)
    return df.withColumn("counts", text_counts()).withColumn("features", features)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, size: int, seed: int, workspace: Workspace
) -> DataFrame:
    """Sample ``label`` and ``features`` for up to ``size`` documents, in deterministic order."""
    valid_labels = workspace.materialize(
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("ticket", F.pmod(F.xxhash64("doc_id", F.lit(seed)), 2**32) / 2**32)
    )
    candidates = valid_labels.where(
        F.col("ticket") * valid_labels.count() < 2 * size + 100
    )
    sampled_labels = candidates.orderBy("ticket", "doc_id").limit(size)
    return (
        _with_features(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
        )
        .select("ticket", "label", "features")
        .distinct()
        .orderBy("ticket", "label", "features")
        .limit(size)
    )


def _tree_paths(
    train_df: DataFrame, n_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    """Fit a random forest and return the distinct decision paths to its non-root nodes."""
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=2,
        seed=seed,
    ).fit(_assemble_vectors(train_df, [train_df.features[name] for name in FEATURES]))

    # Nodes are only exposed in the saved model. Each tree has fewer than 2^(depth + 1) to collect.
    with Workspace() as workspace:
        forest.save(
            model_path := f"{workspace.new_folder(train_df.sparkSession)}/forest"
        )
        nodes_df = train_df.sparkSession.read.parquet(f"{model_path}/data").select(
            "treeID", "nodeData"
        )
        nodes = {(tree_id, node.id): node for tree_id, node in nodes_df.collect()}

    def extract_rules(tree_id: int, node_id: int, path: Rule) -> Iterator[Rule]:
        if (node := nodes[tree_id, node_id]).leftChild >= 0:
            (threshold,) = node.split.leftCategoriesOrThreshold
            for child_id, above in ((node.leftChild, False), (node.rightChild, True)):
                condition = Condition(
                    FEATURES[node.split.featureIndex], above, threshold
                )
                # A later bound with the same feature and direction is tighter, so drop the earlier one.
                rule = tuple(
                    sorted(
                        [
                            *(
                                existing
                                for existing in path
                                if existing[:2] != condition[:2]
                            ),
                            condition,
                        ]
                    )
                )
                yield rule
                yield from extract_rules(tree_id, child_id, rule)

    return sorted(
        {rule for tree_id in range(n_trees) for rule in extract_rules(tree_id, 0, ())}
    )


def _assemble_vectors(train_df: DataFrame, feature_cols: list[Column]) -> DataFrame:
    return train_df.select(
        "label", array_to_vector(F.array(*feature_cols)).alias("features")
    )


def _rule_indicator(rule: Rule, features: Column) -> Column:
    """Return 1.0 if all of the rule's conditions hold, otherwise 0.0."""
    predicates = (
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(operator.and_, predicates).cast("double")


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum as a balanced tree; chaining hundreds of additions overflows the planner's stack."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
