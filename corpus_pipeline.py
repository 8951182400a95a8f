"""Pipeline that turns raw documents into token ID shards for training.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages but the last return rows of their input and preserve every column, regardless of name.
Every stage accepts an empty DataFrame, and texts are always evaluated without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wanderscore.llm.decontamination import drop_contaminated
from wanderscore.llm.mixing import assign_round_robin_weights, mix_sources
from wanderscore.llm.quality_classifier import drop_low_quality
from wanderscore.llm.queries import (
    SOURCE_WEIGHTS,
    export_tokens,
    fit_quality_model,
    read_corpus_table,
)
from wanderscore.llm.simhash import drop_near_duplicates
from wanderscore.sources.scratch import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled subset of ``docs`` and drop the rows it rejects.

    Null text is treated as empty, and duplicate rows get the same prediction. If there are no
    labels, all rows are kept.
    """
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each cluster of near-duplicates.

    Identical rows also count as duplicates, as do all texts with no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each row whose text overlaps a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample rows to match the source weights.

    Upsampled rows keep their ID. A null source is treated as its own source, and texts with no
    words are dropped. A seeded hash of ID and text breaks ties between texts of equal length.
    """
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write all rows to token shards and return each row's location, length and checksum.

    Duplicate rows are included. Null text is encoded as just the end-of-text token. Null IDs sort
    last, and a hash of the text breaks ties between equal IDs.
    """
    return export_tokens(docs, target)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving the shards to ``target`` if given.

    Each stage's output is written to the shared checkpoint directory and released once the next
    stage completes.
    """
    *transform_stages, (_, export_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage in transform_stages:
            docs = workspace.supersede(stage(spark, docs, sf_dir))
        return export_stage(spark, docs, sf_dir, target)
