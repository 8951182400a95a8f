"""Queries that run each corpus operator on a directory's full tables with production settings.

The directory contains ``documents``, ``pages``, ``benchmark`` (``item_id``, ``text``) and
``labels`` (``doc_id``, ``quality``) as ``<name>.parquet``. Each query returns one row per document
or page. The two conversation reports take their input as a DataFrame instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.llm.chat_formatting import ChatFormat, format_chats, decode_chats
from wanderscore.llm.decontamination import flag_contaminated
from wanderscore.llm.digests import compute_terminal_digests, group_digests
from wanderscore.llm.html_extraction import extract_main_text
from wanderscore.llm.mixing import assign_round_robin_weights, plan_mix
from wanderscore.llm.pii import BASE_RECOGNIZERS, detect_pii
from wanderscore.llm.prefix_trie import build_prefix_trie
from wanderscore.llm.quality_classifier import (
    RuleEnsemble,
    fit_rule_ensemble,
    score_documents,
)
from wanderscore.llm.quality_rules import evaluate_quality
from wanderscore.llm.simhash import group_near_duplicates
from wanderscore.llm.substring_dedup import freeing_shuffles, remove_repeated_passages
from wanderscore.llm.token_alignment import (
    DerivedColumnSpec,
    TokenizerPair,
    align_tokens,
    score_links,
)
from wanderscore.llm.token_shards import read_token_shards, write_token_shards
from wanderscore.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from wanderscore.sources.locations import output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def token_shard_index(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token shards and return each document's offset and checksum."""
    return export_tokens(
        read_corpus_table(spark, source, "documents"), target, tokenizer_dir
    )


def quality_rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return evaluate_quality(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_fences", ",").alias("failed_fences"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_structs))
        .toDF("verdict", "host", "path")
    )
    return apply_url_rules(read_corpus_table(spark, source, "pages"), rules)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    docs = read_corpus_table(spark, source, "documents")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def repeated_passage_removal(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and remaining text hash."""
    with freeing_shuffles(spark):
        deduplicated = remove_repeated_passages(
            read_corpus_table(spark, source, "documents")
        )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = extract_main_text(read_corpus_table(spark, source, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score document quality with a rule ensemble and flag documents in the holdout set."""
    docs = read_corpus_table(spark, source, "documents")
    model = fit_quality_model(docs, read_corpus_table(spark, source, "labels"))
    return score_documents(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that overlap the benchmark and count the matching benchmark items."""
    docs = read_corpus_table(spark, source, "documents")
    return flag_contaminated(docs, read_corpus_table(spark, source, "benchmark"))


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the base PII kinds."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detect_pii(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def tokenizer_agreement(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency."""
    tokenizer_paths = (
        _resolve_tokenizer_path(name, tokenizer_dir)
        for name in (TOKENIZER_FILE, PIECE_MODEL_FILE)
    )
    docs = read_corpus_table(spark, source, "documents")
    digest_spec = DerivedColumnSpec("groups_sha256", "string", group_digests)
    aligned = align_tokens(docs, TokenizerPair(*tokenizer_paths), [digest_spec])
    size_cols = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_cuts"}
    summaries = aligned.select(
        "doc_id",
        *(
            F.size(column).cast("long").alias(name)
            for name, column in size_cols.items()
        ),
        "groups_sha256",
        "links",
    )
    return score_links(summaries).select(
        "doc_id", *size_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def prefix_sharing_report(conversations: DataFrame) -> DataFrame:
    """Return each prefix trie node with a digest of the ids of conversations that end there."""
    nodes, terminals = build_prefix_trie(conversations)
    return nodes.join(compute_terminal_digests(terminals), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def chat_format_report(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format conversations, decode their token ids, and hash the decoded turns and loss text."""
    chat_format = ChatFormat(_resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return decode_chats(format_chats(conversations, chat_format), chat_format).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("n_chars").alias("formatted_chars"),
        "n_tokens",
    )


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the source directory with all its columns."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fit a ``quality`` model on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = labels.where(~_is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return fit_rule_ensemble(docs, train_labels)


def export_tokens(
    docs: DataFrame, target: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards and read back each document's offset, length and CRC-32.

    Without a ``target``, the shards are temporary and last for the lifetime of the application.
    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    output_dir = output_folder(spark, target)
    write_token_shards(
        docs, output_dir, _resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), END_ID
    )
    return read_token_shards(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
