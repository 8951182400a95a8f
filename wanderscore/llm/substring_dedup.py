"""Exact substring deduplication across a corpus, using de Bruijn graph compaction.

1. Word windows (k-mers) become edges, and repeated edges are found as short segments
   (``kmer_edges``).
2. Segments are joined on their endpoints into *walks*: spans that match one earlier source.
3. The graph branches wherever a walk joins or leaves its source. Between two such junctions lies
   a repeated nonbranching path, a *unitig*. Each document's unitigs are hashed once, and each
   junction gets a row with the cumulative digest of the unitigs before it.
4. A walk's endpoints are joined to their junctions, in both its own document and its source. The
   walk is verified if the digest difference is the same in both.
5. Only an edge hash collision can fail this check. Affected documents are retried with a new hash.

No step enumerates the occurrences of a passage, and the cost of a walk is independent of how many
junctions it crosses. Time and memory are linear in document length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import compress

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wanderscore.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    make_row_udf,
    prefix_sums,
    encode_utf8,
)
from wanderscore.llm.kmer_edges import EdgeHash, find_repeated_segments
from wanderscore.operators.joins import lookup_join
from wanderscore.operators.rows import union_all
from wanderscore.sources.scratch import Workspace, materialize

_SOURCE = ["source_doc", "source_tie"]
_ALIGNMENT = [*DOC_KEY_COLUMNS, *_SOURCE, "shift"]
_SPELLER = ["speller_doc", "speller_tie"]
_OUTCOME = "struct<n_words long, n_removed long, removed array<struct<start long, end long>>, text binary>"
_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_EDGE_HASHES = [EdgeHash(seed) for seed in range(4)]
# Small enough for the sum of two digests to fit into a long.
_DIGEST_MODULUS = 2**62


def remove_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove all words covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Words must match exactly, and
    duplicates are detected on the original input. Returns ``doc_id``, ``n_words``, ``n_removed``,
    the ``removed`` word ranges and the remaining ``text`` for each row. Retained words keep their
    trailing whitespace.

    Null text is treated as empty, and long texts are not truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text count as
    one document and get the same result. Empty input produces empty output. Hash collisions trigger
    a retry but cause no false positives or false negatives.

    Call this inside ``freeing_shuffles`` if executor disk space is limited.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    keyed_docs = docs.select("doc_id", *document_key(), encode_utf8().alias("text"))
    n_rows, n_documents, text_bytes = keyed_docs.agg(
        F.count("*"), F.count_distinct(*DOC_KEY_COLUMNS), F.sum(F.length("text"))
    ).first()
    texts = (
        keyed_docs
        if n_rows == n_documents
        else keyed_docs.dropDuplicates(DOC_KEY_COLUMNS)
    )

    repeats = _find_verified_walks(texts, window_words, text_bytes or 0)
    remove_spans_udf = make_row_udf(partial(_remove_spans, k=window_words), _OUTCOME)
    return (
        lookup_join(keyed_docs, repeats, DOC_KEY_COLUMNS)
        .select(
            "doc_id",
            remove_spans_udf("text", "walks.start", "walks.end").alias("outcome"),
        )
        .select("doc_id", "outcome.*")
        .withColumn("text", F.col("text").cast("string"))
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends instead of at garbage collection.

    The setting applies to all threads, so use this only when the job does not share its session.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _find_verified_walks(texts: DataFrame, k: int, text_bytes: int) -> DataFrame:
    """Return each document with repeats, and ``walks`` covering exactly its repeated edges.

    Every repeated edge lies on a walk regardless of the hash, so a document needs no retry once all
    its walks are verified.
    """
    verified_dfs, retry_keys = [], None
    for edge_hash in _EDGE_HASHES:
        segments = find_repeated_segments(texts, k, text_bytes, edge_hash)
        if retry_keys is not None:
            segments = lookup_join(segments, retry_keys, DOC_KEY_COLUMNS, "left_semi")
        with Workspace() as workspace:
            walks = workspace.supersede(
                _merge_segments(workspace.materialize(segments))
            )
            results = materialize(_verify_walks(walks, texts, k))
        verified_dfs.append(results.where("is_true"))
        if (
            failed_keys := results.where("NOT is_true").select(DOC_KEY_COLUMNS)
        ).isEmpty():
            return union_all(verified_dfs)
        retry_keys = materialize(failed_keys)
    raise RuntimeError(
        "repeats fail their verification under every hash; do the texts change?"
    )


def _merge_segments(pieces: DataFrame) -> DataFrame:
    """Merge adjacent segments with the same document, source and shift into walks."""
    join_keys = [*_ALIGNMENT, "node"]
    starts = pieces.select(
        *_ALIGNMENT, F.col("start").alias("node"), F.lit(True).alias("leaves")
    )
    ends = pieces.select(
        *_ALIGNMENT, F.col("end").alias("node"), F.lit(True).alias("enters")
    )
    endpoints = starts.join(ends, join_keys, "full").where(
        "leaves IS NULL OR enters IS NULL"
    )

    next_endpoint = F.lead("node").over(Window.partitionBy(_ALIGNMENT).orderBy("node"))
    return (
        endpoints.withColumn("end", next_endpoint)
        .where("leaves")
        .select(*_ALIGNMENT, F.col("node").alias("start"), "end")
    )


def _verify_walks(walks: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Return each document's ``walks``, with ``is_true`` set if all match their source digests."""

    def make_junction(key_columns: list[str], node: Column, sign: int) -> Column:
        key_fields = (
            F.col(column).alias(name) for column, name in zip(key_columns, _SPELLER)
        )
        return F.struct(*key_fields, node.alias("node"), F.lit(sign).alias("sign"))

    start = F.col("start")
    end = F.col("end")
    shift = F.col("shift")
    target = make_junction(DOC_KEY_COLUMNS, end, 1), make_junction(
        DOC_KEY_COLUMNS, start, -1
    )
    source = make_junction(_SOURCE, end + shift, -1), make_junction(
        _SOURCE, start + shift, 1
    )
    ends = walks.select(
        *DOC_KEY_COLUMNS, start, end, F.inline(F.array(*target, *source))
    )
    digests_match = F.sum(F.col("digest") * F.col("sign")) % _DIGEST_MODULUS == 0
    return (
        lookup_join(
            ends,
            _compute_junction_digests(ends, texts, k),
            [*_SPELLER, "node"],
            "inner",
        )
        .repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS, F.struct(start, end).alias("walk"))
        .agg(digests_match.alias("is_true"))
        .groupBy(DOC_KEY_COLUMNS)
        .agg(
            F.collect_list("walk").alias("walks"),
            F.bool_and("is_true").alias("is_true"),
        )
    )


def _compute_junction_digests(ends: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Compute each document's prefix ``digest`` at every ``node`` that is a walk endpoint."""
    nodes = ends.select(*_SPELLER, "node").distinct()
    nodes_by_doc = nodes.groupBy(_SPELLER).agg(F.collect_list("node").alias("node"))
    digest_udf = make_row_udf(partial(_spell, k=k), "array<long>")
    return (
        texts.withColumnsRenamed(dict(zip(DOC_KEY_COLUMNS, _SPELLER)))
        .join(nodes_by_doc, _SPELLER)
        .withColumn("digest", digest_udf("text", "node"))
        .select(*_SPELLER, F.inline(F.arrays_zip("node", "digest")))
    )


def _spell(text: bytes, nodes: list[int], k: int) -> np.ndarray:
    """Return each node's prefix digest: the modular sum of a second hash of all preceding edges."""
    words = text.split()
    normalized = b" ".join(words) + b" "
    starts = prefix_sums(np.fromiter(map(len, words), np.int64) + 1).tolist()
    edges = map(normalized.__getitem__, map(slice, starts, starts[k:]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, edges), np.uint64)
    return prefix_sums(hashes.view(np.int64))[nodes] % _DIGEST_MODULUS


def _remove_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None, k: int
) -> tuple:
    if not starts:
        return len(text.split()), 0, [], text
    words = _WORD_AND_SPACE.findall(text)
    is_removed = np.zeros(len(words), bool)
    for start, end in zip(starts, ends):
        is_removed[start : end + k - 1] = True
    bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False)).tolist()
    remaining_text = b"".join(compress(words, (~is_removed).tolist()))
    return (
        len(words),
        int(is_removed.sum()),
        list(zip(bounds[::2], bounds[1::2])),
        remaining_text,
    )
