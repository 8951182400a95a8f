"""Find the repeated edges in a corpus's de Bruijn graph.

Each window of ``k`` words is an edge from the node of its first ``k - 1`` words to the node of its
last ``k - 1``, so a document is a walk. Edges are bucketed by their minimizer, the smallest hash of
a short n-gram within them. Identical edges land in the same bucket, and adjacent edges are usually
shuffled together as a *run* with one set of coordinates (Chikhi et al., "Compacting de Bruijn
graphs from sequencing data quickly and in low memory", 2016). This keeps the shuffle to about ten
bytes per edge.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wanderscore.llm.documents import DOC_KEY_COLUMNS, chunk_batches, concat_ranges

# A run is consecutive edges in one document; a repeated segment pairs two runs with the same words.
_RUN = np.dtype([("doc", "<i8"), ("tie", "<i8"), ("start", "<i4"), ("length", "<i4")])
_PIECE = np.dtype([("copy", _RUN), ("source", _RUN)])

_PARCEL_COLUMNS = "bucket int, runs binary, edges binary, pieces binary"
_PIECE_COLUMNS = "doc long, tie long, start int, end int, source_doc long, source_tie long, shift int"

# Bytes of text a task hashes per chunk, bytes of text per bucket, and bytes of a bucket to buffer
# before deduplicating its edges.
_LOAD_BYTES = 8 * 2**20
_BUCKET_BYTES = 2 * 2**20
_GATHER_BYTES = 16 * 2**20

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class EdgeHash(NamedTuple):
    """A 64-bit polynomial window hash over seeded word hashes, with ``multiplier`` as the base."""

    seed: int
    multiplier: int = _ODD_MULTIPLIER

    def of_words(self, text: bytes) -> np.ndarray:
        hashes = map(xxhash.xxh3_64_intdigest, text.split(), repeat(self.seed))
        return np.fromiter(hashes, np.uint64)

    def of_windows(self, word_hashes: np.ndarray, width: int) -> np.ndarray:
        base = np.uint64(self.multiplier)
        return _rolling_reduce(lambda acc, x: acc * base + x, word_hashes, width)


def find_repeated_segments(
    docs: DataFrame, k: int, text_bytes: int, edge_hash: EdgeHash
) -> DataFrame:
    """Return all edges that repeat an earlier occurrence, grouped into contiguous segments.

    ``docs`` is unique on ``DOC_KEY_COLUMNS`` and has about ``text_bytes`` in its binary ``text``
    column. In each segment, a document's edges in ``[start, end)`` have the same hashes as those of
    an earlier source, offset by ``shift`` words. A segment ends where the two walks diverge or
    change bucket.

    Each chunk of documents deduplicates its edges before the shuffle, so a passage repeated across
    a third of the corpus does not skew its buckets.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(4 * n_partitions, math.ceil(text_bytes / _BUCKET_BYTES))
    schema = to_arrow_schema(StructType.fromDDL(_PARCEL_COLUMNS))

    def bucket_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", _LOAD_BYTES):
            if rows := list(_pack_edge_buckets(chunk, k, n_buckets, edge_hash)):
                yield pa.RecordBatch.from_pylist(rows, schema)

    def find_bucket_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _resolve_bucket(batches, _GATHER_BYTES)

    bucketed = docs.select(*DOC_KEY_COLUMNS, "text").mapInArrow(
        bucket_edges, _PARCEL_COLUMNS
    )
    # Assign buckets round-robin: hash partitioning so few would double the load on some tasks.
    partitioned = bucketed.repartitionById(n_partitions, "bucket")
    return partitioned.groupBy("bucket").applyInArrow(
        find_bucket_segments, _PIECE_COLUMNS
    )


class _EdgeRuns:
    """The edges of a set of runs, concatenated in corpus order."""

    def __init__(self, runs: np.ndarray, edges: np.ndarray):
        order = np.lexsort((runs["start"], runs["tie"], runs["doc"]))
        self.runs = runs[order]
        self.edges = edges[
            concat_ranges(_offsets(runs["length"])[order], self.runs["length"])
        ]
        self._offsets = _offsets(self.runs["length"])
        self._run_of = np.repeat(
            np.arange(len(runs), dtype=np.int32), self.runs["length"]
        )

    def split_repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each edge's first occurrence, and all duplicates as segments."""
        codes, _ = pd.factorize(self.edges)
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        first_indices = np.flatnonzero(is_first)
        dup_indices = np.flatnonzero(~is_first)
        # A word repeated many times is a self-loop. Matching the previous edge makes it one segment.
        source_indices = np.where(
            codes[dup_indices] == codes[dup_indices - 1],
            dup_indices - 1,
            first_indices[codes[dup_indices]],
        )

        is_segment_start = self.gaps(dup_indices) | self.gaps(source_indices)
        segments = np.empty(np.count_nonzero(is_segment_start), _PIECE)
        segments["copy"] = self.runs_at(dup_indices, is_segment_start)
        segments["source"] = self.runs_at(source_indices, is_segment_start)
        return first_indices, segments

    def gaps(self, places: np.ndarray) -> np.ndarray:
        """Flag each index that does not directly follow the previous one in the same run."""
        return (np.diff(places, prepend=-1) != 1) | (
            np.diff(self._run_of[places], prepend=-1) != 0
        )

    def runs_at(self, places: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
        """Return the coordinates of the edges at indices ``places``, grouped into runs."""
        run_starts = np.flatnonzero(is_run_start)
        run_indices = self._run_of[places[run_starts]]
        runs = self.runs[run_indices]
        runs["start"] += places[run_starts] - self._offsets[run_indices]
        runs["length"] = np.diff(run_starts, append=len(places))
        return runs


def _pack_edge_buckets(
    chunk: pa.RecordBatch, k: int, n_buckets: int, edge_hash: EdgeHash
) -> Iterator[dict]:
    """Pack a chunk's distinct edges into one row per bucket, along with its repeated segments."""
    edge_runs, minimizers = _extract_edges(
        chunk.sort_by([(name, "ascending") for name in DOC_KEY_COLUMNS]), k, edge_hash
    )
    first_indices, segments = edge_runs.split_repeats()
    buckets = (minimizers[first_indices] % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    first_indices = first_indices[order]
    buckets = buckets[order].astype(np.int64)

    is_bucket_start = np.diff(buckets, prepend=-1) != 0
    is_run_start = is_bucket_start | edge_runs.gaps(first_indices)
    runs = edge_runs.runs_at(first_indices, is_run_start)
    edges = edge_runs.edges[first_indices]
    edge_bounds = [*np.flatnonzero(is_bucket_start), len(edges)]
    run_bounds = [*np.flatnonzero(is_bucket_start[is_run_start]), len(runs)]
    n_rows = len(edge_bounds) - 1
    for i, (start, end) in enumerate(pairwise(edge_bounds)):
        yield {
            "bucket": int(buckets[start]),
            "runs": runs[run_bounds[i] : run_bounds[i + 1]].tobytes(),
            "edges": edges[start:end].tobytes(),
            "pieces": segments[i::n_rows].tobytes(),
        }


def _extract_edges(
    chunk: pa.RecordBatch, k: int, edge_hash: EdgeHash
) -> tuple[_EdgeRuns, np.ndarray]:
    """Return all edges and their minimizers. The documents must already be in corpus order."""
    hashes_by_doc = [edge_hash.of_words(text.as_py()) for text in chunk["text"]]
    word_hashes = np.concatenate(hashes_by_doc)
    n_words = np.array([len(hashes) for hashes in hashes_by_doc])

    runs = np.zeros(len(chunk), _RUN)
    runs["doc"], runs["tie"] = chunk["doc"].to_numpy(), chunk["tie"].to_numpy()
    runs["length"] = np.maximum(n_words - k + 1, 0)
    starts = concat_ranges(_offsets(n_words), runs["length"])

    ngram_size = math.ceil(k / 4)
    minimizers = _rolling_reduce(
        np.minimum, edge_hash.of_windows(word_hashes, ngram_size), k - ngram_size + 1
    )
    return (
        _EdgeRuns(runs, edge_hash.of_windows(word_hashes, k)[starts]),
        minimizers[starts],
    )


def _resolve_bucket(
    batches: Iterator[pa.RecordBatch], max_buffer_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's repeated segments, periodically deduplicating edges to limit memory."""
    runs, edges, buffered_bytes = [], [], 0
    for batch in batches:
        yield _segments_to_batch(_unpack(batch["pieces"].to_pylist(), _PIECE))
        for chunk in chunk_batches([batch], "edges", max_buffer_bytes):
            if buffered_bytes >= max_buffer_bytes:
                edge_runs = _EdgeRuns(_unpack(runs, _RUN), _unpack(edges, np.uint64))
                first_indices, segments = edge_runs.split_repeats()
                yield _segments_to_batch(segments)
                runs = [
                    edge_runs.runs_at(
                        first_indices, edge_runs.gaps(first_indices)
                    ).tobytes()
                ]
                edges = [edge_runs.edges[first_indices].tobytes()]
                buffered_bytes = 0
            runs += chunk["runs"].to_pylist()
            edges += chunk["edges"].to_pylist()
            buffered_bytes += chunk["edges"].nbytes
    _, segments = _EdgeRuns(
        _unpack(runs, _RUN), _unpack(edges, np.uint64)
    ).split_repeats()
    yield _segments_to_batch(segments)


def _segments_to_batch(pieces: np.ndarray) -> pa.RecordBatch:
    copy, source = pieces["copy"], pieces["source"]
    return pa.record_batch(
        {
            "doc": copy["doc"],
            "tie": copy["tie"],
            "start": copy["start"],
            "end": copy["start"] + copy["length"],
            "source_doc": source["doc"],
            "source_tie": source["tie"],
            "shift": source["start"] - copy["start"],
        }
    )


def _unpack(buffers: Sequence[bytes], dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(buffers), dtype)


def _rolling_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``."""
    n_windows = max(len(values) - width + 1, 0)
    acc = values[:n_windows]
    for offset in range(1, width):
        acc = combine(acc, values[offset : offset + n_windows])
    return acc


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths
