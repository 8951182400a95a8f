"""Token alignment between two tokenizers, for cross-vocabulary distillation.

Tokenizer A is a byte-level ``tokenizers`` definition and tokenizer B is a SentencePiece model. Byte
offsets where both end a token (``token_spans``) split a text into *groups*. The two tokens that end
a group form a *link*, and corpus-wide link counts determine the best A id for each B id.

Texts are aligned within their partitions. Only link counts are shuffled, after partial aggregation
in each task, so frequent words and heavily duplicated texts do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wanderscore.llm.documents import (
    chunk_batches,
    cache_per_worker,
    concat_ranges,
    release_memory,
    prefix_sums,
    encode_utf8,
)
from wanderscore.llm.token_spans import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    SpanTokenizer,
)
from wanderscore.llm.tokenizing import word_boundary_mask
from wanderscore.sources.scratch import materialize

_PAIR = ["a_id", "b_id"]
_ALIGNED = """doc_id long, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>,
    byte_cuts array<int>, links array<struct<a_id int, b_id int, n int>>"""

# Target bytes of text per alignment batch and per tokenizer call.
_LOAD_BYTES = 3 * 2**20
_CALL_BYTES = 2**12

# Token cache limits per Python worker: number of words, and word length in bytes.
_REMEMBERED_WORDS = 600_000
_LONGEST_REMEMBERED = 32


@dataclass(frozen=True)
class TokenizerPair:
    """Paths to tokenizer A (a byte-level ``tokenizers`` definition) and B (SentencePiece)."""

    byte_level_file: str
    piece_file: str


@dataclass(frozen=True)
class DerivedColumnSpec:
    """An extra output column; ``compute`` returns its values for a batch of aligned rows."""

    name: str
    data_type: str
    compute: Callable[[pa.RecordBatch], pa.Array]


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    derived_columns: Sequence[DerivedColumnSpec] = (),
) -> DataFrame:
    """Prefix each text with a space, encode it with both tokenizers, and align the tokens.

    Returns ``doc_id``, ``a_ids`` and ``b_ids`` for each row. ``a_cuts``, ``b_cuts`` and
    ``byte_cuts`` hold each group's end offset in A tokens, B tokens and bytes. ``links`` holds each
    distinct pair of linked ids, with the number ``n`` of groups it ends.

    Special token strings are treated as plain text. A text produces no tokens if it is null, empty
    or invalid UTF-8, or if either tokenizer fails to round-trip its exact bytes. Long texts are not
    truncated. There is one output row per input row, including duplicate rows and rows with null or
    shared ids. Empty input produces empty output.

    ``derived_columns`` are appended to the output and computed per batch in the same worker. Prefer
    them to a Python UDF on the result, which needs a second worker per task and makes Spark buffer
    and copy the tokens, at about eight times the size of the source text.
    """
    definition = Path(tokenizers.byte_level_file).read_text(encoding="utf-8")
    model = Path(tokenizers.piece_file).read_bytes()
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(_PairEncoder, definition, model)
    )

    def align_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        texts = [_encode_with_leading_space(text.as_py()) for text in chunk["text"]]
        aligned = pa.record_batch(
            {"doc_id": chunk["doc_id"], **_align_batch(texts, get_encoder())}
        )
        for column in derived_columns:
            aligned = aligned.append_column(column.name, column.compute(aligned))
        return aligned

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", _LOAD_BYTES):
            yield align_chunk(chunk)
            release_memory()

    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8().alias("text"))
    fields = [
        _ALIGNED,
        *(f"`{column.name}` {column.data_type}" for column in derived_columns),
    ]
    return texts.mapInArrow(align_partition, ", ".join(fields))


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the ``count`` of each linked ``a_id`` and ``b_id`` pair, with an ``is_best`` flag.

    ``is_best`` marks the most frequent pair for each B id, including ties. Linked tokens end at the
    same byte, so one is a suffix of the other. The row count is therefore bounded by roughly the
    total byte length of the vocabulary entries, regardless of corpus size.
    """
    counts = (
        aligned.select(F.inline("links")).groupBy(_PAIR).agg(F.sum("n").alias("count"))
    )
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts.withColumn("is_best", F.col("count") == max_count)


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace each row's ``links`` with scores based on link frequencies across all rows.

    ``n_links`` counts a row's links, ``n_best`` counts those marked best by ``count_links``, and
    ``count_sum`` sums their overall counts. All are zero for a row without links. The input is
    materialized once, so drop unneeded columns first.
    """
    scores = {
        "n_links": F.lit(1),
        "n_best": F.col("is_best").cast("int"),
        "count_sum": F.col("count"),
    }
    other_columns = [
        f"`{name}`" for name in aligned.columns if name not in ("links", *scores)
    ]
    row_id = F.monotonically_increasing_id().alias("number")
    indexed_df = materialize(
        aligned.select(row_id, "links", F.struct(*other_columns).alias("row"))
    )
    totals = (
        indexed_df.select("number", F.inline("links"))
        .join(F.broadcast(materialize(count_links(indexed_df))), _PAIR)
        .groupBy("number")
        .agg(*(F.sum(F.col("n") * score).alias(name) for name, score in scores.items()))
    )
    return indexed_df.join(totals, "number", "left").select(
        "row.*", *(F.zeroifnull(name).alias(name) for name in scores)
    )


def _encode_with_leading_space(text: bytes) -> bytes:
    """Prefix the text with a space, or return empty bytes if it is empty or invalid UTF-8."""
    try:
        return b" " + text if text.decode() else b""
    except UnicodeDecodeError:
        return b""


class _WordIndex:
    """A dictionary encoding of a batch's words, so each distinct word is tokenized only once.

    Texts are split only where both tokenizers are guaranteed to split. ``sequence`` holds the words
    of all texts as indices into ``distinct``, and ``text_bounds`` holds each text's offset in it.
    """

    def __init__(self, texts: list[bytes], by_word: bool):
        joined = b"".join(texts)
        text_ends = prefix_sums(list(map(len, texts)))
        is_boundary = _word_boundary_mask(joined) & by_word
        # Keep a trailing space with its word: SentencePiece emits no tokens for a lone space.
        is_boundary[text_ends - 1], is_boundary[text_ends] = False, True
        bounds = np.flatnonzero(is_boundary)
        words = _slice_at_offsets(joined, bounds).dictionary_encode()
        self.sequence = words.indices.to_numpy()
        self.text_bounds = np.searchsorted(bounds, text_ends)
        self.distinct = words.dictionary

    def drop_texts_with(self, is_faulty: np.ndarray) -> None:
        """Clear every text that contains a word flagged in ``is_faulty``."""
        is_valid = np.diff(prefix_sums(is_faulty[self.sequence])[self.text_bounds]) == 0
        n_words = np.diff(self.text_bounds)
        self.sequence = self.sequence[np.repeat(is_valid, n_words)]
        self.text_bounds = prefix_sums(n_words * is_valid)

    def in_texts(
        self, tokens: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, the text offsets and group end offsets."""
        ids, ends_group = (
            arr.to_numpy(zero_copy_only=False) for arr in tokens.values.flatten()
        )
        word_bounds = tokens.offsets.to_numpy()
        n_tokens = np.diff(word_bounds)[self.sequence]
        token_indices = concat_ranges(word_bounds[self.sequence], n_tokens)
        group_ends = np.flatnonzero(ends_group[token_indices]) + 1
        return ids[token_indices], prefix_sums(n_tokens)[self.text_bounds], group_ends


class _TokenizedWords:
    """One tokenizer's output for a batch of words: token ids, end offsets and round-trip failures.

    ``joined`` holds the concatenated words, delimited by ``bounds``. Each slice between consecutive
    ``call_bounds`` is encoded in one tokenizer call.
    """

    def __init__(
        self,
        tokenizer: SpanTokenizer,
        joined: bytes,
        bounds: np.ndarray,
        call_bounds: list[int],
    ):
        ids = [np.empty(0, np.int32)]
        ends = [np.empty(0, np.int64)]
        for start, end in pairwise(call_bounds):
            chunk_ids, chunk_ends = tokenizer.encode(joined[start:end])
            ids.append(chunk_ids)
            ends.append(chunk_ends + start)
        self._ids = np.concatenate(ids)
        self._ends = np.maximum.accumulate(np.concatenate(ends))
        self._word_bounds = np.searchsorted(self._ends, bounds, side="right")

        self.is_end = np.zeros(len(joined) + 1, bool)
        self.is_end[self._ends] = self.is_end[bounds] = True
        offsets = np.flatnonzero(self.is_end)
        spans = _slice_at_offsets(joined, offsets).take(
            np.searchsorted(offsets, self._ends) - 1
        )
        is_mismatch = pc.not_equal(spans, tokenizer.spellings.take(self._ids))
        self.is_misspelled = (
            self._per_word(is_mismatch.to_numpy(zero_copy_only=False)) > 0
        ) | (self._per_word(tokenizer.lengths[self._ids]) != np.diff(bounds))

    def in_words(self, other: _TokenizedWords) -> pa.ListArray:
        """Return each word's tokens as structs of ``id`` and ``ends_group``."""
        fields = [self._ids, other.is_end[self._ends]]
        tokens = pa.StructArray.from_arrays(fields, ["id", "ends_group"])
        return pa.ListArray.from_arrays(self._word_bounds, tokens)

    def _per_word(self, values: np.ndarray) -> np.ndarray:
        return np.diff(prefix_sums(values)[self._word_bounds])


class _PairEncoder:
    """Encodes words with both tokenizers and caches short words across batches."""

    def __init__(self, definition: str, model: bytes):
        self.sides = ByteLevelTokenizer(definition), SentencePieceTokenizer(model)
        self.by_word = all(tokenizer.cuts_before_spaces for tokenizer in self.sides)
        self._known = self._encode_new(pa.array([], pa.large_binary()))

    def encode(self, words: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        """Return each distinct ``word``, its ``a`` and ``b`` tokens, and an ``is_faulty`` flag."""
        # Searching in this direction builds the hash table over the smaller side.
        indices = pc.index_in(self._known["word"], value_set=words)
        cache_hits = indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)

        new_entries = self._encode_new(words.take(cache_misses))
        encoded = pa.concat_batches(
            [self._known.filter(indices.is_valid()), new_entries]
        )
        self._remember(new_entries, counts[cache_misses])
        return encoded.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _encode_new(self, words: pa.Array) -> pa.RecordBatch:
        joined = b"".join(words.to_numpy(zero_copy_only=False))
        bounds = prefix_sums(pc.binary_length(words).to_numpy())

        # A text's trailing whitespace would merge with the next word, so it ends a tokenizer call.
        is_full = np.diff(bounds // _CALL_BYTES, prepend=-1) > 0
        call_bounds = bounds[
            is_full | ~(_word_boundary_mask(joined)[bounds] & self.by_word)
        ].tolist()
        a, b = (
            _TokenizedWords(tokenizer, joined, bounds, call_bounds)
            for tokenizer in self.sides
        )
        is_faulty = a.is_misspelled | b.is_misspelled
        return pa.record_batch(
            {
                "word": words,
                "a": a.in_words(b),
                "b": b.in_words(a),
                "is_faulty": is_faulty,
            }
        )

    def _remember(self, encoded: pa.RecordBatch, counts: np.ndarray) -> None:
        """Cache short words up to capacity. Once half full, admit only repeated words."""
        free_slots = _REMEMBERED_WORDS - len(self._known)
        is_eligible = (counts > 1) | (free_slots > _REMEMBERED_WORDS // 2)
        is_short = pc.binary_length(encoded["word"]).to_numpy() <= _LONGEST_REMEMBERED
        to_cache = np.flatnonzero(is_eligible & is_short)[:free_slots]
        if len(to_cache):
            self._known = pa.concat_batches([self._known, encoded.take(to_cache)])


def _align_batch(texts: list[bytes], encoder: _PairEncoder) -> dict[str, pa.Array]:
    a_tokenizer, b_tokenizer = encoder.sides
    word_index = _WordIndex(texts, encoder.by_word)
    encoded = encoder.encode(word_index.distinct, np.bincount(word_index.sequence))
    word_index.drop_texts_with(encoded["is_faulty"].to_numpy(zero_copy_only=False))
    a_ids, a_bounds, a_ends = word_index.in_texts(encoded["a"])
    b_ids, b_bounds, b_ends = word_index.in_texts(encoded["b"])

    group_bounds = np.searchsorted(a_ends, a_bounds, side="right")
    text_idx = np.repeat(np.arange(len(texts)), np.diff(group_bounds))

    def to_relative_offsets(ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            group_bounds, (ends - bounds[text_idx]).astype(np.int32)
        )

    shape = (len(texts), len(a_tokenizer.spellings), len(b_tokenizer.spellings))
    links = np.ravel_multi_index(
        (text_idx, a_ids[a_ends - 1], b_ids[b_ends - 1]), shape
    )
    byte_offsets = prefix_sums(a_tokenizer.lengths[a_ids])
    return {
        "a_ids": pa.ListArray.from_arrays(a_bounds, a_ids),
        "b_ids": pa.ListArray.from_arrays(b_bounds, b_ids),
        "a_cuts": to_relative_offsets(a_ends, a_bounds),
        "b_cuts": to_relative_offsets(b_ends, b_bounds),
        "byte_cuts": to_relative_offsets(byte_offsets[a_ends], byte_offsets[a_bounds]),
        "links": _count_distinct_links(links, shape),
    }


def _count_distinct_links(links: np.ndarray, shape: tuple[int, int, int]) -> pa.Array:
    """Count each id pair per text, given flat indices into a (text, A id, B id) array."""
    distinct, counts = np.unique(links, return_counts=True)
    text_idx, *ids = np.unravel_index(distinct, shape)
    fields = [field.astype(np.int32) for field in (*ids, counts)]
    bounds = np.searchsorted(text_idx, np.arange(shape[0] + 1))
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(fields, [*_PAIR, "n"])
    )


def _word_boundary_mask(text: bytes) -> np.ndarray:
    """Return a mask over byte offsets 0 to ``len(text)`` marking spaces that follow a word."""
    return word_boundary_mask(text) & (
        np.frombuffer(text + b"\0", np.uint8) == ord(" ")
    )


def _slice_at_offsets(text: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
