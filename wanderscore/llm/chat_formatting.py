"""Tokenize conversations and build loss masks for fine-tuning.

Each conversation is rendered in full (``chat_template``) and encoded once, so its token IDs match
those seen at inference time. Each token has character offsets (``offset_encoding``). Both the
offsets and the turn spans are sorted, so binary search finds the tokens of each turn.

Template markers are registered as special tokens, so no token crosses a text boundary and the mask
covers exactly the text of the trained roles. Rows are processed per partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from wanderscore.llm.chat_template import ChatTemplate, unescape
from wanderscore.llm.conversations import TURNS_TYPE, fill_null_turns
from wanderscore.llm.documents import chunk_bounds, cache_per_worker, release_memory
from wanderscore.llm.offset_encoding import create_offset_encoder

_FORMATTED_SCHEMA = """conv_id long, text string, ids array<int>, loss_mask array<boolean>,
    turn_tokens array<struct<start int, end int>>"""
_DECODED_SCHEMA = (
    f"conv_id long, turns {TURNS_TYPE}, loss_text string, n_chars long, n_tokens long"
)

# Chunk size within a task, in bytes of text when encoding and in token IDs when decoding.
_CHUNK_SIZE = 2**20


@dataclass(frozen=True)
class ChatFormat:
    """Chat formatting config: a ``tokenizers`` JSON file, a template and the roles to train on.

    Markers missing from the vocabulary get the next available IDs. With ``trains_closing``, the
    loss also includes each trained turn's closing marker, which teaches the model to end its turn.
    """

    tokenizer_file: str
    template: ChatTemplate = ChatTemplate()
    trained_roles: Collection[str] = ("assistant",)
    trains_closing: bool = False


class ChatTokenizer(NamedTuple):
    """A ``tokenizer`` with chat markers added and a ``template`` escaping its special tokens."""

    tokenizer: Tokenizer
    template: ChatTemplate


def load_chat_tokenizer(chat_format: ChatFormat) -> ChatTokenizer:
    """Load the tokenizer and template that ``format_chats`` uses to produce token IDs.

    Encoding the template's ``prompt`` without adding special tokens gives exactly the IDs that
    preceded that turn's text during training.
    """
    return _build_chat_tokenizer(
        _read_tokenizer_json(chat_format), chat_format.template
    )


def format_chats(conversations_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Render and tokenize rows of ``conv_id`` and ``turns``, as returned by ``collect_turns``.

    Each output row has ``conv_id``, the rendered ``text``, its token ``ids``, a ``loss_mask`` with
    one entry per token, and ``turn_tokens``, the token range of each turn's text.

    A null role or text is treated as empty. Empty texts and conversations without turns have no
    tokens. Invalid UTF-8 is replaced with U+FFFD, and nothing is truncated. There is one output row
    per input row, including duplicates and null or non-unique IDs. Empty input gives empty output.
    """
    get_codec = cache_per_worker(
        conversations_df.sparkSession, _make_codec_factory(chat_format)
    )
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(batch["n_bytes"].to_numpy(), _CHUNK_SIZE):
                rows = batch.slice(start, end - start).to_pylist()
                yield pa.RecordBatch.from_pylist(list(get_codec().encode(rows)), schema)
            release_memory()

    def sanitize_utf8(turn: Column) -> Column:
        return F.struct(
            *(F.make_valid_utf8(turn[name]).alias(name) for name in ("role", "text"))
        )

    turns = F.transform(fill_null_turns(), sanitize_utf8).alias("turns")
    sizes = F.transform("turns", lambda turn: F.octet_length(turn["text"]))
    return (
        conversations_df.select(F.col("conv_id").cast("long"), turns)
        .withColumn(
            "n_bytes", F.aggregate(sizes, F.lit(0).cast("long"), lambda acc, x: acc + x)
        )
        .mapInArrow(encode_batches, _FORMATTED_SCHEMA)
    )


def decode_chats(formatted_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Decode the ``ids`` and ``loss_mask`` from ``format_chats`` to inspect the training input.

    Each output row has ``conv_id``, the decoded ``turns``, the unescaped ``loss_text`` selected by
    the mask, and the conversation length as ``n_chars`` and ``n_tokens``. A lossless tokenizer,
    such as a byte-level one, recovers the original turns and the text of the trained roles.
    """
    get_codec = cache_per_worker(
        formatted_df.sparkSession, _make_codec_factory(chat_format)
    )
    schema = to_arrow_schema(StructType.fromDDL(_DECODED_SCHEMA))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(
                pc.list_value_length(batch["ids"]).to_numpy(), _CHUNK_SIZE
            ):
                decoded = [
                    {"conv_id": conv_id.as_py()}
                    | get_codec().decode(ids.values, mask.values)
                    for conv_id, ids, mask in zip(
                        *batch.slice(start, end - start).columns
                    )
                ]
                yield pa.RecordBatch.from_pylist(decoded, schema)
            release_memory()

    return formatted_df.select("conv_id", "ids", "loss_mask").mapInArrow(
        decode_batches, _DECODED_SCHEMA
    )


def find_overlapping_tokens(token_offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return the half-open range of tokens that overlap each character span.

    Both inputs are sorted (start, end) rows. Tokens may overlap each other, as happens when a
    multibyte character is split across tokens.
    """
    starts = np.searchsorted(token_offsets[:, 1], spans[:, 0], side="right")
    ends = np.searchsorted(token_offsets[:, 0], spans[:, 1], side="left")
    return np.column_stack([starts, np.where(spans[:, 0] < spans[:, 1], ends, starts)])


def _read_tokenizer_json(chat_format: ChatFormat) -> str:
    return Path(chat_format.tokenizer_file).read_text(encoding="utf-8")


def _build_chat_tokenizer(definition: str, template: ChatTemplate) -> ChatTokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the post-processor, which may trim whitespace from the offsets.
    tokenizer.post_processor = None

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    special_tokens = [token.content for token in added_tokens if token.special]
    tokenizer.add_special_tokens(
        [
            AddedToken(marker, normalized=False, special=True)
            for marker in template.markers
        ]
    )
    return ChatTokenizer(
        tokenizer, replace(template, reserved=(*template.reserved, *special_tokens))
    )


def _make_codec_factory(chat_format: ChatFormat) -> partial[_ChatCodec]:
    return partial(_ChatCodec, _read_tokenizer_json(chat_format), chat_format)


class _ChatCodec:
    """Per-worker codec that converts between turns and token IDs."""

    def __init__(self, definition: str, chat_format: ChatFormat):
        self._format = chat_format
        tokenizer, self._template = _build_chat_tokenizer(
            definition, chat_format.template
        )
        self._encoder = create_offset_encoder(tokenizer)

    def encode(self, rows: list[dict]) -> Iterator[dict]:
        rendered = [
            self._template.render((turn["role"], turn["text"]) for turn in row["turns"])
            for row in rows
        ]
        encoded = self._encoder.encode([text for text, _ in rendered])
        for row, (text, spans), (ids, offsets) in zip(
            rows, rendered, encoded, strict=True
        ):
            turn_tokens = find_overlapping_tokens(
                offsets, np.reshape(spans, (-1, 2))
            ).tolist()
            mask = np.zeros(len(ids), bool)
            for turn, (start, end) in zip(row["turns"], turn_tokens):
                if turn["role"] in self._format.trained_roles:
                    mask[start : end + self._format.trains_closing] = True
            yield {
                "conv_id": row["conv_id"],
                "text": text,
                "ids": ids,
                "loss_mask": mask,
                "turn_tokens": list(map(tuple, turn_tokens)),
            }

    def decode(self, ids: pa.Array, mask: pa.Array) -> dict:
        text = self._encoder.decode(ids.to_numpy())
        return {
            "turns": self._template.parse(text),
            "loss_text": unescape(self._encoder.decode(ids.filter(mask).to_numpy())),
            "n_chars": len(text),
            "n_tokens": len(ids),
        }
