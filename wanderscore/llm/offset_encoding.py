"""Encode whole texts to token ids with character offsets, and decode ids back to text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, decoders

from wanderscore.llm.tokenizing import (
    Encoder,
    get_token_bytes,
    respects_word_boundaries,
)

# Bytes of the form 0b10xxxxxx, which never start a UTF-8 character.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class EncodedText(NamedTuple):
    """A text's token ``ids`` and ``offsets``, one (start, end) row per token in code points."""

    ids: np.ndarray
    offsets: np.ndarray


class OffsetEncoder:
    """Encodes without adding special tokens, and decodes without dropping them."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: Sequence[str]) -> Iterator[EncodedText]:
        """Tokenize each text. Tokens that split a multi-byte character each span that character."""
        for text in texts:
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            offsets = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)
            yield EncodedText(np.array(encoding.ids, np.int32), offsets.reshape(-1, 2))

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


class ByteOffsetEncoder(OffsetEncoder):
    """A faster ``OffsetEncoder`` for byte-level tokenizers, with identical results.

    The ``tokenizers`` library spends most of its time tracking byte alignments. When the token
    bytes reproduce the text exactly, offsets can be derived from token lengths instead, and the ids
    can come from an ``Encoder``.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        token_bytes = get_token_bytes(tokenizer)
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._n_begun = np.array(
            [
                len(token.translate(None, _UTF8_CONTINUATION_BYTES))
                for token in token_bytes
            ]
        )
        self._n_touched = self._n_begun + [
            token[:1] in _UTF8_CONTINUATION_BYTES for token in token_bytes
        ]

    def encode(self, texts: Sequence[str]) -> Iterator[EncodedText]:
        utf8_texts = [text.encode() for text in texts]
        for text, text_bytes, ids in zip(
            texts, utf8_texts, self._encoder.encode(utf8_texts)
        ):
            if self._spell(ids) == text_bytes:
                ends = np.cumsum(self._n_begun[ids])
                offsets = np.column_stack([ends - self._n_touched[ids], ends])
                yield EncodedText(ids.astype(np.int32), offsets)
            else:
                yield from super().encode([text])

    def decode(self, ids: np.ndarray) -> str:
        return self._spell(ids).decode(errors="replace")

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(self._tokenizer.to_str())

    def _spell(self, ids: np.ndarray) -> bytes:
        if not len(ids):
            return b""
        _, offsets_buffer, data_buffer = self._spellings.take(ids).buffers()
        return data_buffer[
            : np.frombuffer(offsets_buffer, np.int64)[len(ids)]
        ].to_pybytes()


def create_offset_encoder(tokenizer: Tokenizer) -> OffsetEncoder:
    """Return the fastest encoder that reproduces this tokenizer's ids and offsets."""
    if respects_word_boundaries(tokenizer) and isinstance(
        tokenizer.decoder, decoders.ByteLevel
    ):
        return ByteOffsetEncoder(tokenizer)
    return OffsetEncoder(tokenizer)
