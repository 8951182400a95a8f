"""Exact token end offsets, in bytes, for byte-level and SentencePiece tokenizers.

Both libraries report character-aligned spans, which serve as coarse offsets. These are wrong for a
token that ends mid-character, as byte-level and byte-fallback tokens can. Its exact end is found by
taking the next character-aligned token end and subtracting the byte lengths of the tokens between.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wanderscore.llm.tokenizing import get_token_bytes, respects_word_boundaries

# The symbol that represents a space in a SentencePiece vocabulary.
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class SpanTokenizer(ABC):
    """Base tokenizer for UTF-8 texts that begin with a space.

    ``spellings`` maps each token id to its bytes. If ``cuts_before_spaces`` is true, splitting a
    text before each space that follows a word and encoding the parts gives the same tokens.
    """

    def __init__(self, token_bytes: list[bytes], cuts_before_spaces: bool):
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.lengths = np.array(list(map(len, token_bytes)), np.int32)
        self.cuts_before_spaces = cuts_before_spaces
        self._starts_inside = _is_continuation(
            np.array([(tok or b" ")[0] for tok in token_bytes])
        )

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and each token's end offset in bytes."""
        ids, coarse_ends = self._coarse(text)
        is_char_end = np.ones(len(ids), bool)
        is_char_end[:-1] = ~self._starts_inside[ids[1:]]
        anchors = np.flatnonzero(is_char_end)[np.cumsum(is_char_end) - is_char_end]
        offsets = np.cumsum(self.lengths[ids])
        return ids, np.clip(
            coarse_ends[anchors] - (offsets[anchors] - offsets), 1, len(text)
        )

    @abstractmethod
    def _coarse(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and the end offsets reported by the library, in bytes."""


class ByteLevelTokenizer(SpanTokenizer):
    """Wraps a byte-level ``tokenizers`` definition, treating special tokens as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        # Disable the post-processor, which may trim whitespace from the offsets.
        tokenizer.post_processor = None
        super().__init__(
            get_token_bytes(tokenizer), respects_word_boundaries(tokenizer)
        )

    def _coarse(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(text.decode(), add_special_tokens=False)
        ends = np.fromiter(
            map(itemgetter(1), encoding.offsets), np.int64, len(encoding)
        )
        char_to_byte = np.flatnonzero(
            ~_is_continuation(np.frombuffer(text + b" ", np.uint8))
        )
        return np.array(encoding.ids, np.int32), char_to_byte[ends]


class SentencePieceTokenizer(SpanTokenizer):
    """Wraps a SentencePiece model that adds the leading space itself (a dummy prefix)."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        token_bytes = list(map(self._spelling, range(self._model.get_piece_size())))
        super().__init__(
            token_bytes, not any(b" " in tok.lstrip(b" ") for tok in token_bytes)
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_PIECE_SPACE, " ").encode()

    def _coarse(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        pieces = self._model.encode(text[1:], return_type="proto").pieces[:]
        ids = np.fromiter(map(attrgetter("id"), pieces), np.int32, len(pieces))
        return (
            ids,
            np.fromiter(map(attrgetter("end"), pieces), np.int64, len(pieces)) + 1,
        )


def _is_continuation(utf8_bytes: np.ndarray) -> np.ndarray:
    return utf8_bytes & 0xC0 == 0x80
