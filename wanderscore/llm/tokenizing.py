"""Encode texts with a ``tokenizers`` definition, caching token ids per word where possible."""

from __future__ import annotations

import re
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# The word cache uses about 20 MB per Python worker. It is stored in flat arrays because Python
# objects would take five times as much memory, which the worker would never release.
_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32

# Latin letters with an optional leading space, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")

# A byte-level vocabulary maps bytes that are unprintable in Latin-1 to code points from U+0100 up.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# Every non-ASCII whitespace character begins with one of these bytes in UTF-8.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)`` on full texts.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and
    only uncached words are tokenized, which is several times faster. Other tokenizers fall back to
    encoding one text at a time.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")
        self._by_word = respects_word_boundaries(self._tokenizer)
        self._merge = self._tokenizer.model.tokenize
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's token ids. Invalid UTF-8 is treated as the replacement character."""
        if not self._by_word or not any(texts):
            return [np.array(self._ids(text), self.id_type) for text in texts]

        joined = b"".join(texts)
        text_bounds = np.cumsum([0, *map(len, texts)])
        is_boundary = word_boundary_mask(joined)
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()

        encoded = self._encode_words(words.dictionary, np.bincount(words.indices))
        packed_ids = encoded.take(words.indices)
        ends = (
            np.cumsum(pc.binary_length(packed_ids).to_numpy()) // self.id_type.itemsize
        )
        ids = np.frombuffer(packed_ids.buffers()[2], self.id_type, ends[-1])
        token_offsets = np.append(0, ends)[np.searchsorted(bounds, text_bounds)]
        return [ids[start:end] for start, end in pairwise(token_offsets)]

    def _encode_words(self, words: pa.Array, counts: np.ndarray) -> pa.Array:
        """Return packed token ids for distinct words; ``counts`` holds their batch frequencies."""
        # Searching in this direction builds the hash table over the smaller side.
        indices = pc.index_in(self._known_words, value_set=words)
        cache_hits = indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)

        new_words = words.take(cache_misses)
        packed = map(self._packed_ids, new_words.to_numpy(zero_copy_only=False))
        new_ids = pa.array(packed, pa.large_binary())
        ids = pa.concat_arrays([self._known_ids.filter(indices.is_valid()), new_ids])
        self._remember(new_words, new_ids, counts[cache_misses])
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _remember(self, words: pa.Array, ids: pa.Array, counts: np.ndarray) -> None:
        """Cache short words up to capacity. Once half full, admit only repeated words."""
        free_slots = _REMEMBERED_WORDS - len(self._known_words)
        is_eligible = (counts > 1) | (free_slots > _REMEMBERED_WORDS // 2)
        is_short = pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        to_cache = np.flatnonzero(is_eligible & is_short)[:free_slots]
        if len(to_cache):
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(to_cache)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, ids.take(to_cache)])

    def _packed_ids(self, word: bytes) -> bytes:
        if _PLAIN_WORD.fullmatch(word):
            symbols = word.decode("latin-1").translate(BYTE_SYMBOLS)
            ids = [token.id for token in self._merge(symbols)]
        else:
            ids = self._ids(word)
        return array(self.id_type.char, ids).tobytes()

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids


def get_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the decoded bytes of each token in a byte-level vocabulary, indexed by token id."""
    symbol_to_byte = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocab = tokenizer.get_vocab()
    token_bytes = [b""] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        is_added = token_id in added_tokens
        token_bytes[token_id] = (
            token.encode()
            if is_added
            else token.translate(symbol_to_byte).encode("latin-1")
        )
    return token_bytes


def word_boundary_mask(text: bytes) -> np.ndarray:
    """Return a mask over byte offsets 0 to ``len(text)`` marking guaranteed word boundaries.

    A boundary is a space or line feed after non-whitespace, or a period or comma after a lowercase
    ASCII letter.
    """
    padded = np.frombuffer(b"   " + text + b"\0", np.uint8)
    current, previous = padded[3:], padded[2:-1]
    is_lead_byte = np.isin(padded, list(_MULTIBYTE_SPACE_LEAD_BYTES), kind="sort")
    may_follow_space = (previous <= ord(" ")) | is_lead_byte[1:-2] | is_lead_byte[:-3]
    follows_letter = (previous >= ord("a")) & (previous <= ord("z"))
    return ((current == ord(" ")) | (current == ord("\n"))) & ~may_follow_space | (
        ((current == ord(".")) | (current == ord(","))) & follows_letter
    )


def respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether splitting a text at ``word_boundary_mask`` leaves its token ids unchanged."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip
            or token.single_word
            or _PLAIN_WORD.fullmatch(token.content.encode() + b"a")
            or word_boundary_mask(b"a" + token.content.encode()).any()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
