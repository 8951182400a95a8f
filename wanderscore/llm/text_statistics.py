"""Text statistics and derived ratios used by the quality filters."""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wanderscore.llm.documents import make_row_udf, encode_utf8

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_dup_line_words",
    "n_distinct_words",
    "n_top_word",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

# Maps each ratio name to its (numerator, denominator) count fields.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_line_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
}

_CHARACTER_CLASSES = {
    "n_symbols": list(b"#*$%&|<>"),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
    "n_punctuation": list(b".,;:!?"),
}
_REPEAT_WINDOW = 3


def text_counts(text: Column | str = "text") -> Column:
    """Return a struct of ``COUNT_FIELDS`` for the full text, all zero if it is null or blank.

    ``word_chars`` counts code points in words. Lines are split on line feeds, ignoring blank lines;
    ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts words covered by
    a trigram that occurs more than once. ``n_top_word`` is the count of the most frequent word.
    """
    fields = ", ".join(f"{name} long" for name in COUNT_FIELDS)
    return make_row_udf(_count, f"struct<{fields}>")(encode_utf8(text))


def ratio(name: str, counts: Column) -> Column:
    """Compute one of the ``RATIOS`` from a ``text_counts`` struct; zero if there are no words."""
    numerator, denominator = RATIOS[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))


def _count(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct_lines = set(lines)
    word_counts = Counter(words)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode(errors="replace")),
        "n_dup_lines": len(lines) - len(distinct_lines),
        "n_dup_line_words": len(words)
        - sum(len(line.split()) for line in distinct_lines),
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": len(lines),
        "n_distinct_words": len(word_counts),
        "n_top_word": max(word_counts.values(), default=0),
        **{
            name: int(byte_counts[chars].sum())
            for name, chars in _CHARACTER_CLASSES.items()
        },
    }


def _count_repeat_words(words: list[bytes]) -> int:
    ngrams = list(
        map(b" ".join, zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    )
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    repeats = np.fromiter(map(ngram_counts.get, ngrams), np.int64) - 1
    return int(
        np.count_nonzero(np.convolve(repeats, np.ones(_REPEAT_WINDOW, np.int64)))
    )
