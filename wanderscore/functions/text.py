"""Column expressions for building sentences and normalizing codes and titles."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def map_label_to_text(label: Column, text_by_label: Mapping[str, str]) -> Column:
    """Look up the text for a label, returning null for an unknown label."""
    entries = (F.lit(text) for entry in text_by_label.items() for text in entry)
    return F.try_element_at(F.create_map(*entries), label)


def join_sentences(*sentences: Column) -> Column:
    """Join sentences with single spaces."""
    return F.concat_ws(" ", *sentences)


def normalize_code(code: Column) -> Column:
    """Trim spaces and uppercase ASCII letters, leaving non-ASCII letters unchanged."""
    return F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)


def normalize_title(title: Column) -> Column:
    """Apply Unicode NFC, which composes Hangul jamo into syllables, then ``normalize_code``.

    Spark has no built-in Unicode normalization, so this is the only expression here to use a UDF.
    """

    @F.pandas_udf("string")
    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return normalize_code(normalize_nfc(title))
