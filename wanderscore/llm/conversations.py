"""Helpers for the one-row-per-conversation format that conversation operators expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_TYPE = "array<struct<role string, text string>>"


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into a ``turns`` array per ``conv_id``.

    Turns are sorted by ``turn`` (nulls first), with ties broken by role and then text. A null role
    or text becomes an empty string, duplicate rows are kept, and rows with a null ID form one
    conversation. Like a document, each conversation must fit in a single row.
    """
    turn = F.struct(
        "turn", _make_turn_struct(F.col("role"), F.col("text")).alias("said")
    )
    return turns_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn))["said"].alias("turns")
    )


def fill_null_turns() -> Column:
    """Return the ``turns`` column with null arrays, roles and texts replaced by empty values."""
    turns = F.transform(
        "turns", lambda turn: _make_turn_struct(turn["role"], turn["text"])
    )
    return F.coalesce(turns, F.array().cast(TURNS_TYPE))


def _make_turn_struct(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )
