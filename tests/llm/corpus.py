"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df
from wanderscore.llm.conversations import TURNS_TYPE

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """row doc tie count counts features score label group size slice ticket copies target
    fingerprint component leader words position seed slot context item_id spans host path key rule
    verdict stack template start ids node parent shard depth said n_bytes a_ids
    _key_hash a.b""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random lowercase words, twelve per line. Different seeds share no passages."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioulnrstdhé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )
    return "".join(
        word + (" " if n % 12 else ".\n") for n, word in enumerate(words, 1)
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def changed(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = split_words(text)
    return " ".join(
        f"other{n}" if n in positions else word for n, word in enumerate(words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and long texts, and duplicate IDs and rows."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \t\r\n\x0b\x0c", "en", None),
        (9004, "Ünï\u00a0CÖDÉ 😀\u2003x\x00y", "de", "wiki"),
        (9005, generate_text(9005, 60_000), "en", "web"),
        (None, generate_text(9006, 70), "en", "web"),
        (None, None, None, None),
        (9007, generate_text(9007, 70), "en", "web"),
        (9007, generate_text(9007, 70), "en", "web"),
        (9008, generate_text(9008, 70), "en", "wiki"),
        (9008, generate_text(9009, 80), "en", "wiki"),
        (-(2**63), generate_text(9010, 60), "en", None),
    ]


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, coalesced to three partitions."""
    full_rows = [(*row, "en", "web") if len(row) == 2 else row for row in rows]
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, full_rows).coalesce(3)
    )


def conversations(spark, chats: list[tuple]) -> DataFrame:
    """Build a DataFrame from (conv_id, turns) rows, where each turn is a (role, text) pair."""
    return with_conflicting_columns(
        make_df(spark, f"conv_id long, turns {TURNS_TYPE}", chats).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_cols)


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the result has the input's columns and the conflicting ones keep their values."""
    assert result_df.dtypes == input_df.dtypes
    row = result_df.first()
    assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)


def sample(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def load_sample_chats(data_dir: str) -> list[tuple]:
    """Load the conversations in ``data_dir`` as (conv_id, turns) rows."""
    chats = {}
    for row in sample(data_dir, "conversations"):
        sort_key = (row["turn"] is not None, row["turn"])
        chats.setdefault(row["conv_id"], []).append(
            (sort_key, row["role"] or "", row["text"] or "")
        )
    return [
        (conv_id, [turn[1:] for turn in sorted(turns)])
        for conv_id, turns in chats.items()
    ]


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
