"""Tests for token alignment against a reference that encodes whole texts and sums token byte lengths."""

import random
import re
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, batched, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sample,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_records,
    values,
)
from wanderscore.llm import token_alignment
from wanderscore.llm.queries import (
    PIECE_MODEL_FILE,
    TOKENIZER_FILE,
    tokenizer_agreement,
)
from wanderscore.llm.token_alignment import (
    DerivedColumnSpec,
    TokenizerPair,
    align_tokens,
    count_links,
    score_links,
)

# A byte-level vocabulary maps these bytes to themselves, and the rest to code points from U+0100.
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + n): byte
    for n, byte in enumerate(sorted(set(range(256)).difference(PRINTABLE_BYTES)))
}

EDGE_CASE_CHARS = [*"ab é힣😀𒀀'.1\n\t\x00\u00a0\u2003\u3000\ufffd"]
EDGE_CASE_CHARS += ["  ", " the", "'s", "<s>", "<|endoftext|>"]


@pytest.fixture(scope="module")
def pair() -> TokenizerPair:
    return TokenizerPair(
        tokenizer_file(TOKENIZER_FILE), tokenizer_file(PIECE_MODEL_FILE)
    )


@cache
def libraries(pair: TokenizerPair) -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(pair.byte_level_file)
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=pair.piece_file)


def build_expected_alignment(
    pair: TokenizerPair, doc_id: int | None, text: str | None
) -> dict:
    def piece_to_bytes(piece: str) -> bytes:
        fallback = re.fullmatch("<0x(..)>", piece)
        return (
            bytes.fromhex(fallback[1]) if fallback else piece.replace("▁", " ").encode()
        )

    byte_tokenizer, piece_tokenizer = libraries(pair)
    encoding = byte_tokenizer.encode(f" {text or ''}", add_special_tokens=False)
    a_ids, b_ids = encoding.ids, piece_tokenizer.encode(text or "")
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in encoding.tokens]
    b_bytes = [
        piece_to_bytes(piece_tokenizer.id_to_piece(token_id)) for token_id in b_ids
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        a_ids = b_ids = a_bytes = b_bytes = []

    a_count_by_offset, b_count_by_offset = (
        {end: n for n, end in enumerate(accumulate(map(len, tokens)), 1)}
        for tokens in (a_bytes, b_bytes)
    )
    cuts = sorted(a_count_by_offset.keys() & b_count_by_offset.keys())
    links = Counter(
        (a_ids[a_count_by_offset[cut] - 1], b_ids[b_count_by_offset[cut] - 1])
        for cut in cuts
    )
    return {
        "doc_id": doc_id,
        "a_ids": a_ids,
        "b_ids": b_ids,
        "a_cuts": [a_count_by_offset[cut] for cut in cuts],
        "b_cuts": [b_count_by_offset[cut] for cut in cuts],
        "byte_cuts": cuts,
        "links": [
            {"a_id": a, "b_id": b, "n": n} for (a, b), n in sorted(links.items())
        ],
    }


def build_expected_report(pair: TokenizerPair, rows: list[tuple]) -> list[dict]:
    def get_token_groups(row: dict) -> list[tuple[list, list]]:
        sides = (
            [
                row[f"{side}_ids"][start:end]
                for start, end in pairwise([0, *row[f"{side}_cuts"]])
            ]
            for side in "ab"
        )
        return list(zip(*sides))

    docs = [
        (row[0], get_token_groups(build_expected_alignment(pair, *row[:2])))
        for row in rows
    ]
    counts = Counter((a[-1], b[-1]) for _, groups in docs for a, b in groups)
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}

    def build_report_row(doc_id: int | None, groups: list[tuple[list, list]]) -> dict:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        return {
            "doc_id": doc_id,
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": len(groups),
            "n_best": sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            "count_sum": sum(counts[a[-1], b[-1]] for a, b in groups),
            "groups_sha256": sha256(serialized.encode()).hexdigest() if groups else "",
        }

    return [build_report_row(*doc) for doc in docs]


def awkward_rows(count: int) -> list[tuple]:
    rng = random.Random(13)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(1, 12)))
        for _ in range(count)
    ]
    texts += [" ", "a ", "a  ", "▁", "a ▁ the", "a the", " " * 70, "a" * 9000]
    return list(enumerate(texts))


def test_report_matches_reference_on_sample_documents(spark, pair, small_data):
    rows = [(row["doc_id"], row["text"]) for row in sample(small_data, "documents")]
    expected = build_expected_report(pair, rows)
    assert any(0 < row["n_best"] < row["n_links"] < row["n_a"] for row in expected)
    assert_same_rows(tokenizer_agreement(spark, small_data), expected)


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + awkward_rows(20), [(1, None), (2, "")], []],
    ids=len,
)
def test_report_handles_edge_cases_and_empty_input(spark, pair, source, rows):
    documents(spark, rows).write.parquet(f"{source}/documents.parquet")
    assert_same_rows(
        tokenizer_agreement(spark, source), build_expected_report(pair, rows)
    )


@pytest.mark.parametrize(("load_bytes", "call_bytes"), [(200, 16), (2**20, 2**12)])
def test_aligns_split_characters_and_whitespace(
    spark, pair, monkeypatch, load_bytes, call_bytes
):
    monkeypatch.setattr(token_alignment, "_LOAD_BYTES", load_bytes)
    monkeypatch.setattr(token_alignment, "_CALL_BYTES", call_bytes)
    rows = awkward_rows(3000)
    expected = [build_expected_alignment(pair, *row) for row in rows]
    assert_same_rows(align_tokens(documents(spark, rows), pair), expected)


def test_report_uses_one_python_worker_per_task(spark, pair, source, monkeypatch):
    plans = []
    materialize = token_alignment.materialize

    def record_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(token_alignment, "materialize", record_plan_and_materialize)
    monkeypatch.setattr(token_alignment, "_LOAD_BYTES", 200)
    rows = awkward_rows(100)
    documents(spark, rows).write.parquet(f"{source}/documents.parquet")
    assert_same_rows(
        tokenizer_agreement(spark, source), build_expected_report(pair, rows)
    )
    assert re.findall(r"MapIn\w+|\w+EvalPython", "".join(plans)) == ["MapInArrow"]


def test_derived_columns_are_appended_to_full_alignment(spark, pair):
    n_groups_spec = DerivedColumnSpec(
        "n groups", "int", lambda batch: pc.list_value_length(batch["a_cuts"])
    )
    rows = make_edge_case_rows() + awkward_rows(20)
    aligned = [build_expected_alignment(pair, *row[:2]) for row in rows]
    expected = [row | {"n groups": len(row["a_cuts"])} for row in aligned]
    assert_same_rows(
        align_tokens(documents(spark, rows), pair, [n_groups_spec]), expected
    )


@pytest.mark.parametrize("room", [50, 100_000])
def test_word_cache_is_bounded_and_does_not_affect_later_batches(
    pair, monkeypatch, room
):
    monkeypatch.setattr(token_alignment, "_REMEMBERED_WORDS", room)
    tokenizer_json = Path(pair.byte_level_file).read_text(encoding="utf-8")
    encoder = token_alignment._PairEncoder(
        tokenizer_json, Path(pair.piece_file).read_bytes()
    )
    for batch in batched(awkward_rows(1000) * 2, 100):
        aligned = token_alignment._align_batch(
            [f" {text}".encode() for _, text in batch], encoder
        )
        actual = pa.record_batch({"doc_id": [doc_id for doc_id, _ in batch], **aligned})
        assert actual.to_pylist() == [
            build_expected_alignment(pair, *row) for row in batch
        ]
        assert 0 < len(encoder._known) <= room


def test_groups_split_character_when_both_tokenizers_use_byte_tokens(spark, pair):
    (row,) = collect_records(align_tokens(documents(spark, [(1, "힣")]), pair))
    assert row["byte_cuts"] == row["a_cuts"] == row["b_cuts"] == [1, 2, 3, 4]


def test_tokenizer_with_normalizer_encodes_whole_texts(spark, pair, tmp_path):
    lowercase_tokenizer = Tokenizer.from_file(pair.byte_level_file)
    lowercase_tokenizer.normalizer = normalizers.Lowercase()
    lowercase_tokenizer.save(str(tmp_path / "lowering.json"))
    lowercase_pair = TokenizerPair(str(tmp_path / "lowering.json"), pair.piece_file)
    rows = [*awkward_rows(50), (-1, "a Capital")]
    expected = [build_expected_alignment(lowercase_pair, *row) for row in rows]
    assert expected[0]["a_ids"] and not expected[-1]["a_ids"]
    assert_same_rows(align_tokens(documents(spark, rows), lowercase_pair), expected)


def test_invalid_utf8_text_has_no_tokens(spark, pair):
    # The first text is corrupted on purpose.
    df = make_df(spark, "doc_id long, text binary", [(1, b"a \xff b"), (2, b"a b")])
    aligned_df = align_tokens(df.withColumn("text", F.col("text").cast("string")), pair)
    assert values(aligned_df, "doc_id", "byte_cuts") == [(1, []), (2, [2, 4])]


def test_tied_links_are_all_best_and_extra_columns_are_preserved(spark):
    rows = [
        (1, [(1, 9, 2), (3, 9, 1)]),
        (1, [(2, 9, 3), (1, 9, 1), (3, 8, 1)]),
        (None, []),
    ]
    links_df = make_df(
        spark, "number int, links array<struct<a_id int, b_id int, n int>>", rows
    )
    assert values(count_links(links_df).where("is_best"), "a_id", "b_id") == [
        (1, 9),
        (2, 9),
        (3, 8),
    ]
    scored_df = score_links(with_conflicting_columns(links_df))
    assert values(scored_df, "number", "n_links", "n_best", "count_sum", "count") == [
        (None, 0, 0, 0, "count"),
        (1, 3, 2, 7, "count"),
        (1, 5, 5, 13, "count"),
    ]
