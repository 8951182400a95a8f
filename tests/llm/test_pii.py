"""Tests for PII detection against a Python regex reference. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from tests.llm.corpus import assert_native_plan, documents, make_edge_case_rows, sample
from tests.support import assert_same_rows, collect_records
from wanderscore.llm.pii import BASE_RECOGNIZERS, detect_pii
from wanderscore.llm.queries import personal_data_spans


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(match: str) -> bool:
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def base_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_spans(spark, texts: list[str], **options) -> list[list[dict]]:
    spans_df = detect_pii(documents(spark, list(enumerate(texts))), **options)
    return [
        row["spans"]
        for row in sorted(collect_records(spans_df), key=lambda row: row["doc_id"])
    ]


def test_sample_documents_match_reference_base_spans(spark, medium_data):
    expected = []
    for row in sample(medium_data, "documents"):
        spans = base_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RECOGNIZERS
        }
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            {
                "doc_id": row["doc_id"],
                **counts,
                "base_sha256": digest,
                "spans": serialized,
            }
        )
    result_df = personal_data_spans(spark, medium_data)
    assert_same_rows(result_df, expected)
    assert_native_plan(result_df)


def test_overlapping_candidates_match_leftmost_without_retry(spark):
    fragments = [
        *"  ..--@@++()01_%😀é\n",
        "a",
        "x@y.zz",
        "255",
        "256",
        "1.2.3.4",
        "0000007",
        "+82 10",
    ]
    fragments += [
        "4111111111111111",
        "4111-1111 1111-1111",
        "4222222222222",
        "5550100",
        "9" * 12,
    ]
    rng = random.Random(10)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(4000)]
    spans_per_doc = find_spans(spark, texts, recognizers=BASE_RECOGNIZERS)
    actual = [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in spans_per_doc
    ]
    assert actual == list(map(base_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RECOGNIZERS)


def test_extended_recognizers_use_checksums_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN: DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN: DE89370400440532013001.": [],
        "my SSN is 123-45-6789": [("ssn", "123-45-6789", 0.65)],
        "part 123-45-6789": [],
        "my SSN is 666-45-6789": [],
        "SSN" + " " * 40 + "123-45-6789": [],
        "call (202) 555-0143 today": [("local_phone", "(202) 555-0143", 0.65)],
        "전화번호 010-5550-0143": [("local_phone", "010-5550-0143", 0.65)],
        "recall 202-555-0143": [],
        "call about order 202-555-0143": [],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 1.0)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.55)],
    }
    actual = {
        text: [
            (span["kind"], text[span["start"] : span["end"]], span["score"])
            for span in spans
        ]
        for text, spans in zip(expected, find_spans(spark, list(expected)))
    }
    assert actual == expected


def test_long_runs_and_many_matches_avoid_stack_overflow_and_quadratic_time(spark):
    long_runs = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 250_000,
        "x@y" + ".z" * 250_000,
    ]
    spans_per_doc = find_spans(spark, [*long_runs, "😀 a@b.cc " * 30_000])
    assert list(map(len, spans_per_doc)) == [0, 0, 0, 1, 30_000]
    assert [span["start"] for span in spans_per_doc[-1]] == list(
        range(2, 9 * 30_000, 9)
    )


def test_edge_case_rows_return_empty_span_lists(spark):
    records = collect_records(detect_pii(documents(spark, make_edge_case_rows())))
    assert [row["spans"] for row in records] == [[]] * len(make_edge_case_rows())
