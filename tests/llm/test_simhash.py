"""Tests for SimHash grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest
import xxhash

from tests.llm.corpus import (
    assert_columns_preserved,
    changed,
    documents,
    make_edge_case_rows,
    generate_text,
    sample,
    split_words,
)
from tests.support import make_df, rows_broadcast, values
from wanderscore.llm.queries import near_duplicate_groups
from wanderscore.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    group_near_duplicates,
)


def reference_simhash(text: str | None) -> int:
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def find_groups_brute_force(
    fingerprints: set[int], max_distance: int = 3
) -> dict[int, list[int]]:
    groups, unvisited = {}, set(fingerprints)
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            group += neighbors
        groups |= dict.fromkeys(group, group)
    return groups


def expected_rows(rows: list[tuple]) -> list[tuple]:
    hashed_rows = [(row[0], reference_simhash(row[1])) for row in rows]
    groups = find_groups_brute_force({bits for _, bits in hashed_rows})

    def get_component_id(bits: int) -> int | None:
        return min(
            (
                n
                for n, doc_bits in hashed_rows
                if doc_bits in groups[bits] and n is not None
            ),
            default=None,
        )

    return [(doc_id, bits, get_component_id(bits)) for doc_id, bits in hashed_rows]


def test_sample_document_groups_match_brute_force(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in sample(medium_data, "documents")]
    expected = sorted(
        (n, f"{bits:016x}", component_id)
        for n, bits, component_id in expected_rows(rows)
    )
    result_df = near_duplicate_groups(spark, medium_data)
    assert values(result_df, "doc_id", "fingerprint", "component_id") == expected
    assert any(doc_id != component_id for doc_id, _, component_id in expected)


def test_edge_case_rows_get_expected_fingerprints_and_groups(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(["One", "oNE", "two words", "a b c d", "É", "é"]),
    ]
    result_df = group_near_duplicates(documents(spark, rows))
    expected = Counter(
        (n, signed(bits), component_id) for n, bits, component_id in expected_rows(rows)
    )
    assert (
        Counter(values(result_df, "doc_id", "fingerprint", "component_id")) == expected
    )


@pytest.mark.parametrize(("distance", "max_bucket"), [(1, 1024), (3, 16), (4, 1024)])
def test_finds_all_matches_at_max_distance_and_in_oversized_buckets(
    spark, distance, max_bucket
):
    rng = random.Random(distance)

    def flip_bits(bits: int, n_flips: int, width: int = 64) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(width), n_flips))

    fingerprints = {0, 2**63, 2**64 - 1, 2**63 - 1}
    for n_flips in [distance, distance + 1] * 150:
        fingerprints |= {
            base_bits := rng.getrandbits(64),
            flip_bits(base_bits, n_flips),
        }
    fingerprints |= {
        flip_bits(base_bits, rng.randint(2, 6), width=32) for _ in range(400)
    }

    fingerprints_df = make_df(
        spark, "fingerprint long", [(signed(bits),) for bits in fingerprints]
    )
    result_df = find_fingerprint_components(fingerprints_df, distance, max_bucket)
    groups = find_groups_brute_force(fingerprints, distance).items()
    expected = [
        (signed(bits), min(map(signed, group)))
        for bits, group in groups
        if len(group) > 1
    ]
    assert values(result_df, "fingerprint", "component") == sorted(expected)


def test_variants_and_segments_are_not_broadcast(spark):
    text = generate_text(1, 3000)
    rows = [
        (0, changed(text, 7)),
        (1, text),
        *((n, generate_text(n, 20)) for n in range(2, 500)),
    ]
    with rows_broadcast(spark) as broadcast_sizes:
        actual = values(
            group_near_duplicates(documents(spark, rows)), "doc_id", "component_id"
        )
    assert actual == [(n, component_id) for n, _, component_id in expected_rows(rows)]
    assert 0 < max(broadcast_sizes) <= len(rows)


def test_group_representatives_are_not_broadcast(spark):
    rows = [(n, generate_text(n % 200, 20)) for n in range(300)]
    with rows_broadcast(spark) as broadcast_sizes:
        actual = values(
            group_near_duplicates(documents(spark, rows)), "doc_id", "component_id"
        )
    assert actual == [(n, n % 200) for n in range(300)]
    assert not any(broadcast_sizes)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    duplicates = [(n, text) for n in range(10, 300)] + [
        (5, changed(text, 7)),
        (None, text),
    ]
    docs = documents(spark, duplicates + make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert values(deduplicated_df, "doc_id") == [
        None,
        -(2**63),
        5,
        9001,
        9004,
        9005,
        9007,
        9008,
        9008,
    ]
    assert_columns_preserved(deduplicated_df, docs)
