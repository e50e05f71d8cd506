"""Test SimHash fingerprints, matching pairs and clusters against a brute-force Python reference."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from storepulse.llm import queries
from storepulse.llm.duplicates import deduplicate_documents
from storepulse.llm.hamming import find_hamming_pairs, segment_lookups
from storepulse.llm.simhash import near_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, stored
from tests.support import frame, sort_rows, collect_sorted_rows

UINT64_MASK = 2**64 - 1


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def hamming_distance(a, b):
    return ((a ^ b) & UINT64_MASK).bit_count()


def compute_expected_duplicates(rows):
    """Return the expected (doc_id, fingerprint, keep_id, group_size, kept) for each row."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    unvisited, results = [(row[0], fingerprint(row[1])) for row in rows], []
    while unvisited:
        component = [unvisited.pop(0)]
        for _, bits in component:
            component += [
                other for other in unvisited if hamming_distance(bits, other[1]) <= 2
            ]
            unvisited = [
                other for other in unvisited if hamming_distance(bits, other[1]) > 2
            ]
        results += [
            (*row, component[0][0], len(component), i == 0)
            for i, row in enumerate(component)
        ]
    return sort_rows(results)


def collect_dedup_results(result_df):
    rows = collect_sorted_rows(
        result_df, "doc_id", "fingerprint", "keep_id", "group_size", "kept"
    )
    return sort_rows(
        (doc_id, bits & UINT64_MASK, *rest) for doc_id, bits, *rest in rows
    )


def test_edge_cases_match_reference(odd_documents):
    result_df = near_duplicates(odd_documents)
    expected = compute_expected_duplicates(EDGE_CASE_ROWS)
    assert collect_dedup_results(result_df) == expected
    retained_ids = collect_sorted_rows(
        deduplicate_documents(odd_documents, result_df), "doc_id"
    )
    assert retained_ids == [row[:1] for row in expected if row[-1]]


def test_near_duplicates_are_grouped_transitively(spark):
    words, rows = generate_text(5, 500).split(), []
    for i in range(60):
        words[i * 7] = f"edit{i}"
        rows.append((100 - i, " ".join(words)))
    expected = compute_expected_duplicates(rows)
    assert (
        collect_dedup_results(near_duplicates(make_documents_df(spark, rows)))
        == expected
    )
    assert any(
        a[2] == b[2] and hamming_distance(a[1], b[1]) > 2
        for a, b in combinations(expected, 2)
    )


@pytest.mark.parametrize(
    ("max_distance", "segments", "bucket_rows"),
    [(2, 2, 512), (2, 2, 4), (3, 3, 16), (1, 4, 512)],
)
def test_finds_all_hamming_pairs_in_dense_clusters(
    spark, max_distance, segments, bucket_rows
):
    rng = Random(6)
    centres = [0, UINT64_MASK, rng.getrandbits(64)]
    bit_ranges = [range(64), range(10), range(26, 38), range(54, 64)]
    bit_flips = (
        rng.sample(rng.choice(bit_ranges), rng.randint(0, 4)) for _ in range(900)
    )
    unsigned = {
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    values = sorted(value - (value >> 63 << 64) for value in unsigned)
    fingerprints_df = frame(spark, "fingerprint bigint", [(value,) for value in values])
    expected = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert (
        collect_sorted_rows(
            find_hamming_pairs(fingerprints_df, max_distance, segments, bucket_rows)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "segments"), [(0, 2), (2, 1), (2, 2), (3, 2), (3, 5)]
)
def test_segment_lookups_cover_all_differences_at_max_distance(max_distance, segments):
    lookups = set(segment_lookups(max_distance, segments))
    masks = {mask for mask, _ in lookups}
    for bits in combinations(range(64), max_distance):
        difference = sum(1 << bit for bit in bits)
        assert any((mask, difference & mask) in lookups for mask in masks)


def test_near_duplicate_query_matches_reference(spark, small_dir):
    expected = compute_expected_duplicates(
        stored(small_dir, "documents", "text").items()
    )
    actual = collect_sorted_rows(queries.near_copies(spark, small_dir))
    assert actual == [
        (doc_id, f"{bits:016x}", keep_id) for doc_id, bits, keep_id, *_ in expected
    ]
