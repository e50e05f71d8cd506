"""Test exact deduplication against a pure Python reference implementation."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from storepulse.llm import exact_dedup
from storepulse.llm.duplicates import deduplicate_documents
from storepulse.llm.exact_dedup import exact_duplicates, merge_runs
from storepulse.operators import screening
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, make_documents_df
from tests.support import sort_rows, collect_sorted_rows

COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def normalise_whitespace(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def compute_expected_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[normalise_whitespace(text)].append(doc_id)
    return sort_rows(
        (doc_id, ids[0], len(ids), index == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    )


def test_edge_cases_match_reference(odd_documents):
    assert collect_sorted_rows(
        exact_duplicates(odd_documents), *COLUMNS, "text_sha256"
    ) == compute_expected_duplicates(EDGE_CASE_ROWS)


@pytest.mark.parametrize(("fan_in", "rounds"), [(2, 4), (3, 1)])
def test_result_is_independent_of_merge_tree_shape(spark, fan_in, rounds):
    rows = [
        (n, "flood" if n % 3 == 0 else f"text {n % 211}") for n in range(900, 0, -1)
    ]
    result_df = exact_duplicates(
        make_documents_df(spark, rows, partitions=13), fan_in, rounds
    )
    assert collect_sorted_rows(
        result_df, *COLUMNS, "text_sha256"
    ) == compute_expected_duplicates(rows)


def test_merge_runs_combines_only_adjacent_runs(spark):
    runs_df = spark.range(8).select(
        F.col("id").alias("run"),
        exact_dedup.signature(F.lit("same")).alias("content"),
        (100 - F.col("id")).alias("keeper"),
        F.lit(5).alias("group_size"),
    )
    assert collect_sorted_rows(
        merge_runs(runs_df, 4), "run", "keeper", "group_size"
    ) == [(0, 97, 20), (1, 93, 20)]


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    def length_only_signature(text):
        return F.struct(F.length(text).cast("string").cast("binary").alias("digest"))

    monkeypatch.setattr(exact_dedup, "signature", length_only_signature)
    rows = [
        *enumerate(["a b", "c d", "a  b", "c\nd", "e f", "longer", "longer", "alone"])
    ]
    result_df = exact_duplicates(make_documents_df(spark, rows))
    assert collect_sorted_rows(result_df, *COLUMNS) == [
        row[:-1] for row in compute_expected_duplicates(rows)
    ]


@pytest.mark.parametrize("screen_bits", [screening.SCREEN_BITS, 2])
def test_keeps_one_row_per_text_and_preserves_columns(
    odd_documents, monkeypatch, screen_bits
):
    monkeypatch.setattr(screening, "SCREEN_BITS", screen_bits)
    deduplicated_df = deduplicate_documents(
        odd_documents, exact_duplicates(odd_documents)
    )
    assert deduplicated_df.dtypes == odd_documents.dtypes
    rows = deduplicated_df.collect()
    assert {row[4:] for row in rows} == {CONFLICTING_COLUMN_NAMES}
    actual = Counter(
        (r.doc_id, sha256(normalise_whitespace(r.text).encode()).hexdigest())
        for r in rows
    )
    assert actual == Counter(
        (row[0], row[4])
        for row in compute_expected_duplicates(EDGE_CASE_ROWS)
        if row[3]
    )
