"""Test the corpus queries against their reference SQL, and on edge-case and empty tables."""

from collections import Counter
from zlib import crc32

import pytest

from storepulse.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    generate_labelled_rows,
    write_corpus,
)
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_cases_concurrently,
)

REFERENCE_SQL = {
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.exact_copies: queries.EXACT_DUPLICATES_SQL,
    queries.quality_verdicts: queries.QUALITY_VERDICTS_SQL,
}
QUERIES = [
    *REFERENCE_SQL,
    queries.toxicity_scores,
    queries.document_languages,
    queries.packed_sequences,
    queries.token_digests,
    queries.document_shards,
    queries.quality_scores,
    queries.near_copies,
]


@pytest.fixture(scope="module")
def on_odd_and_empty_tables(request, spark, tmp_path_factory):
    labels = [
        (doc_id, i % 2, None if i % 3 else 1)
        for i, (doc_id, *_) in enumerate(EDGE_CASE_ROWS)
    ]
    pages = [(doc_id, source, text) for doc_id, text, _, source in EDGE_CASE_ROWS]
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_ROWS, labels, pages
    )
    empty_dir = write_corpus(tmp_path_factory.mktemp("empty-corpus"))

    def run_on_both_corpora(query):
        return [
            (df.dtypes, df.collect())
            for df in (query(spark, edge_case_dir), query(spark, empty_dir))
        ]

    return run_cases_concurrently(request, "query", run_on_both_corpora)


@pytest.mark.parametrize("query", QUERIES)
def test_query_preserves_edge_case_rows_and_handles_empty_input(
    on_odd_and_empty_tables, query
):
    (dtypes, rows), empty_result = on_odd_and_empty_tables[query].result()
    id_counts = Counter(row[0] for row in rows if not row.asDict().get("piece"))
    assert id_counts == Counter(row[0] for row in EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in rows if "score" in row)
    assert empty_result == (dtypes, [])


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert (
        assert_matches_sql(query(spark, medium_dir), REFERENCE_SQL[query], medium_dir)
        > 0
    )


@pytest.mark.parametrize("query", [queries.exact_copies, queries.quality_verdicts])
def test_native_query_handles_edge_case_texts_without_python_udfs(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.delattr("pyspark.sql.udf._wrap_function")
    rows = [
        (i, text, None, [None, "web"][i % 2]) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = write_corpus(tmp_path, rows)
    assert assert_matches_sql(
        query(spark, data_dir), REFERENCE_SQL[query], data_dir
    ) == len(rows)


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [
        (queries.toxicity_scores, 5, 0),
        (queries.quality_scores, 4, 2),
        (queries.document_languages, 4, 2),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, labelled_dir, tmp_path, query, folds, fold
):
    def is_held_out(doc_id):
        return crc32(str(doc_id).encode()) % folds == fold

    documents, labels = generate_labelled_rows()
    documents = [
        (doc_id, text, "zz" if is_held_out(doc_id) else lang, "other")
        for doc_id, text, lang, _ in documents
    ]
    labels = [
        (
            (doc_id, 1 - quality, 1 - toxic)
            if is_held_out(doc_id)
            else (doc_id, quality, toxic)
        )
        for doc_id, quality, toxic in labels
    ]
    perturbed_results = collect_sorted_rows(
        query(spark, write_corpus(tmp_path, documents[::-1], labels))
    )
    assert perturbed_results == collect_sorted_rows(query(spark, labelled_dir))
    assert all(
        held_out == is_held_out(doc_id) for doc_id, held_out, *_ in perturbed_results
    )
