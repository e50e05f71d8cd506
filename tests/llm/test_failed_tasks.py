"""Test that operator output is unchanged when each task reading the input fails once and retries."""

import pytest
from pyspark.sql import functions as F

from storepulse.llm.duplicates import deduplicate_documents
from storepulse.llm.exact_dedup import exact_duplicates
from storepulse.llm.packing import pack_sequences
from storepulse.llm.quality_rules import apply_quality_rules
from storepulse.llm.queries import word_token_count
from storepulse.llm.sharding import assign_shards
from storepulse.llm.simhash import near_duplicates
from storepulse.llm.warc_reader import read_archives
from storepulse.llm.warc_writer import write_archives
from storepulse.storage.scratch import materialize, scratch_folder
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import (
    inject_task_failures,
    collect_sorted_rows,
    run_cases_concurrently,
)


def archived(documents):
    archive_dir = scratch_folder(documents.sparkSession, "warc")
    pages_df = documents.select("doc_id", "source", "text").toDF(
        "page_id", "url", "html"
    )
    write_archives(pages_df, archive_dir)
    records_df = read_archives(documents.sparkSession, archive_dir)
    return records_df.select("headers.page-id", "headers.warc-type", "payload")


OPERATORS = {
    "warc": archived,
    "exact_dedup": lambda documents: deduplicate_documents(
        documents, exact_duplicates(documents)
    ),
    "simhash": near_duplicates,
    "quality_rules": lambda documents: apply_quality_rules(documents).select(
        "doc_id", "kept"
    ),
    "packing": lambda documents: pack_sequences(documents, word_token_count()),
    "sharding": lambda documents: assign_shards(
        documents, 3, F.length("text"), F.col("text"), F.col("doc_id")
    ),
}


@pytest.fixture(scope="module")
def with_and_without_failures(request, spark, tmp_path_factory):
    rows = [(doc_id, generate_text(doc_id % 20)) for doc_id in range(30)]
    documents = materialize(
        make_documents_df(spark, [*rows, *rows[:3], (99, None)], 2), "documents"
    )
    failures_dir = tmp_path_factory.mktemp("failures")

    def run_operator(operator):
        marker_dir = failures_dir / operator
        inputs = inject_task_failures(documents, marker_dir), documents
        return *(collect_sorted_rows(OPERATORS[operator](df)) for df in inputs), [
            *marker_dir.iterdir()
        ]

    return run_cases_concurrently(request, "operator", run_operator)


@pytest.mark.parametrize("operator", OPERATORS)
def test_task_retries_do_not_change_output(with_and_without_failures, operator):
    retried_rows, baseline_rows, failure_markers = with_and_without_failures[
        operator
    ].result()
    assert failure_markers and baseline_rows
    assert retried_rows == baseline_rows
