"""Test that each pipeline stage filters out the synthetic documents injected for it."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    INSULTS,
    generate_labelled_rows,
    generate_text,
    to_shouting_text,
    write_corpus,
)
from tests.support import collect_sorted_rows, run_cases_concurrently

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    documents, labels = generate_labelled_rows()
    original = generate_text(1, 5_000)
    injected_texts = {
        1: original,
        2: f"{generate_text(2)} {' '.join(INSULTS)}",
        3: to_shouting_text(generate_text(3)),
        4: original.replace(" ", "\n", 5),
        5: f"{original} kato",
    }
    documents += [
        (doc_id, text, "aa", "web") for doc_id, text in injected_texts.items()
    ]
    data_dir = write_corpus(tmp_path, documents, labels)
    packed_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    dropped_ids_by_stage = {
        "toxicity": {2, *(doc_id for doc_id, _, toxic in labels if toxic)},
        "quality_classifier": {
            3,
            *(doc_id for doc_id, quality, _ in labels if not quality),
        },
        "exact_dedup": {4},
        "simhash_near_dedup": {5},
    }
    for stage, ids in dropped_ids_by_stage.items():
        documents = [row for row in documents if row[0] not in ids]
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/{stage}")
        ) == sorted(documents)
    assert collect_sorted_rows(packed_df, "doc_id") == sorted(
        row[:1] for row in documents
    )


@pytest.fixture(scope="module")
def on_odd_and_no_rows(request, spark, odd_documents, labelled_dir):
    def run_stage(stage):
        inputs = odd_documents, odd_documents.limit(0)
        results = (STAGES[stage](spark, df, labelled_dir) for df in inputs)
        return [(result_df.dtypes, result_df.collect()) for result_df in results]

    return run_cases_concurrently(request, "stage", run_stage)


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    on_odd_and_no_rows, odd_documents, stage
):
    (dtypes, rows), empty_result = on_odd_and_no_rows[stage].result()
    assert 2**63 - 1 in {row.doc_id for row in rows}
    assert empty_result == (dtypes, [])
    if stage != "best_fit_packing":
        assert dtypes == odd_documents.dtypes
        assert {row[4:] for row in rows} == {CONFLICTING_COLUMN_NAMES}
