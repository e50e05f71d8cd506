"""Test the compression-based quality classifier on held-out data."""

import numpy as np
import pytest

from storepulse.llm import queries
from storepulse.llm.quality_classifier import (
    fit_logistic_calibration,
    fit_quality_model,
)
from tests.llm.corpus import (
    make_documents_df,
    held_out_recall,
    generate_text,
    to_shouting_text,
    stored,
)
from tests.support import frame, collect_sorted_rows


def test_calibration_recovers_true_coefficients():
    rng = np.random.default_rng(2)
    margins = rng.normal(0.05, 0.02, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(3 - 80 * margins))).astype(int)
    assert fit_logistic_calibration(margins, labels, np.ones(20_000)) == pytest.approx(
        (80, -3), rel=0.05
    )


def test_calibration_stays_finite_under_perfect_separation():
    slope, intercept = fit_logistic_calibration(
        np.array([-1.0, -1, 1, 1]), np.array([0, 0, 1, 1]), np.ones(4)
    )
    assert (slope, intercept) == pytest.approx((np.log(3), 0), abs=1e-6)


def test_score_uses_full_text(spark, labelled_dir):
    good_text = generate_text(1, 30_000)
    bad_text = to_shouting_text(generate_text(2, 30_000))
    rows = [
        (1, bad_text[:2_000] + good_text),
        (2, good_text[:2_000] + bad_text),
        (3, ""),
        (4, None),
    ]
    is_good = (queries.quality_model(spark, labelled_dir).score() >= 0.7).alias(
        "is_good"
    )
    predictions = collect_sorted_rows(
        make_documents_df(spark, rows).select("doc_id", is_good)
    )
    assert predictions == [(1, True), (2, False), (3, True), (4, True)]


@pytest.mark.parametrize("label_of", [lambda n: n % 2, lambda _: 1])
def test_training_and_scoring_handle_edge_cases(spark, odd_documents, label_of):
    labels_df = frame(
        spark, "doc_id bigint, label int", [(n, label_of(n)) for n in range(-3, 101)]
    )
    scores = odd_documents.select(
        fit_quality_model(odd_documents, labels_df).score()
    ).collect()
    assert all(0 <= score <= 1 for (score,) in scores)


def test_recall_on_held_out_documents(spark, large_dir):
    labels = stored(large_dir, "labels", "quality")
    low_quality_recall, high_quality_recall = held_out_recall(
        queries.quality_scores(spark, large_dir), labels
    )
    assert low_quality_recall > 0.9 and high_quality_recall > 0.98
