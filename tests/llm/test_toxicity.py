"""The toxicity model on held-out rows. The insults and the group are made up for the tests."""

from itertools import combinations

import numpy as np
import pytest

from storepulse.llm import queries
from storepulse.llm.factorization import FactorizationMachine
from storepulse.llm.sampling import labelled_sample
from storepulse.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import (
    INSULTS,
    make_documents_df,
    held_out_recall,
    generate_text,
    stored,
)
from tests.support import frame, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"
ROWS = np.array([0, 0, 0, 2, 2])
FEATURES = np.array([0, 2, 3, 1, 3])


def make_random_model():
    rng = np.random.default_rng(1)
    return FactorizationMachine(*(rng.normal(size=shape) for shape in (1, 4, (2, 4))))


def test_factorization_machine_sums_pairwise_interactions():
    model, expected_logits = make_random_model(), []
    for row in range(3):
        active_features = FEATURES[ROWS == row]
        interactions = sum(
            a @ b for a, b in combinations(model.factors.T[active_features], 2)
        )
        expected_logits.append(
            model.bias[0] + model.weights[active_features].sum() + interactions
        )
    probabilities = model.probabilities(ROWS, FEATURES, 3)
    assert np.log(probabilities / (1 - probabilities)) == pytest.approx(expected_logits)


def test_gradients_match_finite_differences():
    model = make_random_model()
    labels = np.array([1, 0, 0])

    def compute_loss():
        return -np.log(abs(1 - labels - model.probabilities(ROWS, FEATURES, 3))).mean()

    parameters = model.bias, model.weights, model.factors
    for values, gradients in zip(parameters, model.gradients(ROWS, FEATURES, labels)):
        for index in np.ndindex(values.shape):
            baseline_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_learns_word_pairs_that_are_not_linearly_separable(spark):
    phrases = ["rotten apples", "rotten elves", "burn elves'", "burn apples"]
    rows = [
        (n, f"{generate_text(n, 10)} {phrases[n % 4]} {generate_text(-n, 10)}")
        for n in range(1_200)
    ]
    labels_df = frame(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(1_000)])
    documents_df = make_documents_df(spark, rows)
    score = fit_toxicity_model(documents_df, labels_df).score().alias("score")
    held_out_scores = collect_sorted_rows(
        documents_df.filter("doc_id >= 1000").select("doc_id", score)
    )
    assert all((score >= 0.5) == doc_id % 2 for doc_id, score in held_out_scores)


def test_classification_is_robust_to_text_length(spark, labelled_dir, odd_documents):
    score = queries.toxicity_model(spark, labelled_dir).score().alias("score")
    assert all(0 <= value < 0.5 for (value,) in odd_documents.select(score).collect())
    toxic_df = make_documents_df(
        spark, [(1, f"{generate_text(0, 60_000)} {'!!'.join(INSULTS).upper()}")]
    )
    assert toxic_df.select(score).first().score > 0.5


def test_sample_is_capped_per_label_and_skips_invalid_labels(spark):
    documents_df = make_documents_df(
        spark, [(n % 100, f"text {n}") for n in range(300)] + [(None, "x")]
    )
    labels = [(n, int(n < 4)) for n in range(84)]
    labels += [(0, 0), (90, None), (91, 7), (None, 1), (500, 1)]
    sample_df = labelled_sample(
        documents_df, frame(spark, LABELS_SCHEMA, labels), per_label=10
    )
    assert collect_sorted_rows(sample_df.groupBy("label", "weight").count()) == [
        (0, 8.0, 10),
        (1, 1.0, 4),
    ]


def test_recall_on_held_out_documents(spark, large_dir):
    labels = stored(large_dir, "labels", "toxic")
    clean_recall, toxic_recall = held_out_recall(
        queries.toxicity_scores(spark, large_dir), labels
    )
    assert clean_recall > 0.99 and toxic_recall > 0.85
