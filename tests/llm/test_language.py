"""Test language identification on synthetic languages, mixed texts and held-out documents."""

import numpy as np
import pytest

from storepulse.llm import queries
from storepulse.llm.language import LanguageMixtures, fit_language_model
from tests.llm.corpus import (
    make_documents_df,
    generate_labelled_rows,
    generate_text,
    stored,
)


@pytest.fixture(scope="module")
def identify(spark):
    model = fit_language_model(make_documents_df(spark, generate_labelled_rows()[0]))

    def predict_languages(*texts):
        documents_df = make_documents_df(spark, enumerate(texts), partitions=1)
        return [
            prediction
            for _, prediction in sorted(
                documents_df.select("doc_id", model.identify()).collect()
            )
        ]

    return predict_languages


@pytest.mark.parametrize(
    "words",
    [{"bb": 50}, {"aa": 700, "cc": 300}, {"cc": 50_000, "bb": 30_000, "aa": 20_000}],
)
def test_identifies_languages_and_proportions(identify, words):
    (prediction,) = identify(
        " ".join(
            generate_text(8, count, lang) for lang, count in reversed(words.items())
        )
    )
    expected_proportions = [count / sum(words.values()) for count in words.values()]
    assert (prediction.lang, prediction.languages) == (next(iter(words)), list(words))
    assert prediction.proportions == pytest.approx(expected_proportions, abs=0.01)
    assert prediction.score == pytest.approx(expected_proportions[0], abs=0.03)


def test_single_loanword_does_not_add_language(identify):
    (prediction,) = identify(generate_text(9, 300, "aa") + " einlich")
    assert (prediction.languages, prediction.proportions) == (["aa"], [1.0])


def test_texts_without_letters_are_undetermined(identify):
    *no_letters, unseen_script = identify(None, "", " 12 ?! 😀", "中文")
    assert [tuple(prediction) for prediction in no_letters] == [
        ("und", 0.0, [], [])
    ] * 3
    assert unseen_script.lang != "und" and unseen_script.score < 0.6


def test_predictions_are_independent_of_batch_order(identify):
    texts = ["ka ein", None, generate_text(3, 20, "cc"), "mi"]
    assert identify(*texts) == identify(*reversed(texts))[::-1]


def test_log_likelihood_increases_each_iteration():
    mixtures = LanguageMixtures(
        np.random.default_rng(3).random((3, 50)), np.array([20, 30])
    )
    uniform_weights = np.full((3, 2), 1 / 3)
    log_likelihoods = [
        mixtures.log_likelihood(mixtures.fit(uniform_weights, steps))
        for steps in range(10)
    ]
    assert (np.diff(log_likelihoods, axis=0) > 0).all()


def test_rejects_too_many_languages(odd_documents):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(odd_documents, most_languages=1)


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = stored(medium_dir, "documents", "lang")
    predictions = (
        queries.document_languages(spark, medium_dir).filter("held_out").collect()
    )
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) > 0.97
