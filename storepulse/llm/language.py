"""Identify the languages in a text and estimate their proportions.

Each language is modelled as a distribution over hashed character n-grams, which assigns every word
a likelihood. A text is a word-level mixture of languages. Expectation-maximisation (EM) estimates
the proportions, and an additional language is reported only if its log-likelihood gain exceeds a
penalty (based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of
Multilingual Documents", 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.letters import Letters, to_list_array, extract_letters, batch_texts
from storepulse.llm.text import text_or_empty

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
# Smoothing weight of the background distribution pooled over all languages. It bounds the penalty
# for an n-gram that never occurred in a language's training data.
BACKGROUND_SHARE = 0.01
# Cap on how much one word, such as a name or loanword, can lower a language's log-likelihood.
MAX_EVIDENCE_PER_WORD = 12
INITIAL_FIT_STEPS = 8
REFIT_STEPS = 2

_NUM_BUCKETS = 1 << BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_RESULT_SCHEMA = (
    "lang string, score double, languages array<string>, proportions array<double>"
)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_probabilities: (
        np.ndarray
    )  # one row per language, one column per n-gram hash bucket

    def identify(
        self, text: Column | str = "text", most_per_text: int = 4, penalty: float = 4.0
    ) -> Column:
        """Return a struct of the detected ``languages`` and their ``proportions``, largest first.

        ``lang`` is the top language. ``score`` is its proportion in the mixture over all known
        languages, so it is low for multilingual and very short texts. Each additional language
        must improve the log-likelihood by ``penalty * log(1 + word count)``. Ties are broken by
        language sort order. A text with no letters, or a model with no languages, returns ``und``
        with score 0. Very long texts are processed in chunks, which n-grams do not cross, and then
        fitted as a single mixture over all their words.
        """
        if most_per_text < 1:
            raise ValueError(f"most_per_text must be at least 1: {most_per_text!r}")

        @F.arrow_udf(_RESULT_SCHEMA)
        def identify_udf(texts: pa.Array) -> pa.Array:
            blocks = batch_texts(texts)
            return pa.concat_arrays(
                [self._identify(b, most_per_text, penalty) for b in blocks]
            )

        return identify_udf(text_or_empty(text))

    def _identify(
        self, block: list[str], most_per_text: int, penalty: float
    ) -> pa.StructArray:
        # Column 0 is the undetermined language, which ranks first only if all proportions are zero.
        labels = pa.array([UNDETERMINED, *self.languages])
        scores, selected_proportions = np.zeros((2, len(block), len(labels)))
        likelihoods, word_counts = self._read(block)
        if (has_words := word_counts > 0).any():
            mixtures = LanguageMixtures(likelihoods, word_counts[has_words])
            full_fit, best_fit = mixtures.select(most_per_text, penalty)
            scores[has_words, 1:], selected_proportions[has_words, 1:] = (
                full_fit.T,
                best_fit.T,
            )

        order = np.argsort(-selected_proportions, axis=1, kind="stable")
        proportions = np.take_along_axis(selected_proportions, order, axis=1)
        is_detected = proportions > 0
        fields = {
            "lang": labels.take(order[:, 0]),
            "score": pa.array(np.take_along_axis(scores, order, axis=1)[:, 0]),
            "languages": to_list_array(
                labels.take(order[is_detected]), is_detected.sum(axis=1)
            ),
            "proportions": to_list_array(
                proportions[is_detected], is_detected.sum(axis=1)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _read(self, block: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the likelihoods of all words in a block and the word count of each text."""
        likelihoods = [np.empty((len(self.languages), 0))]
        word_counts = np.zeros(len(block), int)
        for letters in extract_letters(block):
            if self.languages and len(letters.starts):
                likelihoods.append(self._word_likelihoods(letters))
                word_counts += letters.word_counts
        return np.concatenate(likelihoods, axis=1), word_counts

    def _word_likelihoods(self, letters: Letters) -> np.ndarray:
        """Return likelihoods by language and word, relative to each word's most likely language."""
        ngram_buckets = list(_ngram_buckets(letters))
        boundaries = np.stack([letters.starts, letters.ends + 1], axis=1).ravel()
        log_likelihoods = np.stack(
            [
                np.add.reduceat(sum(map(log_probs.take, ngram_buckets)), boundaries)[
                    ::2
                ]
                for log_probs in self.log_probabilities
            ]
        )
        # Average over n-gram lengths: n-grams ending at the same position are highly correlated.
        log_likelihoods = (
            log_likelihoods - log_likelihoods.max(axis=0)
        ) / MAX_NGRAM_LENGTH
        return np.exp(
            np.maximum(log_likelihoods, -MAX_EVIDENCE_PER_WORD), dtype=np.float64
        )


class LanguageMixtures:
    """Estimates mixture proportions for a batch of texts, with shape (num_languages, num_texts)."""

    def __init__(self, likelihoods: np.ndarray, word_counts: np.ndarray):
        self._likelihoods = likelihoods
        self._counts = word_counts
        self._first_words = np.cumsum(word_counts) - word_counts

    def select(
        self, max_languages: int, penalty: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the proportions fitted over all languages and over each text's best subset."""
        num_languages = len(self._likelihoods)
        uniform = np.full((num_languages, len(self._counts)), 1 / num_languages)
        full_fit = self.fit(uniform, INITIAL_FIT_STEPS, prior_words=1)
        ranks = np.argsort(np.argsort(-full_fit, axis=0, kind="stable"), axis=0)

        subset_sizes = range(1, min(max_languages, num_languages) + 1)
        fits = np.stack(
            [self.fit(full_fit * (ranks < size), REFIT_STEPS) for size in subset_sizes]
        )
        penalized_scores = [
            self.log_likelihood(fit) - size * penalty * np.log1p(self._counts)
            for size, fit in zip(subset_sizes, fits)
        ]
        return (
            full_fit,
            fits[
                np.argmax(penalized_scores, axis=0), :, np.arange(len(self._counts))
            ].T,
        )

    def fit(
        self, proportions: np.ndarray, steps: int, prior_words: float = 0
    ) -> np.ndarray:
        """Refine ``proportions`` by EM, with a uniform prior of ``prior_words`` pseudo-counts."""
        for _ in range(steps):
            joint = self._joint(proportions)
            joint /= joint.sum(axis=0)
            expected_counts = np.add.reduceat(
                joint, self._first_words, axis=1
            ) + prior_words / len(joint)
            proportions = expected_counts / expected_counts.sum(axis=0)
        return proportions

    def log_likelihood(self, proportions: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.log(self._joint(proportions).sum(axis=0)), self._first_words
        )

    def _joint(self, proportions: np.ndarray) -> np.ndarray:
        joint = np.repeat(proportions, self._counts, axis=1)
        return np.multiply(joint, self._likelihoods, out=joint)


def fit_language_model(examples: DataFrame, most_languages: int = 256) -> LanguageModel:
    """Fit per-language n-gram distributions to the ``text`` and ``lang`` columns of ``examples``.

    Rows with a null language or no letters are ignored. The model uses 0.5 MB per language
    regardless of row count. Raises ``ValueError`` for more than ``most_languages`` languages.
    """
    examples = examples.filter(F.col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    languages = [
        lang for (lang,) in examples.select("lang").distinct().take(most_languages + 1)
    ]
    if len(languages) > most_languages:
        raise ValueError(f"the examples have more than {most_languages} languages")
    languages.sort()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _NUM_BUCKETS), np.int64)
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for block in batch_texts(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    counts[languages.index(lang.as_py())] += sum(
                        map(_ngram_counts, extract_letters(block))
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    partial_counts = examples.mapInArrow(count_ngrams, "cell bigint, count bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    observed_indices = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed_indices] / counts[observed_indices].sum(
        axis=1, keepdims=True
    )
    background = (frequencies.sum(axis=0) + 1 / _NUM_BUCKETS) / (
        len(observed_indices) + 1
    )
    smoothed = (1 - BACKGROUND_SHARE) * frequencies + BACKGROUND_SHARE * background
    return LanguageModel(
        tuple(languages[i] for i in observed_indices),
        np.log(smoothed).astype(np.float32),
    )


def _ngram_buckets(letters: Letters) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash buckets of the n-grams ending at each position."""
    hashes = np.zeros_like(letters.codes)
    for _ in range(MAX_NGRAM_LENGTH):
        hashes = (np.roll(hashes, 1) + letters.codes + 1) * _HASH_FACTOR
        yield (hashes >> (32 - BUCKET_BITS)).astype(np.intp)


def _ngram_counts(letters: Letters) -> np.ndarray:
    """Count, per hash bucket, the n-grams that end within a word or on the separator after it."""
    positions = np.flatnonzero(letters.codes | np.roll(letters.codes, 1))
    buckets = np.concatenate(
        [bucket_ids.take(positions) for bucket_ids in _ngram_buckets(letters)]
    )
    return np.bincount(buckets, minlength=_NUM_BUCKETS)
