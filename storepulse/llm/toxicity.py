"""Toxicity classifier using a factorization machine over hashed terms.

A term is a word or its five-letter stem, so inflected forms share a feature. The model weights
individual terms and pairwise interactions, so it can learn that an insult combined with the name
of a group is toxic even when neither is alone. Features are binary, so a long text cannot dilute
a toxic passage.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.parameters import require_positive_int
from storepulse.llm.factorization import FactorizationMachine, fit_factorization_machine
from storepulse.llm.letters import Letters, to_list_array, extract_letters, batch_texts
from storepulse.llm.sampling import labelled_sample
from storepulse.llm.text import text_or_empty
from storepulse.storage.scratch import materialize

STEM_LENGTH = 5
# Critical value at p = 0.001 for the G-test of independence between a term and the label.
CHI_SQUARED_THRESHOLD = 10.83
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ToxicityModel:
    terms: np.ndarray  # Vocabulary of sorted term hashes, one per feature.
    machine: FactorizationMachine

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic. Null and empty texts get the base rate."""

        @F.arrow_udf("double")
        def toxicity_udf(texts: pa.Array) -> pa.Array:
            return pa.array(np.concatenate(list(map(self._scores, batch_texts(texts)))))

        return toxicity_udf(text_or_empty(text))

    def _scores(self, batch: list[str]) -> np.ndarray:
        row_indices, feature_indices = _lookup_term_indices(
            self.terms, *hashed_terms(batch)
        )
        return self.machine.probabilities(row_indices, feature_indices, len(batch))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 10_000,
    max_predictive_terms: int = 4096,
    max_frequent_terms: int = 128,
    factors: int = 8,
) -> ToxicityModel:
    """Fit the model on up to ``examples_per_label`` documents per label (1 is toxic, 0 is not).

    The features are up to ``max_predictive_terms`` terms selected by G-test, plus the
    ``max_frequent_terms`` most frequent terms, which may matter only in interactions. These limits
    also bound the data collected to the driver. The minority class is upweighted so that the class
    ratio is reduced to its square root. Without labelled documents, every score is 0.5.
    """
    require_positive_int(factors, "factors")

    @F.arrow_udf("array<int>")
    def term_hashes_udf(texts: pa.Array) -> pa.Array:
        batches = batch_texts(texts)
        return pa.concat_arrays(
            [_group_by_row(*hashed_terms(batch), len(batch)) for batch in batches]
        )

    sample = labelled_sample(documents, labels, examples_per_label)
    sample = materialize(
        sample.withColumn("terms", term_hashes_udf(text_or_empty())).drop("text"),
        "terms",
    )
    vocabulary = _select_terms(sample, max_predictive_terms, max_frequent_terms)

    @F.arrow_udf("array<int>")
    def feature_indices_udf(term_lists: pa.Array) -> pa.Array:
        row_indices = term_lists.value_parent_indices().to_numpy()
        hashes = term_lists.flatten().to_numpy()
        return _group_by_row(
            *_lookup_term_indices(vocabulary, row_indices, hashes), len(term_lists)
        )

    table = (
        sample.withColumn("terms", feature_indices_udf("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    examples = [features.values.to_numpy() for features in table["terms"]]
    is_toxic = table["label"].to_numpy()
    weights = table["weight"].to_numpy()
    rebalanced_weights = weights / np.sqrt(np.bincount(is_toxic, weights, 2)[is_toxic])
    return ToxicityModel(
        vocabulary,
        fit_factorization_machine(
            examples, is_toxic, rebalanced_weights, len(vocabulary), factors
        ),
    )


def _select_terms(
    sample: DataFrame, max_predictive_terms: int, max_frequent_terms: int
) -> np.ndarray:
    agg_exprs = F.count("*").alias("texts"), F.count_if(F.col("label") == 1).alias(
        "toxic"
    )
    total_docs, total_toxic = map(F.lit, sample.agg(*agg_exprs).first())
    n_docs, n_toxic = F.col("texts"), F.col("toxic")
    g_statistic = 2 * (
        _log_likelihood(n_toxic, n_docs)
        + _log_likelihood(total_toxic - n_toxic, total_docs - n_docs)
        - _log_likelihood(total_toxic, total_docs)
    )
    counts = (
        sample.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*agg_exprs)
    )
    counts = materialize(
        counts.filter(n_docs > 1).withColumn("g", g_statistic), "term-counts"
    )
    predictive_terms = counts.filter(F.col("g") > CHI_SQUARED_THRESHOLD).orderBy(
        F.desc("g"), "term"
    )
    frequent_terms = counts.orderBy(F.desc("texts"), "term")
    selected = predictive_terms.take(max_predictive_terms) + frequent_terms.take(
        max_frequent_terms
    )
    return np.array(sorted({row.term for row in selected}), np.int32)


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the MLE rate."""
    success_term, failure_term, total_term = (
        n * F.log(F.greatest(n, F.lit(1)))
        for n in (successes, trials - successes, trials)
    )
    return success_term + failure_term - total_term


def hashed_terms(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and 31-bit hashes for each text's distinct terms."""
    pairs = _distinct(
        np.concatenate(
            [_packed_term_pairs(letters) for letters in extract_letters(batch)]
        )
    )
    return pairs >> 32, pairs.astype(np.int32)


def _packed_term_pairs(letters: Letters) -> np.ndarray:
    """Return distinct int64 values packing a row index (high 32 bits) and a term hash (low 32)."""
    # Differences of prefix sums give the polynomial hash of any substring, modulo 2^64.
    powers, inverse_powers = (
        np.cumprod(np.full(len(letters.codes), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.cumsum(letters.codes * powers)
    before_starts = letters.starts - 1
    ends = np.stack(
        [letters.ends, np.minimum(letters.ends, letters.starts + STEM_LENGTH)]
    )
    hashes = (prefix_sums[ends - 1] - prefix_sums[before_starts]) * inverse_powers[
        before_starts
    ]
    hashes = ((hashes ^ (hashes >> 32)) * np.uint64(_HASH_BASE)) >> 33

    row_indices = np.repeat(np.arange(len(letters.word_counts)), letters.word_counts)
    return _distinct((row_indices << 32) | hashes.astype(np.int64))


def _distinct(pairs: np.ndarray) -> np.ndarray:
    pairs = np.sort(pairs, axis=None)
    return pairs[np.diff(pairs, prepend=-1) != 0]


def _lookup_term_indices(
    vocabulary: np.ndarray, row_indices: np.ndarray, hashes: np.ndarray
) -> tuple:
    """Map (row, hash) pairs to (row, feature index), dropping out-of-vocabulary terms."""
    feature_indices = np.searchsorted(vocabulary, hashes)
    in_vocabulary = np.append(vocabulary, -1)[feature_indices] == hashes
    return row_indices[in_vocabulary], feature_indices[in_vocabulary].astype(np.int32)


def _group_by_row(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.ListArray:
    return to_list_array(values, np.bincount(row_indices, minlength=n_rows))
