"""Compression-based quality classifier.

One Zstandard dictionary is trained on high-quality texts and one on low-quality texts. A text's
margin is the number of bytes that the good dictionary saves over the bad one, per byte of text.
Platt scaling, fitted on texts held out from both dictionaries, converts the margin to a
probability (Platt, 1999).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.factorization import sigmoid
from storepulse.llm.sampling import (
    bounded_sample,
    labelled_sample,
    deterministic_uniform,
)
from storepulse.llm.text import evaluate_once, utf8_bytes

# Compress each passage separately, or a long text would match itself instead of the dictionary.
PASSAGE_BYTES = 1024
# Weight of the prior, in bytes. Smooths the noisy margins of short texts toward the median.
PRIOR_BYTES = 128
COMPRESSION_LEVEL = 3
NEWTON_STEPS = 50


@dataclass(frozen=True)
class CompressionDictionaries:
    good: bytes
    bad: bytes

    def saving(self, text: Column | str) -> Column:
        """Return the bytes saved by compressing with the good dictionary instead of the bad one."""

        @F.arrow_udf("bigint")
        def bytes_saved_udf(texts: pa.Array) -> pa.Array:
            compress_good = _make_compressor(self.good)
            compress_bad = _make_compressor(self.bad)
            savings = [
                sum(
                    len(compress_bad(passage)) - len(compress_good(passage))
                    for passage in _split_passages(text.as_py())
                )
                for text in texts
            ]
            return pa.array(savings, pa.int64())

        return bytes_saved_udf(utf8_bytes(text))


@dataclass(frozen=True)
class QualityModel:
    dictionaries: CompressionDictionaries
    typical_margin: float
    slope: float
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of high quality. Null and empty texts use ``typical_margin``."""
        size = F.octet_length(utf8_bytes(text))
        margin = _smoothed_margin(
            self.dictionaries.saving(text), size, self.typical_margin
        )
        return 1 / (1 + F.exp(-(self.intercept + self.slope * margin)))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 4000,
    passages_per_label: int = 8000,
    dictionary_bytes: int = 1 << 18,
) -> QualityModel:
    """Fit the model on up to ``examples_per_label`` documents per label (1 is good, 0 is bad).

    Half of the sample supplies up to ``passages_per_label`` training passages per dictionary, and
    the other half calibrates the score. Duplicate texts always land in the same split. Without
    labelled documents, every score is 0.5.
    """
    sample = labelled_sample(documents, labels, examples_per_label)
    is_calibration = deterministic_uniform(utf8_bytes()) < 0.5

    def train_dictionary(label: int) -> bytes:
        train_df = sample.filter(~is_calibration & (F.col("label") == label))
        return _build_dictionary(
            _sample_passages(train_df, passages_per_label), dictionary_bytes
        )

    dictionaries = CompressionDictionaries(
        good=train_dictionary(1), bad=train_dictionary(0)
    )
    feature_cols = {
        "saving": dictionaries.saving("text"),
        "size": F.octet_length(utf8_bytes()),
    }
    table = (
        sample.filter(is_calibration)
        .withColumns(feature_cols)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(table):
        return QualityModel(dictionaries, 0.0, 0.0, 0.0)

    savings, sizes, is_good, weights = (
        table[name].to_numpy() for name in ("saving", "size", "label", "weight")
    )
    raw_margins = savings / np.maximum(sizes, 1)
    median_margin = float(
        np.quantile(raw_margins, 0.5, weights=weights, method="inverted_cdf")
    )
    coefficients = fit_logistic_calibration(
        _smoothed_margin(savings, sizes, median_margin), is_good, weights
    )
    return QualityModel(dictionaries, median_margin, *coefficients)


def fit_logistic_calibration(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the log odds of label 1 with Newton's method and return ``(slope, intercept)``."""
    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    weights = weights / weights.mean()
    mean = margins.mean()
    std = max(margins.std(), 1e-6)
    features = np.stack([(margins - mean) / std, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(coefficients @ features)
        hessian = (
            features * weights * probs * (1 - probs)
        ) @ features.T + 0.01 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, features @ (weights * (probs - targets))
        )
    slope = coefficients[0] / std
    return float(slope), float(coefficients[1] - slope * mean)


def _smoothed_margin[Values: (Column, np.ndarray)](
    bytes_saved: Values, size: Values, prior_margin: float
) -> Values:
    return (bytes_saved + prior_margin * PRIOR_BYTES) / (size + PRIOR_BYTES)


def _split_passages(text: bytes) -> list[bytes]:
    """Split the text into evenly sized passages of at most ``PASSAGE_BYTES``."""
    n_passages = -(-len(text) // PASSAGE_BYTES)
    return [
        text[len(text) * i // n_passages : len(text) * (i + 1) // n_passages]
        for i in range(n_passages)
    ]


def _sample_passages(documents: DataFrame, limit: int) -> list[bytes]:
    def split_text(text: Column) -> Column:
        starts = F.sequence(F.lit(1), F.octet_length(text), F.lit(PASSAGE_BYTES))
        return F.transform(
            starts, lambda start: F.substring(text, start, PASSAGE_BYTES)
        )

    passages = documents.filter(F.col("text") != "").select(
        "doc_id", F.posexplode(evaluate_once(utf8_bytes(), split_text))
    )
    sample = bounded_sample(passages, passages.count(), limit, "doc_id", "pos")
    return [bytes(row.col) for row in sample.collect()]


def _build_dictionary(passages: list[bytes], max_bytes: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            max_bytes, passages, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to a raw-content dictionary.
        return b"".join(passages)[:max_bytes]


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_content_size=False,
        write_dict_id=False,
    ).compress
