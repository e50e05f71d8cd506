"""A factorization machine over binary features (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a latent vector, and each pair of active features contributes
the dot product of their vectors. The interaction term is computed as half the difference between
the squared sum and the sum of squares, so its cost is linear in the number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BATCH_ROWS = 128
LEARNING_RATE = 0.5
INIT_SCALE = 0.03


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray  # shape (1,)
    weights: np.ndarray  # shape (num_features,)
    factors: np.ndarray  # shape (num_factors, num_features)

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Predict P(label = 1) per row, where ``features[i]`` is active in row ``rows[i]``."""
        return self._forward(rows, features, num_rows)[0]

    def _forward(self, rows: np.ndarray, features: np.ndarray, num_rows: int) -> tuple:
        factor_sums = np.stack(
            [np.bincount(rows, factor[features], num_rows) for factor in self.factors]
        )
        linear_terms = self.weights - 0.5 * np.square(self.factors).sum(axis=0)
        log_odds = np.bincount(
            rows, linear_terms[features], num_rows
        ) + 0.5 * np.square(factor_sums).sum(axis=0)
        return sigmoid(self.bias + log_odds), factor_sums

    def gradients(
        self, rows: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Return the gradients of the mean log loss with respect to bias, weights and factors."""
        probs, factor_sums = self._forward(rows, features, len(labels))
        errors = (probs - labels) / len(labels)
        num_features = len(self.weights)
        weight_grad = np.bincount(features, errors[rows], num_features)
        sum_term_grad = np.stack(
            [
                np.bincount(features, grad[rows], num_features)
                for grad in errors * factor_sums
            ]
        )
        return (
            errors.sum(keepdims=True),
            weight_grad,
            sum_term_grad - self.factors * weight_grad,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_factorization_machine(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    num_features: int,
    num_factors: int = 8,
    steps: int = 1500,
    l1_penalty: float = 0.5,
    l2_penalty: float = 20.0,
    dropout: float = 0.8,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit by proximal AdaGrad. Each example is an array of feature indices below ``num_features``.

    Examples are sampled in proportion to ``sample_weights``. ``l1_penalty`` (on the weights) and
    ``l2_penalty`` (on the factors) are relative to the loss summed over all examples, so
    regularization weakens as the training set grows. Each sampled example drops features at a
    random rate of up to ``dropout``, so that every predictive feature learns its own weight.
    With no examples, the model always predicts 0.5.
    """
    if not len(labels):
        return FactorizationMachine(
            np.zeros(1), np.zeros(num_features), np.zeros((num_factors, num_features))
        )
    rng = np.random.default_rng(seed)
    positive_rate = np.average(labels, weights=sample_weights)
    prior_odds = (positive_rate * len(labels) + 0.5) / (
        (1 - positive_rate) * len(labels) + 0.5
    )
    model = FactorizationMachine(
        np.log([prior_odds]),
        np.zeros(num_features),
        rng.normal(0, INIT_SCALE, (num_factors, num_features)),
    )
    params = model.bias, model.weights, model.factors
    squared_grad_sums = [np.full_like(param, 1e-3) for param in params]
    lengths = np.array([len(example) for example in examples])

    for batch in rng.choice(
        len(labels), (steps, BATCH_ROWS), p=sample_weights / sample_weights.sum()
    ):
        rows = np.repeat(np.arange(BATCH_ROWS), lengths[batch])
        features = np.concatenate([examples[i] for i in batch])
        keep_mask = rng.random(len(rows)) >= dropout * rng.random(BATCH_ROWS)[rows]
        grads = model.gradients(rows[keep_mask], features[keep_mask], labels[batch])
        learning_rates = []
        for param, squared_grad_sum, grad in zip(params, squared_grad_sums, grads):
            squared_grad_sum += np.square(grad)
            learning_rates.append(LEARNING_RATE / np.sqrt(squared_grad_sum))
            param -= learning_rates[-1] * grad
        shrinkage = learning_rates[1] * l1_penalty / len(labels)
        model.weights[:] -= np.clip(model.weights, -shrinkage, shrinkage)
        model.factors[:] /= 1 + learning_rates[2] * l2_penalty / len(labels)
    return model
