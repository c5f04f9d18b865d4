"""A second-order factorization machine (Rendle, "Factorization Machines", 2010) over sparse feature sets."""

from dataclasses import dataclass

import numpy as np

from hazeline.llm.arrays import segment_positions

_BATCH_ROWS = 128
_EPOCHS = 6
_MIN_STEPS = 1500
_LEARNING_RATES = {"bias": 0.3, "weights": 1.5, "factors": 0.1}
_INITIAL_FACTOR = 0.02

# Fraction of features dropped at each step, so the model learns all predictive features instead of relying on one.
_DROPOUT = 0.15

# L2 regularization strengths, relative to the log loss summed over all rows.
_PENALTIES = {"weights": 0.02, "factors": 0.5}

# Initial value of Adagrad's squared-gradient accumulator. Prevents a single outlier from causing a full-size step.
_INITIAL_ACCUMULATOR = 1.0


@dataclass(frozen=True)
class FactorizationMachine:
    """Log odds = ``bias`` + a weight for each feature + the dot product of ``factors`` for each pair of features.

    Active features take their values from ``scales``. Input is in sparse coordinate format: ``features`` holds the
    concatenated feature indices of all rows, and ``row_indices`` holds the row of each entry.
    """

    scales: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, features: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(features, row_indices, num_rows)[0]

    def gradients(
        self, features: np.ndarray, row_indices: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the log loss summed over a batch."""
        probs, vectors, vector_sums = self._forward(features, row_indices, len(labels))
        errors = (probs - labels)[row_indices] * self.scales[features]
        return {
            "bias": (probs - labels).sum(keepdims=True),
            "weights": np.bincount(features, errors, len(self.scales)),
            "factors": _column_sums(
                errors[:, None] * (vector_sums[row_indices] - vectors),
                features,
                len(self.scales),
            ),
        }

    def _forward(
        self, features: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass, computing pairwise terms in linear time as (squared sum - sum of squares) / 2."""
        values = self.scales[features]
        vectors = self.factors[features] * values[:, None]
        vector_sums = _column_sums(vectors, row_indices, num_rows)
        unary_terms = np.bincount(
            row_indices,
            self.weights[features] * values - (vectors**2).sum(axis=1) / 2,
            num_rows,
        )
        logits = self.bias + unary_terms + (vector_sums**2).sum(axis=1) / 2
        return (1 + np.tanh(logits / 2)) / 2, vectors, vector_sums


def fit(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    scales: np.ndarray,
    rank: int,
) -> FactorizationMachine:
    """Minimize the L2-regularized log loss with Adagrad. Row ``i`` has ``features[offsets[i]:offsets[i + 1]]``.

    Training is deterministic given the same rows in the same order.
    """
    rng = np.random.default_rng(0)
    bias = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    factors = rng.normal(0, _INITIAL_FACTOR, (len(scales), rank))
    model = FactorizationMachine(scales, bias, np.zeros(len(scales)), factors)
    accumulators = dict.fromkeys(_LEARNING_RATES, _INITIAL_ACCUMULATOR)
    for _ in range(max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH_ROWS)):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        counts = offsets[batch_indices + 1] - offsets[batch_indices]
        batch_features = features[
            np.repeat(offsets[batch_indices], counts) + segment_positions(counts)
        ]
        keep_mask = rng.random(len(batch_features)) >= _DROPOUT
        gradients = model.gradients(
            batch_features[keep_mask],
            np.repeat(np.arange(_BATCH_ROWS), counts)[keep_mask],
            labels[batch_indices],
        )
        for name, gradient in gradients.items():
            parameters = getattr(model, name)
            gradient = (
                gradient
                + _PENALTIES.get(name, 0) * _BATCH_ROWS / len(labels) * parameters
            )
            accumulators[name] = accumulators[name] + gradient**2
            parameters -= _LEARNING_RATES[name] * gradient / np.sqrt(accumulators[name])
    return model


def _column_sums(matrix: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros((size, matrix.shape[1]))
    for column in range(matrix.shape[1]):
        sums[:, column] = np.bincount(groups, matrix[:, column], size)
    return sums
