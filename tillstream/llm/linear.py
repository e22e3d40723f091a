"""Sparse logistic regression on a sample that fits in memory."""

from dataclasses import dataclass

import numpy as np

from tillstream.llm.batches import Ragged

MAX_WEIGHTS = 2000

# Minimum likelihood-ratio statistic for selecting a feature (significance level 0.001).
_MIN_EVIDENCE = 10.8
_L1_PENALTY = 0.5
_NUM_ITERATIONS = 600
_POWER_ITERATIONS = 20


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression model over selected binary hashed features and dense inputs."""

    features: np.ndarray
    feature_weights: np.ndarray
    dense_weights: np.ndarray
    bias: float

    def probabilities(
        self, sparse_inputs: Ragged, dense_inputs: np.ndarray
    ) -> np.ndarray:
        """Predict the positive-class probability for each row.

        Each row of ``sparse_inputs`` holds distinct features and aligns with ``dense_inputs``.
        """
        row_indices, col_indices = _find_feature_occurrences(
            sparse_inputs, self.features
        )
        sparse_logits = np.bincount(
            row_indices, self.feature_weights[col_indices], len(dense_inputs)
        )
        return _sigmoid(sparse_logits + dense_inputs @ self.dense_weights + self.bias)


def fit_logistic(
    sparse_inputs: Ragged, dense_inputs: np.ndarray, labels: np.ndarray
) -> LinearModel:
    """Fit an L1-regularised logistic regression using accelerated proximal gradient descent.

    Rows with a NaN label are ignored. Only the features most strongly associated with the label
    get weights. If all labels are equal, the model predicts that label; with none, it predicts 0.
    """
    has_label = ~np.isnan(labels)
    sparse_inputs, dense_inputs, labels = (
        sparse_inputs.keep_rows(has_label),
        dense_inputs[has_label],
        labels[has_label],
    )
    if not 0 < labels.sum() < len(labels):
        bias = np.inf if labels.any() else -np.inf
        return LinearModel(
            np.zeros(0, int), np.zeros(0), np.zeros(dense_inputs.shape[1]), bias
        )

    features, _ = select_features(sparse_inputs, labels)
    row_indices, col_indices = _find_feature_occurrences(sparse_inputs, features)
    dense_inputs = np.column_stack([dense_inputs, np.ones(len(labels))])
    n_sparse = len(features)

    def forward(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(row_indices, weights[col_indices], len(labels))
            + dense_inputs @ weights[n_sparse:]
        )

    def backward(residuals: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(col_indices, residuals[row_indices], n_sparse),
                residuals @ dense_inputs,
            ]
        )

    # Precondition so rare features take larger steps. All step sizes are bounded by the maximum
    # curvature under that scaling, estimated by power iteration.
    preconditioner = 1 / np.maximum(backward(np.ones(len(labels))), 1)
    eigenvector = np.ones(len(preconditioner))
    for _ in range(_POWER_ITERATIONS):
        eigenvector = preconditioner * backward(
            forward(eigenvector / eigenvector.max())
        )
    step_sizes = 4 * preconditioner / eigenvector.max()
    l1_thresholds = _L1_PENALTY * np.append(step_sizes[:-1], 0)

    weights = lookahead = np.zeros(len(preconditioner))
    for iteration in range(_NUM_ITERATIONS):
        updated = lookahead - step_sizes * backward(
            _sigmoid(forward(lookahead)) - labels
        )
        prev_weights, weights = weights, np.sign(updated) * np.maximum(
            np.abs(updated) - l1_thresholds, 0
        )
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    nonzero = np.flatnonzero(weights[:n_sparse])
    return LinearModel(
        features[nonzero], weights[nonzero], weights[n_sparse:-1], float(weights[-1])
    )


def select_features(
    sparse_inputs: Ragged, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to `MAX_WEIGHTS` features significantly associated with label 1.

    Returns the sorted features and their likelihood-ratio statistics.
    """
    if not (labels == 0).any():
        return np.zeros(0, int), np.zeros(0)
    features, pos_counts = np.unique(
        sparse_inputs.keep_rows(labels == 1).values, return_counts=True
    )
    neg_features = np.sort(sparse_inputs.keep_rows(labels == 0).values)
    neg_counts = np.searchsorted(
        neg_features, features, side="right"
    ) - np.searchsorted(neg_features, features)
    totals = pos_counts + neg_counts
    pos_rate = np.nanmean(labels)
    scores = 2 * pos_counts * np.log(pos_counts / (totals * pos_rate))
    scores += (
        2 * neg_counts * np.log(np.maximum(neg_counts, 1) / (totals * (1 - pos_rate)))
    )
    significant = np.flatnonzero(
        (scores >= _MIN_EVIDENCE) & (pos_counts > totals * pos_rate)
    )
    selected = np.sort(
        significant[np.argsort(-scores[significant], kind="stable")[:MAX_WEIGHTS]]
    )
    return features[selected], scores[selected]


def _find_feature_occurrences(
    sparse_inputs: Ragged, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature index of each occurrence of ``features``, which must be sorted."""
    positions = np.flatnonzero(np.isin(sparse_inputs.values, features, kind="table"))
    row_indices = np.searchsorted(sparse_inputs.bounds, positions, side="right") - 1
    return row_indices, np.searchsorted(features, sparse_inputs.values[positions])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
