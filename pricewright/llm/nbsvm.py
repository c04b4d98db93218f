"""A support vector machine on naive Bayes features (Wang and Manning, 2012).

The model is fitted by dual coordinate descent (Hsieh et al., 2008) on a bounded sample, and its
margins are calibrated to probabilities with Platt scaling.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Features whose indices differ only in these low bits form a family. Each family is L2-normalized
# separately so that large families do not dominate small ones.
FAMILY_BITS = 21

_N_FOLDS = 3
_TOLERANCE = 0.02
_MAX_PASSES = 200


@dataclass(frozen=True)
class Nbsvm:
    """A linear model over binary features, each scaled by its log-count ratio."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0

    def margins(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Compute margins for sparse binary input given as parallel row and feature index arrays."""
        products = _scale_features(self.ratios, rows, features) * self.weights[features]
        return np.bincount(rows, products, n_rows) + self.bias

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(rows, features, n_rows))


def fit(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int, cost: float
) -> Nbsvm:
    """Fit a model to 0/1 labels, where each example is an array of distinct feature indices.

    With fewer than two classes, the model always predicts the smoothed positive rate.
    """
    n_positive = int(labels.sum())
    if n_positive in (0, len(labels)):
        zeros = np.zeros(n_features, np.float32)
        return Nbsvm(
            zeros,
            zeros,
            float(np.log((n_positive + 1) / (len(labels) - n_positive + 1))),
        )
    model = _fit_linear_svm(examples, labels, n_features, cost)
    margins = np.empty(len(labels))
    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % _N_FOLDS
    for fold in range(_N_FOLDS):
        train_indices = np.flatnonzero(fold_ids != fold)
        fold_model = model
        if len(set(labels[train_indices])) == 2:
            fold_model = _fit_linear_svm(
                [examples[i] for i in train_indices],
                labels[train_indices],
                n_features,
                cost,
            )
        for i in np.flatnonzero(fold_ids == fold):
            margins[i] = fold_model.margins(np.zeros_like(examples[i]), examples[i], 1)[
                0
            ]
    return Nbsvm(
        model.ratios, model.weights, model.bias, _fit_platt_slope(margins, labels)
    )


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute each feature's log-count ratio of class 1 to class 0. Unseen features get 0.

    Smoothing is proportional to class size, so rare features do not favor the minority class.
    """
    rates = np.zeros((2, n_features), np.float32)
    for features, label in zip(examples, labels):
        rates[label, features] += 1
    rates /= np.bincount(labels)[:, None]
    rates += 2 / len(labels)
    np.log(rates, out=rates)
    return rates[1] - rates[0]


def _scale_features(
    ratios: np.ndarray, rows: np.ndarray, features: np.ndarray
) -> np.ndarray:
    values = ratios[features]
    family_ids = rows * ((len(ratios) >> FAMILY_BITS) + 1) + (features >> FAMILY_BITS)
    return values / _family_norms(values, family_ids)[family_ids]


def _family_norms(values: np.ndarray, family_ids: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.bincount(family_ids, values * values))
    return np.where(norms > 0, norms, 1).astype(np.float32)


def _fit_linear_svm(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int, cost: float
) -> Nbsvm:
    """Minimize the hinge loss with balanced class weights by dual coordinate descent.

    The bias is the weight of a constant feature. Uses the shrinking heuristic: examples far beyond
    the margin leave the active set until the rest have converged, and are then rechecked.
    """
    ratios = log_count_ratios(examples, labels, n_features)
    norms = [
        _family_norms(ratios[features], features >> FAMILY_BITS)
        for features in examples
    ]
    upper_bounds = (cost * len(labels) / 2 / np.bincount(labels)).tolist()
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    alphas = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    all_indices = list(range(len(labels)))
    active = all_indices
    for _ in range(_MAX_PASSES):
        max_violation, still_active = 0.0, []
        for i in rng.permutation(active).tolist():
            features, label, alpha = examples[i], int(labels[i]), alphas[i]
            values = ratios[features] / norms[i][features >> FAMILY_BITS]
            sign = 2 * label - 1
            gradient = sign * (float(weights[features] @ values) + bias) - 1
            if alpha or gradient < 0:
                still_active.append(i)
            curvature = float(values @ values) + 1
            alphas[i] = min(max(alpha - gradient / curvature, 0.0), upper_bounds[label])
            if step := sign * (alphas[i] - alpha):
                weights[features] += step * values
                bias += step
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE and active is all_indices:
            break
        active = all_indices if max_violation < _TOLERANCE else still_active
    else:
        message = f"The classifier has not converged in {_MAX_PASSES} passes; try a lower cost"
        warnings.warn(message, RuntimeWarning, stacklevel=2)
    return Nbsvm(ratios, weights, bias)


def _fit_platt_slope(margins: np.ndarray, labels: np.ndarray) -> float:
    """Fit the maximum-likelihood sigmoid slope to held-out margins by bisection on the gradient."""
    class_sizes = np.bincount(labels)[labels]
    targets = np.where(labels == 1, class_sizes + 1, 1) / (class_sizes + 2)
    low, high = 0.0, 64.0
    for _ in range(40):
        slope = (low + high) / 2
        too_steep = (_sigmoid(slope * margins) - targets) @ margins > 0
        low, high = (low, slope) if too_steep else (slope, high)
    return slope


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
