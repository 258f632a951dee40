"""Train a naive Bayes SVM (NBSVM; Wang and Manning, 2012) on a bounded sample."""

from itertools import compress

import numpy as np

from orderloom.llm.kernels.ngrams import (
    N_FEATURES,
    LinearModel,
    logistic,
    scale_features,
)

N_CALIBRATION_FOLDS = 3
MAX_EPOCHS = 100
TOLERANCE = 0.05

# Initial (slope, shift) for Platt scaling, and the fallback when there are too few labels.
_PLATT_PRIOR = np.array([2.0, 0.0])
_PRIOR_WEIGHT = 0.5
_CALIBRATION_STEPS = 500


def allocate_rows(lengths: list[int], dtype: np.dtype) -> list[np.ndarray]:
    """Allocate arrays of the given lengths as views of a single buffer.

    One large buffer is returned to the OS when freed, whereas the process retains many small ones.
    """
    return np.split(np.empty(sum(lengths), dtype), np.cumsum(lengths, dtype=int))[:-1]


def fit_calibrated(
    ngrams: list[np.ndarray], labels: np.ndarray, cost: float
) -> LinearModel:
    """Fit an NBSVM on all rows and calibrate it with Platt scaling on out-of-fold margins."""
    if len(np.unique(labels)) < 2:
        zeros = np.zeros(N_FEATURES, np.float32)
        return LinearModel(
            zeros, zeros, np.log((labels.sum() + 1) / ((~labels).sum() + 1))
        )
    model = fit_nbsvm(ngrams, labels, cost)
    if min(labels.sum(), (~labels).sum()) < N_CALIBRATION_FOLDS:
        return model._replace(slope=_PLATT_PRIOR[0], shift=_PLATT_PRIOR[1])

    label_order = np.argsort(labels, kind="stable")
    margins = np.zeros(len(labels))
    for fold in range(N_CALIBRATION_FOLDS):
        holdout_mask = np.isin(
            np.arange(len(labels)), label_order[fold::N_CALIBRATION_FOLDS]
        )
        fold_model = fit_nbsvm(
            list(compress(ngrams, ~holdout_mask)), labels[~holdout_mask], cost
        )
        margins[holdout_mask] = fold_model.margins(list(compress(ngrams, holdout_mask)))
    slope, shift = _fit_platt_scaling(margins, labels)
    return model._replace(slope=slope, shift=shift)


def fit_nbsvm(ngrams: list[np.ndarray], labels: np.ndarray, cost: float) -> LinearModel:
    """Fit a linear SVM on binary n-gram features scaled by their log-count ratios."""
    ratios = log_count_ratios(ngrams, labels)
    vectors = list(zip(ngrams, allocate_rows(list(map(len, ngrams)), ratios.dtype)))
    for features, values in vectors:
        values[:] = scale_features(features, ratios)
    weights, bias = dual_coordinate_descent(
        vectors, np.where(labels, 1, -1).tolist(), cost
    )
    return LinearModel(ratios, weights, bias)


def log_count_ratios(ngrams: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return each feature's log ratio of positive to negative relative document frequency.

    Smoothing adds two pseudo-documents, split in proportion to class size, so that rare features
    shrink towards zero regardless of class imbalance.
    """
    log_freqs = []
    for class_mask in (labels, ~labels):
        counts = np.zeros(N_FEATURES, np.int32)
        for features in compress(ngrams, class_mask):
            counts[features] += 1
        log_freqs.append(np.log(counts / class_mask.sum() + 2 / len(labels)))
    return (log_freqs[0] - log_freqs[1]).astype(np.float32)


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]], signs: list[int], cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``||w||^2 / 2 + cost * sum(hinge losses)``.

    Following Hsieh et al. (2008), each step optimises one dual variable within ``[0, cost]``. Rows
    whose variable stays at a bound are skipped until the active set converges (shrinking). The
    bias is modelled as a constant feature.
    """
    weights = np.zeros(N_FEATURES, np.float32)
    bias = 0.0
    alphas = [0.0] * len(vectors)
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    active_rows = range(len(vectors))
    for _ in range(MAX_EPOCHS):
        updated_rows, max_violation = [], 0.0
        for row in rng.permutation(active_rows).tolist():
            features, values = vectors[row]
            gradient = signs[row] * (float(weights.take(features) @ values) + bias) - 1
            new_alpha = min(max(alphas[row] - gradient / hessian_diag[row], 0.0), cost)
            if step := (new_alpha - alphas[row]) * signs[row]:
                weights[features] += step * values
                bias, alphas[row] = bias + step, new_alpha
                max_violation = max(max_violation, abs(gradient))
                updated_rows.append(row)
        if max_violation < TOLERANCE and len(active_rows) == len(vectors):
            break
        active_rows = (
            updated_rows if max_violation >= TOLERANCE else range(len(vectors))
        )
    return weights, bias


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and shift by logistic regression on Platt's smoothed targets."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = _PLATT_PRIOR
    for _ in range(_CALIBRATION_STEPS):
        # Use the Hessian of the Jaakkola-Jordan bound on the loss so that steps never overshoot.
        log_odds = inputs @ params
        magnitude = np.abs(log_odds).clip(min=1e-6)
        hessian = inputs.T * (
            np.tanh(magnitude / 2) / (2 * magnitude)
        ) @ inputs + _PRIOR_WEIGHT * np.eye(2)
        gradient = (logistic(log_odds) - targets) @ inputs + _PRIOR_WEIGHT * (
            params - _PLATT_PRIOR
        )
        params = params - np.linalg.solve(hessian, gradient)
    return params
