"""Sparse logistic regression with a penalty on the logit difference between paired examples."""

from __future__ import annotations

import numpy as np

from geovalue.llm.arrays import sizes_to_offsets

_MAX_SWEEPS = 100
_SWEEPS_PER_FULL_SWEEP = 10
# Soft label of a single pseudo-observation that acts as a prior and keeps the bias finite.
_PRIOR_SHARE = 0.1


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired_logistic(
    rows: np.ndarray,
    features: np.ndarray,
    signs: np.ndarray,
    labels: np.ndarray,
    feature_count: int,
    pairing: float,
    lasso: float,
    ridge: float,
) -> tuple[np.ndarray, float]:
    """Fit and return the weights and bias, using coordinate descent with clipped Newton steps.

    The design matrix is in COO format, with values `signs` (1 or -1) at (`rows`, `features`).
    Labelled rows contribute log loss. A row labelled NaN holds the difference between two paired
    examples and contributes `pairing` times its squared logit.
    """
    is_labelled = ~np.isnan(labels)
    order = np.argsort(features, kind="stable")
    offsets = sizes_to_offsets(np.bincount(features, minlength=feature_count))
    columns = [
        (rows[indices], signs[indices]) for indices in np.split(order, offsets[1:-1])
    ]
    weights, bias, scores = np.zeros(feature_count), 0.0, np.zeros(len(labels))

    def update_weight(feature: int) -> None:
        row_ids, values = columns[feature]
        probs = sigmoid(scores[row_ids] + bias)
        has_label = is_labelled[row_ids]
        old_weight = weights[feature]
        gradient = values @ np.where(
            has_label, probs - labels[row_ids], 2 * pairing * scores[row_ids]
        )
        hessian = np.where(has_label, probs * (1 - probs), 2 * pairing).sum() + 1e-6
        linear_term = hessian * old_weight - gradient
        new_weight = (
            np.sign(linear_term) * max(abs(linear_term) - lasso, 0) / (hessian + ridge)
        )
        weights[feature] = min(max(new_weight, old_weight - 0.5), old_weight + 0.5)
        scores[row_ids] += values * (weights[feature] - old_weight)

    for sweep in range(_MAX_SWEEPS):
        labelled_probs = sigmoid(np.append(scores[is_labelled], 0) + bias)
        bias_gradient = labelled_probs.sum() - labels[is_labelled].sum() - _PRIOR_SHARE
        bias -= float(
            np.clip(
                bias_gradient / ((labelled_probs * (1 - labelled_probs)).sum() + 1e-6),
                -1,
                1,
            )
        )
        active_set_only = sweep % _SWEEPS_PER_FULL_SWEEP > 0
        for feature in (
            np.flatnonzero(weights) if active_set_only else range(feature_count)
        ):
            update_weight(feature)
    return weights, bias
