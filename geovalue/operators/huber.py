"""Per-group ridge regression with Huber loss.

The loss is piecewise quadratic, so Newton's method reaches the exact minimum once the set of rows
within the cutoff stops changing. Groups that fit in one task are solved locally with an exact line
search. Larger groups use one distributed aggregation per iteration and a backtracking line search,
which halves a step unless it lowers the objective or ends where the objective is still decreasing.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geovalue.functions.literals import double
from geovalue.operators.ranking import describe_groups
from geovalue.operators.ridge import Moments, prediction, solve_ridge
from geovalue.operators.shipping import register_pickle_by_value
from geovalue.operators.skew import split_by_size, splittable_join, task_groups
from geovalue.scratch import materialize

register_pickle_by_value(__name__)

_MAX_STEPS = 2000
# A fit has converged when the predicted decrease from a full Newton step is below this fraction of
# the squared cutoff plus the penalty. The tolerance is not relative to the objective, because a
# single outlier label can make that arbitrarily large.
_TOLERANCE = 1e-17
_NOT_CONVERGED = f"A Huber fit did not converge in {_MAX_STEPS} steps."


@dataclass(frozen=True)
class HuberModel:
    """A Huber regression specification. The last feature must be the constant 1 (intercept).

    The loss is quadratic for residuals up to a cutoff and linear beyond it. A group's cutoff is
    `cutoff_share` times its median label, with a lower bound of `min_cutoff`.
    """

    features: Sequence[str]
    label: str
    alpha: float
    cutoff_share: float = 0.25
    min_cutoff: float = 1.0


def _exact_line_search(
    descent_at: Callable[[float], float], breakpoints: np.ndarray
) -> float:
    """Find the root of a decreasing function, positive at 0 and linear between `breakpoints`."""
    step_sizes = np.unique(
        np.r_[0.0, breakpoints[breakpoints > 0], 2 * breakpoints.max(initial=1.0)]
    )
    index = bisect_left(
        step_sizes, 0, 1, len(step_sizes) - 1, key=lambda t: -descent_at(t)
    )
    lower, upper = step_sizes[index - 1 : index + 1]
    return lower + (upper - lower) * descent_at(lower) / (
        descent_at(lower) - descent_at(upper)
    )


def _minimise_huber_loss(
    x: np.ndarray, y: np.ndarray, cutoff: float, alpha: float
) -> np.ndarray:
    def negative_gradient(coefficients: np.ndarray) -> np.ndarray:
        return (y - x @ coefficients).clip(-cutoff, cutoff) @ x / len(
            y
        ) - alpha * coefficients

    identity = np.eye(x.shape[1])
    beta = np.median(y) * identity[-1]
    for _ in range(_MAX_STEPS):
        residuals = y - x @ beta
        inliers = x[np.abs(residuals) <= cutoff]
        step = np.linalg.solve(
            inliers.T @ inliers / len(y) + alpha * identity, negative_gradient(beta)
        )
        if step @ negative_gradient(beta) <= _TOLERANCE * (
            cutoff**2 + alpha * beta @ beta
        ):
            return beta + step
        prediction_deltas = x @ step
        breakpoints = (
            residuals[prediction_deltas != 0] + [[-cutoff], [cutoff]]
        ) / prediction_deltas[prediction_deltas != 0]
        beta = beta + step * _exact_line_search(
            lambda t: step @ negative_gradient(beta + t * step), breakpoints
        )
    raise ArithmeticError(_NOT_CONVERGED)


def _fit_local(group: pa.Table, key: str, model: HuberModel) -> pa.Table:
    x = np.column_stack([group[name].to_numpy() for name in model.features]).astype(
        float
    )
    y = group[model.label].to_numpy().astype(float)
    cutoff = max(model.cutoff_share * np.median(y), model.min_cutoff)
    fitted = {
        "cutoff": [cutoff],
        "coefficients": [_minimise_huber_loss(x, y, cutoff, model.alpha)],
    }
    return pa.table({key: group[key][:1], "n": [len(y)], **fitted})


def _newton_step(
    df: DataFrame, fits: DataFrame, key: str, model: HuberModel
) -> DataFrame:
    """Evaluate each group's `trial` coefficients, then take a Newton step or backtrack."""
    feature_count = len(model.features)
    alpha = double(model.alpha)
    hessian_moments = Moments(model.features, model.label, weight="_error = _pull")
    gradient_terms = ", ".join(f"avg(_pull * {feature})" for feature in model.features)
    group_stats = (
        splittable_join(df, fits.select(key, "cutoff", "trial"), [key])
        .selectExpr(
            "*",
            f"{model.label} - {prediction(model.features, 'trial')} AS _error",
            "greatest(-cutoff, least(cutoff, _error)) AS _pull",
        )
        .groupBy(key)
        .agg(
            *hessian_moments.aggregates(),
            expr("avg(_pull * (2 * _error - _pull)) AS _loss"),
            expr(f"array({gradient_terms}) AS _pulls"),
        )
    )
    squared_norm = prediction([f"trial[{i}]" for i in range(feature_count)], "trial")
    evaluated = fits.join(group_stats, key).selectExpr(
        "*",
        f"{alpha} * {squared_norm} AS _penalty",
        f"zip_with(_pulls, trial, (pull, b) -> pull - {alpha} * b) AS _descent",
    )

    def augmented_matrix_entry(i: int, j: int) -> str:
        return (
            f"_descent[{i}]"
            if j == feature_count
            else f"{hessian_moments.total(i, j)} / n"
        )

    predicted_decrease = prediction([f"_descent[{i}]" for i in range(feature_count)])
    descent_rate = prediction(
        [f"trial[{i}] - best[{i}]" for i in range(feature_count)], "_descent"
    )
    solved = solve_ridge(
        evaluated, feature_count, augmented_matrix_entry, model.alpha
    ).selectExpr(
        "*",
        f"{predicted_decrease} <= {double(_TOLERANCE)} * (cutoff * cutoff + _penalty) AS _done",
        f"_done OR _loss + _penalty < lowest OR {descent_rate} >= 0 AS _better",
    )
    return solved.selectExpr(
        key,
        "n",
        "cutoff",
        "IF(_better, trial, best) AS best",
        "least(_loss + _penalty, lowest) AS lowest",
        """IF(_better, zip_with(trial, coefficients, (b, step) -> b + step),
                       zip_with(trial, best, (b, kept) -> (b + kept) / 2)) AS trial""",
        "_done AS converged",
    )


def _fit_distributed(df: DataFrame, key: str, model: HuberModel) -> DataFrame:
    initial_coefficients = f"array({'0D, ' * (len(model.features) - 1)}median)"
    fits = describe_groups(df, [key], model.label, {"median": 0.5}).selectExpr(
        key,
        "group_size AS n",
        f"greatest({double(model.cutoff_share)} * median, {double(model.min_cutoff)}) AS cutoff",
        f"{initial_coefficients} AS best",
        "double('infinity') AS lowest",
        f"{initial_coefficients} AS trial",
        "false AS converged",
    )
    for _ in range(_MAX_STEPS):
        fits = materialize(fits)
        unconverged = fits.filter("NOT converged")
        if unconverged.isEmpty():
            return fits.selectExpr(key, "n", "cutoff", "trial AS coefficients")
        fits = fits.filter("converged").unionByName(
            _newton_step(df, unconverged, key, model)
        )
    raise ArithmeticError(_NOT_CONVERGED)


def fit_huber(df: DataFrame, key: str, model: HuberModel) -> DataFrame:
    """Fit one model per `key` and return its row count `n`, `cutoff` and `coefficients`.

    The coefficients minimise the mean Huber loss plus `model.alpha` times their squared L2 norm.
    `df` is scanned more than once, so it should be materialised or cheap to recompute.
    """
    groups = split_by_size(df.select(key, *model.features, model.label), [key])
    key_type = df.schema[key].dataType.simpleString()
    fits = task_groups(groups.light, [key], df.count()).applyInArrow(
        lambda group: _fit_local(group, key, model),
        f"{key} {key_type}, n bigint, cutoff double, coefficients array<double>",
    )
    if groups.heavy is None:
        return fits
    return fits.unionByName(_fit_distributed(materialize(groups.heavy), key, model))
