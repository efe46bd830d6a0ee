"""Local model diagnostics: residuals, validation, tuning, ablation and prediction intervals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr, row_number

from geovalue.functions.literals import double, string
from geovalue.operators.ranking import rank_within_groups
from geovalue.operators.ridge import (
    Moments,
    fit_ridge,
    prediction,
    solve_ridge,
    with_leverage,
)
from geovalue.plans.valuation.folds import forward_draft, forward_folds
from geovalue.plans.valuation.predict import (
    PREDICTED_PRICE,
    TESTING,
    TRAINING,
    draft_sums,
    labelled_folds,
    validated_models,
    with_residuals,
)
from geovalue.plans.valuation.study import FEATURES, Study
from geovalue.scratch import materialize
from geovalue.settings import FitConfig

ABLATIONS = {
    "none": (),
    "position": ("d_lat", "d_lon"),
    "poi_count": ("poi_count",),
    "days": ("days",),
}


def score_comparables(study: Study, fit: FitConfig = FitConfig()) -> DataFrame:
    """Return each comparable's fold, fitted price and residual under the main valuation model."""
    sale_columns = ("db_id", "postcode_id", "price", "fold")
    comparables = labelled_folds(study, fit)
    models = materialize(
        validated_models(comparables, fit).select("question_id", "coefficients")
    )
    scored = with_residuals(comparables, models)
    return study.for_requests(scored).select(
        "request_id", *sale_columns, "fitted_price", "residual"
    )


def measure_edge_undercount(study: Study) -> DataFrame:
    """Measure, per request, the POIs its comparables miss when only its bounding box is counted."""
    pooled_study = replace(study, pooled=True, whole_map=True)
    undercounts = (
        pooled_study.labelled_pass()
        .groupBy("question_id")
        .agg(
            expr("sum(sale_count) AS n"),
            expr("sum(sale_count * boxed_count) AS boxed_total"),
            expr("sum(sale_count * full_count) AS full_total"),
            expr("sum(IF(boxed_count < full_count, sale_count, 0)) AS undercounted"),
            expr("max(full_count - boxed_count) AS worst_gap"),
        )
    )
    return pooled_study.for_requests(undercounts).drop("question_id")


def _cross_validation_sums(study: Study, fit: FitConfig) -> DataFrame:
    """Compute sufficient statistics to fit and test any number of models without a second pass."""
    return draft_sums(forward_draft(study, fit)).filter("n > n_train")


def grid_search_alpha(
    study: Study, exponents: Sequence[int] = range(-4, 1), fit: FitConfig = FitConfig()
) -> DataFrame:
    """Compute the mean out-of-time test RMSE per property type and ridge penalty 10^exponent."""
    alphas = ", ".join(
        f"{exponent}, {double(10.0**exponent)}" for exponent in exponents
    )
    trials = _cross_validation_sums(study, fit).selectExpr(
        "*", f"stack({len(exponents)}, {alphas}) AS (alpha_exponent, alpha)"
    )
    errors = solve_ridge(trials, len(FEATURES), TRAINING.mean, "alpha").selectExpr(
        "question_id", "alpha_exponent", f"{TESTING.root_mean_squared_error()} AS rmse"
    )
    rank_window = Window.partitionBy("property_type").orderBy(
        "mean_rmse", desc("alpha_exponent")
    )
    return (
        study.for_requests(errors)
        .join(study.requests.select("request_id", "property_type"), "request_id")
        .groupBy("property_type", "alpha_exponent")
        .agg(count("*").alias("request_count"), avg("rmse").alias("mean_rmse"))
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def run_ablation(
    study: Study,
    ablations: Mapping[str, Sequence[str]] = ABLATIONS,
    fit: FitConfig = FitConfig(),
) -> DataFrame:
    """Compute each request's out-of-time test RMSE with each named feature set `left_out`."""
    masks = ", ".join(
        f"{string(name)}, array({', '.join('0D' if f in removed else '1D' for f in FEATURES)})"
        for name, removed in ablations.items()
    )
    trials = _cross_validation_sums(study, fit).selectExpr(
        "*", f"stack({len(ablations)}, {masks}) AS (left_out, kept)"
    )

    def masked_mean(i: int, j: int) -> str:
        """Zero out ablated features, so they get a coefficient of 0 and drop out of the model."""
        factors = (f"kept[{k}]" for k in (i, j) if k < len(FEATURES))
        return " * ".join([*factors, TRAINING.mean(i, j)])

    errors = solve_ridge(trials, len(FEATURES), masked_mean, fit.alpha).selectExpr(
        "question_id",
        "left_out",
        "n - n_train AS n_test",
        f"{TESTING.root_mean_squared_error()} AS rmse",
    )
    return study.for_requests(errors).drop("question_id")


def leave_one_out_errors(study: Study, fit: FitConfig = FitConfig()) -> DataFrame:
    """Compute each request's leave-one-out RMSE and MAE over its comparables.

    No refitting is needed. With the penalty scaled for n - 1 rows, a row's leave-one-out error is
    its residual in the full fit divided by (1 - leverage).
    """
    moments = Moments(FEATURES, "price")
    penalty = f"{double(fit.alpha)} * nullif(n - 1, 0) / n"
    row_count = count("*").alias("n")
    models = fit_ridge(
        study.labelled_pass(), ["question_id"], moments, penalty, row_count
    )
    errors = (
        with_leverage(study.labelled_pass(models.drop(moments.prefix, "n")), moments)
        .selectExpr(
            "question_id", f"(price - {prediction(FEATURES)}) / (1 - leverage) AS error"
        )
        .groupBy("question_id")
        .agg(
            expr("count(*) AS n"),
            expr("sqrt(avg(error * error)) AS loo_rmse"),
            expr("avg(abs(error)) AS loo_mae"),
        )
    )
    return study.for_requests(errors, "left").drop("question_id").fillna({"n": 0})


def conformal_intervals(
    study: Study, coverage: float = 0.9, fit: FitConfig = FitConfig()
) -> DataFrame:
    """Return each predicted price with the `half_width` of its split conformal interval.

    Intervals are calibrated on the out-of-time test residuals. The width is null when the test
    fold is too small to guarantee the requested `coverage`.
    """
    comparables = forward_folds(study.labelled, fit, study.search)
    models = materialize(
        validated_models(comparables, fit).select(
            "question_id", "n", "n_train", "coefficients"
        )
    )
    residual_counts = materialize(
        with_residuals(comparables.filter("fold = 'test'"), models)
        .groupBy("question_id", F.abs("residual").alias("half_width"))
        .count()
    )
    half_widths = rank_within_groups(
        residual_counts, ["question_id"], ["half_width"], weight="count"
    ).filter(
        f"ceil((group_size + 1) * {coverage}BD) BETWEEN position + 1 AND position + count"
    )
    return study.answers(models.join(half_widths, "question_id", "left")).selectExpr(
        "request_id",
        "coalesce(n - n_train, 0) AS n_test",
        PREDICTED_PRICE,
        "half_width",
    )
