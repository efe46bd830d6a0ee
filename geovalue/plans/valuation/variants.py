"""Valuation variants that train on all comparables, with no train/test split."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geovalue.functions.geometry import length
from geovalue.functions.literals import double
from geovalue.operators.coordinates import with_metres
from geovalue.operators.huber import HuberModel, fit_huber
from geovalue.operators.ridge import Moments, fit_ridge
from geovalue.plans.valuation.predict import PREDICTED_PRICE
from geovalue.plans.valuation.study import FEATURES, Study
from geovalue.scratch import materialize
from geovalue.settings import FitConfig


def _fit_and_predict(
    pooled_study: Study,
    comparables: DataFrame,
    weight_column: str,
    fit: FitConfig,
    *aggregates: Column,
) -> DataFrame:
    moments = Moments(FEATURES, "price", weight_column)
    sale_count = F.sum("sale_count").alias("n")
    models = fit_ridge(
        comparables, ["question_id"], moments, fit.alpha, sale_count, *aggregates
    )
    models = materialize(models.drop(moments.prefix, "_triangle"))
    return pooled_study.answers(models).selectExpr("*", PREDICTED_PRICE)


def full_fit(study: Study, fit: FitConfig = FitConfig()) -> DataFrame:
    """Return each request's `coefficients`, `predicted_price` and the `latest_sale` date used."""
    pooled_study = replace(study, pooled=True)
    latest_sale = F.max("date_of_transfer").alias("latest_sale")
    return _fit_and_predict(
        pooled_study, pooled_study.labelled_pass(), "sale_count", fit, latest_sale
    ).select("request_id", "n", "latest_sale", "coefficients", "predicted_price")


def distance_weighted_fit(
    study: Study, half_weight_m: float = 1000.0, fit: FitConfig = FitConfig()
) -> DataFrame:
    """Predict prices, weighting a comparable d metres away by 1 / (1 + (d / half_weight_m)^2)."""
    pooled_study = replace(study, pooled=True)
    distance = length("x - home_x", "y - home_y")
    comparables = pooled_study.labelled_pass()
    comparables = with_metres(
        comparables, "request_latitude", "request_longitude", "home_x", "home_y"
    )
    comparables = with_metres(comparables).selectExpr(
        "*",
        f"sale_count / (1 + pow({distance} / {double(half_weight_m)}, 2)) AS weight",
    )
    return _fit_and_predict(
        pooled_study, comparables, "weight", fit, F.sum("weight").alias("weight_total")
    ).select("request_id", "n", "weight_total", "predicted_price")


def robust_fit(
    study: Study, cutoff_fraction: float = 0.25, fit: FitConfig = FitConfig()
) -> DataFrame:
    """Predict prices with a Huber loss that is linear beyond a fraction of the median price."""
    model = HuberModel(FEATURES, "price", fit.alpha, cutoff_fraction)
    models = fit_huber(study.labelled, "question_id", model)
    return study.answers(models).selectExpr(
        "request_id", "n", "cutoff", PREDICTED_PRICE
    )
