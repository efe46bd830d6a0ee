"""Nationwide price model for homes that have no comparables.

Log price is modelled as a sum of effects, fitted from the broadest to the most local, each on the
residuals of the previous ones. Each effect is a mean residual shrunk towards 0, so a postcode with
few sales is shrunk towards its district and an unseen postcode falls back to it. Effects are
stored as distributed tables, so the model never has to fit on a single machine.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from geovalue.operators.coordinates import POSITION
from geovalue.operators.ranking import describe_groups
from geovalue.operators.skew import splittable_join
from geovalue.plans.places.counts import with_poi_count
from geovalue.scratch import materialize

# Log prices are fixed-point integers (millionths), so their sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000
_LOG_PRICE = f"bigint(ln(price) * {_FIXED_POINT_SCALE})"
_PRIOR_SALES = 3
_TREND_YEARS = 3

_BROAD_EFFECTS = {
    "home": ("property_type", "new_build_flag", "tenure_type"),
    "district": ("county", "district", "market_year"),
}
_EFFECTS = {**_BROAD_EFFECTS, "postcode": ("postcode",)}


def poi_bands(postcodes: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row per postcode with `poi_band`, the integer log2 of its maximum POI count."""
    poi_counts = with_poi_count(postcodes.select("postcode", *POSITION), places)
    return poi_counts.groupBy("postcode").agg(
        expr("int(log2(max(poi_count))) AS poi_band")
    )


def _aggregate_residuals(
    predictions: DataFrame, keys: Sequence[str], cutoff: float | None
) -> DataFrame:
    residual = f"{_LOG_PRICE} - estimate"
    if cutoff is not None:
        residual = f"greatest({-round(cutoff * _FIXED_POINT_SCALE)}, least({round(cutoff * _FIXED_POINT_SCALE)}, {residual}))"
    aggregates = expr(f"sum({residual}) AS total"), expr("count(*) AS n")
    return predictions.groupBy(*keys).agg(*aggregates)


def _postcode_effects(residuals: DataFrame, bands: DataFrame) -> DataFrame:
    """Shrink each postcode's effect towards its POI band's mean, including postcodes with no sales."""
    postcodes = residuals.join(bands, "postcode", "full")
    postcodes = materialize(postcodes.fillna({"total": 0, "n": 0, "poi_band": -1}))
    band_priors = postcodes.groupBy("poi_band").agg(
        expr(f"sum(total) DIV (sum(n) + {_PRIOR_SALES}) AS usual")
    )
    return splittable_join(postcodes, band_priors, ["poi_band"], "left").selectExpr(
        "postcode",
        f"(total + {_PRIOR_SALES} * usual) DIV (n + {_PRIOR_SALES}) AS effect",
    )


@dataclass
class NationalModel:
    """A trained model, consisting of yearly price levels and one lookup table per effect."""

    levels: dict[int, int]
    effects: dict[str, DataFrame]

    @classmethod
    def train(
        cls,
        sales: DataFrame,
        bands: DataFrame,
        path: str,
        huber_cutoff: float | None = 1.5,
    ) -> NationalModel:
        """Fit the model and save it to a new directory at `path`.

        Effects use the Huber loss: log price residuals are clipped at `huber_cutoff`, which by
        default corresponds to a price factor of 4.5. Pass None to use the squared loss.
        """
        spark = sales.sparkSession
        sales = sales.filter("price > 0")

        def save_and_reload(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{path}/{name}")
            return spark.read.schema(df.schema).parquet(f"{path}/{name}")

        yearly_levels = sales.groupBy(F.year("date_of_transfer").alias("year")).agg(
            expr(f"sum({_LOG_PRICE}) DIV count(*) AS level")
        )
        model = cls(dict(save_and_reload("levels", yearly_levels).collect()), {})
        for name, keys in _BROAD_EFFECTS.items():
            effects = _aggregate_residuals(
                model._with_estimate(sales), keys, huber_cutoff
            ).selectExpr(*keys, f"total DIV (n + {_PRIOR_SALES}) AS effect")
            model.effects[name] = save_and_reload(name, effects)
        postcode_residuals = _aggregate_residuals(
            model._with_estimate(sales), ["postcode"], huber_cutoff
        )
        model.effects["postcode"] = save_and_reload(
            "postcode", _postcode_effects(postcode_residuals, bands)
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NationalModel:
        levels = dict(spark.read.parquet(f"{path}/levels").collect())
        return cls(
            levels, {name: spark.read.parquet(f"{path}/{name}") for name in _EFFECTS}
        )

    def score(self, sales: DataFrame) -> DataFrame:
        """Add a positive `predicted_price` to every sale, without using the `price` column."""
        return self._with_estimate(sales).selectExpr(
            *sales.columns, f"exp(estimate / {_FIXED_POINT_SCALE}) AS predicted_price"
        )

    def _with_estimate(self, sales: DataFrame) -> DataFrame:
        """Add the log price `estimate`, extrapolating recent growth past the last training year."""
        levels = dict(sorted(self.levels.items())) or {0: 0}
        trend_start_year = list(levels)[-_TREND_YEARS:][0]
        last_year = max(levels)
        annual_growth = (levels[last_year] - levels[trend_start_year]) // max(
            last_year - trend_start_year, 1
        )
        level_cases = " ".join(
            f"WHEN market_year <= {year} THEN {level}L"
            for year, level in levels.items()
        )
        years_ahead = "bigint(year(date_of_transfer) - market_year)"
        predictions = sales.selectExpr(
            "*",
            f"least(year(date_of_transfer), {last_year}) AS market_year",
            f"CASE {level_cases} END + {annual_growth} * {years_ahead} AS estimate",
        )
        for name, effects in self.effects.items():
            predictions = (
                splittable_join(predictions, effects, _EFFECTS[name], "left")
                .withColumn("estimate", expr("estimate + coalesce(effect, 0)"))
                .drop("effect")
            )
        return predictions


def train_and_score(
    sales: DataFrame, bands: DataFrame, test_year: int, path: str
) -> DataFrame:
    """Train on sales before `test_year`, save the model to `path`, and score the remaining sales.

    `baseline_price` is the median price for the same property type in the last training year.
    """
    sale_date = col("date_of_transfer")
    train_sales = sales.filter(sale_date < datetime.date(test_year, 1, 1))
    test_sales = sales.filter(sale_date >= datetime.date(test_year, 1, 1))
    last_year_sales = train_sales.filter(
        sale_date >= datetime.date(test_year - 1, 1, 1)
    )
    baselines = describe_groups(
        last_year_sales, ["property_type"], "price", {"baseline_price": 0.5}
    )
    scored = NationalModel.train(train_sales, bands, path).score(test_sales)
    return splittable_join(scored, baselines, ["property_type"], "left").select(
        "db_id", "price", "baseline_price", "predicted_price"
    )
