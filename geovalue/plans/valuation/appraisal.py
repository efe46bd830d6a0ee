"""Mass appraisal: fit a local model for every sale or postcode, not just for a table of requests.

POI counts here depend only on position, so all sales with the same property type, position and day
share their features and are aggregated into one weighted row. The work per model is therefore
bounded by the number of distinct positions and days, regardless of the sales volume per postcode.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    regr_slope,
    stddev_pop,
    unix_date,
)

from geovalue.functions.literals import double, string_literals
from geovalue.functions.projection import is_valid_position
from geovalue.operators.coordinates import POSITION, with_double_position
from geovalue.operators.local_ridge import LocalRidgeModel, WindowRange, fit_local_ridge
from geovalue.operators.ranking import describe_groups
from geovalue.operators.ridge import prediction
from geovalue.operators.skew import splittable_join
from geovalue.plans.places.counts import with_poi_count
from geovalue.plans.valuation.study import Market
from geovalue.scratch import materialize
from geovalue.settings import PROPERTY_TYPES, FitConfig, SearchConfig

_TARGET_KEYS = ("property_type", *POSITION, "day")
_WINDOWS_PER_TILE = 32
# The first three features are the latitude, longitude and time offsets, all 0 for the target.
_TARGET_PRICE_EXPR = prediction(["0", "0", "0", "poi_count", "1"])


def _listings_with_poi_count(market: Market, search: SearchConfig) -> DataFrame:
    positions = market.postcodes.selectExpr("db_id AS postcode_id", "status", *POSITION)
    listings = with_poi_count(
        positions, market.places, search.poi_radius_m, search.min_poi_count
    )
    return materialize(with_double_position(listings))


def _sales_with_poi_count(sales: DataFrame, listings: DataFrame) -> DataFrame:
    poi_counts = listings.select("postcode_id", "poi_count")
    enriched = splittable_join(
        with_double_position(sales), poi_counts, ["postcode_id"], "left"
    )
    return enriched.withColumn("day", unix_date("date_of_transfer")).drop(
        "date_of_transfer"
    )


def _aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    aggregates = count("*").alias("sale_count"), avg("price").alias("mean_price")
    return materialize(sales.groupBy(*_TARGET_KEYS, "poi_count").agg(*aggregates))


def _compress_sales_by_position(
    sales: DataFrame, valuation_date: datetime.date
) -> DataFrame:
    """Reduce the sales of each property type and position to two weighted rows.

    The rows lie one standard deviation either side of the mean day, on the regression line of price
    against time, which preserves the sums of products needed for the fit.
    """
    day_offset = col("day") - unix_date(lit(valuation_date))
    moments = sales.groupBy("property_type", *POSITION, "poi_count").agg(
        (count("*") / 2).alias("sale_count"),
        avg(day_offset).alias("mean_days"),
        stddev_pop(day_offset).alias("spread"),
        avg("price").alias("level"),
        coalesce(regr_slope("price", day_offset), lit(0)).alias("slope"),
    )
    return materialize(
        moments.selectExpr("*", "explode(array(-spread, spread)) AS step").selectExpr(
            "*", "mean_days + step AS days", "level + slope * step AS mean_price"
        )
    )


def _search_window_ranges(search: SearchConfig) -> list[WindowRange]:
    half_widths = zip(POSITION, (search.latitude_reach, search.longitude_reach))
    return [
        WindowRange(column, -half_width, half_width, 2 * half_width)
        for column, half_width in half_widths
    ]


def _predict_prices(
    targets: DataFrame,
    fit_points: DataFrame,
    training_rows: DataFrame,
    model: LocalRidgeModel,
) -> DataFrame:
    """Add `n` and `predicted_price` to `targets`, with one model per distinct `fit_points` row."""
    models = fit_local_ridge(fit_points, training_rows, ["property_type"], model)
    return splittable_join(
        targets, models, ["property_type", *model.coordinates], "left"
    ).selectExpr(
        "*",
        "coalesce(bigint(total_weight), 0) AS n",
        f"{_TARGET_PRICE_EXPR} AS predicted_price",
    )


def backtest_model(
    search: SearchConfig = SearchConfig(), fit: FitConfig = FitConfig()
) -> LocalRidgeModel:
    """Return the model specification that values a sale from the aggregated sales of prior days."""
    lookback = WindowRange(
        "day", -search.days_before, -1, _WINDOWS_PER_TILE * search.days_before
    )
    window_ranges = [*_search_window_ranges(search), lookback]
    return LocalRidgeModel(
        window_ranges, ["poi_count"], "mean_price", "sale_count", fit.alpha
    )


def backtest(
    market: Market, search: SearchConfig = SearchConfig(), fit: FitConfig = FitConfig()
) -> DataFrame:
    """Predict the price of every distinct geocoded sale from comparables sold on prior days."""
    sales = materialize(
        _sales_with_poi_count(
            market.distinct_sales, _listings_with_poi_count(market, search)
        )
    )
    daily_sales = _aggregate_daily_sales(sales)
    predictions = _predict_prices(
        sales,
        daily_sales.filter(is_valid_position()),
        daily_sales,
        backtest_model(search, fit),
    )
    return predictions.select("db_id", "postcode_id", "price", "n", "predicted_price")


def backtest_accuracy(
    predictions: DataFrame,
    sales: DataFrame,
    tolerance: float = 0.2,
    fit: FitConfig = FitConfig(),
) -> DataFrame:
    """Compute `backtest` bias and error by county, type, year and `evidence` (sample size bin)."""
    group_keys = ["county", "property_type", "sale_year", "evidence"]
    errors = materialize(
        predictions.filter("price > 0")
        .join(sales.drop("price"), "db_id")
        .selectExpr(
            *("county", "property_type", "price", "predicted_price"),
            "year(date_of_transfer) AS sale_year",
            f"IF(n = 0, 'none', IF(n < {fit.min_comparables}, 'few', 'enough')) AS evidence",
            "predicted_price / price AS ratio",
            "abs(ratio - 1) AS error",
        )
    )
    report = errors.groupBy(*group_keys).agg(
        expr("count(*) AS sale_count"),
        expr(f"avg(int(error <= {double(tolerance)})) AS close_share"),
        expr("sqrt(avg(pow(predicted_price - price, 2))) AS rmse"),
        expr("max(price) - min(price) AS price_range"),
    )
    for column in "ratio", "error":
        medians = describe_groups(errors, group_keys, column, {f"median_{column}": 0.5})
        report = report.join(
            medians.select(*group_keys, f"median_{column}"), group_keys, "left"
        )
    metric_columns = "sale_count", "median_ratio", "median_error", "close_share", "rmse"
    return report.selectExpr(
        *group_keys, *metric_columns, "try_divide(rmse, price_range) AS nrmse"
    )


def value_postcodes(
    market: Market,
    valuation_date: datetime.date,
    property_types: Sequence[str] = PROPERTY_TYPES,
    search: SearchConfig = SearchConfig(),
    fit: FitConfig = FitConfig(),
) -> DataFrame:
    """Predict a price per property type at every live postcode listing with a valid position."""

    def explode_property_types(positions: DataFrame) -> DataFrame:
        type_expr = (
            f"explode(array({string_literals(property_types)})) AS property_type"
        )
        return positions.selectExpr("*", type_expr)

    start_date, end_date = (
        valuation_date + datetime.timedelta(d)
        for d in (-search.days_before, search.days_after)
    )
    sales_in_window = market.distinct_sales.filter(
        col("date_of_transfer").between(start_date, end_date)
    )
    listings = _listings_with_poi_count(market, search)
    live_listings = listings.filter(f"status = 'live' AND {is_valid_position()}")
    fit_points = explode_property_types(live_listings.select(*POSITION).distinct())
    # All targets share one valuation date, so time is an ordinary feature, not a tiling dimension.
    training_rows = _compress_sales_by_position(
        _sales_with_poi_count(sales_in_window, listings), valuation_date
    )
    features = ["days", "poi_count"]
    model = LocalRidgeModel(
        _search_window_ranges(search), features, "mean_price", "sale_count", fit.alpha
    )
    return _predict_prices(
        explode_property_types(live_listings), fit_points, training_rows, model
    ).select("postcode_id", "property_type", "n", "poi_count", "predicted_price")
