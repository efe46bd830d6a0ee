"""Analysis of the relationship between sale prices and nearby POIs.

Every `located_sales` argument must be the output of `places.counts.locate_sales`.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from geovalue.functions.projection import is_valid_position
from geovalue.operators.kmeans import with_kmeans_cluster
from geovalue.operators.ranking import describe_groups
from geovalue.operators.ridge import fit_ridge_with_intercept
from geovalue.plans.market.levels import LOCAL_MARKET_KEYS, MEDIAN_PRICE, with_sale_year
from geovalue.plans.places.features import with_first_vertex
from geovalue.scratch import materialize
from geovalue.settings import FitConfig


def poi_correlation(located_sales: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between price and POI count per local market and year."""
    correlation = """IF(min(price) < max(price) AND min(poi_count) < max(poi_count),
        try_divide(covar_pop(price, poi_count), stddev_pop(price) * stddev_pop(poi_count)), NULL)"""
    return (
        with_sale_year(located_sales)
        .groupBy(*LOCAL_MARKET_KEYS, "sale_year")
        .agg(
            count("*").alias("sale_count"),
            avg("price").alias("mean_price"),
            avg("poi_count").alias("mean_poi_count"),
            expr(correlation).alias("correlation"),
        )
    )


def grid_summary(
    sales: DataFrame, pois: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Return the geocoded sale count, median price and POI count per cell of a nationwide grid."""
    cell_keys = ["cell_y", "cell_x"]

    def with_cell(df: DataFrame) -> DataFrame:
        return df.filter(is_valid_position()).selectExpr(
            "*",
            f"int(floor(latitude * {cells_per_degree})) AS cell_y",
            f"int(floor(longitude * {cells_per_degree})) AS cell_x",
        )

    price_stats = describe_groups(with_cell(sales), cell_keys, "price", MEDIAN_PRICE)
    poi_totals = with_cell(with_first_vertex(pois)).groupBy(*cell_keys).count()
    return price_stats.join(poi_totals, cell_keys, "full").selectExpr(
        *cell_keys,
        "coalesce(group_size, 0) AS sale_count",
        "median_price",
        "coalesce(count, 0) AS poi_total",
    )


def fit_district_models(
    located_sales: DataFrame,
    reference_date: datetime.date = datetime.date(2020, 1, 1),
    fit_config: FitConfig = FitConfig(),
) -> DataFrame:
    """Fit a ridge regression of log price, over all years, per local market with enough sales.

    The coefficients are the premiums per additional POI, per year, for a new build and for a
    leasehold.
    """
    features = {
        "b_poi": "poi_count",
        "b_years": f"datediff(date_of_transfer, DATE '{reference_date}') / 365.25D",
        "b_new_build": "new_build_flag = 'Y'",
        "b_leasehold": "tenure_type = 'L'",
    }
    models = fit_ridge_with_intercept(
        located_sales.filter("price > 0"),
        LOCAL_MARKET_KEYS,
        list(features.values()),
        "ln(price)",
        fit_config.alpha,
    )
    return models.filter(f"n >= {fit_config.min_comparables}").selectExpr(
        *LOCAL_MARKET_KEYS,
        "n",
        "intercept",
        *(f"coefficients[{index}] AS {name}" for index, name in enumerate(features)),
    )


def segments(located_sales: DataFrame, num_segments: int = 8) -> DataFrame:
    """Cluster postcode listings with sales by price level, POI count and share of flats (k-means)."""
    profiles = materialize(
        located_sales.filter("price > 0")
        .groupBy("postcode_id")
        .agg(
            # Round so that floating-point error does not make equal price levels look distinct.
            expr("round(avg(ln(price)), 9) AS log_price"),
            expr("ln(max(poi_count)) AS log_pois"),
            expr("count_if(property_type = 'F') / count(*) AS flat_share"),
        )
    )
    clustered = with_kmeans_cluster(
        profiles, ["log_price", "log_pois", "flat_share"], num_segments
    )
    return clustered.withColumnRenamed("cluster", "segment")
