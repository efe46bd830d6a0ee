"""Market statistics and modelling jobs that read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from geovalue.plans.market import amenity, levels, national_model, repeat_sales
from geovalue.plans.places.counts import locate_sales
from geovalue.plans.places.features import distinct_places, select_pois
from geovalue.sources.tables import Tables


def _load_located_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    places = distinct_places(select_pois(tables.features))
    return locate_sales(tables.sales, tables.postcodes, places)


def request_period_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nationwide sale statistics for each request's property type and date window."""
    tables = Tables(spark, data_dir)
    return levels.summarise_period_market(tables.sales, tables.requests)


def district_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices per district and type, with trailing mean and year-over-year ratio."""
    return levels.monthly_trend(Tables(spark, data_dir).sales)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced more than ten times above or below their local market's yearly median."""
    return levels.find_price_outliers(Tables(spark, data_dir).sales)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per county, type and year."""
    return levels.estimated_quantiles(Tables(spark, data_dir).sales)


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct homes sold per county and year, per county, and overall."""
    return levels.approx_distinct_homes(Tables(spark, data_dir).sales)


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sale with the previous sale of the same home."""
    return repeat_sales.pair_consecutive_sales(Tables(spark, data_dir).sales)


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly repeat-sales price index per county."""
    return repeat_sales.yearly_index(repeat_sale_pairs(spark, data_dir))


def home_value_roll(
    spark: SparkSession, data_dir: str, valuation_year: int = 2020
) -> DataFrame:
    """Adjust each home's latest price to the valuation year using its county's price index."""
    return repeat_sales.compute_indexed_values(
        Tables(spark, data_dir).sales, valuation_year
    )


def price_poi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and POI count per district, type and year."""
    return amenity.poi_correlation(_load_located_sales(spark, data_dir))


def district_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the premiums for POIs, time, new builds and leaseholds per district and type."""
    return amenity.fit_district_models(_load_located_sales(spark, data_dir))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postcodes into eight segments by price level, POI count and share of flats."""
    return amenity.segments(_load_located_sales(spark, data_dir))
