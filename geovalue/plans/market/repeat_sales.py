"""Repeat-sales analysis, which measures price changes controlling for differences between homes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, ln, struct, try_divide

from geovalue.operators.shipping import register_pickle_by_value
from geovalue.operators.skew import splittable_join
from geovalue.scratch import materialize
from geovalue.sources.schemas import HOME_KEYS

register_pickle_by_value(__name__)


def _deduplicate_daily_sales(sales: DataFrame) -> DataFrame:
    return (
        sales.where("postcode != ''")
        .groupBy(*HOME_KEYS, "date_of_transfer")
        .agg(F.min(struct("db_id", "county", "price")).alias("sale"))
        .select("*", "sale.*")
    )


def pair_consecutive_sales(sales: DataFrame) -> DataFrame:
    """Pair each sale with the previous sale of the same home.

    Sales are first deduplicated to one per home and day, so the size of each window partition is
    bounded by the number of distinct dates.
    """
    daily_sales = _deduplicate_daily_sales(sales)
    home_window = Window.partitionBy(*HOME_KEYS).orderBy("date_of_transfer")
    return (
        daily_sales.select(
            "db_id",
            "county",
            "date_of_transfer",
            "price",
            lag("db_id").over(home_window).alias("previous_db_id"),
            lag("date_of_transfer").over(home_window).alias("previous_date"),
            lag("price").over(home_window).alias("previous_price"),
        )
        .where("previous_db_id IS NOT NULL")
        .withColumn("price_ratio", try_divide("price", "previous_price"))
    )


def _fit_county_index(spans: pd.DataFrame) -> pd.DataFrame:
    """Fit one county's price index by least squares from its aggregates per year pair."""
    years, year_indices = np.unique(
        spans[["first_year", "last_year"]].to_numpy(), return_inverse=True
    )
    first_idx, last_idx = year_indices.reshape(-1, 2).T
    pair_counts, log_growth = np.zeros((2, len(years), len(years)))
    pair_counts[first_idx, last_idx] = pair_counts[last_idx, first_idx] = spans[
        "pair_count"
    ]
    log_growth[first_idx, last_idx] = spans["log_growth"]

    is_connected = years == years[0]
    for _ in years:
        is_connected |= pair_counts[is_connected].any(axis=0)
    free_idx = np.flatnonzero(is_connected)[1:]
    laplacian = np.diag(pair_counts.sum(axis=0)) - pair_counts
    net_growth = log_growth.sum(axis=0) - log_growth.sum(axis=1)
    log_levels = np.where(is_connected, 0.0, np.nan)
    log_levels[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], net_growth[free_idx]
    )
    return pd.DataFrame(
        {
            "county": spans["county"].iloc[0],
            "sale_year": years,
            "pair_count": pair_counts.sum(axis=0).astype(np.int64),
            "price_index": 100 * np.exp(log_levels),
        }
    )


def yearly_index(pairs: DataFrame) -> DataFrame:
    """Compute a repeat-sales price index per county from the output of `pair_consecutive_sales`.

    Uses the regression of Bailey, Muth and Nourse (1963), with each county's first year as the
    base year (100). Spark pre-aggregates the pairs to one row per county and year pair, which is
    sufficient for the fit. Years not connected to the base year by a chain of pairs have no index.
    """
    spans = (
        pairs.where("price > 0 AND previous_price > 0")
        .selectExpr(
            "*",
            "year(previous_date) AS first_year",
            "year(date_of_transfer) AS last_year",
        )
        .where("first_year < last_year")
        .groupBy("county", "first_year", "last_year")
        .agg(
            count("*").alias("pair_count"), F.sum(ln("price_ratio")).alias("log_growth")
        )
    )
    return spans.groupBy("county").applyInPandas(
        _fit_county_index,
        "county string, sale_year int, pair_count bigint, price_index double",
    )


def compute_indexed_values(sales: DataFrame, valuation_year: int) -> DataFrame:
    """Adjust each home's latest positive price to the valuation year using its county's index.

    Unlike the local model, this preserves the size and quality information in the home's own
    price. The value is null if the years differ and the county has no index for one of them.
    """
    price_index = materialize(yearly_index(pair_consecutive_sales(sales)))
    valuation_index = price_index.where(col("sale_year") == valuation_year)
    latest_sale = F.max(struct("date_of_transfer", "db_id", "county", "price")).alias(
        "latest"
    )
    homes = (
        _deduplicate_daily_sales(sales)
        .where("price > 0")
        .groupBy(*HOME_KEYS)
        .agg(count("*").alias("sale_count"), latest_sale)
        .selectExpr("*", "latest.*", "year(latest.date_of_transfer) AS sale_year")
    )
    homes = splittable_join(homes, price_index, ["county", "sale_year"], "left")
    valuation_levels = valuation_index.selectExpr("county", "price_index AS now")
    homes = splittable_join(homes, valuation_levels, ["county"], "left")
    return homes.selectExpr(
        *("db_id", *HOME_KEYS, "county", "date_of_transfer", "price", "sale_count"),
        f"IF(sale_year = {valuation_year:d}, 1D, now / price_index) AS index_factor",
        "price * index_factor AS indexed_value",
    )
