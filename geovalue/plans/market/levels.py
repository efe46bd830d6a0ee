"""Price levels and trends aggregated directly from sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    try_divide,
    unix_date,
    xxhash64,
    year,
)

from geovalue.functions.literals import double
from geovalue.operators.grid import Axis, box_join
from geovalue.operators.ranking import describe_groups
from geovalue.operators.skew import splittable_join, spread
from geovalue.settings import SearchConfig
from geovalue.sources.schemas import HOME_KEYS

LOCAL_MARKET_KEYS = ("county", "district", "property_type")
MEDIAN_PRICE = {"median_price": 0.5}


def with_sale_year(sales: DataFrame) -> DataFrame:
    return sales.withColumn("sale_year", year("date_of_transfer"))


def summarise_period_market(
    sales: DataFrame, requests: DataFrame, search_config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Aggregate nationwide sales for each request's property type and date window, as a benchmark.

    Both sides are first reduced to one row per property type and day, so the size of the range
    join is bounded by the number of distinct dates.
    """
    period_keys = ["property_type", "day"]
    request_days = requests.selectExpr(
        "request_id", "property_type", "unix_date(valuation_date) AS day"
    )
    daily_stats = sales.groupBy(
        "property_type", unix_date("date_of_transfer").alias("sale_day")
    ).agg(
        expr("count(*) AS sales"),
        expr("sum(double(price)) AS total"),
        expr("min(price) AS lowest"),
        expr("max(price) AS highest"),
    )
    start_day = f"day - ({search_config.days_before})"
    end_day = f"day + ({search_config.days_after})"
    date_axis = Axis("sale_day", start_day, end_day, search_config.window_days / 2)
    periods = request_days.select(*period_keys).distinct()
    period_stats = (
        box_join(
            spread(daily_stats, "sale_day"), periods, [date_axis], ["property_type"]
        )
        .groupBy(*period_keys)
        .agg(
            expr("sum(sales) AS sale_count"),
            expr("sum(IF(sale_day < day, sales, 0)) AS earlier_count"),
            expr("sum(total) / sum(sales) AS mean_price"),
            expr("min(lowest) AS min_price"),
            expr("max(highest) AS max_price"),
        )
    )
    request_stats = splittable_join(
        request_days, period_stats, period_keys, "left"
    ).drop(*period_keys)
    return request_stats.fillna(0, ["sale_count", "earlier_count"])


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Return the monthly median, trailing 12-month mean and year-over-year ratio per local market."""
    monthly_stats = describe_groups(
        sales.withColumn("sale_month", trunc("date_of_transfer", "month")),
        [*LOCAL_MARKET_KEYS, "sale_month"],
        "price",
        MEDIAN_PRICE,
    )
    month_window = Window.partitionBy(*LOCAL_MARKET_KEYS).orderBy("month_number")
    trailing_window = month_window.rangeBetween(-11, 0)
    year_ago_window = month_window.rangeBetween(-12, -12)
    trailing_mean = F.sum("total").over(trailing_window) / F.sum("group_size").over(
        trailing_window
    )
    with_month_number = monthly_stats.selectExpr(
        "*", "12 * year(sale_month) + month(sale_month) AS month_number"
    )
    return with_month_number.select(
        *LOCAL_MARKET_KEYS,
        "sale_month",
        col("group_size").alias("sale_count"),
        "median_price",
        trailing_mean.alias("trailing_mean_price"),
        try_divide("median_price", F.max("median_price").over(year_ago_window)).alias(
            "year_ratio"
        ),
    )


def find_price_outliers(sales: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return sales priced more than `factor` times above or below their market's yearly median."""
    group_keys = [*LOCAL_MARKET_KEYS, "sale_year"]
    sales = with_sale_year(sales)
    medians = describe_groups(sales, group_keys, "price", MEDIAN_PRICE)
    direction = f"""CASE WHEN price * {double(factor)} < median_price THEN 'low'
                         WHEN price > median_price * {double(factor)} THEN 'high' END"""
    return (
        splittable_join(sales, medians, group_keys, "left")
        .selectExpr(
            "db_id", "price", "median_price", "group_size", f"{direction} AS direction"
        )
        .filter("direction IS NOT NULL")
    )


def estimated_quantiles(sales: DataFrame, relative_error: float = 0.002) -> DataFrame:
    """Estimate p05, p50 and p95 prices per county, type and year with mergeable quantile sketches."""
    percentiles = percentile_approx(
        "price", [0.05, 0.5, 0.95], round(1 / relative_error)
    )
    return (
        with_sale_year(sales)
        .groupBy("county", "property_type", "sale_year")
        .agg(count("*").alias("sale_count"), percentiles.alias("prices"))
        .selectExpr("*", "prices[0] AS p05", "prices[1] AS p50", "prices[2] AS p95")
        .drop("prices")
    )


def approx_distinct_homes(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate the number of distinct homes sold per county and year, per county, and overall.

    The rollup merges the yearly HyperLogLog sketches, so each sale is read once. With
    `lg_config_k=14` the standard error is 0.8%, and small counts are exact.
    """
    yearly_sketches = (
        with_sale_year(sales)
        .groupBy("county", "sale_year")
        .agg(
            count("*").alias("sales"),
            hll_sketch_agg(xxhash64(*HOME_KEYS), lg_config_k).alias("homes"),
        )
    )
    totals = yearly_sketches.rollup("county", "sale_year").agg(
        F.sum("sales").alias("sale_count"),
        hll_sketch_estimate(hll_union_agg("homes")).alias("home_estimate"),
    )
    # A rollup over empty input has no grand total row, so add one for that case.
    empty_total = sales.limit(1).selectExpr(
        "count(*) AS sale_count", "0L AS home_estimate"
    )
    return totals.unionByName(
        empty_total.filter("sale_count = 0"), allowMissingColumns=True
    )
