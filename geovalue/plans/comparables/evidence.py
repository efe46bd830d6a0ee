"""Statistics and searches over each request's comparables, computed without fitting a model.

`sales` is always the output of `geocoding.distinct_geocoded`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    expr,
    row_number,
)

from geovalue.functions.geometry import length
from geovalue.functions.literals import double
from geovalue.operators.coordinates import POSITION, with_metres
from geovalue.operators.grid import Axis, box_join
from geovalue.operators.ranking import exact_quantile_aggs, rank_within_groups
from geovalue.plans.comparables.search import matching_sales, search_areas, search_axes
from geovalue.scratch import materialize
from geovalue.settings import FitConfig, SearchConfig

QUARTILES = {"lower_quartile": 0.25, "median_price": 0.5, "upper_quartile": 0.75}


def price_summary(
    sales: DataFrame, requests: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the count, range, exact quartiles and mean of comparable prices for each request."""
    order_by = ["price", "db_id", "postcode_id"]
    matches = matching_sales(sales, requests, search).select(
        "request_id", "postcode", *order_by
    )
    summaries = (
        rank_within_groups(materialize(matches), ["request_id"], order_by)
        .groupBy("request_id")
        .agg(
            count("*").alias("n"),
            count_distinct("postcode").alias("postcode_count"),
            F.min("price").alias("min_price"),
            *exact_quantile_aggs("price", QUARTILES),
            F.max("price").alias("max_price"),
            avg("price").alias("mean_price"),
        )
    )
    request_summaries = requests.select("request_id").join(
        summaries, "request_id", "left"
    )
    return request_summaries.fillna(0, ["n", "postcode_count"])


def _top_n_per_request(df: DataFrame, window: WindowSpec, limit: int) -> DataFrame:
    """Keep the top `limit` rows per group.

    Spark applies the limit in each task before the shuffle, so large groups are not shuffled in full.
    """
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= limit)


def nearest_sales(
    sales: DataFrame,
    requests: DataFrame,
    limit: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the `limit` nearest comparables for each request, breaking ties by closest date.

    Sales with the same property type, position and date are ordered only by their keys, so all but
    the first `limit` of them can be dropped before the join.
    """
    keys = ("db_id", "postcode_id")
    tie_window = Window.partitionBy(
        "property_type", *POSITION, "date_of_transfer"
    ).orderBy(*keys)
    candidates = with_metres(_top_n_per_request(sales, tie_window, limit))
    projected_requests = with_metres(requests, x="request_x", y="request_y")
    matches = matching_sales(candidates, projected_requests, search).selectExpr(
        "*",
        "datediff(date_of_transfer, valuation_date) AS days",
        f"{length('x - request_x', 'y - request_y')} AS distance_m",
    )
    distance_window = Window.partitionBy("request_id").orderBy(
        asc_nulls_last("distance_m"), F.abs("days"), *keys
    )
    return _top_n_per_request(matches, distance_window, limit).selectExpr(
        "request_id", "rank AS nearness_rank", *keys, "price", "days", "distance_m"
    )


def _counts_by_box_size(
    daily_counts: DataFrame,
    requests: DataFrame,
    searches: Sequence[SearchConfig],
    output_col: str,
) -> DataFrame:
    """Add an array column with the comparable count per search, given in increasing box size."""
    count_exprs = ", ".join(
        f"sum(IF(offset <= {double(search.latitude_reach)}, count, 0))"
        for search in searches
    )
    offset = (
        "greatest(abs(latitude - request_latitude), abs(longitude - request_longitude))"
    )
    match_counts = (
        matching_sales(daily_counts, requests, searches[-1])
        .selectExpr("request_id", "count", f"{offset} AS offset")
        .groupBy("request_id")
        .agg(expr(f"array({count_exprs}) AS {output_col}"))
    )
    return requests.join(match_counts, "request_id", "left").withColumn(
        output_col, expr(f"coalesce({output_col}, array_repeat(0L, {len(searches)}))")
    )


def expand_search_boxes(
    sales: DataFrame,
    requests: DataFrame,
    box_sizes: Sequence[float] = (0.1, 0.2, 0.4, 0.8),
    min_comparables: int = FitConfig.min_comparables,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Choose the smallest box that gives each request `min_comparables`, or else the largest.

    `box_sizes` must hold two or more increasing values. Only requests with too few comparables in
    the first box are searched again, in a single pass over the largest.
    """
    base_search, *wider_searches = (
        replace(search, box_height=size, box_width=size) for size in box_sizes
    )
    daily_counts = materialize(
        sales.groupBy("property_type", *POSITION, "date_of_transfer").count()
    )
    base_counts = materialize(
        _counts_by_box_size(daily_counts, requests, [base_search], "counts")
    )
    expanded = _counts_by_box_size(
        daily_counts,
        base_counts.filter(f"counts[0] < {min_comparables}"),
        wider_searches,
        "wider_counts",
    )
    return (
        base_counts.filter(f"counts[0] >= {min_comparables}")
        .select("request_id", "counts")
        .unionByName(
            expanded.selectExpr("request_id", "concat(counts, wider_counts) AS counts")
        )
        .selectExpr(
            "*",
            f"least(size(filter(counts, n -> n < {min_comparables})), {len(wider_searches)}) AS chosen",
        )
        .selectExpr(
            "request_id",
            f"array({', '.join(map(double, box_sizes))})[chosen] AS box_side",
            "counts[chosen] AS n",
            "counts[0] AS base_n",
            f"counts[chosen] >= {min_comparables} AS enough",
        )
    )


def estimate_comparable_counts(
    sales: DataFrame,
    requests: DataFrame,
    tolerance_degrees: float = 0.0089,
    tolerance_days: int = 13,
    min_comparables: int = FitConfig.min_comparables,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Estimate the number of comparables for each request from a histogram of the sales.

    A bin counts in full if its centre is in the search range, so each bound is off by at most its
    tolerance. A request joins to at most a few hundred bins, regardless of the number of sales.
    """
    exact_axes = search_axes(search)
    bin_widths = (2 * tolerance_degrees, 2 * tolerance_degrees, 2 * tolerance_days)
    bin_centres = [
        expr(
            f"(floor({axis.value} / {double(width)}) + 0.5D) * {double(width)} AS centre_{i}"
        )
        for i, (axis, width) in enumerate(zip(exact_axes, bin_widths))
    ]
    histogram = sales.groupBy("property_type", *bin_centres).count()
    bin_axes = [
        Axis(f"centre_{i}", axis.low, axis.high, axis.cell)
        for i, axis in enumerate(exact_axes)
    ]
    estimates = (
        box_join(histogram, search_areas(requests, search), bin_axes, ["property_type"])
        .groupBy("request_id")
        .agg(F.sum("count").alias("n_estimate"))
    )
    return (
        requests.select("request_id")
        .join(estimates, "request_id", "left")
        .fillna({"n_estimate": 0})
        .withColumn("likely_enough", col("n_estimate") >= min_comparables)
    )
