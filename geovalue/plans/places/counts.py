"""Add nearby POI features to any DataFrame with `latitude` and `longitude` columns.

All input rows are preserved. Spatial joins run once per distinct position and the results are
joined back. Every `places` argument must be the output of `features.distinct_places`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, greatest, lit, map_contains_key

from geovalue.functions.geometry import outline
from geovalue.functions.literals import double
from geovalue.operators.coordinates import (
    POSITION,
    distinct_positions,
    join_on_position,
    with_metres,
)
from geovalue.operators.nearest import with_nearest_shape
from geovalue.operators.proximity import shapes_within
from geovalue.operators.skew import splittable_join
from geovalue.plans.comparables.geocoding import listings
from geovalue.plans.places.features import with_first_vertex, distinct_places
from geovalue.scratch import materialize, side_by_side
from geovalue.settings import POI_KEYS, SearchConfig


def _with_radius_sums(
    rows: DataFrame, places: DataFrame, radius_m: float, weight_cols: Mapping[str, str]
) -> DataFrame:
    """Add sums over the places within `radius_m`; `weight_cols` maps output to source columns."""
    shapes = places.select("feature_id", *weight_cols.values(), "outline")
    totals = (
        shapes_within(distinct_positions(rows), shapes, radius_m)
        .groupBy(*POSITION)
        .agg(
            *(
                F.sum(weight_col).alias(output_col)
                for output_col, weight_col in weight_cols.items()
            )
        )
    )
    return join_on_position(rows.drop(*weight_cols), totals).fillna(
        0, list(weight_cols)
    )


def with_poi_count(
    rows: DataFrame,
    places: DataFrame,
    radius_m: float = SearchConfig.poi_radius_m,
    min_count: int = SearchConfig.min_poi_count,
) -> DataFrame:
    """Add `poi_count`, the number of POIs within `radius_m` metres, with a floor of `min_count`."""
    with_counts = _with_radius_sums(rows, places, radius_m, {"poi_count": "copies"})
    return with_counts.withColumn("poi_count", greatest("poi_count", lit(min_count)))


def locate_sales(
    sales: DataFrame,
    postcodes: DataFrame,
    places: DataFrame,
    radius_m: float = SearchConfig.poi_radius_m,
) -> DataFrame:
    """Join each sale to every listing of its postcode, adding `postcode_id`, position and `poi_count`.

    POI counts are added to the listings first, so the large sales table is joined only once.
    """
    positions = listings(postcodes).select("postcode_id", "postcode", *POSITION)
    return splittable_join(
        sales, with_poi_count(positions, places, radius_m), ["postcode"]
    )


def with_counts_by_tag(
    rows: DataFrame,
    pois: DataFrame,
    radius_m: float = SearchConfig.poi_radius_m,
    tag_keys: Sequence[str] = POI_KEYS,
) -> DataFrame:
    """Add `poi_total` and a `<key>_count` per tag key. A POI can count under several keys."""
    weight_cols = {
        f"{key}_count": f"_tagged_{index}" for index, key in enumerate(tag_keys)
    }
    tag_counts = (
        count_if(map_contains_key("tags", key)).alias(weight_col)
        for key, weight_col in zip(tag_keys, weight_cols.values())
    )
    places = distinct_places(pois, *tag_counts)
    return _with_radius_sums(
        rows, places, radius_m, {"poi_total": "copies", **weight_cols}
    )


def with_counts_by_radius(
    rows: DataFrame, places: DataFrame, radii_m: Sequence[int] = (250, 500, 1000, 2000)
) -> DataFrame:
    """Repeat each row per `radius_m` with its `poi_total`, using one join at the largest radius."""
    shapes = places.select("feature_id", "copies", "outline")
    sum_exprs = ", ".join(
        f"sum(IF(radius <= {radius}, copies, 0))" for radius in radii_m
    )
    totals = (
        shapes_within(distinct_positions(rows), shapes, *radii_m)
        .groupBy(*POSITION)
        .agg(expr(f"array({sum_exprs}) AS _totals"))
    )
    stack_args = ", ".join(
        f"{r}, coalesce(_totals[{i}], 0)" for i, r in enumerate(radii_m)
    )
    stack_expr = f"stack({len(radii_m)}, {stack_args}) AS (radius_m, poi_total)"
    return join_on_position(rows, totals).selectExpr("*", stack_expr).drop("_totals")


def with_nearest_poi(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Add the `feature_id` and `distance_m` of the nearest POI, with no distance limit."""
    shapes = places.select("feature_id", "outline")
    nearest = with_nearest_shape(distinct_positions(rows), shapes, "feature_id")
    return join_on_position(rows, nearest.select(*POSITION, "feature_id", "distance_m"))


def simplify_places(pois: DataFrame, tolerance_m: float = 100.0) -> DataFrame:
    """Reduce POIs to fewer, simpler places, changing no distance by more than `tolerance_m`.

    Single-vertex POIs are snapped to a grid and merged per grid point before any outline is built,
    so the downstream cost does not depend on their density.
    """
    grid_spacing = double(tolerance_m * 1.4)
    is_single_vertex = "size(flatten(geom.paths)) = 1"
    snapped = with_metres(with_first_vertex(pois.filter(is_single_vertex))).selectExpr(
        "feature_id",
        *(f"rint({c} / {grid_spacing}) * {grid_spacing} AS {c}" for c in "xy"),
    )
    point_outline = outline("'point'", "array(array(struct(x, y)))")
    merged = (
        snapped.groupBy("x", "y")
        .agg(F.min("feature_id").alias("feature_id"), count("*").alias("copies"))
        .selectExpr("feature_id", "copies", f"{point_outline} AS outline")
    )
    points, shapes = side_by_side(
        pois.sparkSession,
        lambda: materialize(merged),
        lambda: distinct_places(pois.filter(f"NOT {is_single_vertex}")),
    )
    return points.unionByName(shapes.select(*points.columns))
