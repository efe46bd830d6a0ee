"""POI counts by street network distance, which accounts for barriers like rivers and railways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from geovalue.operators.coordinates import (
    POSITION,
    distinct_positions,
    join_on_position,
    with_double_position,
)
from geovalue.operators.proximity import points_within
from geovalue.operators.skew import splittable_join
from geovalue.operators.walks import sum_reachable_weights
from geovalue.plans.maps.streets import projected_nodes, with_lengths
from geovalue.plans.places.features import point_pois
from geovalue.scratch import materialize
from geovalue.settings import SearchConfig


def _with_nearest_node(
    df: DataFrame, node_coords: DataFrame, max_snap_distance_m: float
) -> DataFrame:
    anchors = node_coords.groupBy(
        col("x").alias("anchor_x"), col("y").alias("anchor_y")
    ).agg(F.min("node_id").alias("node_id"))
    nearest = (
        points_within(distinct_positions(df), anchors, max_snap_distance_m)
        .groupBy(*POSITION)
        .agg(expr("min(struct(distance_m, node_id)).node_id AS node"))
    )
    return join_on_position(df, nearest)


def walking_poi_counts(
    postcodes: DataFrame,
    pois: DataFrame,
    segments: DataFrame,
    nodes: DataFrame,
    max_walk_m: float = SearchConfig.poi_radius_m,
    max_snap_distance_m: float = 250.0,
) -> DataFrame:
    """Return each postcode listing's street `node_id` and point POI count within `max_walk_m` of it.

    Listings and POIs are snapped to their nearest node, if one is within `max_snap_distance_m`.
    """
    node_coords = materialize(projected_nodes(nodes))
    postcode_points = with_double_position(
        postcodes.selectExpr("db_id AS postcode_id", *POSITION)
    )
    all_points = postcode_points.unionByName(point_pois(pois), allowMissingColumns=True)
    snapped = materialize(
        _with_nearest_node(all_points, node_coords, max_snap_distance_m)
    )
    weighted_nodes = (
        snapped.groupBy("node")
        .agg(
            expr("count(feature_id) AS weight"),
            expr("count(postcode_id) > 0 AS is_start"),
        )
        .join(node_coords.selectExpr("node_id AS node", "x", "y"), "node")
    )
    edges = with_lengths(segments, node_coords).selectExpr(
        "from_node AS src", "to_node AS dst", "length_m", "from_x AS x", "from_y AS y"
    )
    totals = sum_reachable_weights(edges, weighted_nodes, max_walk_m)
    postcode_counts = splittable_join(
        snapped.filter("postcode_id IS NOT NULL"), totals, ["node"], "left"
    )
    return postcode_counts.selectExpr(
        "postcode_id", "node AS node_id", "coalesce(total, 0) AS poi_total"
    )
