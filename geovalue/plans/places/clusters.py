"""Detect shopping streets and town centres by single-linkage clustering of POIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from geovalue.operators.coordinates import POSITION, distinct_positions
from geovalue.operators.linkage import with_single_linkage_cluster
from geovalue.operators.skew import splittable_join
from geovalue.plans.places.features import point_pois
from geovalue.scratch import materialize


def cluster_pois(pois: DataFrame, max_distance_m: float = 100.0) -> DataFrame:
    """Return each point POI's cluster ID (lowest `feature_id`), size and centroid in metres."""
    points = point_pois(pois)
    clustered_positions = with_single_linkage_cluster(
        distinct_positions(points), max_distance_m
    )
    members = materialize(splittable_join(points, clustered_positions, POSITION))
    cluster_stats = members.groupBy("cluster").agg(
        F.min("feature_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        avg("x").alias("centre_x"),
        avg("y").alias("centre_y"),
    )
    memberships = members.select("feature_id", "cluster")
    return splittable_join(memberships, cluster_stats, ["cluster"], "left").drop(
        "cluster"
    )
