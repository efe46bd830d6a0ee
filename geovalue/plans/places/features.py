"""POI selection and geometry preparation for spatial joins on map features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from geovalue.functions.geometry import first_vertex, is_sound, outline
from geovalue.functions.projection import project_paths
from geovalue.functions.tags import has_any_key
from geovalue.operators.coordinates import with_metres
from geovalue.operators.skew import spread
from geovalue.scratch import materialize
from geovalue.settings import POI_KEYS


def select_pois(features: DataFrame, keys: Sequence[str] = POI_KEYS) -> DataFrame:
    """Return the features that have at least one of the tag keys and a valid geometry."""
    return features.filter(f"{has_any_key('tags', keys)} AND {is_sound()}")


def with_first_vertex(features: DataFrame) -> DataFrame:
    """Add the `latitude` and `longitude` of each feature's first vertex."""
    vertex = first_vertex()
    return features.selectExpr(
        "*", f"{vertex}.y AS latitude", f"{vertex}.x AS longitude"
    )


def point_pois(pois: DataFrame) -> DataFrame:
    """Return the `feature_id`, `latitude` and `longitude` of POIs with a point geometry."""
    points = with_first_vertex(pois.filter("geom.kind = 'point'"))
    return points.select("feature_id", "latitude", "longitude")


def materialize_outlines(features: DataFrame, *columns: str) -> DataFrame:
    """Materialize `columns` of valid features with `outline` (metres) and `outline_degrees`."""
    projected = spread(features, "feature_id").selectExpr(
        "*", f"{project_paths('geom.paths')} AS projected_paths"
    )
    return materialize(
        projected.selectExpr(
            *columns,
            f"{outline('geom.kind', 'projected_paths')} AS outline",
            f"{outline('geom.kind', 'geom.paths')} AS outline_degrees",
        )
    )


def distinct_places(pois: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate POIs by geometry and materialize their outlines.

    Each row has the lowest `feature_id` of its geometry and the number of `copies`. Summing
    `copies` gives the same totals as counting POIs, without extra work for duplicate geometries.
    """
    places = pois.groupBy("geom").agg(
        F.min("feature_id").alias("feature_id"), count("*").alias("copies"), *aggregates
    )
    return materialize_outlines(places, *places.drop("geom").columns)


def projected_vertices(features: DataFrame) -> DataFrame:
    """Return one row per stored vertex of each valid feature, in EPSG:3035 metres."""
    vertices = (
        features.filter(is_sound())
        .selectExpr(
            "feature_id", "geom.kind", "posexplode(geom.paths) AS (path_index, path)"
        )
        .selectExpr("*", "posexplode(path) AS (vertex_index, vertex)")
    )
    return with_metres(vertices, "vertex.y", "vertex.x").select(
        "feature_id", "path_index", "vertex_index", "kind", "x", "y"
    )


def summarise_tags(features: DataFrame, keys: Sequence[str] = POI_KEYS) -> DataFrame:
    """Count features, valid geometries, POIs and distinct values per tag key, with its top value."""
    tags = features.selectExpr(
        f"{is_sound()} AS sound",
        f"{has_any_key('tags', keys)} AS tagged",
        "tags",
    ).selectExpr("sound", "tagged", "explode(tags) AS (tag_key, value)")
    value_counts = tags.groupBy("tag_key", "value").agg(
        expr("count(*) AS features"),
        expr("count_if(sound) AS sound"),
        expr("count_if(sound AND tagged) AS pois"),
    )
    return value_counts.groupBy("tag_key").agg(
        expr("sum(features) AS feature_count"),
        expr("sum(sound) AS sound_count"),
        expr("sum(pois) AS poi_total"),
        expr("count(value) AS value_count"),
        expr(
            "min(IF(value IS NULL, NULL, struct(-features, value))).value AS top_value"
        ),
    )
