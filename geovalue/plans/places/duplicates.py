"""Detect duplicate places, mapped either as exact copies or as a point inside a polygon.

Two POIs match if they have the same value for a POI tag key, their names are equal or one is
unnamed, and their geometries are identical or one is a point within the other. POIs with the same
geometry, tag and name are first deduplicated into a single variant, which avoids a quadratic
number of pairs between copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from geovalue.functions.geometry import (
    EDGE_MEETS_BOX,
    edge_crosses_ray,
    first_vertex,
    outline,
)
from geovalue.functions.literals import string_literals
from geovalue.operators.components import connected_components
from geovalue.operators.grid import Axis, box_join
from geovalue.operators.proximity import unpack_outlines
from geovalue.operators.skew import splittable_join
from geovalue.scratch import materialize
from geovalue.settings import POI_KEYS

_TAG_COLUMNS = ["tag_key", "tag_value"]
# Roughly the size of a building, in degrees. Larger polygons are indexed on coarser grids.
_CELL_SIZE_DEGREES = 0.002


def _match_points_to_polygons(variants: DataFrame) -> DataFrame:
    """Return edges from each point to the containing polygons with its tag and a compatible name.

    Name matching is expressed as an equi-join: each side is exploded into the `role` join keys it
    can match on.
    """
    points = variants.filter("geom.kind = 'point'").selectExpr(
        *_TAG_COLUMNS,
        "leader AS src",
        *(f"{first_vertex()}.{c} AS {c}" for c in "xy"),
        "explode(array('unnamed', IF(name = '', 'named', 'called ' || name))) AS role",
    )
    polygons = variants.filter("geom.kind = 'polygon'").selectExpr(
        *_TAG_COLUMNS,
        "leader AS dst",
        f"{outline('geom.kind', 'geom.paths')} AS outline",
        "explode(IF(name = '', array('unnamed'), array('named', 'called ' || name))) AS role",
    )
    axes = [Axis(c, f"min_{c}", f"max_{c}", _CELL_SIZE_DEGREES) for c in "xy"]
    join_keys = [*_TAG_COLUMNS, "role"]
    is_inside = (
        f"bool_or({EDGE_MEETS_BOX}) OR count_if({edge_crosses_ray('x', 'y')}) % 2 = 1"
    )
    return (
        box_join(
            points,
            unpack_outlines(materialize(polygons)),
            axes,
            join_keys,
            "edge_count",
        )
        .selectExpr(
            "*", "x AS west", "x AS east", "y AS south", "y AS north", "inline(edges)"
        )
        .groupBy("src", "dst", *join_keys)
        .agg(expr(f"{is_inside} AS inside"))
        .filter("inside")
        .select("src", "dst")
    )


def find_duplicate_places(
    pois: DataFrame, tag_keys: Sequence[str] = POI_KEYS
) -> DataFrame:
    """Return each POI's `kind` and the `place_id` and `place_size` of its connected component."""
    shapes = materialize(pois.groupBy("geom").agg(F.min("feature_id").alias("shape")))
    poi_tags = materialize(
        splittable_join(pois, shapes, ["geom"])
        .selectExpr(
            "feature_id",
            "shape",
            "coalesce(tags['name'], '') AS name",
            "explode(tags) AS (tag_key, tag_value)",
        )
        .filter(f"tag_key IN ({string_literals(tag_keys)}) AND tag_value IS NOT NULL")
    )
    shape_tag_keys = ["shape", *_TAG_COLUMNS]
    variant_keys = ["shape", *_TAG_COLUMNS, "name"]
    variants = materialize(
        poi_tags.groupBy(*variant_keys).agg(F.min("feature_id").alias("leader"))
    )
    unnamed_variants = variants.filter("name = ''").selectExpr(
        *shape_tag_keys, "leader AS dst"
    )
    match_edges = (
        splittable_join(poi_tags, variants, variant_keys)
        .selectExpr("feature_id AS src", "leader AS dst")
        .union(
            splittable_join(variants, unnamed_variants, shape_tag_keys).select(
                "leader", "dst"
            )
        )
        .union(_match_points_to_polygons(splittable_join(variants, shapes, ["shape"])))
    )
    components = connected_components(match_edges.filter("src != dst"), block="dst")
    components = materialize(components.selectExpr("node AS feature_id", "component"))
    components_with_size = splittable_join(
        components, components.groupBy("component").count(), ["component"]
    )
    return pois.join(components_with_size, "feature_id", "left").selectExpr(
        "feature_id",
        "geom.kind",
        "coalesce(component, feature_id) AS place_id",
        "coalesce(count, 1) AS place_size",
    )
