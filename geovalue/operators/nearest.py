"""Nearest-neighbour join from points to shapes, with no distance limit."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from geovalue.functions.geometry import DISTANCE_TO_ENVELOPE
from geovalue.operators.proximity import (
    DISTANCE_TO_ANCHOR,
    distances_within,
    measure_pairs,
    unpack_outlines,
)
from geovalue.operators.skew import splittable_join, spread
from geovalue.scratch import materialize
from geovalue.session import max_broadcast_rows

# Side lengths of the nested square regions, in metres. The first covers the whole projected globe.
_REGION_SIZES = (2**26, 2**21, 2**17, 2**13, 2**9)
_ROUNDING_TOLERANCE_M = 1e-6


def _region_id_expr(x: str, y: str, region_size: int) -> str:
    shift = _REGION_SIZES[0] // 2
    return f"floor(({x} + {shift}) / {region_size}) * {2**32} + floor(({y} + {shift}) / {region_size})"


def _select_nearest(pairs: DataFrame, keys: Sequence[str], shape_id: str) -> DataFrame:
    nearest = expr(f"min(struct(distance_m, {shape_id})) AS best")
    return pairs.groupBy(*keys).agg(nearest).select(*keys, "best.*")


def _search_regions(
    points: DataFrame, shapes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the distance from each point to the few shapes that could be its nearest.

    Runs a branch-and-bound search over successively smaller regions. The distance to any vertex is
    an upper bound on the result, and regions whose envelope lies beyond that bound are pruned.
    """
    outlines = unpack_outlines(shapes)
    candidates = points.selectExpr(
        "*", f"{_region_id_expr('x', 'y', _REGION_SIZES[0])} AS _region"
    )
    for outer_size, inner_size in pairwise(_REGION_SIZES):
        inner_regions = (
            outlines.groupBy(
                expr(
                    f"{_region_id_expr('anchor_x', 'anchor_y', outer_size)} AS _region"
                ),
                expr(
                    f"{_region_id_expr('anchor_x', 'anchor_y', inner_size)} AS _inner"
                ),
            )
            .agg(
                expr("min(struct(anchor_x, anchor_y)) AS _anchor"),
                *(
                    expr(f"{f}({f}_{c}) AS {f}_{c}")
                    for f in ("min", "max")
                    for c in "xy"
                ),
            )
            .select("*", "_anchor.*")
        )
        # The largest regions are hot keys, but have few enough subregions in total to broadcast.
        if (_REGION_SIZES[0] // inner_size) ** 2 < max_broadcast_rows(
            points.sparkSession
        ):
            inner_regions = broadcast(inner_regions)
        upper_bound = f"min({DISTANCE_TO_ANCHOR}) OVER (PARTITION BY x, y) + {_ROUNDING_TOLERANCE_M}"
        candidates = (
            splittable_join(candidates.drop("_bound"), inner_regions, ["_region"])
            .selectExpr("*", f"{upper_bound} AS _bound")
            .filter(f"{DISTANCE_TO_ENVELOPE} <= _bound")
            .selectExpr(*points.columns, "_inner AS _region", "_bound")
        )
    indexed_outlines = outlines.selectExpr(
        "*", f"{_region_id_expr('anchor_x', 'anchor_y', _REGION_SIZES[-1])} AS _region"
    )
    pairs = splittable_join(spread(candidates, "x", "y"), indexed_outlines, ["_region"])
    pairs = pairs.filter(f"{DISTANCE_TO_ENVELOPE} <= _bound")
    return measure_pairs(pairs, keys, "_bound")


def with_nearest_shape(
    points: DataFrame, shapes: DataFrame, shape_id: str, initial_radius: float = 300.0
) -> DataFrame:
    """Add the `shape_id` and `distance_m` of the nearest shape to distinct EPSG:3035 points.

    Ties are broken by lowest ID. A single radius join resolves the points that have a shape within
    `initial_radius`, which only affects performance.
    """
    keys = points.drop("x", "y").columns
    nearby_pairs = distances_within(points, shapes, initial_radius)
    matched = materialize(_select_nearest(nearby_pairs, keys, shape_id))
    distant_pairs = _search_regions(
        points.join(matched, keys, "left_anti"), shapes, [*keys, shape_id]
    )
    return matched.unionByName(_select_nearest(distant_pairs, keys, shape_id))
