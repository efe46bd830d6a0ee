"""Compute each group's diameter (maximum pairwise distance) without comparing all pairs.

The farthest two points are vertices of the group's convex hull, which can be built by merging
partial hulls. Each task therefore reduces its points to hull vertices before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geovalue.functions.geometry import length
from geovalue.operators.shipping import register_pickle_by_value
from geovalue.operators.skew import splittable_join

register_pickle_by_value(__name__)


def _convex_hull(group: pd.DataFrame) -> np.ndarray:
    """Return the convex hull's vertices in anticlockwise order, as complex numbers."""
    points = np.unique(group["x"].to_numpy() + 1j * group["y"].to_numpy()).tolist()
    vertices = []
    for sweep in points, points[::-1]:
        chain = []
        for point in sweep:
            while (
                len(chain) > 1
                and ((point - chain[-2]) / (chain[-1] - chain[-2])).imag <= 0
            ):
                chain.pop()
            chain.append(point)
        vertices += chain[:-1]
    return np.array(vertices or points)


def _hull_diameter(vertices: np.ndarray) -> float:
    """Return the maximum distance between antipodal hull vertices (rotating calipers)."""
    edge_angles = np.angle(np.roll(vertices, -1) - vertices)
    angle_order = np.argsort(edge_angles)
    opposite_angles = np.where(
        edge_angles > 0, edge_angles - np.pi, edge_angles + np.pi
    )
    antipodal_indices = angle_order[
        np.searchsorted(edge_angles[angle_order], opposite_angles) % len(vertices)
    ]
    return max(
        np.abs(
            np.roll(vertices, -endpoint)
            - vertices.take(antipodal_indices + shift, mode="wrap")
        ).max()
        for endpoint in (0, 1)
        for shift in (-1, 0, 1)
    )


def compute_diameters(points: DataFrame, key: str) -> DataFrame:
    """Return one row per `key` with the `diameter` of its distinct points (`x`, `y`)."""

    def compute_partial_hulls(
        batches: Iterable[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key_value, group in batch.groupby(key):
                vertices = _convex_hull(group)
                yield pd.DataFrame(
                    {key: key_value, "x": vertices.real, "y": vertices.imag}
                )

    def compute_group_diameter(group: pd.DataFrame) -> pd.DataFrame:
        return group[[key]].head(1).assign(diameter=_hull_diameter(_convex_hull(group)))

    points = points.select(key, "x", "y")
    extents = points.groupBy(key).agg(
        expr("count(*) AS point_count"),
        expr(f"{length('max(x) - min(x)', 'max(y) - min(y)')} AS diameter"),
        *(expr(f"{agg}({c}) AS {agg}_{c}") for agg in ("min", "max") for c in "xy"),
    )
    # For up to two points the diameter is the bounding box diagonal, so most groups stay in the JVM.
    small_groups = extents.where("point_count <= 2").select(key, "diameter")
    # The diameter is at least the bounding box's longer side, so prune points whose distance to the
    # farthest box corner is shorter than that.
    max_corner_distance = length(
        *(f"greatest({c} - min_{c}, max_{c} - {c})" for c in "xy")
    )
    candidates = splittable_join(points, extents.where("point_count > 2"), [key])
    is_candidate = (
        f"{max_corner_distance} * 1.000001D >= greatest(max_x - min_x, max_y - min_y)"
    )
    candidates = candidates.where(is_candidate).select(*points.columns)
    hull_vertices = candidates.sortWithinPartitions(key).mapInPandas(
        compute_partial_hulls, points.schema
    )
    return small_groups.unionByName(
        hull_vertices.groupBy(key).applyInPandas(
            compute_group_diameter, small_groups.schema
        )
    )
