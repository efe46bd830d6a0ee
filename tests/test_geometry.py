"""Test projections, distances and grid joins against known results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from geovalue.operators.diameter import compute_diameters
from geovalue.operators.linkage import with_single_linkage_cluster
from geovalue.plans.places.counts import with_poi_count
from geovalue.plans.places.features import distinct_places
from tests.support.brute_force import component_labels
from tests.support.odd_tables import (
    to_arrow_table,
    feature,
    add_surrogate_keys,
    make_square,
)


def test_with_poi_count_accepts_any_table_with_coordinates(spark):
    # These POIs are 991.72, 989.98, 1014.01 and 1010.47 metres from (52.2, 0.12).
    poi_coords = [(52.2089, 0.12), (52.2, 0.1345), (52.2091, 0.12), (52.2, 0.1348)]
    pois = to_arrow_table(
        "map_features",
        add_surrogate_keys(
            "feature_id", [feature("point", [coord]) for coord in poi_coords]
        ),
    )
    places_df = distinct_places(spark.createDataFrame(pois))
    input_df = spark.createDataFrame(
        [("a", 52.2, 0.12), ("a", 52.2, 0.12), ("b", 10.0, 10.0), ("c", None, 0.0)],
        "x string, latitude double, longitude double",
    ).selectExpr("*", "7 AS copies", "8 AS `odd name`")

    def get_poi_counts(**options) -> list[int]:
        return [
            row.poi_count
            for row in sorted(with_poi_count(input_df, places_df, **options).collect())
        ]

    assert get_poi_counts() == [2, 2, 1, 1]
    assert get_poi_counts(radius_m=1012, min_count=0) == [3, 3, 0, 0]


def test_diameter_equals_max_pairwise_distance(spark):
    rng = np.random.default_rng(2)
    groups = {
        f"cloud {n}": rng.normal(size=(n, 2)) * [1, n]
        for n in (1, 2, 3, 4, 5, 30, 2000)
    }
    groups["line"] = np.arange(10.0)[:, None] * [1, 2]
    groups["lattice"] = np.indices((6, 4), float).reshape(2, -1).T
    groups["circle"] = np.column_stack([np.sin(np.arange(500)), np.cos(np.arange(500))])
    rows = [
        (name, *point) for name, points in groups.items() for point in points.tolist()
    ]
    points_df = spark.createDataFrame(
        rows, "name string, x double, y double"
    ).repartition(3)
    expected = {
        name: np.linalg.norm(p[:, None] - p, axis=2).max() for name, p in groups.items()
    }
    assert dict(compute_diameters(points_df, "name").collect()) == pytest.approx(
        expected
    )


def test_single_linkage_matches_brute_force_near_distance_threshold(spark):
    rng = np.random.default_rng(3)
    blobs = rng.uniform(-1500, 1500, (300, 1, 2)) + rng.normal(0, 12, (300, 8, 2))
    # An arc surrounds an isolated point; only the arc's midpoint is within the distance threshold.
    angles = np.linspace(0.1, 0.6, 21)
    radii = np.where(np.arange(21) == 10, 99.99, 100.01)
    arc = 7000 + np.column_stack([radii * np.cos(angles), radii * np.sin(angles)])
    points = np.vstack([blobs.reshape(-1, 2), arc, [[7000.0, 7000.0]]])
    neighbours = np.argwhere(np.linalg.norm(points[:, None] - points, axis=2) <= 100)
    points_df = spark.createDataFrame(
        pd.DataFrame(points, columns=["x", "y"]).reset_index()
    )
    actual = with_single_linkage_cluster(points_df, 100).toPandas()
    cluster_labels = actual.groupby("cluster")["index"].transform("min")
    assert dict(zip(actual["index"], cluster_labels)) == component_labels(
        range(len(points)), neighbours
    )


@pytest.mark.parametrize(("gap", "cluster_count"), [(99.99, 1), (100.01, 2)])
def test_closest_interior_pair_determines_linkage_of_dense_lines(
    spark, gap, cluster_count
):
    """The lines are rotated, so their bounding boxes are within the threshold but their endpoints are not."""
    base_line = np.linspace(0, 40, 401)
    offset_line = base_line + 100.02j
    offset_line[170] = base_line[170] + gap * 1j
    points = 75 + 5j + np.concatenate([base_line, offset_line]) * np.exp(0.4j)
    points_df = spark.createDataFrame(
        [(z.real, z.imag) for z in points.tolist()], "x double, y double"
    )
    actual = with_single_linkage_cluster(points_df, 100, few_points=16).collect()
    assert (len(actual), len({row.cluster for row in actual})) == (
        len(points),
        cluster_count,
    )
