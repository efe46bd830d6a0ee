"""Deterministic k-means whose result does not depend on how the input is partitioned.

MLlib samples its initial centroids per partition, so its clusters change with the partitioning.
Here they are initialised from a coarse, fixed-size histogram and then refined over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovalue.functions.literals import double

_HISTOGRAM_CELLS = 40_000
_HISTOGRAM_HALF_RANGE = 4.0
_SEEDING_MAX_ITERATIONS = 300


def _round_aggregate(aggregate: str) -> str:
    """Round an aggregate to remove floating-point noise caused by summation order."""
    return f"round({aggregate}, 9)"


def _standardise(
    df: DataFrame, columns: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Add each column scaled to mean 0 and variance 1; a constant column becomes 0."""
    stat_exprs = (
        f"array({_round_aggregate(f'avg({c})')}, {_round_aggregate(f'stddev_pop({c})')})"
        for c in columns
    )
    statistics = df.selectExpr(*stat_exprs).first()
    scaled_exprs = [
        f"({column} - {double(mean)}) / {double(stddev)}" if stddev else "0D"
        for column, (mean, stddev) in zip(columns, statistics)
    ]
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for expr, name in zip(scaled_exprs, output_cols))
    )


def _squared_distances_expr(feature_cols: Sequence[str], centroids: np.ndarray) -> str:
    distances = (
        " + ".join(
            f"pow({column} - {double(value)}, 2)"
            for column, value in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distances)})"


def _nearest_centroid_expr(feature_cols: Sequence[str], centroids: np.ndarray) -> str:
    distances = _squared_distances_expr(feature_cols, centroids)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _centroid_expr(feature_cols: Sequence[str]) -> str:
    return f"array({', '.join(_round_aggregate(f'avg({column})') for column in feature_cols)})"


def _init_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int
) -> np.ndarray:
    """Return up to k centroids from weighted k-means++ on at most `_HISTOGRAM_CELLS` cell means."""
    inner_bins = max(1, int(_HISTOGRAM_CELLS ** (1 / len(feature_cols))) - 2)
    half_range = double(_HISTOGRAM_HALF_RANGE)
    histogram = points.groupBy(
        *(
            F.expr(f"width_bucket({column}, -{half_range}, {half_range}, {inner_bins})")
            for column in feature_cols
        )
    ).agg(F.expr(f"{_centroid_expr(feature_cols)} AS mean"), F.expr("count(*) AS size"))
    cells = sorted(histogram.select("mean", "size").collect())
    means, sizes = (np.array(column) for column in zip(*cells))

    def squared_distances_to(centroids: np.ndarray) -> np.ndarray:
        return ((means[:, None] - centroids) ** 2).sum(axis=2)

    rng = np.random.default_rng(0)
    centroids = means[[sizes.argmax()]]
    while (
        len(centroids) < k
        and (weights := sizes * squared_distances_to(centroids).min(axis=1)).any()
    ):
        centroids = np.vstack([centroids, rng.choice(means, p=weights / weights.sum())])
    for _ in range(_SEEDING_MAX_ITERATIONS):
        labels, previous = squared_distances_to(centroids).argmin(axis=1), centroids
        cluster_masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [
                np.average(means[mask], axis=0, weights=sizes[mask])
                for mask in cluster_masks
            ]
        )
        if np.array_equal(previous, centroids):
            break
    return centroids


def _fit_centroids(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    distinct_points = points.select(*feature_cols).distinct().limit(k + 1).collect()
    if len(distinct_points) <= k:
        return np.array(sorted(distinct_points) or [[0.0] * len(feature_cols)])

    previous = None
    centroids = _init_centroids(points, feature_cols, k)
    for _ in range(max_passes):
        while len(centroids) < k:
            min_distance = (
                f"array_min({_squared_distances_expr(feature_cols, centroids)})"
            )
            farthest = points.selectExpr(
                f"max(array({min_distance}, {', '.join(feature_cols)}))"
            ).first()[0]
            previous = None
            centroids = np.vstack([centroids, farthest[1:]])
        previous_label = (
            "-1" if previous is None else _nearest_centroid_expr(feature_cols, previous)
        )
        clusters = sorted(
            points.selectExpr(
                *feature_cols,
                f"{_nearest_centroid_expr(feature_cols, centroids)} AS now",
                f"{previous_label} AS before",
            )
            .groupBy("now")
            .agg(
                F.expr(f"{_centroid_expr(feature_cols)} AS mean"),
                F.expr("count(*) AS size"),
                F.expr("count_if(now != before) AS moved"),
            )
            .collect()
        )
        if sum(row.moved for row in clusters) <= tolerance * sum(
            row.size for row in clusters
        ):
            return previous
        previous = centroids
        centroids = np.array([row.mean for row in clusters])
    raise ArithmeticError(f"The clusters did not settle in {max_passes} passes.")


def with_kmeans_cluster(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    tolerance: float = 0.005,
    max_passes: int = 300,
) -> DataFrame:
    """Add a `cluster` label from 0 to k - 1 by running k-means on a few standardised columns.

    The fit converges when all k clusters are non-empty and at most a `tolerance` fraction of rows
    is closer to another cluster's mean than to its own. Raises `ArithmeticError` if it does not
    converge within `max_passes`. `df` is scanned once per pass, so it should be materialized.
    """
    feature_cols = [f"_scaled_{index}" for index in range(len(columns))]
    points = _standardise(df, columns, feature_cols)
    centroids = _fit_centroids(points, feature_cols, k, tolerance, max_passes)
    return points.selectExpr(
        *df.columns, f"{_nearest_centroid_expr(feature_cols, centroids)} AS cluster"
    )
