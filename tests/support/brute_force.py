"""Brute-force reference implementations of jobs with no SQL equivalent. Each returns the expected rows."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import permutations

import numpy as np
import pandas as pd

from geovalue.sources.schemas import HOME_KEYS
from tests.support.compare import sql_frame, sql_result

FEATURES = ["d_lat", "d_lon", "poi_count", "days", "one"]
POSITION = ["latitude", "longitude"]
SEARCH_RADIUS_DEGREES = 0.05 + 1 / 111


def ridge(x, y, alpha=0.01, weights=None) -> np.ndarray:
    """Fit ridge regression as least squares, augmented with one penalty row per coefficient."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    weights = np.ones(len(y)) if weights is None else np.asarray(weights)
    scale = np.sqrt(weights / weights.sum())
    design = np.vstack([x * scale[:, None], np.sqrt(alpha) * np.eye(x.shape[1])])
    return np.linalg.lstsq(design, np.r_[y * scale, np.zeros(x.shape[1])])[0]


def fit_huber_irls(x, y, cutoff) -> np.ndarray:
    """Fit Huber regression by iteratively reweighted least squares until convergence."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    coefficients = ridge(x, y)
    for _ in range(200_000):
        weights = cutoff / np.maximum(np.abs(y - x @ coefficients), cutoff)
        previous = coefficients
        coefficients = ridge(x, y, 0.01 / weights.mean(), weights)
        if np.abs(previous - coefficients).max() <= 1e-11 * np.abs(coefficients).max():
            break
    return coefficients


def component_labels(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Label each node with the smallest node in its connected component, using flood fill."""
    neighbours, labels = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def reachable_nodes(start, adjacency: dict, max_distance: float) -> set:
    """Return the nodes within `max_distance` of `start`, given each node's (neighbour, length) pairs."""
    visited, queue = set(), [(0.0, start)]
    while queue:
        distance, node = heapq.heappop(queue)
        if distance <= max_distance and node not in visited:
            visited.add(node)
            for neighbour, length in adjacency.get(node, ()):
                heapq.heappush(queue, (distance + length, neighbour))
    return visited


def _predict_price(coefficients: np.ndarray, poi_count: int) -> float:
    return coefficients[2] * poi_count + coefficients[4]


def _forward_split(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    train_size = math.ceil(Fraction(4, 5) * len(df))
    return df[:train_size], df[train_size:]


def _test_errors(train, test, features=FEATURES, alpha=0.01) -> np.ndarray:
    return (
        test.price - test[features] @ ridge(train[features], train.price, alpha)
    ).to_numpy()


def _rms(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def _fit_and_validate(
    train: pd.DataFrame, test: pd.DataFrame, poi_count: int | None
) -> dict:
    n = len(train) + len(test)
    result = {
        "n": n,
        "n_train": len(train),
        "n_test": len(test),
        "poi_count": poi_count,
    }
    if not n:
        return result | {"status": "no_data"}
    coefficients = ridge(train[FEATURES], train.price)
    rmse = _rms(_test_errors(train, test)) if len(test) else None
    price_range = test.price.max() - test.price.min()
    return result | {
        "coefficients": coefficients,
        "predicted_price": _predict_price(coefficients, poi_count),
        "mean_price": (train.price.sum() + test.price.sum()) / n,
        "rmse": rmse,
        "nrmse": rmse / price_range if price_range > 0 else None,
        "status": "low_confidence" if n < 50 or (rmse or 0) > price_range / 2 else "ok",
    }


def find_comparables(
    sales, home, first_day: int, last_day: int, radius: float = SEARCH_RADIUS_DEGREES
) -> pd.DataFrame:
    """Return the comparable sales for a home, with their coordinate and date offsets from it."""
    candidates = sales[sales.property_type == home.property_type]
    candidates = candidates.assign(
        d_lat=candidates.latitude - home.latitude,
        d_lon=candidates.longitude - home.longitude,
        days=(candidates.date_of_transfer - home.valuation_date).dt.days,
        one=1,
    )
    is_valid = abs(home.latitude) <= 90 and abs(home.longitude) <= 180
    is_nearby = (candidates.d_lat.abs() <= radius) & (candidates.d_lon.abs() <= radius)
    return candidates[
        is_valid & is_nearby & candidates.days.between(first_day, last_day)
    ].copy()


def repeat_sales_index(data_dir: str) -> list[dict]:
    pairs = sql_frame("repeat_sale_pairs", data_dir).query(
        "price > 0 and previous_price > 0"
    )
    pairs = pairs.assign(
        start=pairs.previous_date.dt.year, end=pairs.date_of_transfer.dt.year
    )
    results = []
    for county, group in pairs.query("start != end").groupby("county"):
        years = sorted({*group.start, *group.end})
        design = np.column_stack(
            [1.0 * (group.end == y) - (group.start == y) for y in years]
        )
        log_levels = np.r_[
            0, np.linalg.lstsq(design[:, 1:], np.log(group.price_ratio))[0]
        ]
        components = component_labels(years, zip(group.start, group.end))
        results += [
            {
                "county": county,
                "sale_year": year,
                "pair_count": np.count_nonzero(design[:, index]),
                "price_index": (
                    100 * math.exp(log_levels[index])
                    if components[year] == years[0]
                    else None
                ),
            }
            for index, year in enumerate(years)
        ]
    return results


def _load_point_pois(data_dir: str) -> pd.DataFrame:
    vertices = sql_frame("project_features", data_dir).merge(
        sql_frame("poi_features", data_dir)
    )
    return vertices.query("kind == 'point' and path_index == 0 and vertex_index == 0")


def _distances(points: pd.DataFrame, x: float, y: float) -> np.ndarray:
    return np.hypot(points.x.to_numpy() - x, points.y.to_numpy() - y)


def poi_clusters(data_dir: str) -> list[dict]:
    pois = _load_point_pois(data_dir)
    edges = [
        (poi.feature_id, neighbour_id)
        for poi in pois.itertuples()
        for neighbour_id in pois.feature_id[_distances(pois, poi.x, poi.y) <= 100]
    ]
    pois = pois.assign(
        cluster_id=pois.feature_id.map(component_labels(pois.feature_id, edges))
    )
    clusters = pois.groupby("cluster_id")
    return pois.assign(
        cluster_size=clusters.x.transform("size"),
        centre_x=clusters.x.transform("mean"),
        centre_y=clusters.y.transform("mean"),
    ).to_dict("records")


def _load_segments_between(node_ids: Iterable[int], data_dir: str) -> pd.DataFrame:
    segments = sql_frame("street_segments", data_dir)
    return segments[segments.from_node.isin(node_ids) & segments.to_node.isin(node_ids)]


def _load_street_graph(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    nodes = sql_frame("street_nodes", data_dir).merge(
        sql_frame("projected_positions", data_dir)
    )
    coords = dict(zip(nodes.node_id, zip(nodes.x, nodes.y)))
    segments = _load_segments_between(nodes.node_id, data_dir)
    lengths = [
        math.dist(coords[a], coords[b])
        for a, b in zip(segments.from_node, segments.to_node)
    ]
    return nodes.sort_values("node_id"), segments.assign(length_m=lengths)


def street_components(data_dir: str) -> list[dict]:
    node_ids = sql_frame("street_nodes", data_dir).node_id
    segments = _load_segments_between(node_ids, data_dir)
    components = component_labels(node_ids, zip(segments.from_node, segments.to_node))
    sizes = Counter(components.values())
    largest = max(sorted(sizes), key=sizes.get, default=None)
    return [
        {
            "node_id": n,
            "component_id": c,
            "component_nodes": sizes[c],
            "is_largest": c == largest,
        }
        for n, c in components.items()
    ]


def street_simplify(data_dir: str) -> list[dict]:
    _, segments = _load_street_graph(data_dir)
    segments_by_node = defaultdict(list)
    for segment in segments.itertuples():
        segments_by_node[segment.from_node].append(segment.segment_id)
        segments_by_node[segment.to_node].append(segment.segment_id)
    edge_by_segment = component_labels(
        segments.segment_id, (ids for ids in segments_by_node.values() if len(ids) == 2)
    )
    results = []
    for edge_id, group in segments.groupby(segments.segment_id.map(edge_by_segment)):
        junctions = [
            n
            for n in (*group.from_node, *group.to_node)
            if len(segments_by_node[n]) != 2
        ]
        results.append(
            {
                "edge_id": edge_id,
                "low_node": min(junctions, default=None),
                "high_node": max(junctions, default=None),
                "segment_count": len(group),
                "length_m": group.length_m.sum(),
            }
        )
    return results


def home_value_roll(data_dir: str) -> list[dict]:
    price_index = {
        (r["county"], r["sale_year"]): r["price_index"]
        for r in repeat_sales_index(data_dir)
    }
    sales = sql_frame("property_sales", data_dir).sort_values(
        ["date_of_transfer", "db_id"]
    )
    deduplicated = sales.drop_duplicates([*HOME_KEYS, "date_of_transfer"])
    valid_sales = deduplicated.query("postcode != '' and price > 0")
    homes = []
    for _, history in valid_sales.groupby(list(HOME_KEYS)):
        latest = history.iloc[-1]
        sale_index, current_index = (
            price_index.get((latest.county, year))
            for year in (latest.date_of_transfer.year, 2020)
        )
        factor = (
            1.0
            if latest.date_of_transfer.year == 2020
            else sale_index and current_index and current_index / sale_index
        )
        valuation = {
            "index_factor": factor,
            "indexed_value": factor and factor * latest.price,
        }
        homes.append(dict(latest, sale_count=len(history)) | valuation)
    return homes


def _point_in_polygon(point: dict, polygon: dict) -> bool:
    if (point["kind"], polygon["kind"]) != ("point", "polygon"):
        return False
    origin, crossings = point["paths"][0][0], 0
    for ring in polygon["paths"]:
        offsets = [
            tuple(Fraction(v[c]) - Fraction(origin[c]) for c in "xy") for v in ring
        ]
        for (ax, ay), (bx, by) in zip(offsets, offsets[1:] + offsets[:1]):
            if ax * by == ay * bx and ax * bx + ay * by <= 0:
                return True
            crossings += (ay > 0) != (by > 0) and ax - ay * (bx - ax) / (by - ay) > 0
    return crossings % 2 == 1


def poi_duplicates(data_dir: str) -> list[dict]:
    features = {
        row["feature_id"]: row
        for row in sql_result("map_features", data_dir).to_pylist()
    }
    pois = [
        r | features[r["feature_id"]]
        for r in sql_result("poi_features", data_dir).to_pylist()
    ]

    def is_duplicate(a: dict, b: dict) -> bool:
        shared_tags = set(a["tags"]) & set(b["tags"])
        return (
            any(
                key in a["poi_keys"] and value is not None for key, value in shared_tags
            )
            and (
                a["poi_name"] == b["poi_name"] or not a["poi_name"] or not b["poi_name"]
            )
            and (a["geom"] == b["geom"] or _point_in_polygon(a["geom"], b["geom"]))
        )

    edges = [
        (a["feature_id"], b["feature_id"])
        for a, b in permutations(pois, 2)
        if is_duplicate(a, b)
    ]
    place_ids = component_labels([row["feature_id"] for row in pois], edges)
    sizes = Counter(place_ids.values())
    labelled_pois = (row | {"place_id": place_ids[row["feature_id"]]} for row in pois)
    return [row | {"place_size": sizes[row["place_id"]]} for row in labelled_pois]
