"""Sum the weights of nodes within a given walking distance on a spatial network.

No edge is shorter than the straight line between its endpoints, so a path stays within its own
length of its start. A map tile buffered by that distance contains all paths that start in it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geovalue.functions.literals import double
from geovalue.operators.grid import Axis, cell_columns, with_box_cells
from geovalue.operators.shipping import register_pickle_by_value
from geovalue.operators.skew import split_by_size, splittable_join, task_groups
from geovalue.scratch import materialize
from geovalue.session import max_group_rows

register_pickle_by_value(__name__)

_WALKS_PER_TILE_SIDE = 4
_MAX_TILE_ROWS = 50_000
_MAX_DISTANCE_MATRIX_SIZE = 4_000_000


def _reachability_matrix(
    starts: np.ndarray,
    arc_offsets: np.ndarray,
    heads: np.ndarray,
    lengths: np.ndarray,
    reach: float,
) -> np.ndarray:
    """Return a boolean starts-by-nodes matrix; `arc_offsets` holds the graph's CSR row pointers."""
    node_count = len(arc_offsets) - 1
    min_distances = np.full(len(starts) * node_count, np.inf)
    frontier = np.arange(len(starts)) * node_count + starts
    min_distances[frontier] = 0.0
    while len(frontier):
        nodes = frontier % node_count
        degrees = arc_offsets[nodes + 1] - arc_offsets[nodes]
        arcs = np.repeat(arc_offsets[nodes + 1] - degrees.cumsum(), degrees)
        arcs += np.arange(len(arcs))
        flat_indices = np.repeat(frontier - nodes, degrees) + heads[arcs]
        distances = np.repeat(min_distances[frontier], degrees) + lengths[arcs]
        is_shorter = (distances <= reach) & (distances < min_distances[flat_indices])
        np.minimum.at(min_distances, flat_indices[is_shorter], distances[is_shorter])
        frontier = np.unique(flat_indices[is_shorter])
    return np.isfinite(min_distances).reshape(len(starts), node_count)


def _tile_totals(tile: pd.DataFrame, reach: float) -> pd.DataFrame:
    tails, nodes = pd.factorize(np.concatenate([tile["src"], tile["dst"]]))
    src_indices = tails[: len(tile)]
    tail_order = np.argsort(tails)
    arc_offsets = np.searchsorted(tails[tail_order], np.arange(len(nodes) + 1))
    heads = np.roll(tails, len(tile))[tail_order]
    lengths = np.tile(tile["length_m"].to_numpy(), 2)[tail_order]
    weights = np.zeros(len(nodes), dtype=np.int64)
    np.add.at(weights, src_indices, tile["weight"].to_numpy())

    starts = src_indices[tile["is_start"].to_numpy()]
    totals = np.zeros(len(starts), dtype=np.int64)
    batch_size = max(1, _MAX_DISTANCE_MATRIX_SIZE // len(nodes))
    for offset in range(0, len(starts), batch_size):
        batch = slice(offset, offset + batch_size)
        totals[batch] = (
            _reachability_matrix(starts[batch], arc_offsets, heads, lengths, reach)
            @ weights
        )
    return pd.DataFrame({"node": nodes[starts], "total": totals})


def _totals_by_joins(
    starts: DataFrame, edges: DataFrame, stops: DataFrame, reach: float
) -> DataFrame:
    """Compute reachable weight totals with one join per hop, for tiles too large for one task."""
    arcs = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, head)", "length_m")
    reached = frontier = materialize(
        starts.selectExpr("node AS start", "node", "0D AS distance")
    )
    while not frontier.isEmpty():
        next_hops = splittable_join(frontier, arcs, ["node"]).selectExpr(
            "start", "head AS node", "distance + length_m AS distance"
        )
        previous = reached.selectExpr("start", "node", "distance", "distance AS before")
        reached = materialize(
            previous.unionByName(
                next_hops.where(f"distance <= {double(reach)}"),
                allowMissingColumns=True,
            )
            .groupBy("start", "node")
            .agg(expr("min(distance) AS distance"), expr("min(before) AS before"))
        )
        frontier = reached.where("before IS NULL OR distance < before")
    weighted = splittable_join(reached, stops.select("node", "weight"), ["node"])
    totals = weighted.groupBy("start").agg(expr("sum(weight) AS total"))
    return totals.withColumnRenamed("start", "node")


def sum_reachable_weights(
    edges: DataFrame, stops: DataFrame, reach: float
) -> DataFrame:
    """For each start `node`, return the `total` weight of the stops within network distance `reach`.

    `edges` is undirected and has `src`, `dst`, `length_m` and the `x` and `y` of either endpoint.
    `stops` has one row per `node` of interest, with its `x`, `y`, `weight` and `is_start`.
    """
    stops = materialize(stops)
    self_loops = stops.selectExpr(
        "node AS src", "node AS dst", "0D AS length_m", "x", "y", "weight", "is_start"
    )
    usable_edges = edges.where(
        f"src != dst AND length_m <= {double(reach)}"
    ).selectExpr(
        "src", "dst", "length_m", "x", "y", "0L AS weight", "false AS is_start"
    )
    network = materialize(usable_edges.distinct().unionByName(self_loops))

    margin = double(reach * 1.001)
    tile_size = reach * _WALKS_PER_TILE_SIDE
    axes = [Axis(c, f"{c} - {margin}", f"{c} + {margin}", tile_size) for c in "xy"]
    tile_keys = cell_columns(axes)
    is_inside_tile = " AND ".join(
        f"{a.cell_of(a.value, '1')} = {name}" for a, name in zip(axes, tile_keys)
    )
    tiled = with_box_cells(network, axes).withColumn(
        "is_start", expr(f"is_start AND {is_inside_tile}")
    )
    tiles = split_by_size(
        tiled, tile_keys, min(_MAX_TILE_ROWS, max_group_rows(edges.sparkSession))
    )

    totals = task_groups(tiles.light, tile_keys).applyInPandas(
        lambda pdf: _tile_totals(pdf, reach), "node bigint, total bigint"
    )
    if tiles.heavy is None:
        return totals
    heavy_starts = tiles.heavy.where("is_start").selectExpr("src AS node")
    return totals.unionByName(_totals_by_joins(heavy_starts, network, stops, reach))
