"""Local ridge regression: fit one model per target on the rows in a window around it.

Neighbouring targets share most of their rows, so a join would duplicate each row hundreds of times.
Instead, targets and rows are partitioned into tiles, and a task computes the sums of products for
all targets in a tile by matrix multiplication. An oversized tile is split along its last axis,
usually time, so that rows are only sent to targets in range. The sums are additive, so a tile that
is still too large for a task at one window length is split into blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from geovalue.functions.literals import double
from geovalue.operators.grid import Axis, cell_columns, with_box_cells, with_point_cell
from geovalue.operators.ridge import solve_ridge, upper_triangle
from geovalue.operators.shipping import register_pickle_by_value
from geovalue.operators.skew import SizeSplit, split_by_size, task_groups
from geovalue.scratch import materialize
from geovalue.session import max_group_rows

register_pickle_by_value(__name__)

_MAX_TILE_ROWS = 100_000
_TARGET_BATCH_SIZE = 64


@dataclass(frozen=True)
class WindowRange:
    """Inclusive window bounds, `low` to `high`, on a row's `column` value minus the target's."""

    column: str
    low: float
    high: float
    tile_length: float


@dataclass(frozen=True)
class LocalRidgeModel:
    """A model whose terms are the offsets along `spans`, the other `features` and an intercept.

    Rows are sorted and searched by the last span, so its tiles may be many windows long.
    """

    spans: Sequence[WindowRange]
    features: Sequence[str]
    label: str
    weight: str
    alpha: float

    @property
    def coordinates(self) -> list[str]:
        return [span.column for span in self.spans]

    @property
    def constant(self) -> int:
        """The index of the intercept term. The label has the next index."""
        return len(self.spans) + len(self.features)


def _tiling_axis(span: WindowRange) -> Axis:
    """Build an axis that replicates a row to every tile where a target's window could contain it."""
    epsilon = span.tile_length * 1e-9
    lower, upper = (
        f"{span.column} - {double(d)}"
        for d in (span.high + epsilon, span.low - epsilon)
    )
    return Axis(span.column, lower, upper, span.tile_length)


def _to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in columns], dtype=float)


class _PrefixSums:
    """Prefix sums for summing `values` over any row range, grouped by distinct `positions`."""

    def __init__(self, coords: np.ndarray, values: np.ndarray) -> None:
        order = np.lexsort(coords)
        is_new_position = np.diff(coords[:, order], prepend=np.nan).any(axis=0)
        self.positions = coords[:, order[is_new_position]]
        self._keys = (np.cumsum(is_new_position) - 1) * len(order) + order
        self._origins = np.arange(is_new_position.sum()) * len(order)
        self._order = order
        self._values = values
        self._totals = None

    def between(self, start: int, stop: int) -> np.ndarray:
        if self._totals is None:
            # Use extended precision, as subtracting large prefix sums loses significant digits.
            self._totals = np.zeros(
                (len(self._order) + 1, self._values.shape[1]), np.longdouble
            )
            np.cumsum(
                self._values[self._order],
                axis=0,
                dtype=np.longdouble,
                out=self._totals[1:],
            )
        low, high = (
            self._keys.searchsorted(self._origins + row) for row in (start, stop)
        )
        return (self._totals[high] - self._totals[low]).astype(float)


def _window_sums(
    row_coords: np.ndarray,
    values: np.ndarray,
    target_coords: np.ndarray,
    spans: Sequence[WindowRange],
) -> np.ndarray:
    """For each target, sum the rows of `values` whose coordinates fall in its window.

    `row_coords` and `target_coords` have one array row per span and are sorted by the last span.
    Along it, neighbouring targets share a range of rows. A large shared range is pre-aggregated by
    position, so the cost per target scales with nearby distinct positions rather than with rows.
    """

    def window_mask(
        points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return (
            ((points[:, None] >= low) & (points[:, None] <= high))
            .all(axis=0)
            .astype(float)
        )

    lower_bounds = target_coords + [[span.low] for span in spans]
    upper_bounds = target_coords + [[span.high] for span in spans]
    sums = np.zeros((target_coords.shape[1], values.shape[1]))
    prefix_sums = _PrefixSums(row_coords[:-1], values)
    for offset in range(0, len(sums), _TARGET_BATCH_SIZE):
        batch = slice(offset, offset + _TARGET_BATCH_SIZE)
        low, high = lower_bounds[:, batch, None], upper_bounds[:, batch, None]
        start, shared_start = row_coords[-1].searchsorted(low[-1, [0, -1], 0], "left")
        shared_stop, stop = row_coords[-1].searchsorted(high[-1, [0, -1], 0], "right")
        row_slices = [slice(start, stop)]
        if shared_stop - shared_start > 3 * prefix_sums.positions.shape[1]:
            shared_sums = prefix_sums.between(shared_start, shared_stop)
            sums[batch] = (
                window_mask(prefix_sums.positions, low[:-1], high[:-1]) @ shared_sums
            )
            row_slices = [slice(start, shared_start), slice(shared_stop, stop)]
        for row_slice in row_slices:
            sums[batch] += (
                window_mask(row_coords[:, row_slice], low, high) @ values[row_slice]
            )
    return sums


def _tile_sums(
    tile: pa.Table,
    keys: Sequence[str],
    model: LocalRidgeModel,
    moment_cols: Mapping[tuple[int, int], str],
) -> pa.Table:
    """Return a tile's targets with their weighted sums of products, one column per pair of terms."""
    tile = tile.sort_by(model.coordinates[-1])
    targets = tile.filter(tile[model.weight].is_null())
    rows = tile.filter(tile[model.weight].is_valid())
    target_coords = _to_matrix(targets, model.coordinates)
    row_coords = _to_matrix(rows, model.coordinates)

    # Compute offsets from a common origin first, so all targets can share the products.
    origin = _to_matrix(tile[:1], model.coordinates)
    label, weight = _to_matrix(rows, [model.label, model.weight])
    terms = [*(row_coords - origin), *_to_matrix(rows, model.features), 1.0, label]
    products = np.column_stack([weight * terms[i] * terms[j] for i, j in moment_cols])
    sums = dict(
        zip(
            moment_cols,
            _window_sums(row_coords, products, target_coords, model.spans).T,
        )
    )

    # Then recentre on each target: sum (a - s)(b - t) = sum ab - s sum b - t sum (a - s).
    shift = [*(target_coords - origin), *[0.0] * (len(terms) - len(target_coords))]
    totals = [
        sums[min(i, model.constant), max(i, model.constant)] for i in range(len(terms))
    ]
    centred_totals = [
        total - delta * totals[model.constant] for total, delta in zip(totals, shift)
    ]
    centred_sums = {
        name: sums[i, j] - shift[i] * totals[j] - shift[j] * centred_totals[i]
        for (i, j), name in moment_cols.items()
    }
    return pa.table(
        {name: targets[name] for name in (*keys, *model.coordinates)} | centred_sums
    )


def _tile_row_limit(df: DataFrame) -> int:
    return min(_MAX_TILE_ROWS, max_group_rows(df.sparkSession))


def _split_into_blocks(heavy_tiles: DataFrame, model: LocalRidgeModel) -> DataFrame:
    """Salt tiles into a square grid of blocks so each target-row pair shares exactly one block."""
    num_buckets = f"ceil(group_size / {_tile_row_limit(heavy_tiles)})"
    bucket = f"pmod(hash({', '.join(model.coordinates)}), {num_buckets})"
    block = (
        f"IF({model.weight} IS NULL, array({bucket}, _other), array(_other, {bucket}))"
    )
    replicated = heavy_tiles.selectExpr(
        "*", f"explode(sequence(0, {num_buckets} - 1)) AS _other"
    )
    return replicated.selectExpr("*", f"{block} AS _block")


def partition_into_tiles(
    targets: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    model: LocalRidgeModel,
) -> SizeSplit:
    """Assign targets and replicated observations to a `_tile`. Only `heavy` tiles need blocks."""
    limit = _tile_row_limit(observations)
    axes = [_tiling_axis(span) for span in model.spans]
    tiled = with_point_cell(targets, axes).unionByName(
        with_box_cells(observations, axes), allowMissingColumns=True
    )
    tiled = tiled.select(
        *observations.columns, xxhash64(*cell_columns(axes)).alias("_tile")
    )
    tiles = split_by_size(tiled, [*keys, "_tile"], limit)
    if tiles.heavy is None:
        return tiles
    last_span = model.spans[-1]
    slice_axes = [
        _tiling_axis(
            replace(last_span, tile_length=last_span.high - last_span.low or 1)
        )
    ]
    heavy_tiles = tiles.heavy.drop("group_size")
    is_target = col(model.weight).isNull()
    sliced = with_point_cell(heavy_tiles.filter(is_target), slice_axes).unionByName(
        with_box_cells(heavy_tiles.filter(~is_target), slice_axes)
    )
    tile_id = xxhash64("_tile", *cell_columns(slice_axes)).alias("_tile")
    slices = split_by_size(
        materialize(sliced.select(*observations.columns, tile_id)),
        [*keys, "_tile"],
        limit,
    )
    return replace(slices, light=tiles.light.unionByName(slices.light))


def fit_local_ridge(
    targets: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    model: LocalRidgeModel,
) -> DataFrame:
    """Return `coefficients` and `total_weight` per distinct target, matching observations on `keys`.

    Both inputs are scanned more than once, so they should be materialized or cheap to compute.
    """
    targets = targets.select(*keys, *model.coordinates)
    observations = observations.select(
        *targets.columns, *model.features, model.label, model.weight
    )
    moment_cols = {(i, j): f"_m{i}_{j}" for i, j in upper_triangle(model.constant + 2)}
    output_fields = [
        *targets.dtypes,
        *((name, "double") for name in moment_cols.values()),
    ]
    tile_keys = [*keys, "_tile"]

    def compute_sums(tiled: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        return task_groups(tiled, group_keys).applyInArrow(
            lambda table: _tile_sums(table, keys, model, moment_cols),
            ", ".join(map(" ".join, output_fields)),
        )

    tiles = partition_into_tiles(targets, observations, keys, model)
    sums = compute_sums(tiles.light, tile_keys)
    if tiles.heavy is not None:
        partial_sums = compute_sums(
            _split_into_blocks(tiles.heavy, model), [*tile_keys, "_block"]
        )
        sum_aggs = (F.sum(name).alias(name) for name in moment_cols.values())
        sums = sums.unionByName(partial_sums.groupBy(*targets.columns).agg(*sum_aggs))

    weight_col = moment_cols[model.constant, model.constant]
    models = solve_ridge(
        sums,
        model.constant + 1,
        lambda i, j: f"try_divide({moment_cols[i, j]}, {weight_col})",
        model.alpha,
    )
    return models.selectExpr(
        *targets.columns, f"{weight_col} AS total_weight", "coefficients"
    )
