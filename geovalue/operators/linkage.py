"""Grid-based single-linkage clustering that avoids enumerating all pairs of neighbours.

The grid is fine enough that all points in a cell are neighbours of each other. The graph therefore
has one node per occupied cell, and a single pair of neighbours (a witness) links two cells.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from geovalue.functions.geometry import DISTANCE_TO_ENVELOPE, length
from geovalue.functions.literals import double
from geovalue.operators.components import connected_components
from geovalue.operators.skew import splittable_join
from geovalue.scratch import materialize

_CELL_SIZE_RATIO = 0.7
_CELL_X_STRIDE = 2**32
_CELLS_PER_TILE_SIDE = 128
# Cell ID offsets of the cells in range, in one direction only so each pair is checked once.
_NEIGHBOUR_OFFSETS = [
    dx * _CELL_X_STRIDE + dy
    for dx, dy in product(range(-2, 3), repeat=2)
    if (dx, dy) > (0, 0)
]
_DIRECTIONS = [
    direction for direction in product((-1, 0, 1), repeat=2) if any(direction)
]
_EXTREME_POINT_EXPRS = {
    f"_end_{i}": f"{dx} * x + {dy} * y" for i, (dx, dy) in enumerate(_DIRECTIONS)
}
_PROBE_COLUMNS = ("x", "y", "src", "dst")
_SUBCELLS_PER_SIDE = 8
# Doubles cannot resolve smaller cells on a map in metres, so subdivision stops at this size.
_MIN_CELL_SIZE = 1e-10


def _cell_id_expr(cell_size: float) -> str:
    return f"floor(x / {double(cell_size)}) * {_CELL_X_STRIDE} + floor(y / {double(cell_size)})"


def _summarise_cells(points: DataFrame, *cell_keys: str) -> DataFrame:
    """Compute each cell's `size`, envelope and extreme point in every direction."""
    return points.groupBy(*cell_keys).agg(
        F.expr("count(*) AS size"),
        *(
            F.expr(f"max(struct({expr}, x, y)) AS {name}")
            for name, expr in _EXTREME_POINT_EXPRS.items()
        ),
        *(F.expr(f"{f}({c}) AS {f}_{c}") for f in ("min", "max") for c in "xy"),
    )


def _filter_probes_in_range(
    joined: DataFrame, cell_col: str, radius: float
) -> DataFrame:
    """Keep the probes within `radius` of the joined cell's envelope and add a `witness` flag.

    A probe in range of one of the cell's extreme points is a witness. This resolves most dense cells.
    """
    distances = ", ".join(
        length(f"x - {name}.x", f"y - {name}.y") for name in _EXTREME_POINT_EXPRS
    )
    return joined.filter(f"{DISTANCE_TO_ENVELOPE} <= {double(radius)}").selectExpr(
        *_PROBE_COLUMNS,
        f"{cell_col} AS square",
        "size",
        f"least({distances}) <= {double(radius)} AS witness",
    )


def _build_probes(cell_points: DataFrame, radius: float) -> DataFrame:
    """Pair each point and its own cell (`src`) with each neighbouring cell in range (`dst`)."""
    cells = _summarise_cells(cell_points.selectExpr("x", "y", "node AS dst"), "dst")
    nearby_cells = ", ".join(f"node + {offset}" for offset in _NEIGHBOUR_OFFSETS)
    probes = cell_points.selectExpr(
        "x", "y", "node AS src", f"explode(array({nearby_cells})) AS dst"
    )
    return _filter_probes_in_range(
        splittable_join(probes, cells, ["dst"]), "dst", radius
    )


def _unresolved_probes(probes: DataFrame) -> DataFrame:
    """Return the probes of cell pairs that have no witness yet."""
    linked = probes.filter("witness").select("src", "dst").distinct()
    return splittable_join(
        probes.filter("NOT witness"), linked, ["src", "dst"], "left_anti"
    )


def _refine_probes(probes: DataFrame, targets: DataFrame, radius: float) -> DataFrame:
    """Expand each probe from its cell (`square`) to the subcells (`part`) with an envelope in range."""
    subcells = _summarise_cells(targets, "dst", "square", "part")
    joined = splittable_join(
        probes.select(*_PROBE_COLUMNS, "square"), subcells, ["dst", "square"]
    )
    return _filter_probes_in_range(joined, "part", radius)


def _find_cell_links(
    cell_points: DataFrame, radius: float, few_points: int
) -> DataFrame:
    """For each linked cell pair, return at least one `src` point within `radius` of a `dst` point.

    Unresolved probes are refined against successively smaller subcells of `dst`, pruning those out
    of range. Only cells with at most `few_points` points, or too small to subdivide, are searched
    by brute force.
    """
    probes = materialize(_build_probes(cell_points, radius))
    links = probes.filter("witness").select(*_PROBE_COLUMNS)
    targets = cell_points.selectExpr("x", "y", "node AS dst", "node AS square")
    cell_size = radius * _CELL_SIZE_RATIO
    while True:
        cell_size /= _SUBCELLS_PER_SIDE
        unresolved = materialize(_unresolved_probes(probes))
        is_dense = (col("size") > few_points) & lit(cell_size > _MIN_CELL_SIZE)
        candidates = targets.selectExpr("dst", "square", "x AS other_x", "y AS other_y")
        pairs = splittable_join(
            unresolved.filter(~is_dense), candidates, ["dst", "square"]
        )
        matches = pairs.filter(
            f"{length('x - other_x', 'y - other_y')} <= {double(radius)}"
        )
        links = links.union(matches.select(*_PROBE_COLUMNS))
        dense_probes = unresolved.filter(is_dense)
        if dense_probes.isEmpty():
            return links
        dense_cells = dense_probes.select("dst", "square").distinct()
        subcell_id = F.expr(
            f"xxhash64(floor(x / {double(cell_size)}), floor(y / {double(cell_size)}))"
        )
        targets = splittable_join(targets, dense_cells, ["dst", "square"], "left_semi")
        targets = materialize(targets.withColumn("part", subcell_id))
        probes = materialize(_refine_probes(dense_probes, targets, radius))
        links = links.union(probes.filter("witness").select(*_PROBE_COLUMNS))
        targets = targets.selectExpr("x", "y", "dst", "part AS square")


def with_single_linkage_cluster(
    points: DataFrame, radius: float, few_points: int = 64
) -> DataFrame:
    """Add a `cluster` ID to materialized, distinct points (`x`, `y`), linking those within `radius`.

    `few_points` is the brute-force search threshold and only affects performance.
    """
    cell_size = radius * _CELL_SIZE_RATIO
    cell_points = points.selectExpr("*", f"{_cell_id_expr(cell_size)} AS node")
    tile_id = F.expr(f"min({_cell_id_expr(cell_size * _CELLS_PER_TILE_SIDE)}) AS tile")
    links = (
        _find_cell_links(cell_points, radius, few_points)
        .groupBy("src", "dst")
        .agg(tile_id)
    )
    components = connected_components(links, block="tile")
    return splittable_join(cell_points, components, ["node"], "left").selectExpr(
        *points.columns, "coalesce(component, node) AS cluster"
    )
