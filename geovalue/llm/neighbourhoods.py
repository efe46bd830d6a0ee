"""Exact connectivity of similar sets within a neighbourhood, without enumerating all pairs.

Each set is encoded as its symmetric difference from the neighbourhood's consensus, the elements
present in most of its sets. With slack = (100 + percent) * differences - (100 - percent) * size,
two sets A and B are at least `percent` similar if and only if

    slack(A) + slack(B) <= 2 * (100 + percent) * number of shared differences.

Pairs that qualify without any shared differences are all connected through the hub, the set with
the minimum slack. This resolves the core of a near-duplicate cluster in linear time. Other pairs
must share differences, which prunes sets that only have boilerplate in common. The remaining
candidates are compared in tiles of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, struct

from geovalue.llm.arrays import list_offsets, offsets_to_segment_ids, concat_ranges
from geovalue.operators.components import min_component_labels
from geovalue.operators.skew import splittable_join, task_groups
from geovalue.scratch import materialize

SETS_PER_BLOCK = 1024
# When sizing blocks, this many differences count as one additional set.
_DIFFERENCES_PER_SET = 512


def _diff_against_consensus(sets_df: DataFrame, percent: int) -> DataFrame:
    """Compute each set's `differences` and `slack`.

    The consensus is always smaller than twice the mean set size.
    """
    set_counts_df = sets_df.groupBy("hood").agg(count("*").alias("n_sets"))
    element_groups = sets_df.selectExpr("hood", "explode(elements) AS element").groupBy(
        "hood", "element"
    )
    consensus_df = (
        splittable_join(
            element_groups.count().filter("count > 1"), set_counts_df, ["hood"]
        )
        .filter("2 * count > n_sets")
        .groupBy("hood")
        .agg(collect_list("element").alias("consensus"))
    )
    symmetric_diff = (
        "concat(array_except(elements, consensus), array_except(consensus, elements))"
    )
    return splittable_join(sets_df, consensus_df, ["hood"], "left").selectExpr(
        "hood",
        "id",
        f"coalesce({symmetric_diff}, elements) AS differences",
        f"{100 + percent}L * size(differences) - {100 - percent}L * size(elements) AS slack",
    )


def _select_unresolved_sets(with_hub_df: DataFrame, percent: int) -> DataFrame:
    """Select the sets that share enough differences to form an edge beyond the core.

    Only differences shared with another set are retained, treating the core as a single set.
    """
    differences_df = with_hub_df.selectExpr(
        "hood", "id", "if(in_core, hub, id) AS part", "explode(differences) AS element"
    )
    join_keys = ["hood", "element"]
    bridges_df = differences_df.groupBy(*join_keys).agg(
        expr("min(part) < max(part) AS bridges")
    )
    shared_df = (
        splittable_join(
            differences_df, bridges_df.filter("bridges"), join_keys, "left_semi"
        )
        .groupBy("id")
        .agg(collect_list("element").alias("differences"))
    )
    return (
        with_hub_df.drop("differences")
        .join(shared_df, "id")
        .filter(f"slack + hub_slack <= {2 * (100 + percent)}L * size(differences)")
        .select("hood", "id", "in_core", "slack", "differences")
    )


def _assign_tiles(sets_df: DataFrame, block_sets: int) -> DataFrame:
    """Hash sets into blocks and pair each non-core block with itself and every later block."""
    weight_expr = f"1 + size(differences) / {_DIFFERENCES_PER_SET}"
    block_counts_df = sets_df.groupBy("hood").agg(
        expr(f"ceil(sum(if(in_core, 0, {weight_expr})) / {block_sets}) AS n_outer"),
        expr(f"ceil(sum(if(in_core, {weight_expr}, 0)) / {block_sets}) AS n_core"),
    )
    block_expr = (
        "if(in_core, n_outer + pmod(xxhash64(id), n_core), pmod(xxhash64(id), n_outer))"
    )
    return (
        splittable_join(sets_df, block_counts_df.filter("n_outer > 0"), ["hood"])
        .withColumn("block", expr(block_expr))
        .withColumn(
            "other", expr("explode(sequence(0, n_outer - 1 + if(in_core, 0, n_core)))")
        )
        .selectExpr(
            *("hood", "id", "slack", "differences", "block"),
            "least(block, other) AS left_block",
            "greatest(block, other) AS right_block",
        )
    )


def _compute_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    ids, slack, block = (tile[name].to_numpy() for name in ("id", "slack", "block"))
    differences = tile["differences"].combine_chunks()
    elements = differences.flatten().to_numpy()
    offsets = list_offsets(differences)
    element_rows = offsets_to_segment_ids(offsets)
    right_indices = np.flatnonzero(
        block[element_rows] == tile["right_block"][0].as_py()
    )
    right_indices = right_indices[np.argsort(elements[right_indices])]
    starts, stops = (
        np.searchsorted(elements[right_indices], elements, side)
        for side in ("left", "right")
    )
    right_rows = element_rows[right_indices]
    src_rows = [np.empty(0, np.int64)]
    dst_rows = [np.empty(0, np.int64)]
    for row in np.flatnonzero(block == tile["left_block"][0].as_py()):
        span = slice(offsets[row], offsets[row + 1])
        shared_counts = np.bincount(
            right_rows[concat_ranges(starts[span], stops[span] - starts[span])],
            minlength=len(ids),
        )
        dst_rows.append(
            np.flatnonzero(slack[row] + slack <= 2 * (100 + percent) * shared_counts)
        )
        src_rows.append(np.full(len(dst_rows[-1]), row))
    roots = ids[
        min_component_labels(
            np.concatenate(src_rows), np.concatenate(dst_rows), len(ids)
        )
    ]
    return pa.table({"src": ids[roots != ids], "dst": roots[roots != ids]})


def find_connecting_edges(
    sets_df: DataFrame, percent: int, block_sets: int = SETS_PER_BLOCK
) -> DataFrame:
    """Return edges (`src`, `dst`) with the same components as all similar pairs in each `hood`.

    `sets_df` must have a unique `id` and an array of distinct `elements`. It is scanned several
    times.
    """
    diffs_df = materialize(_diff_against_consensus(sets_df, percent))
    hubs_df = diffs_df.groupBy("hood").agg(F.min(struct("slack", "id")).alias("least"))
    hubs_df = hubs_df.selectExpr("hood", "least.id AS hub", "least.slack AS hub_slack")
    with_hub_df = splittable_join(diffs_df, hubs_df, ["hood"])
    with_hub_df = with_hub_df.withColumn("in_core", expr("slack + hub_slack <= 0"))
    tiles_df = _assign_tiles(
        materialize(_select_unresolved_sets(with_hub_df, percent)), block_sets
    )
    tile_edges_df = task_groups(
        tiles_df, ["hood", "left_block", "right_block"]
    ).applyInArrow(
        lambda tile: _compute_spanning_edges(tile, percent), "src bigint, dst bigint"
    )
    core_edges_df = with_hub_df.filter("in_core AND id != hub").selectExpr(
        "id AS src", "hub AS dst"
    )
    return core_edges_df.unionByName(tile_edges_df)
