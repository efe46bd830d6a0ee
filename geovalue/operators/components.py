"""Distributed connected components for graphs too large for one machine.

Each task first computes local components from its own edges. These are then merged through the
boundary nodes that appear in multiple tasks, which are a small fraction of the graph when
neighbouring edges share a block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from geovalue.operators.shipping import register_pickle_by_value
from geovalue.operators.skew import splittable_join
from geovalue.scratch import materialize
from geovalue.session import max_group_rows

register_pickle_by_value(__name__)


def min_component_labels(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each node with the minimum index in its component, by hooking and pointer jumping."""
    roots = np.arange(node_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _label_nodes(edges: pd.DataFrame) -> pd.DataFrame:
    graph_codes, graphs = pd.factorize(edges["graph"].to_numpy())
    id_codes, ids = pd.factorize(np.concatenate([edges["src"], edges["dst"]]))
    endpoint_codes, nodes = pd.factorize(np.tile(graph_codes, 2) * len(ids) + id_codes)
    src_codes, dst_codes = np.split(endpoint_codes, 2)
    node_ids = ids[nodes % len(ids)]
    roots = min_component_labels(src_codes, dst_codes, len(nodes))
    min_node_ids = node_ids.copy()
    np.minimum.at(min_node_ids, roots, node_ids)
    return pd.DataFrame(
        {
            "graph": graphs[nodes // len(ids)],
            "node": node_ids,
            "piece": min_node_ids[roots],
            "edge_count": np.bincount(src_codes, minlength=len(nodes)),
        }
    )


def _local_components(edges: DataFrame, max_edges: int) -> DataFrame:
    """Label nodes with the minimum node id reachable within a chunk of about `max_edges` edges."""

    def label_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges:
                yield _label_nodes(pd.concat(buffer))
                buffer = []
        if buffer:
            yield _label_nodes(pd.concat(buffer))

    return edges.select("graph", "src", "dst").mapInPandas(
        label_partition, "graph bigint, node bigint, piece bigint, edge_count bigint"
    )


def _resolve_components(edges: DataFrame, max_edges: int, depth: int = 0) -> DataFrame:
    """Label every non-isolated node with its minimum connected node id, as `component`.

    Until the edges fit in one task, the graph is contracted by merging each node into the node with
    the lowest hash among itself and its neighbours. Each round removes a constant fraction of the
    nodes in any graph.
    """
    edges = materialize(
        edges.where("src != dst")
        .selectExpr("graph", "least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )
    if edges.count() <= max_edges:
        local_labels = _local_components(edges.coalesce(1), max_edges)
        return local_labels.selectExpr("graph", "node", "piece AS component")

    candidates = edges.selectExpr(
        "graph", "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, choice)"
    )
    leader_expr = expr(f"min_by(choice, xxhash64({depth}, choice)) AS leader")
    leaders = materialize(candidates.groupBy("graph", "node").agg(leader_expr))
    for endpoint in "src", "dst":
        edges = splittable_join(
            edges, leaders.withColumnRenamed("node", endpoint), ["graph", endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    resolved = _resolve_components(edges, max_edges, depth + 1).withColumnRenamed(
        "node", "leader"
    )
    members = materialize(
        splittable_join(leaders, resolved, ["graph", "leader"], "left").selectExpr(
            "graph", "node", "coalesce(component, leader) AS leader"
        )
    )
    component_ids = members.groupBy("graph", "leader").agg(
        F.min("node").alias("component")
    )
    return splittable_join(members, component_ids, ["graph", "leader"]).drop("leader")


def connected_components(edges: DataFrame, block: str, graph: str = "0") -> DataFrame:
    """Return one row per node of the undirected edges (`src`, `dst`), with its `component`.

    A component is identified by its minimum node id. `block` is a SQL expression for a partition
    key that neighbouring edges tend to share, such as a map tile. It affects only performance, and
    skewed blocks are split. Edges with different `graph` values belong to independent graphs. The
    output columns are `graph`, `node`, `component` and `edge_count`, the number of edges with the
    node as `src`.
    """
    max_edges = max_group_rows(edges.sparkSession)
    node_keys = ["graph", "node"]
    edges = edges.selectExpr(
        f"bigint({graph}) AS graph", "src", "dst", f"{block} AS block"
    )
    local_labels = materialize(
        _local_components(edges.hint("rebalance", "graph", "block"), max_edges)
    )
    boundary_nodes = materialize(
        local_labels.groupBy(*node_keys)
        .agg(
            expr("min(piece) AS piece"),
            expr("sum(edge_count) AS edge_count"),
            expr("count(*) AS sightings"),
        )
        .where("sightings > 1")
        .drop("sightings")
    )
    merge_edges = splittable_join(
        local_labels.selectExpr(*node_keys, "piece AS src"),
        boundary_nodes.selectExpr(*node_keys, "piece AS dst"),
        node_keys,
    )
    resolved = _resolve_components(merge_edges, max_edges).withColumnRenamed(
        "node", "piece"
    )
    nodes = local_labels.join(boundary_nodes, node_keys, "left_anti").unionByName(
        boundary_nodes
    )
    return splittable_join(nodes, resolved, ["graph", "piece"], "left").selectExpr(
        *node_keys, "coalesce(component, piece) AS component", "edge_count"
    )
