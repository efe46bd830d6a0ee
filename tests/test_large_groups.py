"""Test that operators return complete, exact results when a group is too large for one task."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from geovalue.operators.components import connected_components
from geovalue.operators.huber import HuberModel, fit_huber
from geovalue.operators.local_ridge import partition_into_tiles, fit_local_ridge
from geovalue.operators.ranking import describe_groups, rank_within_groups
from geovalue.operators.walks import sum_reachable_weights
from geovalue.plans.valuation.appraisal import backtest_model
from geovalue.session import MAX_GROUP_ROWS
from tests.support import brute_force
from tests.support.compare import assert_tables_equal
from tests.support.fixtures import session_settings

pytestmark = pytest.mark.usefixtures("cluster_limits")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: key 0 has a third of the rows, and half of its values are tied."""
    return spark.range(900, numPartitions=4).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id % 50) AS key",
        "IF(id % 6 = 0, 7, hash(id) % 1000) AS value",
    )


def test_ranks_match_pandas_on_skewed_data(skewed):
    sorted_pdf = skewed.toPandas().sort_values(["value", "id"])
    groups = sorted_pdf.groupby("key")
    expected = sorted_pdf.assign(
        position=groups.cumcount(), group_size=groups.id.transform("size")
    )
    assert_tables_equal(
        rank_within_groups(skewed, ["key"], ["value", "id"]).toArrow(), expected
    )


def test_quantiles_match_pandas_on_skewed_data(skewed):
    quantiles = {"lowest": 0, "low": 0.25, "middle": 0.5, "highest": 1}
    values = skewed.toPandas().groupby("key").value
    expected = values.agg(group_size="size", minimum="min", maximum="max", total="sum")
    expected = expected.assign(
        **{name: values.quantile(q) for name, q in quantiles.items()}
    )
    stats_df = describe_groups(skewed, ["key"], "value", quantiles)
    assert_tables_equal(stats_df.toArrow(), expected.reset_index())


def test_connected_components_without_block_locality(spark):
    rng = np.random.default_rng(3)
    chain = rng.permutation(np.arange(-200, 200)).tolist()
    graphs = {
        1: [
            *zip(chain, chain[1:]),
            *((1000, 1001 + leaf) for leaf in range(200)),
            (5000, 5000),
        ],
        2: [tuple(pair) for pair in rng.integers(0, 300, (150, 2)).tolist()],
    }
    rows = [(graph, *edge) for graph, edges in graphs.items() for edge in edges]
    edges_df = spark.createDataFrame(
        rng.permutation(rows).tolist(), "g long, src long, dst long"
    )
    actual = connected_components(
        edges_df, block="hash(src, dst) % 7", graph="g"
    ).collect()
    expected = {
        (graph, node): label
        for graph, pairs in graphs.items()
        for node, label in brute_force.component_labels(
            np.ravel(pairs).tolist(), pairs
        ).items()
    }
    assert len(actual) == len(expected)
    assert {(row.graph, row.node): row.component for row in actual} == expected
    assert sum(row.edge_count for row in actual) == len(rows)


def test_reachable_weights_in_dense_and_sparse_tiles(spark):
    rng = np.random.default_rng(4)
    coords = [
        *rng.uniform(0, 150, (60, 2)).tolist(),
        *([5000.0 + 40 * i, 0.0] for i in range(6)),
    ]
    pairs = [
        *rng.integers(0, 60, (200, 2)).tolist(),
        *([i, i + 1] for i in range(60, 65)),
    ]
    edges = [
        (src, dst, math.dist(coords[src], coords[dst]), *coords[src])
        for src, dst in pairs
    ]
    nodes = [
        (node, *coord, node % 4, node % 2 == 0) for node, coord in enumerate(coords)
    ]
    adjacency = defaultdict(list)
    for src, dst, length, *_ in edges:
        adjacency[src].append((dst, length))
        adjacency[dst].append((src, length))
    totals_df = sum_reachable_weights(
        spark.createDataFrame(edges, ["src", "dst", "length_m", "x", "y"]),
        spark.createDataFrame(nodes, ["node", "x", "y", "weight", "is_start"]),
        reach=100,
    )
    assert sorted(totals_df.collect()) == [
        (
            start,
            sum(
                node % 4 for node in brute_force.reachable_nodes(start, adjacency, 100)
            ),
        )
        for start in range(0, len(coords), 2)
    ]


def test_single_task_and_distributed_huber_fits_match_reference(spark):
    rng = np.random.default_rng(5)
    keys = np.repeat([0, 1, 2, 3, 4], [1, 2, 7, 40, 600])
    train_pdf = pd.DataFrame(
        {"key": keys, "a": rng.normal(0, 100, len(keys)), "one": 1}
    )
    train_pdf["price"] = np.abs(
        2e5 + 50 * train_pdf.a + 3e4 * rng.standard_cauchy(len(keys))
    ).round()
    fits_df = fit_huber(
        spark.createDataFrame(train_pdf), "key", HuberModel(["a", "one"], "price", 0.01)
    )
    expected = []
    for key, group in train_pdf.groupby("key"):
        cutoff = group.price.median() / 4
        coefficients = brute_force.fit_huber_irls(
            group[["a", "one"]], group.price, cutoff
        )
        expected.append(
            {
                "key": key,
                "n": len(group),
                "cutoff": cutoff,
                "coefficients": coefficients,
            }
        )
    assert_tables_equal(fits_df.toArrow(), expected, rtol=1e-7)


def test_huber_converges_to_zero_gradient_on_small_groups_with_outliers(spark):
    rng = np.random.default_rng(6)
    keys = np.repeat(np.arange(600), rng.integers(1, 9, 600))
    features = {
        "pois": rng.integers(1, 600, len(keys)),
        "days": rng.normal(0, 99, len(keys)),
    }
    prices = rng.choice([0, 0, 1, 200_000, 250_000, 4_000_000_000], len(keys))
    train_pdf = pd.DataFrame({"key": keys, **features, "one": 1, "price": prices})
    model = HuberModel([*features, "one"], "price", 0.01)
    for fit in fit_huber(spark.createDataFrame(train_pdf), "key", model).collect():
        group = train_pdf[train_pdf.key == fit.key]
        coefficients = np.array(fit.coefficients)
        x = group[model.features].to_numpy()
        clipped_residuals = np.clip(
            group.price - x @ coefficients, -fit.cutoff, fit.cutoff
        )
        np.testing.assert_allclose(
            clipped_residuals @ x / fit.n, 0.01 * coefficients, atol=1e-6 * fit.cutoff
        )


def test_local_ridge_shuffle_scales_linearly_with_sales(spark):
    rng = np.random.default_rng(7)
    model = backtest_model()
    shuffled_row_counts = []
    positions = np.array([52.2, 0.0]) + rng.uniform(-0.05, 0.05, (40, 2))
    for row_count in 3000, 30_000:
        days, position_indices = np.divmod(
            rng.choice(5000 * 40, row_count, replace=False), 40
        )
        sales_pdf = pd.DataFrame(
            positions[position_indices], columns=model.coordinates[:2]
        ).assign(
            day=days + 12_000,
            poi_count=position_indices,
            mean_price=rng.uniform(1e5, 4e5, row_count),
            sale_count=rng.integers(1, 4, row_count),
        )
        sales_df = spark.createDataFrame(sales_pdf)
        with session_settings(spark, {MAX_GROUP_ROWS: 3000}):
            tiles = partition_into_tiles(
                sales_df.select(*model.coordinates), sales_df, [], model
            )
            assert tiles.heavy is None
            shuffled_row_counts.append(tiles.light.count())
            fits_pdf = fit_local_ridge(sales_df, sales_df, [], model).toPandas()
        assert len(fits_pdf) == row_count
        for fit in fits_pdf.sample(40, random_state=0).itertuples():
            x = sales_pdf.iloc[:, :4].assign(one=1) - [
                fit.latitude,
                fit.longitude,
                fit.day,
                0,
                0,
            ]
            in_window = x.day.between(-182, -1) & (
                x.iloc[:, :2].abs() <= brute_force.SEARCH_RADIUS_DEGREES
            ).all(axis=1)
            assert fit.total_weight == sales_pdf.sale_count[in_window].sum()
            if in_window.any():
                ridge_args = (
                    x[in_window],
                    sales_pdf.mean_price[in_window],
                    0.01,
                    sales_pdf.sale_count[in_window],
                )
                np.testing.assert_allclose(
                    fit.coefficients, brute_force.ridge(*ridge_args), rtol=1e-6
                )
    assert 9 < shuffled_row_counts[1] / shuffled_row_counts[0] < 13
