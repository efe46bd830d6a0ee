"""Test the error bounds of approximate aggregations and the guarantees of fitted models."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from geovalue.operators.kmeans import with_kmeans_cluster
from geovalue.plans.market.amenity import segments
from geovalue.plans.market.national_model import NationalModel
from geovalue.registry import QUERIES
from geovalue.sources.schemas import HOME_KEYS
from geovalue.sources.tables import Tables


@pytest.fixture(scope="module")
def large_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Write the edge-case sales plus one county large enough that sketches are no longer exact."""
    sales_df = Tables(spark, odd_dir).sales
    replicated_df = sales_df.selectExpr(
        "*", "explode(sequence(1, 100)) AS copy"
    ).withColumns(
        {
            "county": lit("LARGE"),
            "price": expr("pmod(hash(db_id, copy), 1000000)"),
            "street": expr("string(copy)"),
        }
    )
    data_dir = str(tmp_path_factory.mktemp("large"))
    sales_df.unionByName(replicated_df.drop("copy")).write.parquet(
        f"{data_dir}/property_sales.parquet"
    )
    return data_dir


@pytest.fixture(scope="module")
def many_sales(large_dir) -> pd.DataFrame:
    sales = pd.read_parquet(f"{large_dir}/property_sales.parquet")
    return sales.assign(sale_year=[date.year for date in sales.date_of_transfer])


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(
    spark, large_dir, many_sales
):
    groups = many_sales.groupby(["county", "property_type", "sale_year"]).price
    estimates = QUERIES["approx_price_quantiles"](spark, large_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        prices = np.sort(groups.get_group(row[:3]))
        assert row.sale_count == len(prices)
        for quantile, price in (0.05, row.p05), (0.5, row.p50), (0.95, row.p95):
            ranks = np.flatnonzero(prices == price) + 1
            assert (
                np.abs(ranks - quantile * len(prices)).min() <= 0.01 * len(prices) + 1
            )


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, large_dir, many_sales
):
    groups = {
        **dict(iter(many_sales.groupby(["county", "sale_year"]))),
        **{(county, None): group for county, group in many_sales.groupby("county")},
        (None, None): many_sales,
    }
    estimates = QUERIES["approx_distinct_addresses"](spark, large_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        exact_count = len(groups[row[:2]].drop_duplicates(list(HOME_KEYS)))
        assert row.sale_count == len(groups[row[:2]])
        assert abs(row.home_estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_national_model_extrapolates_trend_to_future_years(spark):
    model = NationalModel({2018: 12_000_000, 2019: 12_100_000}, {})
    sales_df = spark.sql(
        "SELECT make_date(int(id), 1, 1) AS date_of_transfer FROM range(2019, 2040)"
    )
    prices = [row.predicted_price for row in sorted(model.score(sales_df).collect())]
    np.testing.assert_allclose(np.diff(np.log(prices)), 0.1)


def assert_converged(
    points: pd.DataFrame, labels: pd.Series, num_clusters: int
) -> None:
    scaled = ((points - points.mean()) / points.std(ddof=0)).fillna(0)
    centroids = scaled.groupby(labels).mean()
    assert list(centroids.index) == list(range(num_clusters))
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99


@pytest.mark.parametrize(
    ("value", "count"),
    [("hash(id) / 1e9", 8), ("id % 3", 3), ("IF(id = 0, 1e4, id % 9)", 8)],
    ids=["scattered", "three values", "tight knot and an outlier"],
)
def test_kmeans_converges_and_is_independent_of_partitioning(spark, value, count):
    single_partition, multi_partition = (
        with_kmeans_cluster(
            spark.range(3000, numPartitions=num_partitions).selectExpr(
                "id", f"double({value}) AS a", "sin(a) / 100 + a AS b", "5D AS constant"
            ),
            ["a", "b", "constant"],
            k=8,
        ).toPandas()
        for num_partitions in (1, 5)
    )
    assert_converged(
        single_partition[["a", "b", "constant"]], single_partition.cluster, count
    )
    assert single_partition.equals(multi_partition)


def test_postcodes_with_equal_prices_share_log_price_and_segment(spark):
    located_sales_df = spark.range(60).selectExpr(
        "id AS postcode_id",
        "100000 + 33333 * (id % 7) AS price",
        "1 AS poi_count",
        "'D' AS property_type",
        "explode(sequence(0, id))",
    )
    points = (
        segments(located_sales_df).select("log_price", "segment").distinct().collect()
    )
    assert sorted(row.segment for row in points) == list(range(7))


def test_kmeans_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError):
        with_kmeans_cluster(
            spark.range(99).selectExpr("double(hash(id)) AS a"),
            ["a"],
            k=8,
            max_passes=1,
        )
