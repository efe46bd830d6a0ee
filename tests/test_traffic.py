"""Test that shuffle and write volumes stay proportional to input size."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from geovalue.registry import QUERIES
from tests.support import odd_tables as odd
from tests.support.fixtures import session_settings
from tests.support.plans import IOMetrics, measure_io

SALES, REQUESTS = 500, 400
CROSS_JOIN_ROWS = SALES * REQUESTS


@pytest.fixture(scope="module")
def busy_town(tmp_path_factory):
    """Write a synthetic dataset in which every sale is a comparable for every request."""
    latitude, longitude = odd.CENTRE
    valuation_date = odd.make_request(*odd.CENTRE)["valuation_date"]
    postcodes = [
        odd.make_postcode(f"P{n}", latitude + n / 10_000, longitude)
        for n in range(SALES)
    ]
    sales = [
        odd.make_sale(
            postcode=f"P{n}",
            price=200_000 + n * 7919 % 50_000,
            property_type="F",
            date_of_transfer=valuation_date + dt.timedelta(n % 250 - 125),
        )
        for n in range(SALES)
    ]
    requests = [
        odd.make_request(latitude, longitude + n / 1e6) for n in range(REQUESTS)
    ]
    features = [
        odd.feature("point", [(latitude + n / 200, longitude)]) for n in range(13)
    ]
    tables = {
        "property_sales": odd.add_surrogate_keys("db_id", sales),
        "postcodes": odd.add_surrogate_keys("db_id", postcodes),
        "valuation_requests": odd.add_surrogate_keys("request_id", requests),
        "map_features": odd.add_surrogate_keys("feature_id", features),
    }
    return odd.write_tables(tmp_path_factory.mktemp("busy"), tables)


def run_without_auto_broadcast(
    spark, query_name: str, input_dir: str, expected_row_count: int
) -> IOMetrics:
    """Run a query with automatic broadcast joins effectively disabled and return its I/O metrics."""

    def run_query() -> None:
        assert (
            QUERIES[query_name](spark, input_dir).toArrow().num_rows
            == expected_row_count
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        return measure_io(spark, run_query)


def test_curation_shuffles_full_rows_only_for_storage_layout(spark, tmp_path):
    # Use long, random synthetic street names so that this column dominates the shuffle size.
    rng, street_length = random.Random(0), 4000
    sales = [
        odd.make_sale(street=rng.randbytes(street_length // 2).hex())
        for _ in range(SALES)
    ]
    for index, sale in enumerate(sales):
        sale["transaction_unique_identifier"] = f"sale {max(index, 1)}"
    tables = {
        "property_sales": odd.add_surrogate_keys("db_id", sales),
        "postcodes": odd.add_surrogate_keys(
            "db_id", [odd.make_postcode(odd.HOT_POSTCODE, *odd.CENTRE)]
        ),
    }
    input_dir = odd.write_tables(tmp_path, tables)
    io_metrics = run_without_auto_broadcast(spark, "curated_register", input_dir, SALES)
    assert 0.5 < io_metrics.shuffled_bytes / (SALES * street_length) < 1.5
