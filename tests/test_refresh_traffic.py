"""Test that a valuation refresh avoids unnecessary shuffles of the register's wide rows."""

from __future__ import annotations

import random

from geovalue.registry import QUERIES
from tests.support import odd_tables as odd
from tests.support.plans import measure_io


def test_refresh_reuses_register_shuffle_for_comparison_and_revaluation(
    spark, tmp_path
):
    # Use long, random synthetic localities so that this column dominates the shuffle size.
    rng = random.Random(0)
    sale_count = 500
    locality_length = 8000
    request = odd.make_request(*odd.CENTRE)
    sale_fields = {
        "postcode": "P1",
        "property_type": "F",
        "date_of_transfer": request["valuation_date"],
    }
    sales = [
        odd.make_sale(locality=rng.randbytes(locality_length // 2).hex(), **sale_fields)
        for _ in range(sale_count)
    ]
    tables = odd.TABLES | {
        "property_sales": odd.add_surrogate_keys("db_id", sales),
        "postcodes": odd.add_surrogate_keys(
            "db_id", [odd.make_postcode("P1", *odd.CENTRE)]
        ),
        "valuation_requests": odd.add_surrogate_keys("request_id", [request]),
    }
    input_dir = odd.write_tables(tmp_path, tables)
    io_metrics = measure_io(
        spark, lambda: QUERIES["valuation_refresh"](spark, input_dir).collect()
    )
    # Allow one shuffle for the initial valuation and one for each side of the comparison.
    assert 1 < io_metrics.shuffled_bytes / (sale_count * locality_length) < 3.5
