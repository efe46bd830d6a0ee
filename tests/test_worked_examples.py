"""Test queries against hand-calculated results, with synthetic rows on both sides of each boundary."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from geovalue.registry import QUERIES
from tests.support import odd_tables as odd
from tests.support.odd_tables import (
    CENTRE,
    HOT_POSTCODE,
    MID_2020,
    feature,
    make_postcode,
    make_request,
    make_sale,
)

KEY_COLUMN_BY_TABLE = {
    name: next(iter(columns)) for name, columns in odd.SCHEMAS.items()
}
TABLES_AT_CENTRE = {
    "postcodes": [make_postcode(HOT_POSTCODE, *CENTRE)],
    "valuation_requests": [make_request(*CENTRE)],
}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a query runner that assigns keys from 1 to input rows and collects the given columns, sorted."""

    def run_query(query_name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        keyed_tables = {
            name: [
                {KEY_COLUMN_BY_TABLE[name]: key} | row
                for key, row in enumerate(rows, start=1)
            ]
            for name, rows in (TABLES_AT_CENTRE | tables).items()
        }
        result_df = QUERIES[query_name](spark, odd.write_tables(tmp_path, keyed_tables))
        return list(
            map(
                tuple,
                result_df.select(columns.split()).orderBy(columns.split()).collect(),
            )
        )

    return run_query


def days(offset: int) -> dt.date:
    return MID_2020 + dt.timedelta(offset)


def test_trailing_window_spans_twelve_months(answer):
    sale_specs = [(2019, 1, 100), (2019, 1, 300), (2019, 2, 500), (2020, 1, 700)]
    sales = [
        make_sale(date_of_transfer=dt.date(y, m, 28), price=price)
        for y, m, price in sale_specs
    ]
    columns = "median_price sale_count trailing_mean_price year_ratio"
    assert answer("district_price_trend", columns, property_sales=sales) == [
        (200, 2, 200, None),
        (500, 1, 300, None),
        (700, 1, 600, 3.5),
    ]


def test_price_exactly_at_tenfold_threshold_is_not_an_outlier(answer):
    sales = [make_sale(price=price) for price in (9, 10, 90, 110, 1000, 1001)]
    columns = "price median_price group_size direction"
    assert answer("price_outliers", columns, property_sales=sales) == [
        (9, 100, 6, "low"),
        (1001, 100, 6, "high"),
    ]


def test_only_latest_valid_messages_in_search_window_mark_valuation_stale(answer):
    identifiers = "gone", "gone", "moved", "stays"
    sales = [
        make_sale(transaction_unique_identifier=identifier)
        for identifier in identifiers
    ]
    messages = [
        odd.make_update_message("gone", "C", 1),
        odd.make_update_message("gone", "D", 2),
        odd.make_update_message("moved", "C", 1, date_of_transfer=days(183)),
        odd.make_update_message("new", "A", 1, date_of_transfer=days(-182)),
        odd.make_update_message("stays", "C", 1, price=None),
    ]
    columns = "outgoing_count incoming_count"
    stale_rows = answer(
        "stale_valuations", columns, property_sales=sales, sale_updates=messages
    )
    assert stale_rows == [(3, 1)]


def test_curation_assigns_first_matching_outcome(answer):
    def make_sale_with_id(identifier: str, **overrides) -> dict:
        return make_sale(transaction_unique_identifier=identifier, **overrides)

    sales = [
        *(
            make_sale_with_id("a", record_status="C", postcode="NONE"),
            make_sale_with_id("a"),
        ),
        *(
            make_sale_with_id("", postcode="zz10aa"),
            make_sale_with_id("", price=1),
            make_sale_with_id("b", postcode="ZERO", price=1),
        ),
    ]
    postcodes = [
        *[make_postcode(HOT_POSTCODE, *CENTRE)] * 2,
        make_postcode(HOT_POSTCODE, 0, 0),
    ]
    tables = {
        "property_sales": sales,
        "postcodes": [*postcodes, make_postcode("ZERO", 0, 0)],
    }
    assert answer("curated_register", "db_id postcode_id outcome", **tables) == [
        (1, None, "unlocated"),
        (2, 2, "superseded"),
        (3, 2, "kept"),
        (4, 2, "outlier"),
        (5, None, "unlocated"),
    ]


def test_poi_deduplication_requires_shared_tag_compatible_name_and_spatial_overlap(
    answer,
):
    def make_shop(
        name: str | None, geometry_type: str, *paths: list, shop_tag: str | None = "tea"
    ) -> dict:
        return feature(geometry_type, *paths, tags={"shop": shop_tag, "name": name})

    features = [
        make_shop(
            "Hall", "polygon", odd.make_square(0, 0, 4), odd.make_square(0, 0, 1)
        ),
        *(make_shop("Hall", "point", [(2, 2)]), make_shop("", "point", [(4, 3)])),
        *(make_shop(None, "point", [(1, 0)]), make_shop("Stall", "point", [(1, 0)])),
        *(make_shop("Hall", "point", [(0, 0)]), make_shop("Other", "point", [(2, 2)])),
        *(
            make_shop("Hall", "point", [(3, 3)], shop_tag=shop_tag)
            for shop_tag in ("jam", None, None)
        ),
        make_shop(None, "polygon", odd.make_square(20, 20, 0.001)),
        *(make_shop(name, "point", [(20, 20)]) for name in ("One", "Two")),
    ]
    rows = answer("poi_duplicates", "feature_id place_id", map_features=features)
    assert [place_id for _, place_id in rows] == [
        1,
        1,
        1,
        1,
        1,
        6,
        7,
        8,
        9,
        10,
        11,
        11,
        11,
    ]
