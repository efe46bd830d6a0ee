"""Test data for a small town on the prime meridian. All records, including malformed ones, are synthetic."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from geovalue.sources.schemas import POSTCODE_FILE, PRICE_FILE

CENTRE = (52.2, 0.0)
HOT_POSTCODE = "ZZ1 0AA"
MID_2020 = dt.date(2020, 7, 1)
START_OF_2021 = dt.datetime(2021, 1, 1, tzinfo=dt.UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "decimal(11,8)": pa.decimal128(11, 8),
    "decimal(10,8)": pa.decimal128(10, 8),
}
_SALE_FIELDS = {
    field.name: _ARROW_TYPES[field.data_type] for field in PRICE_FILE.fields
}
_POSTCODE_FIELDS = {
    field.name: _ARROW_TYPES[field.data_type] for field in POSTCODE_FILE.fields
}
_COORDINATE_FIELDS = {"latitude": pa.float64(), "longitude": pa.float64()}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_PATHS_TYPE = pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
SCHEMAS = {
    "property_sales": {"db_id": pa.int64(), **_SALE_FIELDS},
    "postcodes": {"db_id": pa.int64(), **_POSTCODE_FIELDS},
    "price_file_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_text": pa.string(),
    },
    "postcode_file_lines": {"line_id": pa.int64(), "line_text": pa.string()},
    "sale_updates": {
        "update_id": pa.int64(),
        "published_at": _TIMESTAMP_TYPE,
        **_SALE_FIELDS,
    },
    "valuation_requests": {
        "request_id": pa.int64(),
        **_COORDINATE_FIELDS,
        "valuation_date": pa.date32(),
        "property_type": pa.string(),
        "requested_at": _TIMESTAMP_TYPE,
    },
    "map_features": {
        "feature_id": pa.int64(),
        "tags": pa.map_(pa.string(), pa.string()),
        "geom": pa.struct({"kind": pa.string(), "paths": _PATHS_TYPE}),
    },
    "street_nodes": {"node_id": pa.int64(), **_COORDINATE_FIELDS},
    "street_segments": {
        **dict.fromkeys(("segment_id", "way_id", "from_node", "to_node"), pa.int64()),
        **dict.fromkeys(("highway", "street_name"), pa.string()),
    },
}


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all nine tables as Parquet; any missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def add_surrogate_keys(key_column: str, rows: list[dict]) -> list[dict]:
    """Assign increasing, non-consecutive surrogate keys to the rows."""
    return [{key_column: 3 * index + 2, **row} for index, row in enumerate(rows)]


def make_sale(**changes) -> dict:
    values = (
        "{X}",
        200_000,
        MID_2020,
        HOT_POSTCODE,
        "F",
        "N",
        "L",
        "1",
        "",
        "HIGH STREET",
        "",
    )
    trailing_values = ("TOWN", "EAST", "SHIRE", "A", "A")
    return dict(zip(PRICE_FILE.columns, values + trailing_values)) | changes


def make_postcode(postcode: str, latitude: float, longitude: float, **changes) -> dict:
    position = (Decimal(f"{latitude:.6f}"), Decimal(f"{longitude:.6f}"))
    postcode_formats = (
        postcode.replace(" ", ""),
        postcode[:7],
        postcode,
        "ZZ",
        "ZZ1",
        "",
        "ZZ1",
        "0AA",
    )
    values = (
        postcode,
        "live",
        "small",
        1000,
        None,
        1,
        "England",
        *position,
        *postcode_formats,
    )
    return dict(zip(POSTCODE_FILE.columns, values)) | changes


def make_request(
    latitude, longitude, date=MID_2020, property_type="F", at=START_OF_2021
) -> dict:
    values = (latitude, longitude, date, property_type, at)
    return dict(zip(list(SCHEMAS["valuation_requests"])[1:], values))


def feature(kind: str | None, *paths: list, tags: dict | None = None) -> dict:
    """Build a map feature row. Each path is a list of (latitude, longitude) pairs."""
    geom = {
        "kind": kind,
        "paths": [[{"x": x, "y": y} for y, x in path] for path in paths],
    }
    return {"tags": {"shop": "yes"} if tags is None else tags, "geom": geom}


def make_square(latitude: float, longitude: float, half_width: float) -> list:
    corners = ((-1, -1), (-1, 1), (1, 1), (1, -1))
    return [(latitude + a * half_width, longitude + b * half_width) for a, b in corners]


def make_price_line(**changes) -> str:
    values = make_sale(date_of_transfer=f"{MID_2020} 00:00") | changes
    return ",".join(
        '"' + str(value).replace('"', '""') + '"' for value in values.values()
    )


def postcode_line(row: dict, **changes) -> str:
    values = ((row | changes)[name] for name in POSTCODE_FILE.columns)
    return ",".join("\\N" if value is None else str(value) for value in values)


def _random_coordinates(rng: Random, max_offset: float) -> tuple[float, float]:
    return tuple(
        round(value + rng.uniform(-max_offset, max_offset), 6) for value in CENTRE
    )


def _generate_postcodes(rng: Random) -> list[dict]:
    rows = [
        make_postcode(f"ZZ2 {index}A", *_random_coordinates(rng, 0.07))
        for index in range(50)
    ]
    ring = [
        (52.21 + 0.003 * math.sin(angle), 0.004 * math.cos(angle)) for angle in range(7)
    ]
    return rows + [
        make_postcode(HOT_POSTCODE, *CENTRE),
        make_postcode("ZZ3 1AA", *CENTRE, status="terminated", easting=None),
        rows[0],
        rows[1] | {"country": "Wales"},
        make_postcode("ZZ2 2A", 52.25, 0.05),
        make_postcode("ZZ2 3A", 523.0, 0.01),
        make_postcode("ZZ3 2AA", 0, 0),
        make_postcode("ZZ3 3AA", 0, 0),
        make_postcode("ZZ3 4AA", -95.0, 0.0),
        make_postcode("ZZ3 5AA", 60.0, -1.29),
        make_postcode("ZZ35 AA", 52.2, 0.19),
        make_postcode("ÉZ3 6AA", 52.15, -0.05),
        make_postcode("ZZ4 0AA ", 52.19, 0.01),
        *(make_postcode("ZZ3 7AA", *position) for position in ring),
    ]


def _generate_sales(rng: Random, postcodes: list[dict], count: int) -> list[dict]:
    return [
        make_sale(
            transaction_unique_identifier=f"{{{index}}}",
            price=1000 * rng.randrange(150, 300),
            date_of_transfer=MID_2020
            + dt.timedelta(int(rng.triangular(-1100, 183, 0))),
            postcode=rng.choice(postcodes)["postcode"] if index % 3 else HOT_POSTCODE,
            property_type=rng.choice("FFFFDDS"),
            new_build_flag=rng.choice("NNY"),
            primary_addressable_object_name=str(rng.randrange(4)),
            district=rng.choice(("EAST", "EAST", "")),
        )
        for index in range(count)
    ]


def _generate_edge_case_sales() -> list[dict]:
    boundary_days = (-365, -364, -183, -182, -1, 0, 182, 183)
    postcodes = (
        "",
        " ",
        "zz1 0aa",
        "ZZ10AA",
        "zz35aa",
        "éZ3 6AA",
        "QQ9 9QQ",
        "ZZ4 0AA",
    )
    remote_location = {"county": "FAR", "postcode": "ZZ3 5AA"}
    return [
        *(
            make_sale(date_of_transfer=MID_2020 + dt.timedelta(days))
            for days in boundary_days
        ),
        *(make_sale(price=price, street="ODD ROW") for price in (0, 1, 4_294_967_295)),
        *(make_sale(postcode=postcode) for postcode in postcodes),
        *(make_sale(property_type=property_type) for property_type in ("f", "", "O")),
        *[make_sale(price=111_000, transaction_unique_identifier="{TWICE}")] * 2,
        *(
            make_sale(price=112_000, transaction_unique_identifier=f"{{A{n}}}")
            for n in range(2)
        ),
        *(
            make_sale(
                price=113_000,
                transaction_unique_identifier=transaction_id,
                street=f"CAFÉ 🏠 {transaction_id} ",
            )
            for transaction_id in ("{B1}", "{B2}")
        ),
        *(
            make_sale(date_of_transfer=dt.date(year, 1, 1), **remote_location)
            for year in (1995, 1999)
        ),
        *(
            make_sale(
                date_of_transfer=dt.date(year, 1, 1), street="", **remote_location
            )
            for year in (2003, 2004)
        ),
    ]


def _generate_requests(rng: Random) -> list[dict]:
    typical_requests = [
        make_request(
            *_random_coordinates(rng, 0.06),
            MID_2020 - dt.timedelta(rng.randrange(900)),
            rng.choice("FFDS"),
            START_OF_2021 + dt.timedelta(hours=rng.randrange(1500)),
        )
        for _ in range(14)
    ]
    positions = [
        (52.2, 0.05),
        (52.2, -0.05),
        (0.0, 0.0),
        (-0.0, -0.0),
        (0.0, 52.2),
        (52.2, 0.3),
    ]
    invalid_positions = [
        (None, 0.0),
        (math.nan, 0.0),
        (52.2, math.inf),
        (523.0, 0.01),
        (52.2, 181.0),
    ]
    return [
        *typical_requests,
        *[make_request(*CENTRE)] * 3,
        *(
            make_request(*position)
            for position in [*positions, (90.0, 180.0), (53.0, 1.0), *invalid_positions]
        ),
        *(
            make_request(*CENTRE, property_type=property_type)
            for property_type in (None, "", "f", "O", "Flat")
        ),
        *(make_request(*CENTRE, date=date) for date in (None, dt.date(1980, 1, 1))),
        make_request(60.0, -1.29, dt.date(2003, 7, 2)),
    ]


def _generate_features(rng: Random) -> list[dict]:
    tag_keys = (
        "amenity",
        "buildings",
        "historic",
        "leisure",
        "shop",
        "tourism",
        "building",
        "Amenity",
    )
    rows = []
    for index in range(180):
        position = _random_coordinates(rng, rng.choice((0.003, 0.08, 0.08)))
        kind = ("point", "point", "line", "polygon")[index % 4]
        tags = {
            key: rng.choice(("cafe", "Pub", "", None))
            for key in rng.sample(tag_keys, 2)
        }
        rows.append(
            feature(
                kind,
                [position] if kind == "point" else make_square(*position, 0.002),
                tags=tags,
            )
        )
    return rows + [
        *[feature("point", [(52.2001, 0.0)], tags={"amenity": None, "name": "Twin"})]
        * 3,
        feature("point", [(52.3, 0.0), (52.1, 0.0)], [(52.245, 0.049)]),
        feature("point", [(52.255, 0.045), (52.245, 0.055)]),
        feature("point", [(52.2, 0.1)]),
        feature("line", [(52.1, -0.2), (52.3, 0.2)]),
        feature("line", [(52.27, 0.035), (52.235, 0.07)]),
        feature("line", [(52.18, 0.02)], [(52.19, 0.02), (52.19, 0.02)]),
        feature("line", [(52.17, -0.03), (1.0, 1.0)]),
        feature("polygon", make_square(53.0, 1.0, 0.3)),
        feature("polygon", make_square(*CENTRE, 0.15), make_square(*CENTRE, 0.055)),
        feature(
            "polygon", make_square(52.22, 0.03, 0.02), make_square(52.16, -0.04, 0.001)
        ),
        feature("polygon", [(52.21, 0.01)]),
        feature("collection", [CENTRE]),
        feature(None, [CENTRE]),
        feature("point"),
        feature("line", [CENTRE], []),
        feature("line", [CENTRE, (52.2, None)]),
        feature("point", [(math.nan, 0.0)]),
        feature("polygon", make_square(90.0, 0.0, 0.1)),
        feature("point", [CENTRE], tags={}),
        feature("point", [CENTRE], tags={"shop ": "x", "fixme": None}),
        feature("point", [CENTRE]) | {"tags": None},
        feature("point") | {"geom": None},
        feature("point") | {"geom": {"kind": "point", "paths": [None]}},
        feature("point") | {"geom": {"kind": "point", "paths": [[None]]}},
    ]


def _generate_street_network(rng: Random) -> tuple[list[dict], list[dict]]:
    grid = [(row, column) for row in range(-7, 8) for column in range(-7, 8)]
    positions = {
        (r, c): (52.2 + 0.002 * r, 0.003 * c + 0.0001 * r * r) for r, c in grid
    }
    positions |= {("road", i): (52.2, 0.025 + 0.004 * i) for i in range(80)}
    positions |= {
        ("ring", i): (52.23 + 0.001 * math.sin(i), 0.001 * math.cos(i))
        for i in range(5)
    }
    positions |= {
        "twin": CENTRE,
        "alone": (52.19, 0.04),
        "loop": (52.16, 0.0),
        "invalid": (99.0, 0.0),
    }
    positions |= {"nowhere": (math.nan, 0.0), "endless": (52.2, math.inf)}
    node_ids = dict(
        zip([*positions, "missing"], rng.sample(range(-5, 10_000), len(positions) + 1))
    )
    grid_edges = [
        ((r, c), neighbour) for r, c in grid for neighbour in ((r + 1, c), (r, c + 1))
    ]
    edges = [(a, b) for a, b in grid_edges if b in positions and rng.random() < 0.6]
    edges += [(("road", i), ("road", i + 1)) for i in range(79)] + [
        ((0, 7), ("road", 0))
    ]
    edges += [(("ring", i), ("ring", (i + 1) % 5)) for i in range(5)]
    edges += [
        edges[0],
        edges[9][::-1],
        ("loop", "loop"),
        ((1, 1), (1, 1)),
        ("twin", (3, 3)),
    ]
    edges += [((2, 2), "missing"), ("missing", "alone"), ((4, 4), "invalid")]
    edges += [("nowhere", (5, 5)), ((5, 6), "nowhere"), ("endless", (6, 6))]
    rng.shuffle(edges)
    nodes = [
        dict(zip(SCHEMAS["street_nodes"], (node_ids[name], *position)))
        for name, position in positions.items()
    ]
    street_attributes = {"way_id": 1, "highway": "residential", "street_name": None}
    return nodes, [
        {"from_node": node_ids[a], "to_node": node_ids[b], **street_attributes}
        for a, b in edges
    ]


def _generate_price_lines(rng: Random, postcodes: list[dict]) -> list[dict]:
    prices = (
        "0042",
        "0" * 30 + "7",
        "4294967295",
        "4294967296",
        "9" * 30,
        "-1",
        "+1",
        " 1",
        "1.0",
    )
    dates = (
        "2020-02-29",
        "2019-02-29",
        "0000-01-01",
        "1500-03-01",
        "2020-1-01",
        "31/01/2020",
    )
    timestamps = (
        "2020-01-31 23:59",
        "2020-01-31 24:00",
        "2020-01-31 00:00:00",
        "2020-01-31 ",
        "",
    )
    names = (
        "03-May",
        "03-may",
        'THE "OLD", INN',
        '"',
        "a\\b",
        "é" * 127,
        "é" * 128,
        "x" * 20_000,
    )
    edge_case_lines = [
        *(
            make_price_line(price=price)
            for price in (*prices, "1.25E+06", "1E+5", "١٢", "")
        ),
        *(make_price_line(date_of_transfer=date) for date in dates + timestamps),
        *(
            make_price_line(primary_addressable_object_name=name)
            for name in (*names, '"' * 9000)
        ),
        *(
            make_price_line(postcode=postcode)
            for postcode in ("ZZ1 0AA    ", " ZZ1 0AA", "ZZ11 0AAA")
        ),
        *(make_price_line(**{column: "\\N"}) for column in PRICE_FILE.columns),
        make_price_line(property_type="Flat", county="x" * 256),
        make_price_line(record_status="AAA"),
        make_price_line().replace('"', ""),
        make_price_line().replace('"HIGH STREET"', 'HIGH "STREET"'),
        make_price_line().replace('"HIGH STREET"', '"HIGH" STREET'),
        make_price_line().replace('"TOWN"', "\\N"),
        *(make_price_line() + suffix for suffix in (",", "\r", " ")),
        make_price_line()[:-1],
        make_price_line()[:-4],
        ",".join(PRICE_FILE.columns),
        "," * 15,
        "",
    ]
    lines = [
        make_price_line(**row) for row in _generate_sales(rng, postcodes, 400)
    ] + edge_case_lines * 3
    expected_files = ["pp-2020-1.csv"] * 6 + [
        "pp-2020-2.csv",
        "pp-2007-2.csv",
        "pp-1995-1.csv",
    ] * 2
    names = [
        *expected_files,
        "pp-2021-1.csv",
        "pp-2020-1.csv.bak",
        "pp-2020-3.csv",
        "../pp-2020-1.csv",
    ]
    rng.shuffle(lines)
    return [{"file_name": rng.choice(names), "line_text": line} for line in lines]


def _generate_postcode_lines(postcodes: list[dict]) -> list[dict]:
    new_postcode = make_postcode("ZZ5 0AA", 52.21, 0.02)
    edge_cases = {
        "postcode": ("ZZ5 1AA   ", '"ZZ5 2AA"', '"ZZ5 2A"', ""),
        "status": ("Live", "\\N"),
        "easting": ("-1", "", "4294967296", "007", "\\N"),
        "positional_quality_indicator": ("-3", "2147483648", "1.0"),
        "country": ("France",),
        "latitude": (
            "52.123456785",
            "-0.000000005",
            "999.999999995",
            "52,1",
            ".5",
            "5.",
            "1e1",
        ),
        "longitude": ("100", "-99.999999994", "0." + "1" * 60, "\\N"),
        "incode": ("0AAA", ""),
    }
    lines = [
        *map(postcode_line, postcodes[4:]),
        postcode_line(postcodes[5], latitude="52.2"),
        postcode_line(postcodes[6], status="terminated"),
        postcode_line(postcodes[7], easting=None),
        postcode_line(postcodes[8], northing=0),
        *(
            postcode_line(new_postcode, **{column: value})
            for column, values in edge_cases.items()
            for value in values
        ),
        ",".join(POSTCODE_FILE.columns),
        "",
    ]
    return [{"line_text": line} for line in lines]


def make_update_message(
    transaction_id: str | None, status: str | None, hours: float, **changes
) -> dict:
    """Build a sale update message published `hours` hours after the start of 2021."""
    row = make_sale(
        transaction_unique_identifier=transaction_id, record_status=status, **changes
    )
    return {"published_at": START_OF_2021 + dt.timedelta(hours=hours), **row}


def _generate_updates(rng: Random, postcodes: list[dict]) -> list[dict]:
    typical_updates = [
        make_update_message(
            f"{{{rng.randrange(650, 800)}}}",
            rng.choice("AAACD"),
            rng.randrange(2000),
            **{name: row[name] for name in PRICE_FILE.columns[1:-1]},
        )
        for row in _generate_sales(rng, postcodes, 150)
    ]
    null_payload = dict.fromkeys(PRICE_FILE.columns[1:-1])
    rows = [
        make_update_message("{1}", "D", 50, **null_payload),
        make_update_message("{2}", "D", 10),
        make_update_message("{3}", "C", 5, price=1),
        *typical_updates[:75],
        *(
            make_update_message("{4}", "A", 9, **{name: None})
            for name in PRICE_FILE.columns[1:-1]
        ),
        *(make_update_message("{5}", status, 9) for status in ("a", "X", None)),
        *(make_update_message(None, status, 9) for status in "AD"),
        *(
            make_update_message(f"{{AT {hours}}}", "A", hours)
            for hours in (-0.001, 0, 720, 720.001)
        ),
        *(
            make_update_message("{LATE}", "A", h, date_of_transfer=dt.date(2020, 7, 3))
            for h in (23.9, 24)
        ),
        *typical_updates[75:],
        make_update_message("{1}", "C", 40),
        make_update_message("{2}", "A", 20),
        make_update_message("{3}", "C", 5, price=2),
        make_update_message("{TWICE}", "C", 1),
    ]
    rows = add_surrogate_keys("update_id", rows)
    return rows + rows[::7]


def _build_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    postcodes = _generate_postcodes(rng)
    nodes, segments = _generate_street_network(rng)
    return {
        "property_sales": add_surrogate_keys(
            "db_id", _generate_sales(rng, postcodes, 700) + _generate_edge_case_sales()
        )[::-1],
        "postcodes": add_surrogate_keys("db_id", postcodes),
        "price_file_lines": add_surrogate_keys(
            "line_id", _generate_price_lines(rng, postcodes)
        )[::-1],
        "postcode_file_lines": add_surrogate_keys(
            "line_id", _generate_postcode_lines(postcodes)
        ),
        "sale_updates": _generate_updates(rng, postcodes),
        "valuation_requests": add_surrogate_keys("request_id", _generate_requests(rng)),
        "map_features": add_surrogate_keys("feature_id", _generate_features(rng)),
        "street_nodes": nodes,
        "street_segments": add_surrogate_keys("segment_id", segments),
    }


TABLES = _build_tables()
