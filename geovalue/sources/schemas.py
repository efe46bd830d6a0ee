"""Source file formats and table schemas."""

from __future__ import annotations

from dataclasses import dataclass

from geovalue.sources.fields import (
    Field,
    day,
    decimal,
    free_text,
    integer,
    one_of,
    short_text,
    unsigned,
)


@dataclass(frozen=True)
class FileFormat:
    """A headerless CSV format with positional fields and an optional quote character."""

    fields: tuple[Field, ...]
    enclosure: str = ""

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


# The columns of a price-paid file, in file order, with their constraints.
PRICE_FILE = FileFormat(
    (
        free_text("transaction_unique_identifier"),
        unsigned("price"),
        day("date_of_transfer"),
        short_text("postcode", 8, trim_end=True),
        short_text("property_type", 1),
        short_text("new_build_flag", 1),
        short_text("tenure_type", 1),
        free_text("primary_addressable_object_name"),
        free_text("secondary_addressable_object_name"),
        free_text("street"),
        free_text("locality"),
        free_text("town_city"),
        free_text("district"),
        free_text("county"),
        short_text("ppd_category_type", 2),
        short_text("record_status", 2),
    ),
    enclosure='"',
)

# The columns of the postcode file, in file order, with their constraints and allowed values.
POSTCODE_FILE = FileFormat(
    (
        short_text("postcode", 8, trim_end=True),
        one_of("status", "live", "terminated"),
        one_of("usertype", "small", "large"),
        unsigned("easting", nullable=True),
        unsigned("northing", nullable=True),
        integer("positional_quality_indicator"),
        one_of(
            "country",
            "England",
            "Wales",
            "Scotland",
            "Northern Ireland",
            "Channel Islands",
            "Isle of Man",
        ),
        decimal("latitude", 11, 8),
        decimal("longitude", 10, 8),
        free_text("postcode_no_space"),
        short_text("postcode_fixed_width_seven", 7),
        short_text("postcode_fixed_width_eight", 8),
        short_text("postcode_area", 2),
        short_text("postcode_district", 4),
        short_text("postcode_sector", 6),
        short_text("outcode", 4),
        short_text("incode", 3),
    )
)

IDENTIFIER = "transaction_unique_identifier"
ADDRESS_COLUMNS = (
    "primary_addressable_object_name",
    "secondary_addressable_object_name",
    "street",
)
HOME_KEYS = ("postcode", *ADDRESS_COLUMNS)

# Columns of a geocoded sale: those from the sale record, then those joined from the postcode table.
SALE_FACT_COLUMNS = (
    "price",
    "date_of_transfer",
    "postcode",
    "property_type",
    "new_build_flag",
    "tenure_type",
    "locality",
    "town_city",
    "district",
    "county",
)
LOCATION_COLUMNS = ("country", "latitude", "longitude")

_COLUMN_TYPES = {
    field.name: field.data_type for field in PRICE_FILE.fields + POSTCODE_FILE.fields
}
_GEOCODED_FACTS_DDL = ", ".join(
    f"{name} {_COLUMN_TYPES[name]}" for name in SALE_FACT_COLUMNS + LOCATION_COLUMNS
)
SALE_COORDINATES_SCHEMA = f"{_GEOCODED_FACTS_DDL}, db_id bigint"
REQUEST_SALES_SCHEMA = (
    f"request_id bigint, db_id bigint, postcode_id bigint, {_GEOCODED_FACTS_DDL}"
)

FILE_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"
GEOMETRY_TYPE = (
    "struct<kind: string, paths: array<array<struct<x: double, y: double>>>>"
)

TABLE_SCHEMAS = {
    "property_sales": f"db_id bigint, {PRICE_FILE.ddl}",
    "postcodes": f"db_id bigint, {POSTCODE_FILE.ddl}",
    "price_file_lines": FILE_LINES_SCHEMA,
    "postcode_file_lines": "line_id bigint, line_text string",
    "sale_updates": f"update_id bigint, published_at timestamp, {PRICE_FILE.ddl}",
    "valuation_requests": (
        "request_id bigint, latitude double, longitude double, valuation_date date,"
        " property_type string, requested_at timestamp"
    ),
    "map_features": f"feature_id bigint, tags map<string, string>, geom {GEOMETRY_TYPE}",
    "street_nodes": "node_id bigint, latitude double, longitude double",
    "street_segments": (
        "segment_id bigint, way_id bigint, from_node bigint, to_node bigint, highway string,"
        " street_name string"
    ),
}
