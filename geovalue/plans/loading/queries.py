"""Ingestion jobs that read from a data directory and write to a temporary warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from geovalue.plans.loading import catalog
from geovalue.plans.loading.lines import (
    append_by_position,
    quarantine_table_name,
    validate_lines,
)
from geovalue.plans.loading.postcodes import POSTCODE_TABLE
from geovalue.plans.loading.sales import SALES_TABLE, append_sales
from geovalue.sources.layout import POSTCODE_LAYOUT, SALES_LAYOUT
from geovalue.sources.schemas import POSTCODE_FILE, PRICE_FILE, FileFormat
from geovalue.sources.tables import Tables
from geovalue.sources.warehouse import Warehouse


def csv_positional_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quoted price lines and unquoted postcode lines as strings, by column position."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def load_source(
        source: str, lines: DataFrame, file_format: FileFormat
    ) -> DataFrame:
        columns = file_format.columns
        quote_char = file_format.enclosure
        stored = append_by_position(
            warehouse, lines, f"{source}_text", columns, quote_char
        )
        return stored.selectExpr(
            f"'{source}' AS source", "line_id", f"array({', '.join(columns)}) AS fields"
        )

    prices = load_source("price", tables.price_lines, PRICE_FILE)
    return prices.unionByName(
        load_source("postcode", tables.postcode_lines, POSTCODE_FILE)
    )


def sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine price lines that fail schema validation and return them with the reason."""
    warehouse = Warehouse.temporary(spark)
    validate_lines(
        warehouse, Tables(spark, data_dir).price_lines, PRICE_FILE, SALES_TABLE
    )
    return warehouse.read(quarantine_table_name(SALES_TABLE))


def postcode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine postcode lines that fail schema validation and return them with the reason."""
    warehouse = Warehouse.temporary(spark)
    validate_lines(
        warehouse, Tables(spark, data_dir).postcode_lines, POSTCODE_FILE, POSTCODE_TABLE
    )
    return warehouse.read(quarantine_table_name(POSTCODE_TABLE))


def sales_append_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming price lines to a copy of the sales table, continuing its key sequence."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(SALES_TABLE, tables.sales)
    return append_sales(warehouse, tables.price_lines)


def sales_lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales in a layout optimised for postcode and date lookups, and read them back."""
    sales = Tables(spark, data_dir).sales
    return Warehouse.temporary(spark).replace(SALES_TABLE, sales, SALES_LAYOUT)


def postcode_lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write postcodes in a layout optimised for postcode and latitude lookups, and read them back."""
    postcodes = Tables(spark, data_dir).postcodes
    return Warehouse.temporary(spark).replace(
        POSTCODE_TABLE, postcodes, POSTCODE_LAYOUT
    )


def table_preview(
    spark: SparkSession, data_dir: str, table: str = SALES_TABLE, limit: int = 5
) -> DataFrame:
    """Return the first `limit` rows of a table, ordered by its key column."""
    df = Tables(spark, data_dir).read(table)
    return catalog.preview_table(df, limit, key=df.columns[0])
