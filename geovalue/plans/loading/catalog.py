"""Create the register's tables in a SQL database, and inspect them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from geovalue.functions.literals import string
from geovalue.plans.loading.postcodes import POSTCODE_TABLE
from geovalue.plans.loading.sales import SALES_TABLE
from geovalue.sources.layout import POSTCODE_LAYOUT, SALES_LAYOUT
from geovalue.sources.schemas import SALE_COORDINATES_SCHEMA
from geovalue.sources.tables import empty_table
from geovalue.sources.warehouse import Warehouse

COORDINATES_TABLE = "sale_coordinates"
REGISTER_TABLES = (SALES_TABLE, POSTCODE_TABLE, COORDINATES_TABLE)


def create_register_tables(
    warehouse: Warehouse, sales: DataFrame, postcodes: DataFrame
) -> None:
    """Create any missing `REGISTER_TABLES`; the coordinates table starts empty."""
    warehouse.ensure(SALES_TABLE, lambda: sales, SALES_LAYOUT)
    warehouse.ensure(POSTCODE_TABLE, lambda: postcodes, POSTCODE_LAYOUT)
    warehouse.ensure(
        COORDINATES_TABLE, lambda: empty_table(warehouse.spark, SALE_COORDINATES_SCHEMA)
    )


def _describe_table(df: DataFrame, table_name: str) -> DataFrame:
    column_structs = ", ".join(
        f"""struct({string(table_name)} AS table_name, {string(column)} AS column_name,
                   {ordinal} AS ordinal, {string(data_type)} AS data_type,
                   count(*) AS row_count, count(`{column}`) AS filled_count)"""
        for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"inline(array({column_structs}))")


def describe_tables(
    spark: SparkSession, database: str, table_names: Sequence[str]
) -> DataFrame:
    """Return the ordinal, data type, row count and non-null count of each column in the tables."""
    descriptions = (
        _describe_table(spark.table(f"{database}.{name}"), name) for name in table_names
    )
    return reduce(DataFrame.unionByName, descriptions)


def preview_table(df: DataFrame, limit: int = 5, key: str = "db_id") -> DataFrame:
    """Return the first rows by `key` (load order by default). Each task keeps only `limit` rows."""
    return df.orderBy(key).limit(limit)
