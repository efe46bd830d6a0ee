"""Geocoding and comparables queries that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geovalue.plans.comparables import evidence
from geovalue.plans.comparables.refresh import refresh_request_sales
from geovalue.settings import SearchConfig
from geovalue.sources.tables import Tables
from geovalue.sources.warehouse import Warehouse


def geocoded_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the geocoded sales that match each request to a table, and return that table."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return refresh_request_sales(
        warehouse, tables.sales, tables.postcodes, tables.requests
    )
