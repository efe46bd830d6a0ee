"""Data quality jobs that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geovalue.plans.quality import matching
from geovalue.plans.quality.curation import curate_register
from geovalue.plans.quality.merges import audit_duplicate_sales
from geovalue.plans.quality.profile import profile_columns
from geovalue.plans.quality.spreadsheets import detect_spreadsheet_corruption
from geovalue.sources.tables import Tables
from geovalue.sources.warehouse import Warehouse


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the sales and postcode tables."""
    tables = Tables(spark, data_dir)
    sales_profile = profile_columns(tables.sales, "property_sales")
    return sales_profile.unionByName(profile_columns(tables.postcodes, "postcodes"))


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that the postcode join matches, drops or duplicates, by county and year."""
    tables = Tables(spark, data_dir)
    return matching.coverage(tables.sales, tables.postcodes)


def postcode_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales dropped by the exact postcode join, with repairs for case or spacing errors."""
    tables = Tables(spark, data_dir)
    return matching.find_postcode_repairs(tables.sales, tables.postcodes)


def postcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate postcodes, the distance between their locations, and the join fan-out."""
    tables = Tables(spark, data_dir)
    return matching.find_postcode_conflicts(tables.sales, tables.postcodes)


def curated_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated sales and return every row with its outcome, including quarantined rows."""
    tables = Tables(spark, data_dir)
    return curate_register(
        Warehouse.temporary(spark), tables.sales, tables.postcodes
    ).select(
        "db_id",
        "price",
        "postcode",
        "postcode_id",
        "country",
        "latitude",
        "longitude",
        "outcome",
    )


def merged_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the groups of sales that deduplication merges and whether they are true duplicates."""
    return audit_duplicate_sales(Tables(spark, data_dir).sales)


def spreadsheet_damage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each price file for spreadsheet corruption and risk of truncation."""
    return detect_spreadsheet_corruption(Tables(spark, data_dir).price_lines)
