"""Update jobs that run on a data directory, modifying table copies in a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geovalue.plans.loading.postcodes import POSTCODE_TABLE
from geovalue.plans.loading.sales import SALES_TABLE
from geovalue.plans.updates.history import write_history
from geovalue.plans.updates.ledger import SalesLedger
from geovalue.plans.updates.messages import find_stale_requests
from geovalue.plans.updates.releases import merge_release
from geovalue.plans.updates.revaluation import PendingUpdates, refresh_valuations
from geovalue.sources.tables import Tables
from geovalue.sources.warehouse import Warehouse


def sale_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all inserts, updates and deletes and return the resulting sales table."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(SALES_TABLE, tables.sales)
    return SalesLedger(warehouse).merge(tables.updates)


def postcode_release_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new release and return the postcode table with each row's `change_kind`."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(POSTCODE_TABLE, tables.postcodes)
    return merge_release(warehouse, tables.postcode_lines).drop("db_id")


def stale_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requests whose valuations must be recomputed after the sale updates."""
    tables = Tables(spark, data_dir)
    return find_stale_requests(
        tables.sales, tables.postcodes, tables.updates, tables.requests
    )


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every sale with its validity period."""
    tables = Tables(spark, data_dir)
    return write_history(Warehouse.temporary(spark), tables.sales, tables.updates)


def valuation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending updates, refresh the stored valuations and return a change report."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(SALES_TABLE, tables.sales)
    warehouse.replace(POSTCODE_TABLE, tables.postcodes)
    pending_updates = PendingUpdates(
        tables.updates, tables.price_lines, tables.postcode_lines
    )
    return refresh_valuations(
        warehouse, pending_updates, tables.features, tables.requests
    )
