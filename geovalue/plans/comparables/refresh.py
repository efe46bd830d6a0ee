"""Full refresh of the table of geocoded sales that match the current requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from geovalue.plans.comparables.geocoding import geocode
from geovalue.plans.comparables.search import matching_sales
from geovalue.settings import SearchConfig
from geovalue.sources.schemas import REQUEST_SALES_SCHEMA
from geovalue.sources.warehouse import Warehouse


def refresh_request_sales(
    warehouse: Warehouse,
    sales: DataFrame,
    postcodes: DataFrame,
    requests: DataFrame,
    table: str = "request_sales",
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Create or overwrite `table` with every geocoded sale that matches a request.

    The table uses `REQUEST_SALES_SCHEMA`, and rows are not deduplicated. Readers see the old
    contents until the write is complete.
    """
    matches = matching_sales(geocode(sales, postcodes), requests, search)
    return warehouse.replace(
        table, matches.to(StructType.fromDDL(REQUEST_SALES_SCHEMA))
    )
