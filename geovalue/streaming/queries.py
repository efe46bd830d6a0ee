"""Streaming queries over a data directory.

Without a `sink`, each query processes all available input into a temporary warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geovalue.plans.loading.sales import SALES_TABLE
from geovalue.sources.tables import Tables
from geovalue.sources.warehouse import Warehouse
from geovalue.streaming import alerts, register, requests
from geovalue.streaming.sink import Sink


def _sink_or_temporary(sink: Sink | None, spark: SparkSession, table: str) -> Sink:
    return sink or Sink(Warehouse.temporary(spark), table)


def stream_price_file_ingest(
    spark: SparkSession, data_dir: str, sink: Sink | None = None
) -> DataFrame:
    """Ingest price file lines exactly once as they arrive, quarantining invalid lines."""
    lines = Tables(spark, data_dir).stream("price_file_lines")
    return register.ingest_price_lines(
        lines, _sink_or_temporary(sink, spark, "delivered_sales")
    )


def stream_sale_upsert(
    spark: SparkSession, data_dir: str, sink: Sink | None = None
) -> DataFrame:
    """Upsert into the stored sales table, handling late, duplicate and out-of-order updates."""
    tables = Tables(spark, data_dir)
    sink = _sink_or_temporary(sink, spark, SALES_TABLE)
    sink.warehouse.ensure(sink.table, lambda: tables.sales)
    return register.upsert_sales(tables.stream("sale_updates"), sink)


def stream_monthly_prices(
    spark: SparkSession, data_dir: str, sink: Sink | None = None
) -> DataFrame:
    """Maintain monthly sale counts and mean prices per district as registrations arrive."""
    updates = Tables(spark, data_dir).stream("sale_updates")
    return register.track_monthly_prices(
        updates, _sink_or_temporary(sink, spark, "monthly_prices")
    )


def stream_comparable_alerts(
    spark: SparkSession, data_dir: str, sink: Sink | None = None
) -> DataFrame:
    """Emit an alert when a newly published sale is comparable to a request in the last 30 days."""
    tables = Tables(spark, data_dir)
    sink = _sink_or_temporary(sink, spark, "alerts")
    return alerts.alert_on_comparables(
        tables.stream("valuation_requests"),
        tables.stream("sale_updates"),
        tables.postcodes,
        sink,
    )
