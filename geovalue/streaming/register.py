"""Streaming jobs that maintain the sales register and its monthly aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, trunc

from geovalue.operators.coordinates import POSITION
from geovalue.operators.skew import splittable_join
from geovalue.plans.comparables.geocoding import listings
from geovalue.plans.loading.lines import quarantine_table_name
from geovalue.plans.places.counts import with_poi_count
from geovalue.plans.updates.ledger import SalesLedger
from geovalue.scratch import materialize
from geovalue.sources.layout import SALES_LAYOUT
from geovalue.sources.schemas import IDENTIFIER, PRICE_FILE
from geovalue.sources.tables import empty_table
from geovalue.sources.text_files import accepted_lines, parse_lines, rejected_lines
from geovalue.streaming.sink import Sink

PRICE_FILE_NAME_PATTERN = r"\App-[0-9]{4}-[12]\.csv\z"
_MICROSECONDS_PER_DAY = 86_400_000_000


def ingest_price_lines(lines: DataFrame, sink: Sink) -> DataFrame:
    """Append valid lines from price files of any year to the table and quarantine invalid ones."""

    def quarantine_invalid(parsed: DataFrame, batch_id: int | str) -> DataFrame:
        rejected = rejected_lines(parsed, PRICE_FILE)
        sink.warehouse.add_batch(quarantine_table_name(sink.table), batch_id, rejected)
        return accepted_lines(parsed)

    price_lines = lines.filter(col("file_name").rlike(PRICE_FILE_NAME_PATTERN))
    return sink.append(parse_lines(price_lines, PRICE_FILE), quarantine_invalid)


def geocode_updates(
    updates: DataFrame, postcodes: DataFrame, places: DataFrame, sink: Sink
) -> DataFrame:
    """Append each added or changed sale once per postcode listing, with position and POI count."""
    positions = listings(postcodes).select("postcode_id", "postcode", *POSITION)
    postcode_lookup = materialize(with_poi_count(positions, places))
    sale_cols = (IDENTIFIER, "price", "date_of_transfer", "property_type")

    def geocode_batch(batch_df: DataFrame, batch_id: int | str) -> DataFrame:
        return splittable_join(batch_df, postcode_lookup, ["postcode"]).select(
            "update_id", "postcode_id", *sale_cols, *POSITION, "poi_count"
        )

    sales = updates.filter("record_status IN ('A', 'C')").select(
        "update_id", "postcode", *sale_cols
    )
    return sink.append(sales.dropDuplicates(["update_id"]), geocode_batch)


def upsert_sales(updates: DataFrame, sink: Sink) -> DataFrame:
    """Apply updates to the stored sales table as they arrive, and return the table.

    Each micro-batch writes only its changes and is visible to all readers once committed.
    """
    ledger = SalesLedger(sink.warehouse, sink.table)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.follow(batch_df, f"batch_{batch_id}")
        sink.warehouse.compact(sink.table, SALES_LAYOUT, sink.compact_after)

    sink.run(updates, upsert_batch)
    return ledger.sales()


def _aggregate_monthly_prices(additions: DataFrame, late_after_days: int) -> DataFrame:
    published_day = f"floor(unix_micros(published_at) / {_MICROSECONDS_PER_DAY})"
    is_late = f"{published_day} - unix_date(date_of_transfer) > {late_after_days}"
    sale_month = trunc("date_of_transfer", "month").alias("sale_month")
    return additions.groupBy("county", "district", sale_month).agg(
        count("*").alias("sale_count"),
        avg("price").alias("mean_price"),
        expr(f"count_if({is_late}) AS late_count"),
        F.max("published_at").alias("last_published"),
    )


def track_monthly_prices(
    updates: DataFrame, sink: Sink, late_after_days: int = 182
) -> DataFrame:
    """Maintain the count and mean price of newly added sales per district and month."""
    additions = updates.filter(
        "record_status = 'A' AND price IS NOT NULL AND date_of_transfer IS NOT NULL"
    ).dropDuplicates(["update_id"])
    aggregates = _aggregate_monthly_prices(additions, late_after_days)
    warehouse = sink.warehouse

    def upsert_changed_groups(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.upsert(
            sink.table,
            batch_df,
            ["county", "district", "sale_month"],
            f"batch_{batch_id}",
        )
        warehouse.compact(sink.table, min_parts=sink.compact_after)

    sink.run(aggregates, upsert_changed_groups, "update")
    return warehouse.ensure(
        sink.table, lambda: empty_table(warehouse.spark, aggregates.schema)
    )
