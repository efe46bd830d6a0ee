"""Validate add (A), change (C) and delete (D) messages and find the valuations they affect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from geovalue.operators.skew import splittable_join
from geovalue.plans.comparables.geocoding import postcode_positions
from geovalue.plans.comparables.search import matching_sales
from geovalue.settings import SearchConfig
from geovalue.sources.schemas import IDENTIFIER, PRICE_FILE

_VALUE_COLUMNS = [name for name in PRICE_FILE.columns if name != IDENTIFIER]
_MISSING_VALUE_CASES = " ".join(
    f"WHEN {name} IS NULL THEN '{name}'" for name in _VALUE_COLUMNS
)
_REJECT_REASON_EXPR = f"""CASE WHEN {IDENTIFIER} IS NULL THEN '{IDENTIFIER}'
                   WHEN record_status = 'D' THEN NULL
                   WHEN record_status NOT IN ('A', 'C') THEN 'record_status'
                   {_MISSING_VALUE_CASES} END"""


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail validation, with a `reason` naming the invalid column."""
    return messages.selectExpr("*", f"{_REJECT_REASON_EXPR} AS reason").filter(
        "reason IS NOT NULL"
    )


def valid_messages(messages: DataFrame) -> DataFrame:
    return messages.filter(f"{_REJECT_REASON_EXPR} IS NULL")


def latest_messages(messages: DataFrame) -> DataFrame:
    """Return the last published valid message per identifier, breaking ties by highest `update_id`."""
    return (
        valid_messages(messages)
        .groupBy(IDENTIFIER)
        .agg(
            F.max(struct("published_at", "update_id", *_VALUE_COLUMNS)).alias("latest")
        )
        .select("*", "latest.*")
        .drop("latest")
    )


def find_stale_requests(
    sales: DataFrame,
    postcodes: DataFrame,
    messages: DataFrame,
    requests: DataFrame,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the requests whose search matches a row that the messages remove or add.

    Changes are aggregated by postcode, property type and date before the join with the requests.
    """
    latest = latest_messages(messages)
    group_keys = ("postcode", "property_type", "date_of_transfer")
    count_columns = ("outgoing_count", "incoming_count")
    totals = [F.sum(name).alias(name) for name in count_columns]
    outgoing = splittable_join(sales, latest, [IDENTIFIER], "left_semi")
    incoming = latest.filter("record_status != 'D'")
    changes = (
        outgoing.selectExpr(*group_keys, "1 AS outgoing_count", "0 AS incoming_count")
        .unionByName(
            incoming.selectExpr(
                *group_keys, "0 AS outgoing_count", "1 AS incoming_count"
            )
        )
        .groupBy(*group_keys)
        .agg(*totals)
    )
    geocoded = splittable_join(changes, postcode_positions(postcodes), ["postcode"])
    matches = matching_sales(geocoded, requests, search).select(
        "request_id", *group_keys, *count_columns
    )
    # Deduplicate so that a postcode with several positions in a bounding box is counted once.
    return matches.distinct().groupBy("request_id").agg(*totals)
