"""Sale version history (SCD Type 2) for point-in-time queries on the register."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from geovalue.operators.ranking import rank_within_groups
from geovalue.operators.skew import splittable_join
from geovalue.plans.loading.lines import quarantine_table_name
from geovalue.plans.updates.ledger import quarantine_invalid_messages
from geovalue.plans.updates.messages import valid_messages
from geovalue.scratch import materialize, scratch_scope
from geovalue.sources.schemas import IDENTIFIER, PRICE_FILE
from geovalue.sources.warehouse import Warehouse, fingerprint

HISTORY_TABLE = "sale_history"


def build_sale_versions(sales: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one version per register row and valid add or change message, with its validity period.

    Messages are ranked by publication order within each identifier, and register rows get position
    -1. Each version is closed by the message at the next position.
    """
    deduplicated = materialize(valid_messages(messages).dropDuplicates(["update_id"]))
    ranked = materialize(
        rank_within_groups(deduplicated, [IDENTIFIER], ["published_at", "update_id"])
    )
    register_exprs = (
        "'register' AS source",
        "db_id AS source_id",
        "timestamp(NULL) AS valid_from",
    )
    message_exprs = "'message'", "update_id", "published_at"
    versions = sales.selectExpr(
        *register_exprs, "-1L AS position", *PRICE_FILE.columns
    ).union(
        ranked.filter("record_status != 'D'").selectExpr(
            *message_exprs, "position", *PRICE_FILE.columns
        )
    )
    version_ends = ranked.selectExpr(
        IDENTIFIER,
        "position - 1 AS position",
        "published_at AS valid_to",
        "IF(record_status = 'D', 'deleted', 'replaced') AS end_reason",
    )
    return splittable_join(
        versions, version_ends, [IDENTIFIER, "position"], "left"
    ).select(
        "source",
        "source_id",
        *PRICE_FILE.columns,
        "valid_from",
        "valid_to",
        "end_reason",
    )


def write_history(
    warehouse: Warehouse,
    sales: DataFrame,
    messages: DataFrame,
    table: str = HISTORY_TABLE,
) -> DataFrame:
    """Write the output of `build_sale_versions` to `table` and quarantine invalid messages."""
    quarantine_invalid_messages(
        warehouse, quarantine_table_name(table), messages, fingerprint(messages)
    )
    with scratch_scope(warehouse.spark):
        return warehouse.replace(table, build_sale_versions(sales, messages))


def register_as_of(history: DataFrame, timestamp: datetime.datetime) -> DataFrame:
    """Return the versions valid at `timestamp`. `valid_from` is inclusive, `valid_to` exclusive."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= timestamp)
    return history.filter(
        has_started & (col("valid_to").isNull() | (col("valid_to") > timestamp))
    )
