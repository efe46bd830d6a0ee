"""Merge a new postcode release into the stored postcode table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from geovalue.plans.loading.lines import validate_lines
from geovalue.plans.loading.postcodes import POSTCODE_TABLE
from geovalue.scratch import scratch_scope
from geovalue.sources.layout import POSTCODE_LAYOUT
from geovalue.sources.schemas import POSTCODE_FILE
from geovalue.sources.warehouse import Warehouse

_CHANGE_KIND_EXPR = """CASE WHEN old IS NULL THEN 'added'
                       WHEN new IS NULL THEN 'absent'
                       WHEN old.latitude != new.latitude OR old.longitude != new.longitude
                           THEN 'moved'
                       WHEN old != new THEN 'changed'
                       ELSE 'same' END"""


def _latest_per_postcode(df: DataFrame, order_column: str, alias: str) -> DataFrame:
    entry = struct(*POSTCODE_FILE.columns)
    return df.groupBy("postcode").agg(
        max_by(entry, order_column).alias(alias),
        F.max(order_column).alias(f"{alias}_id"),
    )


def _merge_postcodes(existing: DataFrame, release: DataFrame) -> DataFrame:
    max_key = existing.agg(F.max("db_id")).first()[0] or 0
    min_line_id = release.agg(F.min("line_id")).first()[0] or 0
    return (
        _latest_per_postcode(existing, "db_id", "old")
        .join(_latest_per_postcode(release, "line_id", "new"), "postcode", "full")
        .selectExpr(
            f"coalesce(old_id, new_id - ({min_line_id}L) + {max_key + 1}L) AS db_id",
            "coalesce(new, old) AS entry",
            f"{_CHANGE_KIND_EXPR} AS change_kind",
        )
        .select("db_id", "entry.*", "change_kind")
    )


def merge_release(
    warehouse: Warehouse, lines: DataFrame, table: str = POSTCODE_TABLE
) -> DataFrame:
    """Atomically upsert the lines of a release into `table` and return the merged table.

    The result has one row per postcode, with its `change_kind` for this release. Both sides are
    deduplicated to the latest record per postcode. Existing postcodes keep their key, new ones get
    keys above the current maximum, and no postcode is deleted.
    """
    with scratch_scope(warehouse.spark):
        release = validate_lines(warehouse, lines, POSTCODE_FILE, table)
        return warehouse.replace(
            table, _merge_postcodes(warehouse.read(table), release), POSTCODE_LAYOUT
        )
