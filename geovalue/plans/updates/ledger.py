"""Apply inserts, updates and deletes to the stored sales table, in any arrival order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, struct, when

from geovalue.operators.ranking import rank_within_groups
from geovalue.operators.skew import broadcast_if_few, splittable_join
from geovalue.plans.loading.lines import quarantine_table_name
from geovalue.plans.loading.sales import SALES_TABLE
from geovalue.plans.updates.messages import invalid_messages, latest_messages
from geovalue.scratch import materialize, scratch_scope, side_by_side
from geovalue.sources.schemas import IDENTIFIER, PRICE_FILE
from geovalue.sources.tables import empty_table
from geovalue.sources.warehouse import DELETED, VERSION, Warehouse, fingerprint

_CHANGE_LOG_SCHEMA = f"{IDENTIFIER} string, db_id bigint, update_id bigint, _published_at timestamp, {VERSION} int"


def quarantine_invalid_messages(
    warehouse: Warehouse, table: str, messages: DataFrame, batch_id: str
) -> None:
    """Append any invalid messages to `table`, at most once per `batch_id`."""
    if not (rejects := invalid_messages(messages)).isEmpty():
        warehouse.add_batch(table, batch_id, rejects)


def _assign_new_keys(changes: DataFrame, sales: DataFrame) -> DataFrame:
    """Assign sequential keys to inserted sales in `update_id` order, after the table's maximum key."""
    max_key = sales.agg(F.max("db_id")).first()[0] or 0
    changes = changes.withColumn(
        "inserted", expr("db_id IS NULL AND record_status != 'D'")
    )
    inserted = rank_within_groups(
        changes.filter("inserted"), ["inserted"], ["update_id", IDENTIFIER]
    )
    inserted = inserted.withColumn("db_id", col("position") + max_key + 1)
    return changes.filter("NOT inserted").unionByName(inserted.select(*changes.columns))


def _restore_previous_keys(changes: DataFrame, sales: DataFrame) -> DataFrame:
    """Restore the previous key of each reinserted sale, unless another row now uses it."""
    is_reinserted = expr(
        "db_id IS NULL AND former_id IS NOT NULL AND record_status != 'D'"
    )
    previous_keys = broadcast_if_few(changes.filter(is_reinserted).select("former_id"))
    existing_keys = sales.selectExpr("db_id AS former_id", "true AS taken")
    conflicting_keys = existing_keys.join(previous_keys, "former_id", "semi")
    is_first_for_key = (
        row_number().over(Window.partitionBy("former_id").orderBy(IDENTIFIER)) == 1
    )
    reinserted = changes.filter(is_reinserted).join(
        conflicting_keys.distinct(), "former_id", "left"
    )
    restored_key = when(col("taken").isNull() & is_first_for_key, col("former_id"))
    return changes.filter(~is_reinserted).unionByName(
        reinserted.withColumn("db_id", restored_key).drop("taken")
    )


@dataclass(frozen=True)
class SalesLedger:
    """Applies batches of messages to a sales table atomically and idempotently.

    Only changed sales are written. The table's change log, which includes deletes, records the last
    message applied to each sale, so older messages that arrive late are ignored.
    """

    warehouse: Warehouse
    table: str = SALES_TABLE

    @property
    def quarantine(self) -> str:
        return quarantine_table_name(f"{self.table}_messages")

    def sales(self) -> DataFrame:
        """Return the stored sales, each with the `update_id` that last modified it."""
        sales = self.warehouse.read(self.table)
        if "update_id" in sales.columns:
            return sales
        return sales.withColumn("update_id", lit(None).cast("bigint"))

    def merge(self, messages: DataFrame) -> DataFrame:
        """Apply messages and return the table. Inserted sales get the next sequential keys."""
        self._apply(messages, f"messages_{fingerprint(messages)}", _assign_new_keys)
        return self.sales()

    def follow(self, messages: DataFrame, batch_id: str) -> None:
        """Apply a streaming micro-batch. The resulting table is independent of batch boundaries.

        New sales get no key, because any numbering would depend on those boundaries.
        """
        self._apply(messages, batch_id, _restore_previous_keys)

    def _apply(
        self, messages: DataFrame, batch_id: str, assign_keys: Callable[..., DataFrame]
    ) -> None:
        warehouse = self.warehouse
        if warehouse.delivered(self.table, batch_id) is not None:
            return
        sales = warehouse.read(self.table)
        with scratch_scope(warehouse.spark):
            _, changes = side_by_side(
                warehouse.spark,
                lambda: quarantine_invalid_messages(
                    warehouse, self.quarantine, messages, batch_id
                ),
                lambda: materialize(self._new_winners(messages, sales)),
            )
            if changes.isEmpty():
                return
            keyed_changes = assign_keys(changes, sales).selectExpr(
                "IF(record_status = 'D', coalesce(db_id, former_id), db_id) AS db_id",
                *PRICE_FILE.columns,
                "update_id",
                "published_at AS _published_at",
                f"record_status = 'D' AS {DELETED}",
            )
            warehouse.upsert(self.table, keyed_changes, [IDENTIFIER], batch_id)

    def _new_winners(self, messages: DataFrame, sales: DataFrame) -> DataFrame:
        """Return each sale's latest message if newer than the last applied, with current and former keys."""
        identifiers = broadcast_if_few(messages.select(IDENTIFIER))
        sales_by_id = splittable_join(sales, identifiers, [IDENTIFIER], "semi").groupBy(
            IDENTIFIER
        )
        change_log = self.warehouse.changes(self.table)
        if change_log is None:
            change_log = empty_table(self.warehouse.spark, _CHANGE_LOG_SCHEMA)
        last_applied = F.max(
            struct(VERSION, "_published_at", "update_id", "db_id")
        ).alias("last")
        changes_by_id = splittable_join(
            change_log, identifiers, [IDENTIFIER], "semi"
        ).groupBy(IDENTIFIER)
        is_newer = "(published_at, update_id) > (last._published_at AS published_at, last.update_id)"
        return (
            latest_messages(messages)
            .join(changes_by_id.agg(last_applied), IDENTIFIER, "left")
            .filter(f"last IS NULL OR {is_newer}")
            .join(sales_by_id.agg(F.min("db_id").alias("db_id")), IDENTIFIER, "left")
            .withColumn("former_id", col("last.db_id"))
            .drop("last")
        )
