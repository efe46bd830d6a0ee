"""Test that merges into stored tables are order-independent and idempotent."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from geovalue.plans.loading.sales import append_sales
from geovalue.plans.updates.history import register_as_of, write_history
from geovalue.plans.updates.ledger import SalesLedger
from geovalue.plans.updates.messages import invalid_messages
from geovalue.plans.updates.releases import merge_release
from geovalue.sources.schemas import FILE_LINES_SCHEMA, IDENTIFIER
from geovalue.sources.tables import Tables
from geovalue.sources.warehouse import Warehouse
from tests.support import odd_tables as odd
from tests.support.compare import assert_tables_equal, sql_result


@pytest.fixture
def tables(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


@pytest.fixture
def ledger(warehouse, tables) -> SalesLedger:
    warehouse.replace("property_sales", tables.sales)
    return SalesLedger(warehouse)


def messages(spark, *rows: tuple[int, str, str]):
    """Build update messages from (update_id, identifier, status). The ID is also the publication hour."""
    records = [
        odd.make_update_message(identifier, status, update_id)
        | {"update_id": update_id}
        for update_id, identifier, status in rows
    ]
    return spark.createDataFrame(odd.to_arrow_table("sale_updates", records))


def append(ledger: SalesLedger, *identifiers: str) -> None:
    lines = (
        odd.make_price_line(transaction_unique_identifier=identifier)
        for identifier in identifiers
    )
    rows = [(line_id, "pp-2020-1.csv", line) for line_id, line in enumerate(lines)]
    append_sales(
        ledger.warehouse,
        ledger.warehouse.spark.createDataFrame(rows, FILE_LINES_SCHEMA),
    )


def keys(ledger: SalesLedger) -> list[tuple]:
    return ledger.sales().select("db_id", IDENTIFIER).orderBy("db_id").collect()


@pytest.fixture
def small_ledger(warehouse, tables) -> SalesLedger:
    warehouse.replace("property_sales", tables.sales.limit(0))
    append(SalesLedger(warehouse), "a", "b")
    return SalesLedger(warehouse)


def test_incremental_and_repeated_merges_match_single_merge(ledger, tables, odd_dir):
    ledger.merge(tables.updates.where("update_id < 300"))
    expected = sql_result("sale_updates_merge", odd_dir).drop_columns("db_id")
    merged = ledger.merge(tables.updates.where("update_id >= 300")).toArrow()
    assert_tables_equal(merged.drop_columns("db_id"), expected)
    assert len(merged["db_id"].drop_null().unique()) == merged.num_rows
    for replay_df in tables.updates, tables.updates.limit(0):
        assert_tables_equal(ledger.merge(replay_df).toArrow(), merged)
    assert ledger.warehouse.version(ledger.table) == 3


def test_merge_preserves_rows_appended_since_previous_merge(spark, small_ledger):
    small_ledger.merge(messages(spark, (5, "a", "C"), (6, "b", "D")))
    append(small_ledger, "c", "a")
    small_ledger.warehouse.compact(small_ledger.table)
    small_ledger.merge(messages(spark, (8, "d", "A"), (7, "b", "A"), (4, "a", "D")))
    assert keys(small_ledger) == [(1, "a"), (2, "c"), (3, "a"), (4, "b"), (5, "d")]


def test_streaming_upsert_restores_deleted_key_only_if_not_reassigned(
    spark, small_ledger
):
    small_ledger.follow(messages(spark, (1, "b", "D")), "first")
    append(small_ledger, "c")
    small_ledger.follow(messages(spark, (2, "a", "D")), "second")
    small_ledger.follow(messages(spark, (3, "a", "D")), "third")
    small_ledger.follow(messages(spark, (4, "a", "A"), (5, "b", "A")), "fourth")
    assert keys(small_ledger) == [(None, "b"), (1, "a"), (2, "c")]


def test_failed_merge_leaves_table_unchanged(ledger, tables, odd_dir, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "upsert", lambda *args: 1 / 0)
        ledger.merge(tables.updates)
    assert_tables_equal(
        ledger.warehouse.read(ledger.table).toArrow(), tables.sales.toArrow()
    )
    merged_df = ledger.merge(tables.updates.repartition(3))
    assert_tables_equal(merged_df.toArrow(), sql_result("sale_updates_merge", odd_dir))
    quarantined_df = ledger.warehouse.read_batches(ledger.quarantine)
    assert_tables_equal(
        quarantined_df.toArrow(), invalid_messages(tables.updates).toArrow()
    )


def test_invalid_messages_are_quarantined_with_reason(ledger, tables):
    ledger.merge(tables.updates.distinct())
    quarantined_df = ledger.warehouse.read_batches(ledger.quarantine)
    reason_counts = dict(quarantined_df.groupBy("reason").count().collect())
    assert reason_counts.pop("transaction_unique_identifier") == 2
    assert reason_counts.pop("record_status") == 3
    assert reason_counts == dict.fromkeys(tables.sales.columns[2:-1], 1)


def test_postcode_release_merge_is_idempotent(warehouse, tables):
    warehouse.replace("postcodes", tables.postcodes)
    first, second = (
        merge_release(warehouse, tables.postcode_lines).toArrow() for _ in range(2)
    )
    assert set(first["change_kind"].to_pylist()) == {
        "added",
        "absent",
        "moved",
        "changed",
        "same",
    }
    assert set(second["change_kind"].to_pylist()) == {"absent", "same"}
    assert len(first["db_id"].unique()) == first.num_rows
    assert_tables_equal(
        second.drop_columns("change_kind"), first.drop_columns("change_kind")
    )
    rejects = warehouse.read("postcodes_rejects").toArrow()
    assert_tables_equal(rejects, sql_result("postcode_rejects", tables.folder))


def test_register_as_of_returns_point_in_time_snapshot(spark, small_ledger):
    updates_df = messages(spark, (1, "a", "C"), (2, "b", "D"), (3, "b", "A"))
    history_df = write_history(small_ledger.warehouse, small_ledger.sales(), updates_df)

    def get_snapshot(hours: float) -> list[str]:
        rows = register_as_of(
            history_df, odd.START_OF_2021 + dt.timedelta(hours=hours)
        ).collect()
        return sorted(f"{row[IDENTIFIER]} {row.source}" for row in rows)

    assert get_snapshot(0.999) == ["a register", "b register"] and get_snapshot(1) == [
        "a message",
        "b register",
    ]
    assert get_snapshot(2) == ["a message"] and get_snapshot(3) == [
        "a message",
        "b message",
    ]
