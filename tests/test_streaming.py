"""Test that streaming results match batch results regardless of micro-batch boundaries or failures."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from geovalue.plans.updates.ledger import SalesLedger
from geovalue.registry import STREAMS
from geovalue.sources.tables import Tables, read_stream
from geovalue.sources.warehouse import Warehouse
from geovalue.streaming.register import upsert_sales
from geovalue.streaming.sink import Sink
from tests.support.compare import assert_tables_equal, sql_result
from tests.support.odd_tables import (
    CENTRE,
    START_OF_2021,
    TABLES,
    to_arrow_table,
    make_update_message,
    make_request,
)


def write_table_slice(
    input_dir: Path, table_name: str, slice_index: int, num_slices: int
) -> None:
    """Write one slice of a table as a Parquet file, with an mtime a year before the previous slice's."""
    rows = TABLES[table_name]
    path = input_dir / f"{table_name}.parquet" / f"{slice_index}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    start, stop = (
        len(rows) * index // num_slices for index in (slice_index, slice_index + 1)
    )
    pq.write_table(to_arrow_table(table_name, rows[start:stop]), path)
    os.utime(path, (0, 1.6e9 - slice_index * 3.2e7))


@contextmanager
def failing_after_the_write(monkeypatch) -> Iterator[None]:
    """Inject a failure after a micro-batch is written but before it is committed to the checkpoint."""
    original_run = Sink.run

    def run_and_fail(sink, stream_df, write_batch, *mode):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("power cut")

        original_run(sink, stream_df, write_and_fail, *mode)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Sink, "run", run_and_fail)
        yield


def test_streamed_lines_are_stored_or_quarantined_exactly_once(
    spark, warehouse, odd_dir
):
    for _ in range(2):
        stored_df = STREAMS["stream_price_file_ingest"](
            spark, odd_dir, Sink(warehouse, "sales")
        )
    processed_df = stored_df.select("line_id").union(
        warehouse.read_batches("sales_rejects").select("line_id")
    )
    ignored_files = ("pp-2020-1.csv.bak", "pp-2020-3.csv", "../pp-2020-1.csv")
    expected_lines = [
        line
        for line in TABLES["price_file_lines"]
        if line["file_name"] not in ignored_files
    ]
    assert_tables_equal(processed_df.toArrow(), expected_lines)


def test_upsert_batches_are_visible_immediately_without_table_rewrite(
    spark, odd_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}"
    )
    initial_df = warehouse.replace("sales", Tables(spark, odd_dir).sales)
    for slice_index in range(3):
        write_table_slice(tmp_path, "sale_updates", slice_index, 3)
    original_follow = SalesLedger.follow
    updated_row_counts = []

    def follow_and_verify(ledger, batch_df, delivery):
        original_follow(ledger, batch_df, delivery)
        catalog_df = spark.table(f"{warehouse.database}.sales")
        updated_row_counts.append(catalog_df.filter("update_id IS NOT NULL").count())
        assert set(initial_df.inputFiles()) < set(warehouse.read("sales").inputFiles())
        assert warehouse.delivered("sales", delivery).count() <= batch_df.count()

    monkeypatch.setattr(SalesLedger, "follow", follow_and_verify)
    updates_stream = read_stream(
        spark, f"{tmp_path}/sale_updates.parquet", "sale_updates", 1
    )
    for _ in range(2):
        result_df = upsert_sales(
            updates_stream, Sink(warehouse, "sales", compact_after=4)
        )
        assert_tables_equal(
            result_df.toArrow(), sql_result("stream_sale_upsert", odd_dir)
        )
        assert warehouse.version("sales") == 6
    assert 0 < updated_row_counts[0] < updated_row_counts[1] < updated_row_counts[2]


def add_file(
    input_dir: Path, table_name: str, file_stem: str, rows: list[dict]
) -> None:
    (input_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        input_dir / f"{table_name}.parquet" / f"{file_stem}.parquet",
    )


def test_monthly_prices_write_only_changed_groups(spark, warehouse, tmp_path):
    late_updates = [{"update_id": -1} | make_update_message("{LATE}", "A", 1)]
    for file_stem, rows in ("all", TABLES["sale_updates"]), ("late", late_updates):
        add_file(tmp_path, "sale_updates", file_stem, rows)
        prices_df = STREAMS["stream_monthly_prices"](
            spark, str(tmp_path), Sink(warehouse, "prices")
        )
    assert (
        warehouse.delivered("prices", "batch_1").count() == 1 and prices_df.count() > 20
    )


def test_alerts_deduplicate_stored_rows_and_prune_period_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    def make_request_and_update(key: int, hours: int) -> tuple[dict, dict]:
        request = make_request(
            *CENTRE, at=START_OF_2021 + dt.timedelta(hours=hours)
        ) | {"request_id": key}
        return request, make_update_message("{X}", "A", hours) | {"update_id": key}

    original_read = Warehouse.read_partitions
    files_read = []

    def read_and_record_files(*args, **kwargs):
        df = original_read(*args, **kwargs)
        files_read.extend([] if df is None else df.inputFiles())
        return df

    monkeypatch.setattr(Warehouse, "read_partitions", read_and_record_files)
    add_file(tmp_path, "postcodes", "all", TABLES["postcodes"])
    batches = [
        make_request_and_update(1, 0),
        make_request_and_update(2, 50_000),
        make_request_and_update(3, 1440),
    ], [make_request_and_update(1, 0), make_request_and_update(4, 720)]
    for batch_id, batch in enumerate(batches):
        for table_name, rows in zip(
            ("valuation_requests", "sale_updates"), zip(*batch)
        ):
            add_file(tmp_path, table_name, str(batch_id), list(rows))
        sink = Sink(warehouse, "alerts")
        alerts_df = STREAMS["stream_comparable_alerts"](spark, str(tmp_path), sink)
    pairs = sorted(alerts_df.select("request_id", "update_id").collect())
    assert pairs == [(1, 1), (1, 4), (2, 2), (3, 3), (4, 3), (4, 4)]
    for side in "requests", "sales":
        files = Path(warehouse.folder(f"alerts_{side}")).rglob("*.parquet")
        assert sum(pq.read_metadata(file).num_rows for file in files) == 4
    assert set(re.findall(r"period=(\d+)", " ".join(files_read))) == {"620", "622"}
