"""Test that file ingestion accounts for every line, including after a failed run."""

from __future__ import annotations

import re
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geovalue.plans.loading import sales as sales_loading
from geovalue.plans.loading.lines import append_by_position
from geovalue.plans.loading.postcodes import load_postcodes
from geovalue.plans.loading.sales import (
    PRICE_FILES,
    append_sales,
    load_report,
    load_sales,
)
from geovalue.sources.tables import Tables
from geovalue.sources.text_files import read_lines, split_lines
from tests.support import deliveries
from tests.support.compare import assert_tables_equal, sql_frame, sql_result
from tests.support.fixtures import (
    SimulatedFailure,
    session_settings,
    run_with_failure_after_each_write,
)


def stop(*args) -> None:
    raise SimulatedFailure


def test_lines_are_numbered_in_file_order_across_splits_and_part_files(spark, tmp_path):
    lines = [f"line {number}\r" if number % 7 else "" for number in range(1, 3001)]
    (tmp_path / "a [1]+%.csv").write_bytes(
        "".join(f"{line}\n" for line in lines).encode()
    )
    (tmp_path / "b.csv").mkdir()
    (tmp_path / "b.csv" / "part-0").write_text("first\n")
    (tmp_path / "b.csv" / "part-1").write_text("second, the longest\nthird")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        lines_df = read_lines(
            spark, [str(tmp_path / name) for name in ("a [1]+%.csv", "b.csv")]
        )
    lines_by_file = {
        "a [1]+%.csv": lines,
        "b.csv": ["first", "second, the longest", "third"],
    }
    expected = [
        (n, name, line)
        for name in lines_by_file
        for n, line in enumerate(lines_by_file[name], start=1)
    ]
    assert sorted(lines_df.collect()) == sorted(expected)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    enclosure=st.sampled_from("\"'|^"),
    rows=st.lists(
        st.tuples(*[st.text("\"'|^,\\ aé\r", max_size=6)] * 3), min_size=30, max_size=60
    ),
)
def test_split_lines_round_trips_quoted_fields(spark, enclosure, rows):
    def quote_field(value: str) -> str:
        return enclosure + value.replace(enclosure, 2 * enclosure) + enclosure

    lines_df = spark.createDataFrame(
        [(",".join(map(quote_field, r)),) for r in rows], "line_text string"
    )
    assert split_lines(lines_df, "abc", enclosure).select(*"abc").collect() == rows


def test_append_by_position_preserves_existing_rows(spark, warehouse):
    for lines in ["1,'a,b'", "2", "3,a,b"], ["4,\\N", ",''"]:
        lines_df = spark.createDataFrame(
            [(line,) for line in lines], "line_text string"
        )
        result_df = append_by_position(
            warehouse, lines_df, "pairs", ["number", "text"], enclosure="'"
        )
    assert set(result_df.collect()) == {("1", "a,b"), ("4", None), ("", "")}


def test_failed_sales_load_resumes_without_rereading_files(
    warehouse, odd_dir, tmp_path, monkeypatch
):
    input_dir = deliveries.write_price_files(tmp_path)
    steps = []
    with pytest.raises(SimulatedFailure):
        load_sales(warehouse, input_dir, files_per_step=1, on_step=stop)
    assert not warehouse.exists("property_sales")

    sales_df = load_sales(warehouse, input_dir, files_per_step=2, on_step=steps.append)
    assert steps == [["pp-2020-2.csv", "pp-2007-2.csv"], ["pp-1995-1.csv"]]
    assert_tables_equal(sales_df.toArrow(), deliveries.expected_loaded_sales(odd_dir))

    expected_rejects = sql_frame("sales_rejects", odd_dir).query(
        "file_name in @PRICE_FILES"
    )
    quarantined_df = warehouse.read("property_sales_rejects").drop("line_id")
    assert_tables_equal(quarantined_df.toArrow(), expected_rejects)

    report = load_report(warehouse).toPandas()
    assert sorted(report.file_name) == sorted(PRICE_FILES)
    assert (report.line_count == report.loaded_rows + report.rejected_rows).all()
    assert (report.loaded_rows.sum(), report.rejected_rows.sum()) == (
        sales_df.count(),
        len(expected_rejects),
    )

    monkeypatch.setattr(sales_loading, "parse_files", stop)
    assert sorted(load_sales(warehouse, input_dir).inputFiles()) == sorted(
        sales_df.inputFiles()
    )


def test_load_sales_raises_on_missing_directory(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_sales(warehouse, str(tmp_path / "misspelt"))
    assert not warehouse.exists("property_sales")


def test_postcode_file_is_loaded_only_once(warehouse, odd_dir, tmp_path):
    postcodes_df = load_postcodes(warehouse, deliveries.write_postcode_file(tmp_path))
    assert_tables_equal(
        postcodes_df.toArrow(), deliveries.expected_loaded_postcodes(odd_dir)
    )
    quarantined_df = warehouse.read("postcodes_rejects").select("line_text", "reason")
    assert_tables_equal(
        quarantined_df.toArrow(), sql_frame("postcode_rejects", odd_dir)
    )
    assert sorted(load_postcodes(warehouse, "gone").inputFiles()) == sorted(
        postcodes_df.inputFiles()
    )


def test_line_numbering_does_not_shuffle_lines(
    spark, warehouse, tmp_path, written_plans
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        load_sales(warehouse, deliveries.write_price_files(tmp_path))
        load_postcodes(warehouse, deliveries.write_postcode_file(tmp_path))
    plans_with_lines = [
        plan for plan in written_plans if "line_text" in plan or "postcode#" in plan
    ]
    exchanges = re.findall(r"Arguments: (\w+artition\w*)", " ".join(plans_with_lines))
    assert exchanges == ["rangepartitioning"] * 2
    assert not warehouse.has_batches("property_sales_staged")


def test_surrogate_keys_are_contiguous_across_file_splits(
    spark, warehouse, odd_dir, tmp_path
):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        sales_df = load_sales(warehouse, deliveries.write_price_files(tmp_path))
    assert_tables_equal(sales_df.toArrow(), deliveries.expected_loaded_sales(odd_dir))


def test_failed_append_is_safe_to_retry(spark, warehouse, odd_dir):
    tables = Tables(spark, odd_dir)
    warehouse.replace("property_sales", tables.sales)
    run_append = partial(append_sales, warehouse, tables.price_lines)
    assert run_with_failure_after_each_write(run_append, warehouse.root) == 2
    expected = sql_result("sales_append_keys", odd_dir)
    assert_tables_equal(run_append().toArrow(), expected)
    expected_rejects = sql_frame("sales_rejects", odd_dir).query(
        "file_name in @PRICE_FILES"
    )
    assert_tables_equal(
        warehouse.read("property_sales_rejects").toArrow(), expected_rejects
    )
    assert run_append(delivery="again").where("NOT is_new").count() == expected.num_rows
