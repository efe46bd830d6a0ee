"""End-to-end CLI tests, from source file ingestion to valuation."""

from __future__ import annotations

import pytest

from geovalue.cli import main
from geovalue.registry import QUERIES
from tests.support import deliveries
from tests.support.compare import assert_tables_equal, sql_result


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["run", "no_such_query", "--data", "."])


def test_load_merge_value_and_compact_end_to_end(warehouse, odd_dir, tmp_path, capsys):
    prices_dir = deliveries.write_price_files(tmp_path)
    postcodes_path = deliveries.write_postcode_file(tmp_path)

    def run_cli(command: str, *options: str) -> str:
        main([command, "--warehouse", warehouse.root, *options])
        return capsys.readouterr().out

    run_cli("load-sales", "--prices", prices_dir)
    run_cli("load-postcodes", "--postcodes", postcodes_path)
    run_cli("merge-updates", "--messages", f"{odd_dir}/sale_updates.parquet")
    count_before = warehouse.read("property_sales").count()
    run_cli("append-sales", "--prices", prices_dir, "--years", "2021", "2021")
    file_names = sql_result("accepted_sales", odd_dir)["file_name"].to_pylist()
    assert warehouse.read("property_sales").count() == count_before + file_names.count(
        "pp-2021-1.csv"
    )
    assert "same" in run_cli("merge-release", "--postcodes", postcodes_path)
    assert "reason" in run_cli("show", "--table", "property_sales_rejects")

    home_args = ("--home", "52.2", "-0.001", "2020-07-01", "F")
    feature_args = ("--features", f"{odd_dir}/map_features.parquet")
    assert "low_confidence" in run_cli(
        "value", *feature_args, *home_args, "--max-nrmse", "0"
    )

    before_compaction = warehouse.read("property_sales").toArrow()
    run_cli("compact", "--table", "property_sales", "--layout", "sales")
    assert_tables_equal(warehouse.read("property_sales").toArrow(), before_compaction)
