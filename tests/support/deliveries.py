"""Helpers to write the edge-case line tables as CSV files and build the expected load results."""

from __future__ import annotations

from operator import itemgetter
from pathlib import Path

import pyarrow as pa

from tests.support.compare import sql_result
from tests.support.odd_tables import TABLES


def _append_lines(table_name: str, output_dir: Path) -> None:
    output_dir.mkdir()
    for line in sorted(TABLES[table_name], key=itemgetter("line_id")):
        file_name = line.get("file_name", "postcodes.csv")
        if "/" not in file_name:
            with open(
                output_dir / file_name, "a", encoding="utf-8", newline=""
            ) as file:
                file.write(line["line_text"] + "\n")


def write_price_files(base_dir: Path) -> str:
    _append_lines("price_file_lines", base_dir / "price files")
    return str(base_dir / "price files")


def write_postcode_file(base_dir: Path) -> str:
    _append_lines("postcode_file_lines", base_dir / "release")
    return str(base_dir / "release" / "postcodes.csv")


def expected_loaded_sales(data_dir: str) -> pa.Table:
    return sql_result("keyed_sales", data_dir).drop_columns(["line_id", "file_name"])


def expected_loaded_postcodes(data_dir: str) -> pa.Table:
    postcodes = sql_result("accepted_postcodes", data_dir).sort_by("line_id")
    return postcodes.set_column(0, "db_id", pa.array(range(1, postcodes.num_rows + 1)))
