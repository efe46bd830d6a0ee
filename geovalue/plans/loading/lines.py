"""Shared steps for loading lines from text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geovalue.operators.ranking import rank_by_blocks
from geovalue.scratch import materialize
from geovalue.session import max_group_rows
from geovalue.sources.schemas import FileFormat
from geovalue.sources.text_files import (
    accepted_lines,
    parse_lines,
    rejected_lines,
    split_lines,
)
from geovalue.sources.warehouse import Warehouse, fingerprint


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds records rejected while loading `table`."""
    return f"{table}_rejects"


def validate_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    file_format: FileFormat,
    table: str,
    delivery_id: str = "",
) -> DataFrame:
    """Return valid lines as typed rows, and append invalid ones to the quarantine table.

    The append is idempotent per `delivery_id`, which defaults to a fingerprint of the lines.
    """
    parsed = materialize(parse_lines(lines, file_format))
    rejects = rejected_lines(parsed, file_format)
    warehouse.append(
        quarantine_table_name(table),
        rejects,
        delivery=delivery_id or fingerprint(lines),
    )
    return accepted_lines(parsed)


def with_position_in_file(df: DataFrame) -> DataFrame:
    """Add each row's zero-based `position` within its `file_name`, ordered by `line_id`."""
    blocks = df.selectExpr(
        "*", f"line_id DIV {max_group_rows(df.sparkSession)} AS _block"
    )
    ranked = rank_by_blocks(blocks, ["file_name"], ["_block"], ["line_id"])
    return ranked.drop("_block", "group_size")


def append_by_position(
    warehouse: Warehouse,
    lines: DataFrame,
    table: str,
    columns: Sequence[str],
    enclosure: str = "",
) -> DataFrame:
    """Append lines with one field per column to a table of string columns, and return the table."""
    parsed = materialize(split_lines(lines, columns, enclosure).drop("line_text"))
    return warehouse.append(table, parsed.filter("well_formed").drop("well_formed"))
