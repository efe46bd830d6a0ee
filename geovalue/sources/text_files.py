"""Read source text files and validate their lines against a file format.

Lines are represented as a DataFrame of `line_id`, `file_name` and `line_text`, so the same
validation applies to files, stored lines and streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, lit, when

from geovalue.filesystem import escape_glob
from geovalue.functions.delimited import split_line
from geovalue.operators.skew import broadcast_if_few
from geovalue.scratch import materialize
from geovalue.sources.fields import Field
from geovalue.sources.schemas import FileFormat
from geovalue.sources.tables import empty_table

_BLOCK_KEYS = ["path", "block"]


def _scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line with its path, block offset and a counter that increases within the block."""
    if not paths:
        return empty_table(
            spark, "path string, block bigint, counter bigint, line_text string"
        )
    return spark.read.text(
        [escape_glob(path) for path in paths], lineSep="\n"
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS counter",
        "value AS line_text",
    )


def file_names(paths: Sequence[str]) -> list[str]:
    return [path.rstrip("/").rsplit("/", 1)[-1] for path in paths]


def _summarise_blocks(
    lines: DataFrame, names: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per block with its `file_name` and `line_shift` (line number - counter)."""
    path_segments = "split(url_decode(replace(path, '+', '%2B')), '/')"
    basename = expr(f"element_at({path_segments}, -1)")
    parent_dir = expr(f"element_at({path_segments}, -2)")
    cumulative_window = Window.partitionBy("file_name").orderBy(*_BLOCK_KEYS)
    return (
        lines.groupBy(*_BLOCK_KEYS)
        .agg(
            count("*").alias("line_count"),
            F.max("counter").alias("last_counter"),
            *aggregates,
        )
        .withColumn(
            "file_name", when(basename.isin(*names), basename).otherwise(parent_dir)
        )
        .withColumn(
            "line_shift",
            F.sum("line_count").over(cumulative_window) - col("last_counter"),
        )
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the lines of uniquely named files; `line_id` is the line number within the file.

    A path may also be a folder of part files, which are treated as one file in name order. Large
    files are read in parallel. Line numbers are derived from the line counts of preceding blocks,
    so the lines are not shuffled as long as the per-block summary is small enough to broadcast.
    """
    lines = materialize(_scan_lines(spark, paths))
    blocks = broadcast_if_few(materialize(_summarise_blocks(lines, file_names(paths))))
    return lines.join(blocks, _BLOCK_KEYS).selectExpr(
        "counter + line_shift AS line_id", "file_name", "line_text"
    )


def parse_files(
    spark: SparkSession, paths: Sequence[str], file_format: FileFormat
) -> DataFrame:
    """Read and parse files in one pass. Materialize the result before using it in `ParsedFiles`."""
    # This second counter only increments when evaluated, so it counts just the accepted lines.
    row_counter_expr = (
        "IF(reason IS NULL, monotonically_increasing_id(), NULL) AS row_counter"
    )
    return parse_lines(_scan_lines(spark, paths), file_format).selectExpr(
        "*", row_counter_expr
    )


class ParsedFiles:
    """The materialized output of `parse_files`, with lines numbered as in `read_lines`.

    Accepted lines get a consecutive `db_id` starting at 1, file by file in the order of `names`.
    """

    def __init__(
        self, parsed: DataFrame, names: Sequence[str], *aggregates: Column
    ) -> None:
        blocks = _summarise_blocks(
            parsed,
            names,
            count("row_counter").alias("loaded_rows"),
            F.min("row_counter").alias("first_row"),
            F.max("row_counter").alias("last_row"),
            *aggregates,
        ).filter(col("file_name").isin(*names))
        cumulative_window = Window.orderBy(
            array_position(lit(list(names)), col("file_name")), *_BLOCK_KEYS
        )
        is_contiguous = "loaded_rows = 0 OR last_row - first_row + 1 = loaded_rows"
        key_offset_expr = f"IF({is_contiguous}, last_db_id - last_row, raise_error('Gaps in the row counter'))"
        numbered_blocks = blocks.withColumn(
            "last_db_id", F.sum("loaded_rows").over(cumulative_window)
        )
        self.blocks = materialize(
            numbered_blocks.withColumn("key_shift", expr(key_offset_expr))
        )
        block_offsets = self.blocks.select(
            *_BLOCK_KEYS, "file_name", "line_shift", "key_shift"
        )
        self._lines = parsed.join(broadcast_if_few(block_offsets), _BLOCK_KEYS)

    def rows(self, file_format: FileFormat) -> DataFrame:
        accepted = self._lines.filter("reason IS NULL")
        return accepted.selectExpr(
            "row_counter + key_shift AS db_id", *file_format.columns
        )

    def rejects(self) -> DataFrame:
        return self._lines.filter("reason IS NOT NULL").selectExpr(
            "counter + line_shift AS line_id", "file_name", "line_text", "reason"
        )


def parsed_file_names(parsed: DataFrame, names: Sequence[str]) -> set[str]:
    """Return the subset of `names` that have lines in the materialized output of `parse_files`."""
    distinct_names = _summarise_blocks(parsed, names).select("file_name").distinct()
    return {row.file_name for row in distinct_names.collect()}


def split_lines(
    lines: DataFrame, columns: Sequence[str], quote_char: str = ""
) -> DataFrame:
    """Split each line into string `columns` by position and add a `well_formed` flag."""
    fields = split_line("line_text", len(columns), quote_char)
    return lines.selectExpr("*", f"{fields} AS _fields").selectExpr(
        *lines.columns,
        "_fields IS NOT NULL AS well_formed",
        *(f"_fields[{index}] AS `{name}`" for index, name in enumerate(columns)),
    )


def _is_invalid_expr(field: Field, raw_column: str) -> str:
    is_null = f"{field.name} IS NULL"
    return f"{is_null} AND {raw_column} IS NOT NULL" if field.nullable else is_null


def parse_lines(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Parse each line into typed columns and add a rejection `reason`, null for valid lines.

    The reason is "format" or the name of the first field that fails validation. Materialize the
    result before filtering it, or the filter will split each line once per field.
    """
    raw_columns = {field: f"_raw_{field.name}" for field in file_format.fields}
    when_clauses = " ".join(
        f"WHEN {_is_invalid_expr(f, column)} THEN '{f.name}'"
        for f, column in raw_columns.items()
    )
    return (
        split_lines(lines, list(raw_columns.values()), file_format.enclosure)
        .selectExpr(
            "*",
            *(
                f"{field.parse(column)} AS {field.name}"
                for field, column in raw_columns.items()
            ),
        )
        .selectExpr(
            *lines.columns,
            *file_format.columns,
            f"CASE WHEN NOT well_formed THEN 'format' {when_clauses} END AS reason",
        )
        # Only quarantined lines need the original text.
        .withColumn("line_text", expr("IF(reason IS NULL, NULL, line_text)"))
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL").drop("line_text", "reason")


def rejected_lines(parsed: DataFrame, file_format: FileFormat) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").drop(*file_format.columns)
