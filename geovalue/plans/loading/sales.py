"""Load yearly price files into the sales table."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from geovalue.filesystem import ManagedFolder, glob_paths
from geovalue.functions.literals import string, string_literals
from geovalue.plans.loading.lines import (
    quarantine_table_name,
    validate_lines,
    with_position_in_file,
)
from geovalue.scratch import scratch_scope, side_by_side
from geovalue.sources.layout import SALES_LAYOUT
from geovalue.sources.schemas import PRICE_FILE
from geovalue.sources.text_files import ParsedFiles, parse_files, parsed_file_names
from geovalue.sources.warehouse import Warehouse, fingerprint

SALES_TABLE = "property_sales"


def price_file_names(first_year: int = 1995, last_year: int = 2020) -> tuple[str, ...]:
    """Return the price file names in load order: two per year, latest year first."""
    years = range(last_year, first_year - 1, -1)
    return tuple(f"pp-{year}-{part}.csv" for year in years for part in (1, 2))


PRICE_FILES = price_file_names()


def _staging_table_name(table: str) -> str:
    return f"{table}_staged"


def _report_table_name(table: str) -> str:
    return f"{table}_files"


def _stage_files(
    warehouse: Warehouse,
    folder: str,
    staging_table: str,
    files: Sequence[str],
    files_per_step: int,
    on_step: Callable[[Sequence[str]], None] | None,
) -> list[ManagedFolder]:
    """Parse and stage the files that are not yet staged, and return the new batch folders."""
    spark = warehouse.spark
    paths = {path.rsplit("/", 1)[1]: path for path in glob_paths(spark, folder, "*")}
    staged = set()
    if warehouse.has_batches(staging_table):
        staged = parsed_file_names(warehouse.read_batches(staging_table), files)
    if not paths and not staged:
        raise FileNotFoundError(f"The folder {folder} is missing or empty.")

    pending = [name for name in files if name in paths and name not in staged]
    steps = [
        pending[i : i + files_per_step] for i in range(0, len(pending), files_per_step)
    ]
    if not steps and not staged:
        # Stage an empty batch so the table is still created when no expected file is present.
        steps = [[]]
    batches = []
    for step_files in steps:
        parsed = parse_files(spark, [paths[name] for name in step_files], PRICE_FILE)
        batches.append(warehouse.add_batch(staging_table, uuid.uuid4().hex, parsed))
        if on_step:
            on_step(step_files)
    return batches


def _file_counts(block_stats: DataFrame, files: Sequence[str]) -> DataFrame:
    expected_files = block_stats.sparkSession.sql(
        f"SELECT explode(array({string_literals(files)})) AS file_name"
    )
    loaded_filter = "FILTER (WHERE loaded_rows > 0)"
    return (
        block_stats.unionByName(expected_files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            expr("coalesce(sum(line_count), 0) AS line_count"),
            expr("coalesce(sum(loaded_rows), 0) AS loaded_rows"),
            expr("coalesce(sum(line_count - loaded_rows), 0) AS rejected_rows"),
            expr("coalesce(sum(price_total), 0) AS price_total"),
            expr(f"min(last_db_id - loaded_rows + 1) {loaded_filter} AS first_db_id"),
            expr(f"max(last_db_id) {loaded_filter} AS last_db_id"),
        )
    )


def load_sales(
    warehouse: Warehouse,
    folder: str,
    table: str = SALES_TABLE,
    files: Sequence[str] = PRICE_FILES,
    files_per_step: int = 26,
    on_step: Callable[[Sequence[str]], None] | None = None,
) -> DataFrame:
    """Load the price files in `folder` into `table` if it does not exist, and return the table.

    Files are parsed in batches of `files_per_step`, and `on_step` is called with the file names
    after each batch is staged. An interrupted run creates no table, and the next run resumes after
    the last staged batch. Surrogate keys are assigned at the end, so restarts do not affect them.
    Rows are shuffled once, into the table's layout. A successful run deletes the batches it staged.
    """
    staging_table = _staging_table_name(table)
    created_batches = []

    def build_table() -> DataFrame:
        created_batches.extend(
            _stage_files(
                warehouse, folder, staging_table, files, files_per_step, on_step
            )
        )
        price_total = expr("sum(price) FILTER (WHERE reason IS NULL) AS price_total")
        parsed = ParsedFiles(warehouse.read_batches(staging_table), files, price_total)
        side_by_side(
            warehouse.spark,
            lambda: warehouse.replace(quarantine_table_name(table), parsed.rejects()),
            lambda: warehouse.replace(
                _report_table_name(table), _file_counts(parsed.blocks, files)
            ),
        )
        return parsed.rows(PRICE_FILE)

    with scratch_scope(warehouse.spark):
        sales = warehouse.ensure(table, build_table, SALES_LAYOUT)
    for batch in created_batches:
        batch.remove()
    return sales


def load_report(warehouse: Warehouse, table: str = SALES_TABLE) -> DataFrame:
    """Return the `load_sales` report: line, row and reject counts and key range per expected file."""
    return warehouse.read(_report_table_name(table))


def assign_sale_keys(
    rows: DataFrame, first_key: int, files: Sequence[str] = PRICE_FILES
) -> DataFrame:
    """Assign consecutive surrogate keys to parsed rows, ordered by file and then by `line_id`."""
    row_counts = dict(rows.groupBy("file_name").count().collect())
    start_keys = accumulate(
        (row_counts.get(name, 0) for name in files), initial=first_key
    )
    map_entries = ", ".join(
        f"{string(name)}, {start_key}L" for name, start_key in zip(files, start_keys)
    )
    return with_position_in_file(rows).selectExpr(
        f"map({map_entries})[file_name] + position AS db_id", *PRICE_FILE.columns
    )


def append_sales(
    warehouse: Warehouse,
    lines: DataFrame,
    table: str = SALES_TABLE,
    files: Sequence[str] = PRICE_FILES,
    delivery: str = "",
) -> DataFrame:
    """Atomically append new lines, continuing the key sequence without rewriting existing rows.

    `delivery` is an idempotency key, so an interrupted run is safe to retry. It defaults to a
    fingerprint of the lines; pass a new value to append the same lines again. Returns the full
    table, with `is_new` flagging the rows of this delivery.
    """
    lines = lines.filter(f"file_name IN ({string_literals(files)})")
    delivery = delivery or fingerprint(lines)
    if warehouse.delivered(table, delivery) is None:
        with scratch_scope(warehouse.spark):
            max_key = warehouse.read(table).agg(F.max("db_id")).first()[0] or 0
            valid_rows = validate_lines(warehouse, lines, PRICE_FILE, table, delivery)
            warehouse.append(
                table,
                assign_sale_keys(valid_rows, max_key + 1, files),
                SALES_LAYOUT,
                delivery,
            )
    key_range = (
        warehouse.delivered(table, delivery).agg(F.min("db_id"), F.max("db_id")).first()
    )
    is_new = col("db_id").between(*key_range).eqNullSafe(True)
    return warehouse.read(table).withColumn("is_new", is_new)
