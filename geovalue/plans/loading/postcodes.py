"""Load the postcode file into the postcode table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geovalue.plans.loading.lines import quarantine_table_name
from geovalue.scratch import materialize, scratch_scope
from geovalue.sources.layout import POSTCODE_LAYOUT
from geovalue.sources.schemas import POSTCODE_FILE
from geovalue.sources.text_files import ParsedFiles, file_names, parse_files
from geovalue.sources.warehouse import Warehouse

POSTCODE_TABLE = "postcodes"


def load_postcodes(
    warehouse: Warehouse, path: str, table: str = POSTCODE_TABLE
) -> DataFrame:
    """Load the postcode file at `path` into `table` if it does not exist, and return the table.

    Surrogate keys follow line order. An interrupted run creates no table and is safe to retry.
    """

    def build_table() -> DataFrame:
        lines = materialize(parse_files(warehouse.spark, [path], POSTCODE_FILE))
        parsed = ParsedFiles(lines, file_names([path]))
        warehouse.replace(quarantine_table_name(table), parsed.rejects())
        return parsed.rows(POSTCODE_FILE)

    with scratch_scope(warehouse.spark):
        return warehouse.ensure(table, build_table, POSTCODE_LAYOUT)
