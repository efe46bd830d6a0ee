"""File layouts that enable data skipping on two columns using Parquet statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter


@dataclass(frozen=True)
class Layout:
    """A layout with files range-partitioned by `across_files` and sorted by `within_files`.

    A filter on the first column skips whole files, and one on the second skips most row groups
    and pages of every file. No helper column is added, so any plain filter benefits. The unique
    `key` lets a skewed value that is too large for one file span several.
    """

    across_files: str
    within_files: str
    key: str = "db_id"
    row_group_bytes: int = 16 << 20
    page_rows: int = 4096

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.repartitionByRange(self.across_files, self.key)
            .sortWithinPartitions(self.within_files, self.across_files)
            .write.option("parquet.block.size", self.row_group_bytes)
            .option("parquet.page.row.count.limit", self.page_rows)
        )


SALES_LAYOUT = Layout(across_files="date_of_transfer", within_files="postcode")
POSTCODE_LAYOUT = Layout(across_files="latitude", within_files="postcode")
