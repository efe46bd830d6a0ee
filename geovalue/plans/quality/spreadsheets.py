"""Detect price files corrupted by spreadsheet software."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from geovalue.sources.schemas import PRICE_FILE
from geovalue.sources.text_files import split_lines

MAX_SPREADSHEET_ROWS = 1_048_576

# Maps each output count to the column a spreadsheet reformats and a regex for the corrupted value.
CORRUPTION_PATTERNS = {
    "exponent_prices": ("price", r"\A[0-9]+(\.[0-9]+)?E\+[0-9]+\z"),
    "slashed_dates": ("date_of_transfer", r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}"),
    "date_like_names": (
        "primary_addressable_object_name",
        r"\A[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)\z",
    ),
}


def detect_spreadsheet_corruption(
    lines: DataFrame, row_limit: int = MAX_SPREADSHEET_ROWS
) -> DataFrame:
    """Count reformatted values per file and flag files long enough to have been truncated."""
    return (
        split_lines(lines, PRICE_FILE.columns, PRICE_FILE.enclosure)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            (count("*") >= row_limit).alias("fills_sheet"),
            *(
                count_if(col(column).rlike(pattern)).alias(name)
                for name, (column, pattern) in CORRUPTION_PATTERNS.items()
            ),
        )
    )
