"""Column statistics that show how missing values are encoded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StringType

from geovalue.functions.literals import string, string_literals


def _count_where(condition: str, alias: str) -> Column:
    return expr(f"sum(IF({condition}, count, 0)) AS {alias}")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return null, empty, padded, zero and distinct counts and the maximum length per column.

    All statistics come from a single value histogram, so the table is scanned and shuffled once.
    """

    def column_has_type(data_type: type) -> str:
        flags = ", ".join(
            str(isinstance(field.dataType, data_type)) for field in df.schema
        )
        return f"array({flags})[ordinal]"

    values = ", ".join(f"string(`{column}`)" for column in df.columns)
    histogram = (
        df.selectExpr(f"posexplode(array({values})) AS (ordinal, value)")
        .groupBy("ordinal", "value")
        .count()
    )
    # Placeholder rows ensure every column appears in the result even if the table is empty.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS ordinal", "string(NULL) AS value", "0L AS count"
    )
    is_string = column_has_type(StringType)
    is_numeric = column_has_type(NumericType)
    profiles = (
        histogram.unionByName(placeholders)
        .groupBy("ordinal")
        .agg(
            expr("sum(count) AS row_count"),
            _count_where("value IS NULL", "null_count"),
            _count_where("value = ''", "empty_count"),
            _count_where(
                "startswith(value, ' ') OR endswith(value, ' ')", "padded_count"
            ),
            _count_where(
                f"{is_numeric} AND try_cast(value AS double) = 0", "zero_count"
            ),
            expr("count(value) AS distinct_count"),
            expr(f"max(IF({is_string}, length(value), NULL)) AS max_length"),
        )
    )
    return profiles.selectExpr(
        f"{string(table_name)} AS table_name",
        f"array({string_literals(df.columns)})[ordinal] AS column_name",
        "* EXCEPT (ordinal)",
    )
