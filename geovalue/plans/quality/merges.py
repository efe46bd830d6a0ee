"""Audit deduplication to separate true duplicates from different homes with matching attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, xxhash64

from geovalue.operators.skew import splittable_join
from geovalue.sources.schemas import ADDRESS_COLUMNS, IDENTIFIER, SALE_FACT_COLUMNS


def audit_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return one row per group of sales with equal `SALE_FACT_COLUMNS`, with the `cause`.

    A cheap count by hash first filters out the vast majority of sales, which have no duplicate. The
    rest are grouped by their actual values, so hash collisions do not affect the result.
    """
    hashed = sales.withColumn("facts_hash", xxhash64(*SALE_FACT_COLUMNS))
    duplicate_hashes = hashed.groupBy("facts_hash").count().filter("count > 1")
    return (
        splittable_join(hashed, duplicate_hashes, ["facts_hash"], "left_semi")
        .groupBy(*SALE_FACT_COLUMNS)
        .agg(
            F.min("db_id").alias("kept_db_id"),
            count("*").alias("row_count"),
            count_distinct(IDENTIFIER).alias("identifier_count"),
            count_distinct(*ADDRESS_COLUMNS).alias("address_count"),
        )
        .filter("row_count > 1")
        .drop(*SALE_FACT_COLUMNS)
        .selectExpr(
            "*",
            """CASE WHEN identifier_count = 1 THEN 'same_transaction'
                    WHEN address_count = 1 THEN 'same_address'
                    ELSE 'different_homes' END AS cause""",
        )
    )
