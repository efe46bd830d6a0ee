"""Curate sales for modelling: deduplicate transactions, geocode them and remove price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from geovalue.functions.projection import is_valid_position
from geovalue.operators.skew import as_lookup, broadcast_if_few, splittable_join
from geovalue.plans.loading.lines import quarantine_table_name
from geovalue.plans.market.levels import find_price_outliers
from geovalue.plans.quality.matching import find_postcode_repairs
from geovalue.scratch import materialize, scratch_scope, side_by_side
from geovalue.sources.layout import SALES_LAYOUT
from geovalue.sources.schemas import IDENTIFIER, LOCATION_COLUMNS
from geovalue.sources.warehouse import Warehouse

CURATED_TABLE = "curated_sales"
_OUTCOME_EXPR = """CASE WHEN superseded THEN 'superseded'
                   WHEN listing IS NULL THEN 'unlocated'
                   WHEN direction IS NOT NULL THEN 'outlier'
                   ELSE 'kept' END AS outcome"""


def _find_superseded_sales(sales: DataFrame) -> DataFrame:
    """Find rows superseded by another row of the same transaction.

    Change records take precedence, then the highest `db_id`. Identifiers are long and rarely
    duplicated, so they are compared only for rows with duplicate hashes.
    """
    hashed = sales.filter(col(IDENTIFIER) != "").select(
        "db_id", IDENTIFIER, "record_status", xxhash64(IDENTIFIER).alias("digest")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("digest").count().filter("count > 1").drop("count")
    )
    candidates = materialize(
        splittable_join(hashed, broadcast_if_few(duplicate_hashes), ["digest"], "semi")
    )
    best_id = expr("max(struct(record_status = 'C', db_id)).db_id AS best")
    with_best_id = splittable_join(
        candidates, candidates.groupBy(IDENTIFIER).agg(best_id), [IDENTIFIER]
    )
    return with_best_id.filter("db_id != best").selectExpr(
        "db_id", "true AS superseded"
    )


def with_outcomes(sales: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Return one row per sale with its repaired postcode, latest valid location and `outcome`.

    The three checks each read a few columns and flag few sales. Their results are materialized so
    that Spark knows their size and can join them without shuffling the full sales rows.
    """
    latest_listing = F.max(
        struct(col("db_id").alias("postcode_id"), *LOCATION_COLUMNS)
    ).alias("listing")
    valid_postcodes = postcodes.filter(
        f"{is_valid_position()} AND (latitude != 0 OR longitude != 0)"
    )
    repaired = find_postcode_repairs(sales, postcodes).filter(
        "repaired_postcode IS NOT NULL"
    )
    listings, *check_results = side_by_side(
        sales.sparkSession,
        lambda: materialize(valid_postcodes.groupBy("postcode").agg(latest_listing)),
        lambda: materialize(repaired.select("db_id", "repaired_postcode")),
        lambda: materialize(_find_superseded_sales(sales)),
        lambda: materialize(find_price_outliers(sales).select("db_id", "direction")),
    )
    flagged = sales
    for check_result in check_results:
        flagged = flagged.join(broadcast_if_few(check_result), "db_id", "left")
    flagged = flagged.withColumn("postcode", coalesce("repaired_postcode", "postcode"))
    geocoded = splittable_join(flagged, as_lookup(listings), ["postcode"], "left")
    return geocoded.selectExpr(*sales.columns, "listing.*", _OUTCOME_EXPR)


def curate_register(
    warehouse: Warehouse,
    sales: DataFrame,
    postcodes: DataFrame,
    table: str = CURATED_TABLE,
) -> DataFrame:
    """Write valid sales to `table`, quarantine the rest, and return the union of both tables."""
    with scratch_scope(warehouse.spark):
        classified = materialize(with_outcomes(sales, postcodes), compact=True)
        quarantined = warehouse.replace(
            quarantine_table_name(table), classified.filter("outcome != 'kept'")
        )
        curated = classified.filter("outcome = 'kept'").drop("outcome")
        curated = warehouse.replace(table, curated, SALES_LAYOUT)
    return curated.withColumn("outcome", lit("kept")).unionByName(quarantined)
