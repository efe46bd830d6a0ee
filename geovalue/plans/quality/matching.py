"""Audit the exact postcode join for matched, dropped and duplicated sales."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from geovalue.functions.projection import is_valid_position
from geovalue.operators.coordinates import with_metres
from geovalue.operators.diameter import compute_diameters
from geovalue.operators.skew import splittable_join
from geovalue.plans.comparables.geocoding import postcode_positions
from geovalue.scratch import materialize

OUTCOMES = ("empty", "unknown", "ambiguous", "unlocated", "located")
# Remove spaces and uppercase ASCII letters only; `upper` would also change non-ASCII letters.
_NORMALISED_POSTCODE = (
    f"translate(postcode, '{ascii_lowercase} ', '{ascii_uppercase}') AS plain"
)


def coverage(sales: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Count sales per county and year for each postcode match outcome in `OUTCOMES`."""
    postcode_stats = (
        postcode_positions(postcodes)
        .groupBy("postcode")
        .agg(
            expr("count(*) AS positions"),
            expr(
                f"bool_and({is_valid_position()} AND (latitude != 0 OR longitude != 0)) AS placed"
            ),
        )
    )
    outcome_expr = """CASE WHEN postcode = '' THEN 'empty'
                      WHEN positions IS NULL THEN 'unknown'
                      WHEN positions > 1 THEN 'ambiguous'
                      WHEN NOT placed THEN 'unlocated'
                      ELSE 'located' END"""
    return (
        splittable_join(sales, postcode_stats, ["postcode"], "left")
        .selectExpr(
            "county",
            "year(date_of_transfer) AS sale_year",
            f"{outcome_expr} AS outcome",
        )
        .groupBy("county", "sale_year")
        .agg(
            expr("count(*) AS sale_count"),
            *(
                expr(f"count_if(outcome = '{name}') AS {name}_count")
                for name in OUTCOMES
            ),
        )
    )


def find_postcode_repairs(sales: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Return unmatched sales, with a repair if exactly one postcode matches ignoring case and spaces."""
    known_postcodes = postcodes.select("postcode").distinct()
    candidates = (
        known_postcodes.selectExpr("postcode", _NORMALISED_POSTCODE)
        .filter("plain != ''")
        .groupBy("plain")
        .agg(count("*").alias("candidates"), F.min("postcode").alias("spelling"))
    )
    unmatched = splittable_join(sales, known_postcodes, ["postcode"], "left_anti")
    unmatched = unmatched.selectExpr("db_id", "postcode", _NORMALISED_POSTCODE)
    return splittable_join(unmatched, candidates, ["plain"], "left").selectExpr(
        "db_id",
        "postcode",
        "coalesce(candidates, 0) AS candidate_count",
        "IF(candidates = 1, spelling, NULL) AS repaired_postcode",
    )


def find_postcode_conflicts(sales: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Report duplicate postcodes, how their records differ, and the extra rows they add to the join."""
    duplicates = postcodes.groupBy("postcode").count().filter("count > 1")
    entries = postcodes.select("postcode", "country", "latitude", "longitude")
    entries = materialize(
        splittable_join(entries, duplicates, ["postcode"], "left_semi")
    )
    conflict_stats = entries.groupBy("postcode").agg(
        count("*").alias("listing_count"),
        count_distinct("latitude", "longitude").alias("position_count"),
        count_distinct("country").alias("country_count"),
    )
    points = with_metres(postcode_positions(entries).filter(is_valid_position()))
    return (
        conflict_stats.join(compute_diameters(points, "postcode"), "postcode", "left")
        .join(sales.groupBy("postcode").count(), "postcode", "left")
        .selectExpr(
            *conflict_stats.columns,
            "coalesce(diameter, 0D) AS spread_m",
            "coalesce(count, 0) AS sale_count",
            "sale_count * (listing_count - 1) AS extra_rows",
        )
    )
