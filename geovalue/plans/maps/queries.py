"""Street network and map jobs that read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from geovalue.plans.maps.walking import walking_poi_counts
from geovalue.plans.places.features import select_pois
from geovalue.settings import SearchConfig
from geovalue.sources.tables import Tables


def street_poi_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the point POIs within a 1 km walk of each postcode listing."""
    tables = Tables(spark, data_dir)
    pois = select_pois(tables.features)
    return walking_poi_counts(tables.postcodes, pois, tables.segments, tables.nodes)
