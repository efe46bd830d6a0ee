"""Projection and POI jobs that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geovalue.functions.tags import present_keys
from geovalue.plans.places import counts, features
from geovalue.plans.places.clusters import cluster_pois
from geovalue.plans.places.duplicates import find_duplicate_places
from geovalue.settings import POI_KEYS, SearchConfig
from geovalue.sources.tables import Tables


def _load_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.select_pois(Tables(spark, data_dir).features)


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.distinct_places(_load_pois(spark, data_dir))


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every vertex of every valid map feature to EPSG:3035 metres."""
    return features.projected_vertices(Tables(spark, data_dir).features)


def poi_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map features that are POIs, with their matching tag keys and names."""
    return _load_pois(spark, data_dir).selectExpr(
        "feature_id",
        "geom.kind",
        f"{present_keys('tags', POI_KEYS)} AS poi_keys",
        "tags['name'] AS poi_name",
    )


def map_tag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for every tag key, to help identify gaps in the list of POI keys."""
    return features.summarise_tags(Tables(spark, data_dir).features)


def poi_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster point POIs into connected components of neighbours at most 100 m apart."""
    return cluster_pois(_load_pois(spark, data_dir))


def poi_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate POIs, which inflate the POI counts."""
    return find_duplicate_places(_load_pois(spark, data_dir))
