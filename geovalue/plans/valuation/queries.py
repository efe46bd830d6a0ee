"""Valuation queries over the tables in a data folder."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from geovalue.plans.valuation import appraisal, diagnostics, variants
from geovalue.settings import SearchConfig
from geovalue.sources.tables import Tables

_COMPARABLE_KEYS = ("request_id", "db_id", "postcode_id")
_COEFFICIENT_COLUMNS = ("b_lat", "b_lon", "b_poi", "b_days", "b_one")
