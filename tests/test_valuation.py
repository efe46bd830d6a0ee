"""Test the main valuation's folds and models, and their invariance to irrelevant inputs."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest
from geovalue.settings import FitConfig, SearchConfig

KEY_COLUMNS = ["request_id", "db_id", "postcode_id"]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (SearchConfig, {"box_width": 0}),
        (SearchConfig, {"days_before": 5, "days_after": -6}),
        (SearchConfig, {"poi_scope": "near"}),
        (FitConfig, {"alpha": 0}),
        (FitConfig, {"train_share": 1.5}),
    ],
)
def test_rejects_invalid_config(kind, values):
    with pytest.raises(ValueError):
        kind(**values)
