"""Configuration for the comparable sales search and for model fitting and evaluation."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

# Tag keys that make a map feature a point of interest (POI). The plural "buildings" is
# deliberate: the common key "building" would turn every house into a POI.
POI_KEYS = ("amenity", "buildings", "historic", "leisure", "shop", "tourism")

# Detached, semi-detached, terraced, flat and other.
PROPERTY_TYPES = ("D", "S", "T", "F", "O")

KM_PER_DEGREE = 111.0


@dataclass(frozen=True)
class SearchConfig:
    """Spatial and temporal search bounds for a request's comparables and POIs.

    The bounding box is centred on the request and measured in degrees. The date window is
    inclusive; a negative `days_after` ends it before the valuation date. A `poi_scope` of "box"
    counts only POIs that intersect the request's box, while "all" counts every POI in the radius.
    """

    box_height: float = 0.1
    box_width: float = 0.1
    poi_radius_m: float = 1000.0
    poi_scope: Literal["box", "all"] = "box"
    min_poi_count: int = 1
    days_before: int = 182
    days_after: int = 182

    def __post_init__(self) -> None:
        if not (self.box_height > 0 and self.box_width > 0 and self.poi_radius_m > 0):
            raise ValueError("The box sides and the POI radius must be positive.")
        if self.poi_scope not in ("box", "all"):
            raise ValueError('The POI scope must be "box" or "all".')
        if self.window_days < 1:
            raise ValueError("The date window must not end before it starts.")

    @property
    def padding(self) -> float:
        """Margin around the bounding box for comparables: the POI radius in approximate degrees."""
        return self.poi_radius_m / 1000 / KM_PER_DEGREE

    @property
    def latitude_reach(self) -> float:
        return self.box_height / 2 + self.padding

    @property
    def longitude_reach(self) -> float:
        return self.box_width / 2 + self.padding

    @property
    def window_days(self) -> int:
        return self.days_before + self.days_after + 1


@dataclass(frozen=True)
class FitConfig:
    """Ridge penalty, train/test split and confidence thresholds for a valuation."""

    alpha: float = 0.01
    train_share: float = 0.8
    seed: int = 42
    min_comparables: int = 50
    max_nrmse: float = 0.5

    def __post_init__(self) -> None:
        if not self.alpha > 0:
            raise ValueError(
                "alpha must be positive, or few comparables have no unique fit."
            )
        if not 0 < self.train_share <= 1:
            raise ValueError("train_share must be above 0 and at most 1.")
