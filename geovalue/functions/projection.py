"""Project coordinates from EPSG:4326 (degrees) to EPSG:3035 (metres).

EPSG:3035 is the oblique ellipsoidal Lambert azimuthal equal-area projection. The formulas follow
Snyder, "Map Projections: A Working Manual" (USGS Professional Paper 1395), chapter 24.
The ellipsoid is first mapped to the authalic (equal-area) sphere, which is then projected.
"""

from __future__ import annotations

import math

from geovalue.functions.literals import double

# GRS80 ellipsoid parameters, and the projection centre and false origin of EPSG:3035.
SEMI_MAJOR_AXIS_M = 6378137.0
FLATTENING = 1 / 298.257222101
CENTRE_LATITUDE = 52.0
CENTRE_LONGITUDE = 10.0
FALSE_EASTING_M = 4321000.0
FALSE_NORTHING_M = 3210000.0

_E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(_E2)


def _authalic_q(sin_lat: float) -> float:
    """Compute a value proportional to the area between the equator and the given latitude."""
    return sin_lat / (1 - _E2 * sin_lat**2) + math.atanh(_E * sin_lat) / _E


_Q_POLE = _authalic_q(1.0)
_CENTRE_LATITUDE_RAD = math.radians(CENTRE_LATITUDE)
_CENTRE_SINE = _authalic_q(math.sin(_CENTRE_LATITUDE_RAD)) / _Q_POLE
_CENTRE_COSINE = math.sqrt(1 - _CENTRE_SINE**2)
_AUTHALIC_RADIUS_M = SEMI_MAJOR_AXIS_M * math.sqrt((1 - _E2) * _Q_POLE / 2)
_PARALLEL_RADIUS_M = (
    SEMI_MAJOR_AXIS_M
    * math.cos(_CENTRE_LATITUDE_RAD)
    / math.sqrt(1 - _E2 * math.sin(_CENTRE_LATITUDE_RAD) ** 2)
)
_SCALE_FACTOR = _PARALLEL_RADIUS_M / (_AUTHALIC_RADIUS_M * _CENTRE_COSINE)


def is_valid_position(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Check that both coordinates are in range. Null and NaN are invalid."""
    return f"coalesce(abs({latitude}) <= 90 AND abs({longitude}) <= 180, false)"


def to_authalic_sphere(latitude: str, longitude: str) -> tuple[str, str]:
    """Return the sine of the authalic latitude and the longitude in radians east of the centre."""
    sin_lat = f"sin(radians({latitude}))"
    authalic_q = (
        f"{sin_lat} / (1 - {double(_E2)} * pow({sin_lat}, 2))"
        f" + atanh({double(_E)} * {sin_lat}) / {double(_E)}"
    )
    return (
        f"greatest(-1D, least(1D, ({authalic_q}) / {double(_Q_POLE)}))",
        f"radians({longitude} - {double(CENTRE_LONGITUDE)})",
    )


def project_to_plane(sin_lat: str, delta_lon: str) -> tuple[str, str]:
    """Convert the output of `to_authalic_sphere` to an easting and a northing."""
    cos_lat = f"sqrt(1 - {sin_lat} * {sin_lat})"
    sin_centre = double(_CENTRE_SINE)
    cos_centre = double(_CENTRE_COSINE)
    denominator = (
        f"1 + {sin_centre} * {sin_lat} + {cos_centre} * {cos_lat} * cos({delta_lon})"
    )
    # Clamp the denominator so the result stays finite at the antipode, where the projection is undefined.
    scale = f"sqrt(2 / greatest({denominator}, 1e-15D))"
    east = f"{cos_lat} * sin({delta_lon})"
    north = f"{cos_centre} * {sin_lat} - {sin_centre} * {cos_lat} * cos({delta_lon})"
    return (
        f"{double(FALSE_EASTING_M)} + {double(_AUTHALIC_RADIUS_M * _SCALE_FACTOR)} * {scale} * {east}",
        f"{double(FALSE_NORTHING_M)} + {double(_AUTHALIC_RADIUS_M / _SCALE_FACTOR)} * {scale} * ({north})",
    )


def project_paths(paths: str) -> str:
    """Project every vertex of an `array<array<struct<x, y>>>`, preserving its structure."""
    sin_lat, delta_lon = to_authalic_sphere("vertex.y", "vertex.x")
    x, y = project_to_plane("spot.sine", "spot.turn")
    sphere_points = (
        f"transform(path, vertex -> struct({sin_lat} AS sine, {delta_lon} AS turn))"
    )
    return f"transform({paths}, path -> transform({sphere_points}, spot -> struct({x} AS x, {y} AS y)))"
