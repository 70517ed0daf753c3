"""Geospatial distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_METRES = 6_371_000

# SQL templates for the unit-sphere coordinates of `{0}`, a struct with `latitude` and `longitude`.
UNIT_AXES = {
    "x": "cos(radians({0}.latitude)) * cos(radians({0}.longitude))",
    "y": "cos(radians({0}.latitude)) * sin(radians({0}.longitude))",
    "z": "sin(radians({0}.latitude))",
}

# SQL templates for the distance in metres from `{0}` to the equator, and to the nearer of the 0 and 90 meridian planes.
# On each axis, two positions differ by at most the distance between them, even across a pole or the antimeridian.
SURFACE_AXES = (
    f"{EARTH_RADIUS_METRES} * atan2({UNIT_AXES['z']}, abs(cos(radians({{0}}.latitude))))",
    f"{EARTH_RADIUS_METRES} * least(abs({UNIT_AXES['x']}), abs({UNIT_AXES['y']}))",
)


def distance_metres_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the haversine distance between two positions as a SQL string, so it can be saved with a model."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lon_term = f"cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    return (
        f"({2 * EARTH_RADIUS_METRES} * asin(sqrt(least({lat_term} + {lon_term}, 1D))))"
    )


def metres_between(a: str, b: str) -> Column:
    """Return the haversine distance between two `latitude`/`longitude` structs, or null if either is null."""
    distance_sql = distance_metres_sql(
        f"{a}.latitude", f"{a}.longitude", f"{b}.latitude", f"{b}.longitude"
    )
    return expr(f"if({a} IS NULL OR {b} IS NULL, NULL, {distance_sql})")


def no_signal_sql(latitude: str, longitude: str) -> str:
    """Return a SQL predicate for positions at or near (0, 0), which meters report when they have no GPS fix."""
    return f"(abs({latitude}) < 1 AND abs({longitude}) < 1)"
