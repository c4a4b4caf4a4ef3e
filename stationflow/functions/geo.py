"""Spherical Earth distances and a 3D grid with no discontinuities at the poles or antimeridian."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def cartesian_position() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to Earth-centred ``x``, ``y`` and ``z`` in km."""
    xy_radius_sql = f"{EARTH_RADIUS_KM}D * cos(radians(latitude))"
    return {
        "x": F.expr(f"{xy_radius_sql} * cos(radians(longitude))"),
        "y": F.expr(f"{xy_radius_sql} * sin(radians(longitude))"),
        "z": F.expr(f"{EARTH_RADIUS_KM}D * sin(radians(latitude))"),
    }


def grid_cell(cell_size_km: float) -> Column:
    """Return the 3D index of the grid cell containing the row's :func:`cartesian_position`."""
    return F.array(*(F.expr(f"floor({axis} / {cell_size_km!r}D)") for axis in AXES))


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length, both in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in km between two points given in degrees."""
    lat_term, lon_term = (
        F.sin(F.radians(delta) / 2) ** 2 for delta in (lat2 - lat1, lon2 - lon1)
    )
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
