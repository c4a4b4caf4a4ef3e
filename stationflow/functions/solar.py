"""Solar position in degrees, using Cooper's declination formula and the standard equation of time.

Timestamps are interpreted as standard time at the nearest multiple of 15 degrees longitude.
Atmospheric refraction is ignored. Results are accurate to about one degree.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_AXIAL_TILT = 23.45
_SPRING_EQUINOX_DAY = 81
_DEGREES_PER_HOUR = 15
_MINUTES_PER_DEGREE = 4


def declination(ts: Column) -> Column:
    """Return the solar declination for the timestamp's date."""
    return _AXIAL_TILT * F.sin(_seasonal_angle(ts))


def equation_of_time(ts: Column) -> Column:
    """Return apparent minus mean solar time, in minutes, for the timestamp's date."""
    day_angle = _seasonal_angle(ts)
    return (
        9.87 * F.sin(2 * day_angle) - 7.53 * F.cos(day_angle) - 1.5 * F.sin(day_angle)
    )


def hour_angle(ts: Column, longitude: Column) -> Column:
    """Return the solar hour angle, in degrees from local solar noon."""
    meridian = _DEGREES_PER_HOUR * F.floor(longitude / _DEGREES_PER_HOUR + 0.5)
    standard_time_angle = _DEGREES_PER_HOUR * (F.hour(ts) + F.minute(ts) / 60 - 12)
    return (
        standard_time_angle
        + (longitude - meridian)
        + equation_of_time(ts) / _MINUTES_PER_DEGREE
    )


def elevation(ts: Column, latitude: Column, longitude: Column) -> Column:
    """Return the solar elevation in [-90, 90], or null if the timestamp or location is missing."""
    lat_rad, decl_rad, hour_angle_rad = map(
        F.radians, (latitude, declination(ts), hour_angle(ts, longitude))
    )
    sine = F.sin(lat_rad) * F.sin(decl_rad) + F.cos(lat_rad) * F.cos(decl_rad) * F.cos(
        hour_angle_rad
    )
    # Clamp the sine, since rounding error can push it above 1 when the sun is at the zenith.
    elevation_deg = F.degrees(
        F.asin(F.greatest(F.least(sine, F.lit(1.0)), F.lit(-1.0)))
    )
    return F.when(
        ts.isNotNull() & (F.abs(latitude + longitude) < float("inf")), elevation_deg
    )


def _seasonal_angle(ts: Column) -> Column:
    return F.radians(360 * (F.dayofyear(ts) - _SPRING_EQUINOX_DAY) / 365)
