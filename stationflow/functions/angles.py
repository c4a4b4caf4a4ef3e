"""Circular statistics in degrees. For example, 350 and 10 differ by 20 and have a mean of 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Threshold below which two angles are treated as equal and a mean vector has no defined direction.
TOLERANCE = 1e-6


def normalize_angle(angle: Column) -> Column:
    """Wrap an angle to the range [0, 360)."""
    wrapped = F.pmod(angle, F.lit(360.0))
    return F.when(wrapped >= 360 - TOLERANCE, 0.0).otherwise(F.abs(wrapped))


def circular_mean(angle: Column) -> Column:
    """Return the circular mean of the values in [0, 360], or null if their unit vectors cancel."""
    valid_radians = F.radians(F.when(angle.between(0, 360), angle))
    mean_sin = F.avg(F.sin(valid_radians))
    mean_cos = F.avg(F.cos(valid_radians))
    return F.when(
        F.hypot(mean_sin, mean_cos) >= TOLERANCE,
        normalize_angle(F.degrees(F.atan2(mean_sin, mean_cos))),
    )


def angle_difference_sql(start: str, end: str) -> str:
    """Build SQL for the signed angle from ``start`` to ``end``. Opposite directions give +180."""
    clockwise = f"pmod({end} - {start}, 360)"
    return f"({clockwise} - if({clockwise} > {180 + TOLERANCE}D, 360, 0))"
