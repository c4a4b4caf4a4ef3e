"""Aggregate expressions for error metrics, percentages and linear regression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values with a range below this are treated as constant, so slope and correlation are undefined.
MIN_SPREAD = 1e-6


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or 0 if the ratio is undefined."""
    return F.coalesce(F.try_divide(100.0 * part, total), F.lit(0.0))


def mae(error: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(error))


def rmse(error: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(error * error))


def error_metrics(error: Column) -> list[Column]:
    """Return the ``mae`` and ``rmse`` aggregate columns."""
    return [mae(error).alias("mae"), rmse(error).alias("rmse")]


def error_summary(error: Column) -> list[Column]:
    """Return the ``bias``, ``mae`` and ``rmse`` aggregate columns."""
    return [F.avg(error).alias("bias"), *error_metrics(error)]


def positive_mean(value: Column) -> Column:
    """Average the positive values. For irradiance, this is the daytime reference for errors."""
    return F.avg(F.when(value > 0, value))


def slope(y: Column, x: Column) -> Column:
    """Return the OLS slope of ``y`` on ``x`` over complete pairs, or null if ``x`` is constant."""
    return F.when(_has_variation(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over complete pairs, or null if either column is constant."""
    pearson_r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(_has_variation(x) & _has_variation(y), pearson_r)


def _has_variation(value: Column) -> Column:
    return F.max(value) - F.min(value) >= MIN_SPREAD
