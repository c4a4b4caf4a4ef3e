"""Column expressions for replacing invalid numbers with null and checking rows for nulls."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.schemas import LOGGER_FAULT_SENTINEL


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def nullify_logger_fault(value: Column) -> Column:
    """Replace the data logger's fault sentinel with null."""
    return F.when(value != LOGGER_FAULT_SENTINEL, value)


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must not be null."""
    return reduce(operator.add, (condition.cast("int") for condition in conditions))
