"""Parsers for string fields in source files. Malformed input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.functions.values import finite

# Missing-value markers used by data loggers and spreadsheet exports.
MISSING_TOKENS = (
    "",
    "null",
    "NULL",
    "None",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
    "#N/A N/A",
)

# Stricter than a cast, which would also accept "1f", "0x1p3" and "Infinity".
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_YEAR = r"\A(?!0000)[0-9]{4}\z"
_HOUR = r"\A(?:[01][0-9]|2[0-3])\z"
_DIGITS = r"\A[0-9]+\z"


def get_field(fields: Column, position: Column | int) -> Column:
    """Return the trimmed field at a 1-based position, or null if it is out of range."""
    return F.trim(F.get(fields, position - 1))


def get_fields(fields: Column, positions: Column) -> Column:
    """Apply :func:`get_field` to each position in an array."""
    return F.transform(positions, lambda position: get_field(fields, position))


def is_missing(text: Column) -> Column:
    """Check whether a field is null, empty or a missing-value marker."""
    return F.array_contains(
        F.expr(f"array{MISSING_TOKENS}"), F.coalesce(text, F.lit(""))
    )


def to_number(text: Column) -> Column:
    """Parse a field as a double, returning null unless it is a finite decimal number."""
    return finite(_cast_matching(text, _DECIMAL, "double"))


def to_numbers(texts: Column) -> Column:
    """Convert each field in an array as :func:`to_number` does, parsing each only once."""
    return F.transform(
        F.transform(texts, lambda t: _cast_matching(t, _DECIMAL, "double")), finite
    )


def is_junk(text: Column) -> Column:
    """Check whether a field is malformed: neither a number nor a missing value."""
    return ~is_missing(text) & to_number(text).isNull()


def hour_of_hhmm(hhmm: Column) -> Column:
    """Extract the hour from an HHMM field: ``100``, ``0130`` and ``0100 UTC`` all return 1."""
    hour_digits = F.substring(F.lpad(hhmm, 4, "0"), 1, 2)
    return F.when(~is_missing(hhmm), _cast_matching(hour_digits, _HOUR, "int"))


def time_from_date_and_hhmm(day: Column, hhmm: Column) -> Column:
    """Build a timestamp from ``yyyy-MM-dd`` and HHMM fields, truncated to the hour."""
    midnight = _cast_matching(day, _DATE, "date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=hour_of_hhmm(hhmm))


def time_from_parts(
    year: Column, month: Column, day: Column, hour: Column, minute: Column
) -> Column:
    """Build a timestamp from five digit-only fields. The year must have four digits."""
    parsed_parts = [
        _cast_matching(part, _DIGITS, "int") for part in (month, day, hour, minute)
    ]
    return F.try_make_timestamp_ntz(
        _cast_matching(year, _YEAR, "int"), *parsed_parts, F.lit(0)
    )


def _cast_matching(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))
