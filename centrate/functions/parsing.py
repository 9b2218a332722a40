"""Strict parsers for numeric and timestamp strings.

A plain cast is too lenient for sensor data: it parses ``1d`` as a number and treats a timestamp without a zone as
local time. These expressions validate the format first and return null for invalid input instead of raising.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?\d++\z"
_NUMBER = r"\A(?:[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|NaN)\z"
_JSON_NUMBER = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_ISO_TIMESTAMP = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d++)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
_DATE_TIME = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)

# Microseconds per supported epoch unit.
EPOCH_UNITS = {"seconds": 1_000_000, "milliseconds": 1000, "microseconds": 1}

# Valid range of epoch seconds, covering the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def is_integer(text: Column) -> Column:
    """Check whether the text consists of digits with an optional sign."""
    return text.rlike(_INTEGER)


def parse_number(text: Column) -> Column:
    """Parse digits with an optional sign, decimal point and exponent, or ``NaN``, as a double."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_json_number(text: Column) -> Column:
    """Parse a JSON number (no leading plus sign, leading zero or bare decimal point) as a double."""
    return F.when(text.rlike(_JSON_NUMBER), text.try_cast("double"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 datetime with ``Z`` or an offset as a timestamp."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    timestamp = F.coalesce(
        text.try_cast("timestamp"), with_seconds.try_cast("timestamp")
    )
    return F.when(text.rlike(_ISO_TIMESTAMP), timestamp)


def parse_epoch_seconds(text: Column) -> Column:
    """Parse integer epoch seconds as a timestamp."""
    seconds = text.try_cast("bigint")
    return F.timestamp_seconds(F.when(seconds.between(*_EPOCH_RANGE), seconds))


def parse_date_time(text: Column, epoch_unit: str | None = None) -> Column:
    """Parse an ISO 8601 datetime as a timestamp, allowing a space in place of ``T`` and defaulting to UTC.

    If ``epoch_unit`` is one of ``EPOCH_UNITS``, integer epoch values in that unit are also accepted.
    """
    with_zone = F.regexp_replace(text, r"\A.{19}(?:\.\d++)?\z", "$0Z")
    timestamp = F.when(text.rlike(_DATE_TIME), with_zone.try_cast("timestamp"))
    if epoch_unit is None:
        return timestamp
    micros = F.try_multiply(text.try_cast("bigint"), F.lit(EPOCH_UNITS[epoch_unit]))
    return timestamp.when(
        is_integer(text) & (micros / 1_000_000).between(*_EPOCH_RANGE),
        F.timestamp_micros(micros),
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result instead of re-evaluating it.

    Catalyst pushes a filter below a projection by inlining the projected expression at each reference.
    A generator blocks this predicate pushdown, and a single-element explode is the cheapest generator.
    """
    return F.explode(F.array(expression))
