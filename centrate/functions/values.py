"""Predicates and statistics for sensor values, which may be null, NaN or infinite."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf  # Spark orders NaN above infinity.


def all_finite(values: Iterable[Column | str]) -> Column:
    """Check whether all values are non-null and finite. Never returns null."""
    abs_values = [F.coalesce(F.abs(value), F.lit(math.inf)) for value in values]
    return F.greatest(F.lit(0.0), *abs_values) < math.inf if abs_values else F.lit(True)


def nan_unless_finite(value: Column) -> Column:
    """Replace null and infinite values with NaN, evaluating the input only once."""
    return F.coalesce(
        value % math.inf, F.lit(math.nan)
    )  # Infinity modulo anything is NaN.


def value_array(values: Iterable[Column | str]) -> Column:
    """Combine the values into an array of doubles, preserving nulls."""
    return F.array(*values).cast("array<double>")


def feature_array(values: Iterable[Column | str]) -> Column:
    """Assemble the values into a dense feature array, with NaN for missing values."""
    return value_array(F.coalesce(value, F.lit(math.nan)) for value in values)


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate function: check whether the group has more than one distinct value.

    Variance is unreliable here: merging partial aggregates adds floating-point error even for a constant column.
    """
    return F.min(value) < F.max(value)


def sample_stddev(value: Column | str) -> Column:
    """Aggregate function: return the sample standard deviation, null for one value and exactly 0 for equal values."""
    return F.when(has_multiple_values(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )
