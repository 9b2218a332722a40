"""Feature standardisation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from centrate.functions.names import wide_column
from centrate.operators.moments import Moments


@dataclass(frozen=True)
class Scaler:
    """A model's ordered features, with the mean and standard deviation used to scale each one.

    Every model stores its scaler and resolves its inputs by name, which prevents training-serving skew in
    scaling or feature order.
    """

    FIELDS: ClassVar[str] = (
        "feature_names array<string>, means array<double>, stddevs array<double>"
    )

    feature_names: tuple[str, ...]
    means: tuple[float, ...]
    stddevs: tuple[float, ...]

    @classmethod
    def identity(cls, features: Sequence[str]) -> Self:
        """Return a scaler that leaves values unchanged."""
        return cls(tuple(features), (0.0,) * len(features), (1.0,) * len(features))

    @classmethod
    def fit(cls, features: Sequence[str], moments: Moments) -> Self:
        """Fit means and sample standard deviations from moments whose leading columns are the features."""
        n_features = len(features)
        correction = math.sqrt(moments.count / max(moments.count - 1, 1))
        stddevs = moments.stddevs[:n_features] * correction
        return cls(
            tuple(features),
            tuple(moments.means[:n_features].tolist()),
            tuple(stddevs.tolist()),
        )

    @classmethod
    def from_row(cls, row) -> Self:
        """Build a scaler from a row with the ``FIELDS`` schema."""
        return cls(tuple(row.feature_names), tuple(row.means), tuple(row.stddevs))

    def to_row(self) -> tuple:
        """Return a tuple matching the ``FIELDS`` schema."""
        return self.feature_names, self.means, self.stddevs

    def scaled_columns(self) -> list[Column]:
        """Return (value - mean) / stddev for each wide feature column, or 0 for a zero-variance feature."""
        return [
            (F.col(wide_column(name)) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(
                self.feature_names, self.means, self.stddevs, strict=True
            )
        ]
