"""Linear regression model."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from centrate.functions.names import wide_column
from centrate.functions.values import nan_unless_finite
from centrate.models.elastic_net import ElasticNetParams, solve
from centrate.models.scaler import Scaler
from centrate.operators.moments import Moments

LEAST_SQUARES = ElasticNetParams()

# Enough L2 regularisation to give small or collinear groups a unique solution, with negligible effect otherwise.
LIGHT_RIDGE = ElasticNetParams(reg_param=0.01)

# Jobs do not fit a model to fewer rows than this.
MIN_TRAINING_ROWS = 10


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per scaled feature."""

    KIND: ClassVar[str] = "linear"
    FIELDS: ClassVar[str] = (
        f"{Scaler.FIELDS}, coefficients array<double>, intercept double"
    )

    scaler: Scaler
    coefficients: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(cls, moments: Moments, scaler: Scaler, params: ElasticNetParams) -> Self:
        """Fit to the moments of the unscaled features and the label. Predictions do not depend on the scaler."""
        raw_coefs, intercept = solve(moments, params)
        return cls(
            scaler,
            tuple((raw_coefs * scaler.stddevs).tolist()),
            float(intercept + raw_coefs @ scaler.means),
        )

    @classmethod
    def from_row(cls, row) -> Self:
        """Deserialise a model from a row matching the ``FIELDS`` schema."""
        return cls(Scaler.from_row(row), tuple(row.coefficients), row.intercept)

    def to_row(self) -> tuple:
        """Serialise the model to a tuple matching the ``FIELDS`` schema."""
        return *self.scaler.to_row(), self.coefficients, self.intercept

    @property
    def features(self) -> Sequence[str]:
        """The model's input feature names, in order."""
        return self.scaler.feature_names

    def prediction(self) -> Column:
        """Return the prediction column for wide batch or streaming data; NaN unless all features are finite.

        Invalid values propagate through the sum, so only the result is checked. Checking each feature would double
        the generated code and, for models with many features, exceed the JVM's size limit for compilation.
        """
        total = F.lit(self.intercept)
        for name, mean, stddev, weight in zip(
            *self.scaler.to_row(), self.coefficients, strict=True
        ):
            value = F.col(wide_column(name))
            total += (value - mean if mean else value) * (
                weight / stddev if stddev else 0.0
            )
        return nan_unless_finite(total)
