"""Neural network regression model with two ReLU hidden layers and a linear output."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from centrate.functions.names import wide_columns
from centrate.functions.values import all_finite, value_array
from centrate.models.scaler import Scaler

# Rows are scored in fixed-size tiles. This keeps the activations in the CPU cache and makes each row's
# prediction bitwise identical regardless of the batch size.
TILE_ROWS = 96


class Layers(NamedTuple):
    """The weights and biases of the network, from input to output."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    w3: np.ndarray
    b3: np.ndarray

    def activations(
        self, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass on a matrix of scaled features and return both hidden activations and the output."""
        hidden1 = _bias_relu(inputs @ self.w1, self.b1)
        hidden2 = _bias_relu(hidden1 @ self.w2, self.b2)
        return hidden1, hidden2, hidden2 @ self.w3 + self.b3

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the prediction for each row of a matrix of scaled features."""
        padded = np.pad(inputs, ((0, TILE_ROWS - len(inputs) % TILE_ROWS), (0, 0)))
        tiles = np.split(padded, len(padded) // TILE_ROWS)
        return np.concatenate([self.activations(tile)[-1] for tile in tiles])[
            : len(inputs)
        ]


def _bias_relu(weighted_sums: np.ndarray, biases: np.ndarray) -> np.ndarray:
    weighted_sums += biases
    return np.maximum(weighted_sums, 0.0, out=weighted_sums)


def as_matrix(list_array: pa.Array, n_columns: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix, with nulls as NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), n_columns)
    )


@dataclass(frozen=True, eq=False)
class NetworkModel:
    """A trained network and its input scaler."""

    KIND: ClassVar[str] = "network"
    FIELDS: ClassVar[str] = (
        f"{Scaler.FIELDS}, w1 array<array<double>>, b1 array<double>, "
        "w2 array<array<double>>, b2 array<double>, w3 array<double>, b3 double"
    )

    scaler: Scaler
    layers: Layers

    @classmethod
    def from_row(cls, row) -> Self:
        """Deserialise a model from a row matching the ``FIELDS`` schema."""
        layers = Layers(*(np.array(row[name], dtype=float) for name in Layers._fields))
        return cls(
            Scaler.from_row(row),
            layers._replace(w1=layers.w1.reshape(-1, layers.b1.size)),
        )

    def to_row(self) -> tuple:
        """Serialise the model to a tuple matching the ``FIELDS`` schema."""
        return *self.scaler.to_row(), *(values.tolist() for values in self.layers)

    @property
    def features(self) -> Sequence[str]:
        """The model's input feature names, in order."""
        return self.scaler.feature_names

    def prediction(self) -> Column:
        """Return the prediction column for wide batch or streaming data; NaN unless all features are finite."""
        layers = self.layers
        n_features = len(self.features)

        @F.arrow_udf("double")
        def run_network(inputs: pa.Array) -> pa.Array:
            return pa.array(layers.predict(as_matrix(inputs, n_features)))

        output = run_network(value_array(self.scaler.scaled_columns()))
        return F.when(all_finite(wide_columns(self.features)), output).otherwise(
            math.nan
        )
