"""User-supplied training and serving configuration, read from a JSON file or a table."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

DEFAULT_SEED = 42
DEFAULT_SHARDS = 4


class ConfigError(ValueError):
    """Raised when a configuration is unknown or invalid."""


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for a training run: model type, input readings and output model name.

    Attributes:
        training_type: ``lr`` for tuned linear regression, ``nn`` for the neural network.
        prediction_feature: The parameter to predict (the label).
        params: The features, with or without the label. Empty means all selected parameters.
        full_dataset: Whether to align all parameters in the data rather than only ``params``.
        sample: The fraction of readings to sample.
        train, test: The train/test split weights; they need not sum to 1.
        feature_scaling: Whether to standardise the features.
        logging: Whether to profile the columns of the recurring rows.
        min_occurrences: Minimum number of aligned rows a state must occur in to be kept; 1 keeps every distinct row.
        per_machine: Whether to align readings per machine, so that no row mixes machines.
        shards: Number of parallel tasks used to train a neural network.
    """

    model_name: str | None
    training_type: str | None
    prediction_feature: str | None
    params: tuple[str, ...] = ()
    full_dataset: bool = False
    sample: float | None = 1.0
    train: float | None = 0.8
    test: float | None = 0.2
    seed: int = DEFAULT_SEED
    feature_scaling: bool = True
    logging: bool = True
    min_occurrences: int = 2
    per_machine: bool = False
    shards: int = DEFAULT_SHARDS

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Self:
        """Build a config from a mapping without validating it. Missing boolean flags default to False."""
        split = values.get("dataset_partitioning") or {}
        seed = split.get("random_state", split.get("seed"))
        return cls(
            model_name=values.get("model_name"),
            training_type=values.get("training_type"),
            prediction_feature=values.get("prediction_feature"),
            params=tuple(values.get("params") or ()),
            full_dataset=bool(values.get("full_dataset")),
            sample=split.get("sample"),
            train=split.get("train"),
            test=split.get("test"),
            seed=DEFAULT_SEED if seed is None else seed,
            feature_scaling=bool(values.get("feature_scaling")),
            logging=bool(values.get("logging")),
            min_occurrences=values.get("min_occurrences") or cls.min_occurrences,
            per_machine=bool(values.get("per_machine")),
            shards=values.get("shards") or cls.shards,
        )

    @property
    def test_share(self) -> float:
        """The probability that a state is assigned to the test set."""
        return self.test / (self.train + self.test)

    @property
    def wanted_parameters(self) -> tuple[str, ...] | None:
        """The parameters to load readings for, or None for all."""
        return None if self.full_dataset else self.params

    @property
    def listed_parameters(self) -> set[str]:
        """The parameters explicitly named in the config, including the label."""
        return {self.prediction_feature, *self.params} - {None}

    def kept_parameters(self, available: Collection[str]) -> list[str]:
        """Return the available parameters selected for alignment, sorted by code point."""
        return sorted(
            name for name in available if self.full_dataset or name in self.params
        )

    def features(self, available: Collection[str]) -> list[str]:
        """Return the feature names in model input order."""
        return [
            name
            for name in self.params or self.kept_parameters(available)
            if name != self.prediction_feature
        ]

    def problem(self, available: Collection[str]) -> str | None:
        """Validate the config against the available parameters and return the first error code, or None."""
        if self.training_type not in ("lr", "nn"):
            return "bad_type"
        if not self.model_name:
            return "no_output"
        if (
            not all(
                0 < (value or 0) < math.inf
                for value in (self.sample, self.train, self.test)
            )
            or self.sample > 1
        ):
            return "bad_partitioning"
        if not {self.prediction_feature, *self.params} <= set(
            self.kept_parameters(available)
        ):
            return "unknown_parameter"
        return None


@dataclass(frozen=True)
class ServingConfig:
    """Settings for serving: the topic to consume, the model and its expected features."""

    model_name: str | None
    topic: str | None
    params: tuple[str, ...] | None

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Self:
        """Build a config from a mapping without validating it."""
        params = values.get("params")
        return cls(
            values.get("model_name"),
            values.get("topic"),
            None if params is None else tuple(params),
        )

    def problem(self, features: Sequence[str] | None) -> str | None:
        """Return the first validation error code, if any, given the model's features (None for an unknown model)."""
        if not self.topic:
            return "no_topic"
        if features is None:
            return "unknown_model"
        if (
            self.params is None
            or len(self.params) != len(features)
            or set(self.params) != set(features)
        ):
            return "feature_mismatch"
        return None
