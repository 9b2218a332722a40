"""File-based storage for named models and their training reports."""

import re

from pyspark.sql import DataFrame, SparkSession

from centrate.functions.names import safe_name
from centrate.models.linear import LinearModel
from centrate.models.network import NetworkModel
from centrate.models.scaler import Scaler
from centrate.operators.small_data import create_local_dataframe
from centrate.storage.table import StoredTable

Model = LinearModel | NetworkModel


class UnknownModelError(LookupError):
    """Raised when no model has been saved under the requested name."""


class ModelStore:
    """Stores each model as a single Parquet row containing its feature order, scaler and weights.

    Saving atomically replaces the previous model of the same name, so readers never see a partial update.
    Reports are tied to the model version that was current when they were saved and do not carry over to the next.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, StoredTable] = {}

    def save(self, name: str, model: Model | Scaler) -> None:
        """Save a model or standalone scaler, replacing any existing one with the same name."""
        self._saves(name).replace(
            create_local_dataframe(self.spark, [model.to_row()], model.FIELDS)
        )

    def load(self, name: str) -> Model | Scaler:
        """Load the latest model or scaler saved under ``name``."""
        try:
            df = self._saves(name).read()
        except FileNotFoundError:
            raise UnknownModelError(
                f"{self.folder} has no model named {name!r}"
            ) from None
        model_cls = (
            NetworkModel
            if "w1" in df.columns
            else LinearModel if "intercept" in df.columns else Scaler
        )
        return model_cls.from_row(df.first())

    def save_report(self, name: str, report_name: str, df: DataFrame) -> DataFrame:
        """Save a report for a model, such as ``profile`` or ``metrics``, and return the stored DataFrame."""
        return self._report(name, report_name).replace(df)

    def load_report(self, name: str, report_name: str) -> DataFrame:
        """Load a report for the current version of a model."""
        return self._report(name, report_name).read()

    def _saves(self, name: str) -> StoredTable:
        return self._tables.setdefault(
            name, StoredTable(self.spark, self._path(name, "model"))
        )

    def _report(self, name: str, report_name: str) -> StoredTable:
        n_versions = self._saves(name).next_version()
        return StoredTable(
            self.spark, self._path(name, f"reports/{n_versions}/{report_name}")
        )

    def _path(self, name: str, subpath: str) -> str:
        """Build a path under the model's folder. Names come from user configs, so unsafe ones are sanitised."""
        is_safe = re.fullmatch(r"[a-z0-9][a-z0-9_-]{0,63}", name)
        return f"{self.folder}/{name if is_safe else safe_name(name)}/{subpath}"
