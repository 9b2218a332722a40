"""Readers for the fleet's Parquet tables, each a file or folder named ``<table>.parquet`` in the data directory."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from centrate.config import ServingConfig, TrainingConfig
from centrate.models.linear import LinearModel
from centrate.models.network import NetworkModel
from centrate.models.store import Model, UnknownModelError
from centrate.operators.small_data import collect_at_most
from centrate.schema import MESSAGE_SCHEMA, PARAMETER, READING_SCHEMA
from centrate.settings import MAX_REFERENCE_TABLE_ROWS
from centrate.sources.csv_lines import (
    read_headers,
    read_lines,
    restore_lines,
    select_header_lines,
)
from centrate.sources.export import read_export, restore_readings
from centrate.storage import files
from centrate.storage.workspace import scoped_temp_folder

_STORED_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"

# Explicit schemas avoid reading Parquet footers for schema inference in every job.
_SCHEMAS = {
    "readings": READING_SCHEMA,
    "broker_messages": MESSAGE_SCHEMA,
    "export_lines": _STORED_LINES_SCHEMA,
    "site_lines": _STORED_LINES_SCHEMA,
    "sensor_catalog": f"{PARAMETER} string, unit string, low_limit double, high_limit double",
    "linear_models": f"model_name string, {LinearModel.FIELDS}",
    "network_models": f"model_name string, {NetworkModel.FIELDS}",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, using its declared schema if it has one."""
    reader = spark.read.schema(_SCHEMAS[table]) if table in _SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, table))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of archived readings."""
    return read_table(spark, data_dir, "readings")


def open_export(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[DataFrame]:
    """Open the CSV export as a DataFrame of readings, valid only inside the ``with`` block."""
    return _open_export(spark, data_dir, read_export, restore_readings)


def open_export_lines(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[DataFrame]:
    """Open the CSV export as a DataFrame of raw lines and file names, valid only inside the ``with`` block."""
    return _open_export(spark, data_dir, read_lines, restore_lines)


@contextmanager
def open_site_files(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the lines and headers of the site CSV files in ``sites``, falling back to the ``site_lines`` table."""
    if files.exists(spark, f"{data_dir}/sites"):
        yield read_lines(spark, f"{data_dir}/sites"), read_headers(
            spark, f"{data_dir}/sites"
        )
    else:
        stored_lines = read_table(spark, data_dir, "site_lines")
        with scoped_temp_folder(spark, "sites") as folder:
            yield restore_lines(stored_lines, f"{folder}/files"), select_header_lines(
                stored_lines
            )


def load_catalog_parameters(spark: SparkSession, data_dir: str) -> list[str]:
    """Load the parameter names from the sensor catalog, sorted by code point."""
    return sorted(
        row[PARAMETER]
        for row in _collect_reference_table(spark, data_dir, "sensor_catalog")
    )


def load_catalog_ranges(
    spark: SparkSession, data_dir: str
) -> dict[str, tuple[float, float]]:
    """Load the plausible ``(low, high)`` range of each parameter in the sensor catalog."""
    return {
        row[PARAMETER]: (row.low_limit, row.high_limit)
        for row in _collect_reference_table(spark, data_dir, "sensor_catalog")
    }


def load_fleet_models(
    spark: SparkSession, data_dir: str, model_cls: type[Model]
) -> dict[str, Model]:
    """Load all fleet-wide models of the given class, keyed by name."""
    return {
        row.model_name: model_cls.from_row(row)
        for row in _collect_reference_table(spark, data_dir, f"{model_cls.KIND}_models")
    }


def load_linear_model(spark: SparkSession, data_dir: str, name: str) -> LinearModel:
    """Load a fleet-wide linear model by name. Raises ``UnknownModelError`` if it does not exist."""
    return LinearModel.from_row(_load_model_row(spark, data_dir, "linear_models", name))


def load_network_model(spark: SparkSession, data_dir: str, name: str) -> NetworkModel:
    """Load a fleet-wide neural network by name. Raises ``UnknownModelError`` if it does not exist."""
    return NetworkModel.from_row(
        _load_model_row(spark, data_dir, "network_models", name)
    )


def load_training_configs(
    spark: SparkSession, data_dir: str
) -> dict[str, TrainingConfig]:
    """Load the training configs, keyed by name."""
    rows = _collect_reference_table(spark, data_dir, "train_configs")
    return {
        row.config_name: TrainingConfig.from_mapping(row.asDict(recursive=True))
        for row in rows
    }


def load_serving_configs(
    spark: SparkSession, data_dir: str
) -> dict[str, ServingConfig]:
    """Load the serving configs, keyed by name."""
    rows = _collect_reference_table(spark, data_dir, "stream_configs")
    return {row.config_name: ServingConfig.from_mapping(row.asDict()) for row in rows}


@contextmanager
def _open_export(
    spark: SparkSession, data_dir: str, read: Callable, restore: Callable
) -> Iterator[DataFrame]:
    """Read the files in ``export``, falling back to temporary files restored from the ``export_lines`` table."""
    if files.exists(spark, f"{data_dir}/export"):
        yield read(spark, f"{data_dir}/export")
    else:
        with scoped_temp_folder(spark, "export") as folder:
            yield restore(
                read_table(spark, data_dir, "export_lines"), f"{folder}/files"
            )


def _collect_reference_table(
    spark: SparkSession, data_dir: str, table: str
) -> list[Row]:
    description = f"rows in {table} ({MAX_REFERENCE_TABLE_ROWS.key})"
    return collect_at_most(
        read_table(spark, data_dir, table),
        MAX_REFERENCE_TABLE_ROWS.of(spark),
        description,
    )


def _load_model_row(spark: SparkSession, data_dir: str, table: str, name: str) -> Row:
    row = read_table(spark, data_dir, table).where(F.col("model_name") == name).first()
    if row is None:
        raise UnknownModelError(f"{table} has no model named {name!r}")
    return row
