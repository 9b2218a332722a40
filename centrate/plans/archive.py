"""Jobs that filter, sample and validate archived readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.config import DEFAULT_SEED
from centrate.operators.cleaning import (
    has_content,
    filter_parameters,
    sample_stored_rows,
    with_rejection_reason,
)
from centrate.operators.routing import DESTINATION, QUARANTINE, destination
from centrate.plant import OPERATING_STATE
from centrate.schema import MACHINE, PARAMETER, READING_ID, RECORDED_AT, VALUE
from centrate.sources.tables import read_archive, read_table
from centrate.storage.table import save_table
from centrate.storage.workspace import resolve_output_folder


def select_parameters(
    spark: SparkSession, data_dir: str, parameters: Sequence[str] = OPERATING_STATE
) -> DataFrame:
    """Select the readings for a model's parameters by exact name, keeping duplicates and nulls."""
    return filter_parameters(read_archive(spark, data_dir), parameters).select(
        MACHINE, RECORDED_AT, PARAMETER, VALUE
    )


def drop_empty_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all-null rows. Partially populated readings are kept because they occupy a position in their series."""
    return read_archive(spark, data_dir).where(has_content())


def sample_readings(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample the archive for a cheap trial run. The same files and seed produce the same sample."""
    return sample_stored_rows(read_archive(spark, data_dir), fraction, seed)


def validate_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the archive into valid training readings and a quarantine; return the latter with rejection reasons."""
    output_path = resolve_output_folder(spark, output_dir, "validate_readings")
    validated_df = with_rejection_reason(
        read_archive(spark, data_dir), read_table(spark, data_dir, "sensor_catalog")
    )
    routed_df = validated_df.withColumn(DESTINATION, destination(F.isnull("reason")))
    rejected_df = save_table(routed_df, f"{output_path}/readings", [DESTINATION]).where(
        F.col(DESTINATION) == QUARANTINE
    )
    return rejected_df.select(
        READING_ID, MACHINE, RECORDED_AT, PARAMETER, VALUE, "reason"
    )
