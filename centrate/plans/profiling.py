"""Sensor profiling jobs for fault detection and feature selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.functions.values import is_finite
from centrate.operators.profiling import (
    correlation_matrix,
    build_summary_aggregates,
    profile_states,
)
from centrate.operators.snapshots import build_snapshots
from centrate.operators.states import find_recurring_states
from centrate.plant import OPERATING_STATE
from centrate.schema import MACHINE, PARAMETER, RECORDED_AT, VALUE
from centrate.sources.tables import load_catalog_parameters, read_archive

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def profile_recurring_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics over the recurring states for each parameter and for the occurrence count."""
    return profile_states(
        find_recurring_states(read_archive(spark, data_dir), OPERATING_STATE),
        OPERATING_STATE,
    )


def profile_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per machine and sensor to help identify dead, stuck and spiking sensors."""
    return (
        read_archive(spark, data_dir)
        .where(F.isnotnull(MACHINE) & F.isnotnull(PARAMETER))
        .groupBy(MACHINE, PARAMETER)
        .agg(
            F.count("*").alias("n_readings"),
            *build_summary_aggregates(F.col(VALUE)),
            F.min(RECORDED_AT).alias("first_time"),
            F.max(RECORDED_AT).alias("last_time"),
        )
    )


def parameter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between catalog parameters over the snapshots of all machines."""
    parameters = load_catalog_parameters(spark, data_dir)
    return correlation_matrix(
        build_snapshots(read_archive(spark, data_dir), parameters), parameters
    )


def approx_parameter_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate each parameter's quantiles with a mergeable sketch, giving a median and range robust to outliers."""
    estimates = F.percentile_approx(
        VALUE, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        read_archive(spark, data_dir)
        .where(F.isnotnull(PARAMETER) & is_finite(VALUE))
        .groupBy(PARAMETER)
        .agg(
            F.count("*").alias("n_values"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(
            PARAMETER, "n_values", F.explode("estimates").alias("percent", "estimate")
        )
        .select(PARAMETER, "percent", "n_values", "estimate")
    )
