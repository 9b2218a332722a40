"""Time-based alignment. A snapshot holds all the values one machine reported for one timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrate.functions.names import wide_columns
from centrate.functions.values import is_finite
from centrate.operators.alignment import pivot_aggregates
from centrate.operators.cleaning import filter_parameters
from centrate.operators.small_data import join_lookup, create_local_dataframe
from centrate.schema import MACHINE, PARAMETER, RECORDED_AT, VALUE

VALUES = "values"


def filter_valid_readings(readings: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Return the readings for the given parameters that have a machine, a timestamp and a finite value."""
    return filter_parameters(readings, parameters).where(_is_valid_reading())


def build_snapshots(readings: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Pivot to one row per machine and timestamp, with each parameter's maximum finite value or null.

    Taking the maximum makes the result independent of duplicates and arrival order.
    """
    return (
        filter_valid_readings(readings, parameters)
        .groupBy(MACHINE, RECORDED_AT)
        .agg(*pivot_aggregates(parameters))
    )


def build_complete_snapshots(
    readings: DataFrame, parameters: Sequence[str]
) -> DataFrame:
    """Build snapshots and drop those missing any of the parameters."""
    return build_snapshots(readings, parameters).dropna(subset=wide_columns(parameters))


def build_snapshot_maps(
    readings: DataFrame, models: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Build snapshots with a ``values`` map of the required parameters and the models' features.

    Snapshots missing a required parameter are dropped. Names become map keys rather than columns, so ``models``
    can list any number of ``feature_names``.
    """
    parameters_df = create_local_dataframe(
        readings.sparkSession, [(name,) for name in required], f"{PARAMETER} string"
    )
    parameters_df = parameters_df.union(
        models.select(F.explode("feature_names"))
    ).distinct()
    matched_df = join_lookup(
        readings.where(_is_valid_reading()), parameters_df, [PARAMETER]
    )
    max_values_df = matched_df.groupBy(MACHINE, RECORDED_AT, PARAMETER).agg(
        F.max(VALUE).alias(VALUE)
    )
    value_map = F.map_from_entries(F.collect_list(F.struct(PARAMETER, VALUE))).alias(
        VALUES
    )
    has_required = F.forall(
        F.lit(list(required)), lambda name: F.map_contains_key(VALUES, name)
    )
    return (
        max_values_df.groupBy(MACHINE, RECORDED_AT).agg(value_map).where(has_required)
    )


def _is_valid_reading() -> Column:
    return F.isnotnull(MACHINE) & F.isnotnull(RECORDED_AT) & is_finite(VALUE)
