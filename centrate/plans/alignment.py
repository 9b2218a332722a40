"""Jobs that pivot archived readings from long to wide format."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.functions.names import alias_columns_by_tag, wide_column, wide_columns
from centrate.functions.values import value_array
from centrate.operators.alignment import (
    align_by_position,
    audit_alignment,
    assign_row_ids,
    realign,
)
from centrate.operators.cleaning import count_by_parameter
from centrate.operators.snapshots import build_snapshots
from centrate.operators.timeline import forward_fill
from centrate.plant import OPERATING_STATE, SETTINGS, TURBIDITY
from centrate.schema import (
    CREATED_AT,
    MACHINE,
    PARAMETER,
    READING_ID,
    RECORDED_AT,
    ROW_ID,
    VALUE,
)
from centrate.sources.tables import read_archive
from centrate.storage.table import StoredTable, latest_by, save_table
from centrate.storage.workspace import resolve_output_folder, scratch_scope


def reading_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading that has a parameter name, with its fleet-wide position in that series as ``row_id``."""
    payload_cols = [READING_ID, MACHINE, RECORDED_AT, VALUE]
    return assign_row_ids(read_archive(spark, data_dir), payload_cols).select(
        PARAMETER, ROW_ID, *payload_cols
    )


def align_selected(
    spark: SparkSession, data_dir: str, parameters: Sequence[str] = OPERATING_STATE
) -> DataFrame:
    """Align readings by position across the fleet: row k holds the k-th reading of each parameter."""
    return align_by_position(read_archive(spark, data_dir), parameters).select(
        ROW_ID, *alias_columns_by_tag(parameters)
    )


def align_per_machine(
    spark: SparkSession, data_dir: str, parameters: Sequence[str] = OPERATING_STATE
) -> DataFrame:
    """Align readings by position within each machine, so that no row mixes machines."""
    aligned_df = align_by_position(
        read_archive(spark, data_dir), parameters, per_machine=True
    )
    return aligned_df.select(MACHINE, ROW_ID, *alias_columns_by_tag(parameters))


@scratch_scope()
def align_all_parameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a position-aligned table of all parameters in the archive and return its rows as arrays.

    Each parameter column stores the exact parameter name under the metadata key ``parameter``. The returned
    ``cells`` are sorted by parameter name in code point order.
    """
    output_path = resolve_output_folder(spark, output_dir, "align_all_parameters")
    readings = read_archive(spark, data_dir)
    parameters = list(count_by_parameter(readings))
    value_cols = [
        F.col(wide_column(name)).alias(wide_column(name), metadata={"parameter": name})
        for name in parameters
    ]
    wide_df = save_table(
        align_by_position(readings, parameters).select(
            ROW_ID, *value_cols, "n_present"
        ),
        f"{output_path}/wide",
    )
    return wide_df.select(
        ROW_ID, value_array(wide_columns(parameters)).alias("cells"), "n_present"
    )


def align_last_known(
    spark: SparkSession, data_dir: str, max_age: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Pair each turbidity measurement with the latest settings its machine reported within ``max_age``.

    Unlike positional alignment, this does not shift later rows when a reading is missing.
    """
    snapshots = build_snapshots(read_archive(spark, data_dir), OPERATING_STATE)
    return (
        forward_fill(snapshots, wide_columns(SETTINGS), max_age)
        .dropna(subset=wide_column(TURBIDITY))
        .select(MACHINE, RECORDED_AT, *alias_columns_by_tag(OPERATING_STATE))
    )


@scratch_scope()
def align_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_since: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Incrementally update the per-machine wide table with readings stored at or after ``stored_since``.

    If the table does not exist, it is first built from the earlier readings. Only rows that are new or shifted by
    a late-arriving reading are upserted. Returns the full table with each row's ``outcome`` for this run.
    """
    output_path = resolve_output_folder(spark, output_dir, "align_incremental")
    table = StoredTable(spark, f"{output_path}/wide", latest_by(MACHINE, ROW_ID))
    readings = read_archive(spark, data_dir)
    is_new_reading = F.isnotnull(CREATED_AT) & (F.col(CREATED_AT) >= stored_since)
    if table.next_version() == 0:
        initial_df = align_by_position(
            readings.where(~is_new_reading), OPERATING_STATE, per_machine=True
        ).drop("n_present")
        table.replace(
            initial_df.withColumns({"is_new": F.lit(True), "revision": F.lit(0)})
        )

    revision = table.next_version()
    changes_df = realign(table, readings, is_new_reading, OPERATING_STATE)
    table.upsert(changes_df.withColumn("revision", F.lit(revision)), revision)
    outcome = (
        F.when(F.col("revision") < revision, "unchanged")
        .when(F.col("is_new"), "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        MACHINE,
        ROW_ID,
        *alias_columns_by_tag(OPERATING_STATE),
        outcome.alias("outcome"),
    )


def alignment_audit(
    spark: SparkSession, data_dir: str, parameters: Sequence[str] = OPERATING_STATE
) -> DataFrame:
    """Return the position-aligned rows that mix machines or timestamps, or are missing a parameter."""
    return audit_alignment(read_archive(spark, data_dir), parameters)
