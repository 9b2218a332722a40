"""Positional alignment: wide row k holds the k-th reading of every parameter.

The readings should come from a table scan. If they come from a shuffle, materialize them or pass ``shuffled=True``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrate.functions.names import wide_column, wide_columns
from centrate.operators.cleaning import filter_parameters
from centrate.operators.numbering import number_rows
from centrate.operators.small_data import join_lookup
from centrate.schema import MACHINE, PARAMETER, READING_ID, RECORDED_AT, ROW_ID, VALUE
from centrate.storage.table import StoredTable
from centrate.storage.workspace import materialize

# Readings are ordered by timestamp. The other columns break ties, so the result is independent of input order.
SERIES_ORDER = (RECORDED_AT, MACHINE, READING_ID, VALUE)

# With one aggregate per column, the cost per reading grows with the column count. Dirty data can have hundreds of
# invalid names, so above this width each row collects its readings into a sparse map, at most one entry per name.
MAX_DENSE_WIDTH = 100

_SLOT = "_slot"


def assign_row_ids(
    readings: DataFrame,
    keep_cols: Sequence[str],
    per_machine: bool = False,
    shuffled: bool = False,
) -> DataFrame:
    """Assign each reading a ``row_id``: its position in its parameter's series, fleet-wide or per machine."""
    return _number(
        readings.dropna(subset=PARAMETER), PARAMETER, keep_cols, per_machine, shuffled
    )


def pivot_aggregates(parameters: Sequence[str]) -> list[Column]:
    """Build aggregates that pivot each parameter's maximum value in a group into its own wide column.

    These need one shuffle, whereas ``pivot`` needs two.
    """
    return [
        _pivot_cell(F.col(PARAMETER) == name, name)
        for name in dict.fromkeys(parameters)
    ]


def align_by_position(
    readings: DataFrame,
    parameters: Sequence[str],
    per_machine: bool = False,
    shuffled: bool = False,
) -> DataFrame:
    """Pivot readings to one wide row per position, with ``n_present`` counting the series that have a reading there.

    A cell is null if the reading's value is null or the parameter's series ends before that position.
    """
    names = list(dict.fromkeys(parameters))
    slots = list(enumerate(names, start=1))
    keys = [MACHINE, ROW_ID] if per_machine else [ROW_ID]
    grouped = _assign_row_ids_by_slot(
        readings, names, [VALUE], per_machine, shuffled
    ).groupBy(*keys)
    n_present = F.count("*").cast("int").alias("n_present")
    if len(names) <= MAX_DENSE_WIDTH:
        return grouped.agg(
            *[_pivot_cell(F.col(_SLOT) == slot, name) for slot, name in slots],
            n_present,
        )
    sparse_df = grouped.agg(
        F.map_from_entries(F.collect_list(F.struct(_SLOT, VALUE))).alias("cells"),
        n_present,
    )
    return sparse_df.selectExpr(
        *keys,
        *[f"cells[{slot}] AS `{wide_column(name)}`" for slot, name in slots],
        "n_present",
    )


def audit_alignment(readings: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Return the fleet-wide aligned rows that are incomplete or do not come from a single machine and timestamp."""
    numbered_df = _assign_row_ids_by_slot(
        readings, parameters, [MACHINE, RECORDED_AT], per_machine=False
    )
    row_stats = numbered_df.groupBy(ROW_ID).agg(
        F.count("*").cast("int").alias("n_readings"),
        F.size(F.collect_set(MACHINE)).alias(
            "n_machines"
        ),  # Bounded: a row has at most one reading per parameter.
        F.count_if(F.isnull(RECORDED_AT)).cast("int").alias("n_untimed"),
        F.min(RECORDED_AT).alias("first_time"),
        F.max(RECORDED_AT).alias("last_time"),
    )
    return row_stats.where(
        (F.col("n_readings") < len(set(parameters)))
        | (F.col("n_machines") != 1)
        | (F.col("n_untimed") > 0)
        | (F.col("first_time") < F.col("last_time"))
    )


def realign(
    target: StoredTable,
    readings: DataFrame,
    is_added: Column,
    parameters: Sequence[str],
) -> DataFrame:
    """Return the rows to upsert into ``target``, the per-machine alignment from before the new readings were added.

    ``is_new`` distinguishes inserts from updates. Unchanged rows are omitted.
    """
    columns = wide_columns(parameters)
    tail_readings, offsets = _split_at_first_added(
        filter_parameters(readings, parameters), is_added
    )
    realigned_df = (
        join_lookup(
            assign_row_ids(tail_readings, [VALUE], per_machine=True),
            offsets,
            [MACHINE, PARAMETER],
        )
        .groupBy(MACHINE, (F.col(ROW_ID) + F.col("n_settled")).alias(ROW_ID))
        .agg(
            *pivot_aggregates(parameters),
            *[
                F.bool_or(F.col(PARAMETER) == name).alias(f"moved_{wide_column(name)}")
                for name in parameters
            ],
        )
    )
    min_offsets = offsets.groupBy(MACHINE).agg(F.min("n_settled").alias("n_settled"))
    existing_df = target.read(
        lambda df: join_lookup(df, min_offsets, [MACHINE]).where(
            f"{ROW_ID} > n_settled"
        )
    )
    before = F.col("before")
    merged_df = realigned_df.join(
        existing_df.select(MACHINE, ROW_ID, F.struct(*columns).alias("before")),
        [MACHINE, ROW_ID],
        "left",
    ).withColumns(
        {
            name: F.when(F.col(f"moved_{name}"), F.col(name)).otherwise(before[name])
            for name in columns
        }
    )
    return merged_df.where(~before.eqNullSafe(F.struct(*columns))).select(
        MACHINE, ROW_ID, *columns, before.isNull().alias("is_new")
    )


def _pivot_cell(condition: Column, parameter: str) -> Column:
    return F.max(F.when(condition, F.col(VALUE))).alias(wide_column(parameter))


def _number(
    df: DataFrame,
    key: str,
    keep_cols: Sequence[str],
    per_machine: bool,
    shuffled: bool,
    n_series: int | None = None,
) -> DataFrame:
    if not per_machine:
        return number_rows(
            df, [key], SERIES_ORDER, keep_cols, max_series=n_series, shuffled=shuffled
        )
    order_cols = [column for column in SERIES_ORDER if column != MACHINE]
    valid_df = df.dropna(subset=MACHINE)
    return number_rows(
        valid_df,
        [MACHINE, key],
        order_cols,
        keep_cols,
        cluster_by=[MACHINE],
        shuffled=shuffled,
    )


def _assign_row_ids_by_slot(
    readings: DataFrame,
    parameters: Sequence[str],
    keep_cols: Sequence[str],
    per_machine: bool,
    shuffled: bool = False,
) -> DataFrame:
    """Number the readings of the given parameters, keyed by list index, which sorts and joins faster than the name."""
    slot = F.array_position(
        F.lit(list(parameters)).cast("array<string>"), F.col(PARAMETER)
    ).cast("int")
    indexed_df = filter_parameters(readings, parameters).withColumn(_SLOT, slot)
    return _number(indexed_df, _SLOT, keep_cols, per_machine, shuffled, len(parameters))


def _split_at_first_added(
    readings: DataFrame, is_added: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each affected series from its earliest added reading onward, and ``n_settled``, the count before that.

    Earlier readings keep their positions and only need to be counted, so the sort and join cost depends on how late
    the added readings are rather than on the length of the history.
    """
    series_keys = [MACHINE, PARAMETER]
    event_time = F.coalesce(
        F.unix_micros(RECORDED_AT), F.lit(-(2**63))
    )  # Null timestamps sort first.
    tail_starts = (
        readings.where(is_added)
        .groupBy(*series_keys)
        .agg(F.min(event_time).alias("tail_start"))
    )
    affected = join_lookup(readings, tail_starts, series_keys)
    in_tail = event_time >= F.col("tail_start")
    offsets = affected.groupBy(*series_keys).agg(
        F.count_if(~in_tail).alias("n_settled")
    )
    return materialize(
        affected.where(in_tail).select(PARAMETER, *SERIES_ORDER), "tails"
    ), materialize(offsets, "heads")
