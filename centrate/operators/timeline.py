"""Time series operators that avoid sorting a machine's entire history in a single task.

They partition the data into time slices and carry only a few rows across slice boundaries.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centrate.functions.times import micros, micros_between, time_bucket_index
from centrate.schema import MACHINE, RECORDED_AT

SLICE_LENGTH = timedelta(minutes=10)

STARTED_AT = "started_at"
ENDED_AT = "ended_at"


def forward_fill(
    snapshots: DataFrame, columns: Sequence[str], max_age: timedelta
) -> DataFrame:
    """Forward-fill nulls with the machine's last non-null value, if it is no older than ``max_age``.

    Snapshots near the end of a slice are replicated into the next one, so each slice covers its full lookback.
    """
    slice_length = max(SLICE_LENGTH, max_age)
    source_slice = time_bucket_index(RECORDED_AT, slice_length)
    sliced_df = snapshots.withColumn(
        "_slice",
        F.explode(
            F.sequence(
                source_slice, time_bucket_index(RECORDED_AT, slice_length, max_age)
            )
        ),
    )
    window = (
        Window.partitionBy(MACHINE, "_slice")
        .orderBy(RECORDED_AT)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def fill_column(name: str) -> Column:
        last_seen_at = F.max(F.when(F.isnotnull(name), F.col(RECORDED_AT))).over(window)
        is_recent = micros_between(last_seen_at, RECORDED_AT) <= micros(max_age)
        return F.when(is_recent, F.last(name, ignorenulls=True).over(window))

    filled_df = sliced_df.withColumns({name: fill_column(name) for name in columns})
    return filled_df.where(F.col("_slice") == source_slice).drop("_slice")


def join_as_of(
    snapshots: DataFrame,
    history: DataFrame,
    time_col: str,
    tie_break_col: str,
    output_col: str,
) -> DataFrame:
    """Join each snapshot to its machine's latest history row at or before its timestamp.

    The match is added as the struct ``output_col``. However old that row is, no window covers more than one slice
    of snapshots: a first pass over one row per machine and slice finds the entry in effect at each slice start.
    """
    payload_cols = [
        column
        for column in history.columns
        if column not in (MACHINE, time_col, tie_break_col)
    ]
    entries_df = history.groupBy(MACHINE, F.col(time_col).alias(RECORDED_AT)).agg(
        F.max(F.struct(time_col, tie_break_col, *payload_cols)).alias(output_col)
    )
    entries_df, snapshots = (
        df.withColumn("_slice", time_bucket_index(RECORDED_AT, SLICE_LENGTH))
        for df in (entries_df, snapshots)
    )
    prior_slices_window = (
        Window.partitionBy(MACHINE)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        entries_df.unionByName(
            snapshots.select(MACHINE, "_slice").distinct(), allowMissingColumns=True
        )
        .groupBy(MACHINE, "_slice")
        .agg(F.max(output_col).alias(output_col))
        .withColumn(output_col, F.max(output_col).over(prior_slices_window))
    )
    # Nulls sort first, so the carryover row (no timestamp) leads and history entries precede snapshots on ties.
    running_window = (
        Window.partitionBy(MACHINE, "_slice")
        .orderBy(RECORDED_AT, "_is_snapshot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        snapshots.withColumn("_is_snapshot", F.lit(True))
        .unionByName(entries_df, allowMissingColumns=True)
        .unionByName(carryover_df, allowMissingColumns=True)
        .withColumn(output_col, F.max(output_col).over(running_window))
        .where("_is_snapshot")
        .drop("_slice", "_is_snapshot")
    )


def merge_intervals(
    intervals: DataFrame,
    partition_cols: Sequence[str],
    max_gap: timedelta,
    aggregates: Sequence[Column],
    match_cols: Sequence[str] = (),
    may_continue: Column | None = None,
) -> DataFrame:
    """Merge time intervals that overlap or are at most ``max_gap`` apart, and compute ``aggregates`` over them.

    An interval merges into the previous one only if their ``match_cols`` are equal and it satisfies
    ``may_continue``. Each ``partition_cols`` group is sorted in a single task, so the caller must bound its size.
    """
    window = Window.partitionBy(*partition_cols).orderBy(STARTED_AT)
    prev_max_end = F.max(ENDED_AT).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = micros_between(prev_max_end, STARTED_AT) <= micros(max_gap)
    if match_cols:
        is_continuation &= F.lag(F.struct(*match_cols)).over(window) == F.struct(
            *match_cols
        )
    if may_continue is not None:
        is_continuation &= may_continue
    return (
        intervals.withColumn("_opens", F.when(is_continuation, 0).otherwise(1))
        .withColumn("_span", F.sum("_opens").over(window))
        .groupBy(*partition_cols, "_span")
        .agg(
            F.min(STARTED_AT).alias(STARTED_AT),
            F.max(ENDED_AT).alias(ENDED_AT),
            *[F.first(name).alias(name) for name in match_cols],
            *aggregates,
        )
        .drop("_span")
    )


def find_constant_periods(
    snapshots: DataFrame, columns: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Find each machine's maximal runs of snapshots with equal values and no gap longer than ``max_gap``.

    Periods are first computed per slice. Only a slice's first and last periods can cross a slice boundary, so only
    those two take part in the machine-wide merge.
    """
    points_df = snapshots.select(
        MACHINE,
        time_bucket_index(RECORDED_AT, SLICE_LENGTH).alias("_slice"),
        F.col(RECORDED_AT).alias(STARTED_AT),
        F.col(RECORDED_AT).alias(ENDED_AT),
        *columns,
    )
    periods_df = merge_intervals(
        points_df,
        [MACHINE, "_slice"],
        max_gap,
        [F.count("*").alias("n_snapshots")],
        columns,
    )
    slice_window = Window.partitionBy(MACHINE, "_slice").orderBy(STARTED_AT)
    is_first = F.lag(STARTED_AT).over(slice_window).isNull()
    is_last = F.lead(STARTED_AT).over(slice_window).isNull()
    periods_df = periods_df.withColumns(
        {
            "_is_first": is_first,
            "_inside_slice": F.when(~is_first & ~is_last, F.col("_slice")),
        }
    )
    return merge_intervals(
        periods_df,
        [MACHINE, "_inside_slice"],
        max_gap,
        [F.sum("n_snapshots").alias("n_snapshots")],
        columns,
        may_continue=F.col("_is_first"),
    ).drop("_inside_slice")
