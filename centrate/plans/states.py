"""Jobs that identify operating states and measure their frequency, duration and performance."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrate.functions.names import alias_columns_by_tag, wide_column, wide_columns
from centrate.functions.times import utc_month
from centrate.functions.values import all_finite, value_array
from centrate.operators.cleaning import has_content
from centrate.operators.snapshots import build_complete_snapshots
from centrate.operators.states import (
    FIRST_ROW,
    N_ROWS,
    count_states,
    find_complete_states,
    find_recurring_states,
    is_recurring,
    top_n_per_machine,
)
from centrate.operators.timeline import ENDED_AT, STARTED_AT, find_constant_periods
from centrate.plant import OPERATING_STATE, SETTINGS, SLUDGE_FLOW, TURBIDITY
from centrate.schema import MACHINE, PARAMETER, RECORDED_AT
from centrate.sources.tables import load_catalog_parameters, read_archive
from centrate.storage.workspace import materialize

# HyperLogLog sketches of 2^16 registers have a standard error of 0.4 %.
_SKETCH_BITS = 16


def recurring_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operating states that occur in at least two aligned rows. Only these are used for training."""
    states = find_recurring_states(read_archive(spark, data_dir), OPERATING_STATE)
    return states.select(FIRST_ROW, *alias_columns_by_tag(OPERATING_STATE), N_ROWS)


def distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate aligned rows on all catalog parameters, retaining states that occur only once as well."""
    parameters = load_catalog_parameters(spark, data_dir)
    states = count_states(read_archive(spark, data_dir), parameters)
    return states.select(
        FIRST_ROW, "last_row", value_array(wide_columns(parameters)).alias("cells")
    )


def top_states_per_machine(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` most frequent states per machine, with the number of machines on which each recurs."""
    columns = wide_columns(OPERATING_STATE)
    states = find_complete_states(
        read_archive(spark, data_dir), OPERATING_STATE, per_machine=True
    )
    states = materialize(states, "states")
    machine_counts = states.groupBy(*columns).agg(F.count("*").alias("n_machines"))
    return (
        top_n_per_machine(states, [F.desc(N_ROWS), FIRST_ROW], top_n)
        .join(machine_counts, columns)
        .select(
            MACHINE,
            "place",
            *alias_columns_by_tag(OPERATING_STATE),
            N_ROWS,
            FIRST_ROW,
            "n_machines"
        )
    )


def steady_periods(
    spark: SparkSession, data_dir: str, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return the periods in which a machine's operating state is constant for at least two consecutive snapshots."""
    snapshots = build_complete_snapshots(read_archive(spark, data_dir), OPERATING_STATE)
    return (
        find_constant_periods(snapshots, wide_columns(OPERATING_STATE), max_gap)
        .where(F.col("n_snapshots") > 1)
        .select(
            MACHINE,
            STARTED_AT,
            ENDED_AT,
            "n_snapshots",
            *alias_columns_by_tag(OPERATING_STATE)
        )
    )


def best_settings_per_machine(
    spark: SparkSession, data_dir: str, min_snapshots: int = 3
) -> DataFrame:
    """Return the settings with the lowest mean turbidity per machine, over snapshots with positive sludge flow.

    Settings must occur in at least ``min_snapshots`` snapshots. Means are rounded to six decimals for ranking, and
    ties are broken by highest snapshot count, then earliest use.
    """
    columns = wide_columns(SETTINGS)
    turbidity = wide_column(TURBIDITY)
    n_snapshots = F.col("n_snapshots")
    settings_stats = (
        build_complete_snapshots(read_archive(spark, data_dir), OPERATING_STATE)
        .where(F.col(wide_column(SLUDGE_FLOW)) > 0)
        .groupBy(MACHINE, *columns)
        .agg(
            F.count("*").alias("n_snapshots"),
            F.avg(turbidity).alias("mean_label"),
            F.min(RECORDED_AT).alias("first_used"),
        )
    )
    sort_key = F.when(
        n_snapshots >= min_snapshots,
        F.struct(F.round("mean_label", 6), -n_snapshots, "first_used"),
    )
    return (
        settings_stats.groupBy(MACHINE)
        .agg(
            F.min_by(
                F.struct(*alias_columns_by_tag(SETTINGS), n_snapshots, "mean_label"),
                sort_key,
            ).alias("best"),
            (F.sum(F.col("mean_label") * n_snapshots) / F.sum(n_snapshots)).alias(
                "machine_mean_label"
            ),
        )
        .where(F.isnotnull("best"))
        .select(MACHINE, "best.*", "machine_mean_label")
    )


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each preprocessing stage, from raw readings to training states."""
    readings = read_archive(spark, data_dir)
    reading_counts = readings.agg(
        F.count("*").alias("read"),
        F.count_if(has_content()).alias("not_empty"),
        F.count_if(F.col(PARAMETER).isin(*OPERATING_STATE)).alias("selected"),
    )
    state_counts = count_states(readings, OPERATING_STATE).agg(
        F.coalesce(F.sum(N_ROWS), F.lit(0)).alias("aligned"),
        F.count("*").alias("distinct"),
        F.count_if(is_recurring()).alias("recurring"),
        F.count_if(is_recurring() & all_finite(wide_columns(SETTINGS))).alias(
            "complete"
        ),
        F.count_if(is_recurring() & all_finite(wide_columns(OPERATING_STATE))).alias(
            "labelled"
        ),
    )
    return reading_counts.unpivot([], None, "stage", N_ROWS).union(
        state_counts.unpivot([], None, "stage", N_ROWS)
    )


def approx_distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct state counts, to show whether more history still adds new states.

    The cumulative count is computed from a union of fixed-size monthly sketches, so each snapshot is read only once.
    """
    state_hash = F.xxhash64(*wide_columns(OPERATING_STATE))
    monthly_sketches = (
        build_complete_snapshots(read_archive(spark, data_dir), OPERATING_STATE)
        .groupBy(utc_month(RECORDED_AT).alias("month_start"))
        .agg(
            F.count("*").alias("n_snapshots"),
            F.hll_sketch_agg(state_hash, _SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly_sketches.select(
        "month_start",
        "n_snapshots",
        F.hll_sketch_estimate("sketch").alias("states_in_month"),
        F.hll_sketch_estimate(cumulative_sketch).alias("states_so_far"),
    )
