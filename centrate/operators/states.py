"""Operating states: the distinct value combinations among wide rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centrate.functions.names import wide_columns
from centrate.functions.values import all_finite
from centrate.operators.alignment import align_by_position
from centrate.schema import MACHINE, ROW_ID

FIRST_ROW = "first_row"
N_ROWS = "n_rows"


def count_states(
    readings: DataFrame, parameters: Sequence[str], per_machine: bool = False
) -> DataFrame:
    """Return each distinct position-aligned row with its ``n_rows``, ``first_row`` and ``last_row``.

    Nulls group together, as do NaNs. Partial aggregation reduces a very common state, such as standby, to one row
    per task before the shuffle.
    """
    group_cols = [MACHINE] if per_machine else []
    return (
        align_by_position(readings, parameters, per_machine)
        .groupBy(*group_cols, *wide_columns(parameters))
        .agg(
            F.count("*").alias(N_ROWS),
            F.min(ROW_ID).alias(FIRST_ROW),
            F.max(ROW_ID).alias("last_row"),
        )
        .where(
            F.col(N_ROWS) > 0
        )  # With no parameters, the global aggregate would emit a spurious state.
    )


def is_recurring() -> Column:
    """Return a predicate for states that occur more than once. Single occurrences are treated as transients."""
    return F.col(N_ROWS) > 1


def find_recurring_states(
    readings: DataFrame, parameters: Sequence[str], per_machine: bool = False
) -> DataFrame:
    """Return the states that occur in at least two aligned rows. Only these are used for training."""
    return count_states(readings, parameters, per_machine).where(is_recurring())


def find_complete_states(
    readings: DataFrame, parameters: Sequence[str], per_machine: bool = False
) -> DataFrame:
    """Return the recurring states in which every value is finite."""
    return find_recurring_states(readings, parameters, per_machine).where(
        all_finite(wide_columns(parameters))
    )


def top_n_per_machine(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per machine in the given order, with their rank in ``place``.

    Spark applies the limit in each task before the shuffle, so a high-volume machine does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(MACHINE).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)
