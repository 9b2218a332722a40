"""Descriptive statistics for sensor values, each computed in a single pass over the data."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrate.functions.names import wide_column, wide_columns
from centrate.functions.values import is_finite, sample_stddev, value_array
from centrate.operators.moments import MOMENT_FIELDS, Moments, pool_moments_by
from centrate.operators.small_data import create_local_dataframe
from centrate.operators.states import N_ROWS


def build_summary_aggregates(value: Column) -> list[Column]:
    """Build count, mean, sample standard deviation, min and max aggregates over the finite values."""
    finite_value = F.when(is_finite(value), value)
    return [
        F.count(finite_value).alias("n_finite"),
        F.avg(finite_value).alias("mean"),
        sample_stddev(finite_value).alias("stddev"),
        F.min(finite_value).alias("minimum"),
        F.max(finite_value).alias("maximum"),
    ]


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[Column],
    aggregates: Sequence[Column],
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Unpivot the columns into ``value`` and apply the same aggregates to each in a single pass.

    Returns one row per column ``position``, even for empty input. Unpivoting keeps the generated code small
    regardless of the number of columns.
    """
    unpivoted_df = df.select(
        *beside, F.posexplode(value_array(columns)).alias("position", "value")
    )
    positions_df = create_local_dataframe(
        df.sparkSession, [(i,) for i in range(len(columns))], "position int"
    )
    return (
        unpivoted_df.unionByName(positions_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(*aggregates)
    )


def profile_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Return one row of summary statistics per named column."""
    aggregates = [
        F.count("value").alias("n_values"),
        *build_summary_aggregates(F.col("value")),
    ]
    name_col = F.lit(list(columns))[F.col("position")].alias("column_name")
    return (
        aggregate_columns(df, list(columns.values()), aggregates)
        .select(name_col, "*")
        .drop("position")
    )


def profile_states(states: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Profile each parameter of the counted states, plus their occurrence counts under the name ``count``."""
    columns = {name: F.col(wide_column(name)) for name in parameters}
    return profile_columns(states, {**columns, "count": F.col(N_ROWS).cast("double")})


def correlation_matrix(snapshots: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each parameter pair over the snapshots that contain both.

    The correlation is null if either parameter is constant. Each task computes partial moments for every pair
    with NumPy, because hundreds of ``corr`` aggregates exceed Spark's codegen limits and run about 30x slower.
    """
    names = sorted(parameters)
    pairs = list(combinations(range(len(names)), 2))

    def compute_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair_moments = [Moments.empty(2)] * len(pairs)
        for batch in batches:
            columns = np.ascontiguousarray(batch.to_numpy(dtype=float).T)
            is_present = ~np.isnan(columns)
            for pair_id, (a, b) in enumerate(pairs):
                pair_moments[pair_id] += Moments.of_columns(
                    columns[[a, b]].compress(is_present[a] & is_present[b], axis=1)
                )
        if rows := [
            (pair_id, *moments.to_row())
            for pair_id, moments in enumerate(pair_moments)
            if moments.count
        ]:
            yield pd.DataFrame(rows)

    moments_df = snapshots.select(*wide_columns(names)).mapInPandas(
        compute_moments, f"cell int, {MOMENT_FIELDS}"
    )
    pairs_df = create_local_dataframe(
        snapshots.sparkSession,
        [(pair_id, names[a], names[b]) for pair_id, (a, b) in enumerate(pairs)],
        "cell int, parameter_a string, parameter_b string",
    )
    variance_a, covariance, _, variance_b = (
        F.col("covariances")[index] for index in range(4)
    )
    correlation = F.try_divide(covariance, F.sqrt(variance_a) * F.sqrt(variance_b))
    return pairs_df.join(pool_moments_by(moments_df, "cell"), "cell", "left").select(
        "parameter_a",
        "parameter_b",
        F.coalesce("n", F.lit(0)).alias("n_snapshots"),
        F.when(F.abs(correlation) > 1, F.signum(correlation))
        .otherwise(correlation)
        .alias("correlation"),
    )
