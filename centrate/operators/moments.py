"""Counts, means and covariances: the sufficient statistics for fitting a scaler or a linear model.

A single aggregation computes them for all groups. Any number of fits, penalties and folds can then be evaluated
without another pass over the data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrate.functions.names import wide_columns
from centrate.functions.values import value_array, has_multiple_values
from centrate.operators.small_data import collect_at_most
from centrate.settings import MAX_COLLECTED_CELLS

MOMENT_FIELDS = "n bigint, means array<double>, covariances array<double>"


@dataclass(frozen=True, eq=False)
class Moments:
    """The count, means and population covariance matrix of a set of rows. Adding two gives their pooled moments.

    A constant column's mean is exactly its value and its covariances are exactly zero, even after pooling.
    """

    count: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def empty(cls, n_columns: int) -> Moments:
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(n_columns), np.zeros((n_columns, n_columns)))

    @classmethod
    def of_columns(cls, columns: np.ndarray) -> Moments:
        """Compute the moments of an in-memory array of shape (n_columns, n_rows)."""
        n_columns, count = columns.shape
        if not count:
            return cls.empty(n_columns)
        offsets = columns - columns[:, :1]
        mean_offsets = offsets.mean(axis=1)
        offsets -= mean_offsets[:, None]
        return cls(count, columns[:, 0] + mean_offsets, offsets @ offsets.T / count)

    @classmethod
    def pool(cls, groups: Iterable[Moments], n_columns: int) -> Moments:
        """Combine the moments of several groups into the moments of their union."""
        return sum(groups, cls.empty(n_columns))

    @classmethod
    def from_row(cls, row) -> Moments:
        """Build moments from a Spark or pandas row with the ``MOMENT_FIELDS`` schema."""
        means = np.array(row.means, dtype=float)
        covariance = np.array(row.covariances, dtype=float).reshape(
            len(means), len(means)
        )
        is_varying = np.diag(covariance) > 0
        return cls(
            int(row.n),
            means,
            np.where(
                np.outer(is_varying, is_varying), (covariance + covariance.T) / 2, 0.0
            ),
        )

    def to_row(self) -> tuple:
        """Return a tuple matching the ``MOMENT_FIELDS`` schema."""
        return self.count, self.means.tolist(), self.covariance.ravel().tolist()

    @property
    def stddevs(self) -> np.ndarray:
        """Each column's population standard deviation."""
        return np.sqrt(np.diag(self.covariance))

    def __add__(self, other: Moments) -> Moments:
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        w_self = self.count / count
        w_other = other.count / count
        delta = other.means - self.means
        covariance = (
            w_self * self.covariance
            + w_other * other.covariance
            + w_self * w_other * np.outer(delta, delta)
        )
        return Moments(count, self.means + w_other * delta, covariance)


def compute_moments_by(df: DataFrame, parameters: Sequence[str], key: str) -> DataFrame:
    """Aggregate wide rows into one row of ``MOMENT_FIELDS`` per key. All values must be finite.

    The covariance matrix is aggregated row by row, which keeps the generated code size linear in the number of
    parameters. Each task shuffles one matrix per group, regardless of group size.
    """
    columns = wide_columns(parameters)
    covariances = F.array(*[F.covar_pop("_value", name) for name in columns])
    matrix_rows = (
        df.select("*", F.posexplode(value_array(columns)).alias("_line", "_value"))
        .groupBy(key, "_line")
        .agg(
            F.count("*").alias("n"),
            F.when(has_multiple_values("_value"), F.avg("_value"))
            .otherwise(F.min("_value"))
            .alias("mean"),
            F.when(has_multiple_values("_value"), covariances)
            .otherwise(F.array_repeat(F.lit(0.0), len(columns)))
            .alias("cells"),
        )
    )
    matrices = matrix_rows.groupBy(key).agg(
        F.max("n").alias("n"),
        F.sort_array(F.collect_list(F.struct("_line", "mean", "cells"))).alias("lines"),
    )
    return matrices.select(
        key,
        "n",
        F.col("lines.mean").alias("means"),
        F.flatten("lines.cells").alias("covariances"),
    )


def pool_moments_by(moments_df: DataFrame, key: str) -> DataFrame:
    """Pool a DataFrame of moments into one row per key. The key must have low cardinality."""

    def pool_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[Hashable, Moments] = {}
        for batch in batches:
            for group, moments in zip(
                batch[key], map(Moments.from_row, batch.itertuples())
            ):
                totals[group] = totals[group] + moments if group in totals else moments
        if totals:
            yield pd.DataFrame(
                [(group, *total.to_row()) for group, total in totals.items()]
            )

    return moments_df.repartition(key).mapInPandas(
        pool_partition, build_keyed_schema(moments_df, key, MOMENT_FIELDS)
    )


def build_keyed_schema(df: DataFrame, key: str, fields: str) -> str:
    """Build a DDL schema string from the DataFrame's key column followed by the given fields."""
    return f"{key} {df.schema[key].dataType.simpleString()}, {fields}"


def collect_moments_by(
    df: DataFrame, parameters: Sequence[str], group_col: Column
) -> dict[Hashable, Moments]:
    """Collect the moments of a few groups, such as folds or months, sorted by key. Missing groups default to empty."""
    n_columns = len(parameters)
    moments_df = compute_moments_by(
        df.withColumn("_group", group_col), parameters, "_group"
    )
    limit = MAX_COLLECTED_CELLS.of(df.sparkSession) // n_columns**2
    rows = collect_at_most(
        moments_df,
        limit,
        f"groups of {n_columns} parameters ({MAX_COLLECTED_CELLS.key})",
    )
    by_group = {
        row["_group"]: Moments.from_row(row)
        for row in sorted(rows, key=lambda row: row["_group"])
    }
    return defaultdict(lambda: Moments.empty(n_columns), by_group)


def collect_moments(df: DataFrame, parameters: Sequence[str]) -> Moments:
    """Collect the moments of the entire DataFrame."""
    return collect_moments_by(df, parameters, F.lit(True))[True]
