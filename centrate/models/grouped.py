"""Distributed fitting and scoring of one linear model per group, such as per machine.

The inputs are DataFrames of moments with one row per group, so the cost is independent of group size.
"""

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrate.functions.names import tag, wide_columns
from centrate.models.elastic_net import ElasticNetParams, mean_squared_error, solve
from centrate.models.tuning import leave_one_out_moments
from centrate.operators.moments import Moments, build_keyed_schema, pool_moments_by
from centrate.operators.small_data import collect_at_most

# Coefficients are on the original feature scale.
FIT_FIELDS = (
    "n_train bigint, coefficients array<double>, intercept double, train_rmse double"
)

# Groups are hashed into blocks, and only the per-block totals are collected to the driver.
DEFAULT_BLOCKS = 64


def fit_row(moments: Moments, params: ElasticNetParams) -> tuple:
    """Fit a model to one training set and return a row matching ``FIT_FIELDS``."""
    coefficients, intercept = solve(moments, params)
    rmse = math.sqrt(mean_squared_error(moments, coefficients, intercept))
    return moments.count, coefficients.tolist(), intercept, rmse


def fit_per_group(moments: DataFrame, key: str, params: ElasticNetParams) -> DataFrame:
    """Fit a separate model to each group and return the key and ``FIT_FIELDS`` columns."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield _fit_training_sets(pdf[key], _read_moments(pdf), params)

    return moments.mapInPandas(fit, build_keyed_schema(moments, key, FIT_FIELDS))


def fit_leave_one_group_out(
    moments: DataFrame, key: str, n_columns: int, params: ElasticNetParams
) -> DataFrame:
    """For each group, fit a model to all other groups and return the key and ``FIT_FIELDS`` columns.

    ``moments`` is read several times. The block count and block size are both about the square root of its row count.
    """
    n_blocks = math.isqrt(moments.count()) + 1
    block_moments = _collect_block_moments(moments, key, n_blocks)
    other_blocks = dict(
        zip(
            block_moments,
            leave_one_out_moments(
                list(block_moments.values()), Moments.empty(n_columns)
            ),
        )
    )

    def fit(block: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_training_sets(
            pdf[key],
            leave_one_out_moments(_read_moments(pdf), other_blocks[block[0]]),
            params,
        )

    return moments.groupBy(_block(key, n_blocks)).applyInPandas(
        fit, build_keyed_schema(moments, key, FIT_FIELDS)
    )


def pool_groups(moments: DataFrame, key: str, n_columns: int) -> Moments:
    """Pool the moments of all groups, collecting a bounded number of rows regardless of the group count."""
    return Moments.pool(
        _collect_block_moments(moments, key, DEFAULT_BLOCKS).values(), n_columns
    )


def predict_from_row(features: Sequence[str]) -> Column:
    """Return the prediction for a wide row, using its own ``coefficients`` and ``intercept`` columns."""
    terms = (
        F.col(name) * F.col("coefficients")[index]
        for index, name in enumerate(wide_columns(features))
    )
    return sum(terms, F.col("intercept"))


def predict_from_map(model: Column, values: Column) -> Column:
    """Score a map of feature values with a model struct of ``feature_names``, ``coefficients`` and ``intercept``.

    Each row's model may use any features in any order. The result is null if the model or a value is missing.
    """
    terms = F.zip_with(
        model["feature_names"],
        model["coefficients"],
        lambda name, weight: values[name] * weight,
    )
    return F.aggregate(terms, model["intercept"], lambda total, term: total + term)


def tagged_coefficients(features: Sequence[str]) -> list[Column]:
    """Expand the ``coefficients`` array into one ``coef_<tag>`` column per feature."""
    return [
        F.col("coefficients")[index].alias(f"coef_{tag(name)}")
        for index, name in enumerate(features)
    ]


def _block(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("block")


def _collect_block_moments(
    moments: DataFrame, key: str, n_blocks: int
) -> dict[int, Moments]:
    totals = pool_moments_by(
        moments.withColumn("block", _block(key, n_blocks)), "block"
    )
    return {
        row.block: Moments.from_row(row)
        for row in sorted(collect_at_most(totals, n_blocks, "blocks"))
    }


def _read_moments(pdf: pd.DataFrame) -> list[Moments]:
    return [Moments.from_row(row) for row in pdf.itertuples()]


def _fit_training_sets(
    keys: pd.Series, training_sets: Sequence[Moments], params: ElasticNetParams
) -> pd.DataFrame:
    return pd.DataFrame(
        [(key, *fit_row(moments, params)) for key, moments in zip(keys, training_sets)]
    )
