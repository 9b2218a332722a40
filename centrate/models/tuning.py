"""Hyperparameter tuning for the linear model using cross-validation."""

import math
from collections.abc import Mapping, Sequence
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from centrate.models.elastic_net import ElasticNetParams, mean_squared_error, solve
from centrate.operators.moments import Moments
from centrate.operators.small_data import create_local_dataframe

# Hyperparameter grid: iteration limits, regularisation strengths and L1 ratios.
MAX_ITERS = (10, 100, 1000)
REG_PARAMS = (0.01, 0.1, 0.5, 1.0)
ELASTIC_NETS = (0.0, 0.5, 1.0)
FOLDS = 3

GRID = tuple(
    ElasticNetParams(*values) for values in product(MAX_ITERS, REG_PARAMS, ELASTIC_NETS)
)


def leave_one_out_moments(
    groups: Sequence[Moments], base_moments: Moments
) -> list[Moments]:
    """For each group, return the pooled moments of all other groups and ``base_moments``.

    Uses prefix and suffix sums. Subtracting a group from the total would leak that group's outliers into its
    own training set as floating-point error.
    """
    prefix_sums = [base_moments]
    suffix_sums = [Moments.empty(len(base_moments.means))]
    for head, tail in zip(groups, reversed(groups)):
        prefix_sums.append(prefix_sums[-1] + head)
        suffix_sums.append(suffix_sums[-1] + tail)
    return [
        prefix_sums[index] + suffix_sums[len(groups) - 1 - index]
        for index in range(len(groups))
    ]


def cross_validate(
    folds: Sequence[Moments], grid: Sequence[ElasticNetParams] = GRID
) -> dict[ElasticNetParams, float]:
    """Return the mean held-out RMSE across folds for each hyperparameter combination."""
    training_sets = leave_one_out_moments(folds, Moments.empty(len(folds[0].means)))
    return {
        params: fmean(
            math.sqrt(mean_squared_error(held_out, *solve(train_moments, params)))
            for held_out, train_moments in zip(folds, training_sets)
        )
        for params in grid
    }


def select_best_params(cv_errors: Mapping[ElasticNetParams, float]) -> ElasticNetParams:
    """Return the hyperparameters with the lowest error, breaking ties by fewer iterations, then lower penalty."""
    return min(cv_errors, key=lambda params: (cv_errors[params], params))


def tuning_report(
    spark: SparkSession, cv_errors: Mapping[ElasticNetParams, float]
) -> DataFrame:
    """Return one row per hyperparameter combination with its error and an ``is_best`` flag."""
    best_params = select_best_params(cv_errors) if cv_errors else None
    return create_local_dataframe(
        spark,
        [
            (*params, error, params == best_params)
            for params, error in cv_errors.items()
        ],
        "max_iter int, reg_param double, elastic_net double, mean_rmse double, is_best boolean",
    )
