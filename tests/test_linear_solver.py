"""Tests for moment aggregation and the moment-based elastic net solver."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from centrate.functions.names import wide_column, wide_columns
from centrate.models.elastic_net import ElasticNetParams, mean_squared_error, solve
from centrate.models.linear import LinearModel
from centrate.models.mllib import from_mllib_regression
from centrate.models.scaler import Scaler
from centrate.models.tuning import GRID, select_best_params, cross_validate
from centrate.operators.moments import Moments, collect_moments, collect_moments_by
from tests.support import brute_force
from tests.support.compare import assert_same_rows

FEATURES = ["a", "b", "c", "d"]
NAMES = [*FEATURES, "label"]


def make_correlated_dataset(
    seed: int, n_rows: int = 60, noise_scale: float = 0.5
) -> np.ndarray:
    """Generate correlated features on very different scales, with a noisy linear label."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, 1)) + noise_scale * rng.normal(size=(n_rows, 4))
    labels = features @ rng.normal(size=4) + rng.normal(size=n_rows)
    return np.column_stack([features * [1, 400, 0.01, 5] + [0, 3000, 1, 30000], labels])


@pytest.fixture(scope="module")
def frame(spark):
    rows = [
        (*row, index % 3)
        for index, row in enumerate(make_correlated_dataset(0).tolist())
    ]
    wide_df = spark.createDataFrame(rows, [*wide_columns(NAMES), "fold"]).repartition(2)
    return (
        VectorAssembler(inputCols=wide_columns(FEATURES), outputCol="features")
        .transform(wide_df)
        .cache()
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(
    seed=st.integers(0, 10**6),
    count=st.sampled_from([3, 5, 12, 200]),
    independence=st.sampled_from([0.0, 0.001, 0.1, 3.0]),
    setting=st.sampled_from(GRID),
)
def test_solver_converges_across_grid_even_with_collinear_features(
    seed, count, independence, setting
):
    rows = make_correlated_dataset(seed, count, independence)
    actual = np.append(*solve(Moments.of_columns(rows.T), setting))
    expected = brute_force.fit(rows, *setting[1:])
    assert (
        brute_force.objective(rows, actual, *setting[1:])
        <= brute_force.objective(rows, expected, *setting[1:]) * 1.0001
    )


@settings(deadline=None, derandomize=True, database=None)
@given(seed=st.integers(0, 10**6), cuts=st.lists(st.integers(0, 60), max_size=6))
def test_pooled_moments_match_full_dataset_and_keep_constants_exact(seed, cuts):
    rows = make_correlated_dataset(seed)
    rows[:, 2] = 0.1
    pooled = Moments.pool(
        (Moments.of_columns(partition.T) for partition in np.split(rows, sorted(cuts))),
        5,
    )
    assert pooled.count == 60
    assert pooled.means == pytest.approx(rows.mean(axis=0))
    assert pooled.covariance == pytest.approx(np.cov(rows.T, bias=True))
    assert pooled.means[2] == 0.1 and not pooled.covariance[2].any()


def test_mse_from_moments_matches_mse_from_rows():
    rows = make_correlated_dataset(1)
    model = np.array([1.0, -0.002, 30.0, 0.1, -3000.0])
    mse_from_moments = mean_squared_error(
        Moments.of_columns(rows.T), model[:-1], model[-1]
    )
    assert mse_from_moments == pytest.approx(brute_force.rmse(rows, model) ** 2)


def test_null_or_non_finite_value_predicts_nan_even_for_constant_feature(spark):
    model = LinearModel(Scaler(("a", "b"), (1.0, 5.0), (2.0, 0.0)), (-4.0, 9.0), 0.5)
    invalid_values = [None, np.nan, np.inf, -np.inf]
    rows = [
        (3.0, 7.0),
        *((value, 7.0) for value in invalid_values),
        *((3.0, value) for value in invalid_values),
    ]
    wide_df = spark.createDataFrame(rows, wide_columns(["a", "b"]))
    assert_same_rows(wide_df.select(model.prediction()), [(-3.5,), *[(np.nan,)] * 8])


def test_scaler_matches_mllib(frame):
    mllib_scaler = StandardScaler(inputCol="features", withMean=True, withStd=True).fit(
        frame
    )
    scaler = Scaler.fit(FEATURES, collect_moments(frame, NAMES))
    assert scaler.means == pytest.approx(mllib_scaler.mean.toArray())
    assert scaler.stddevs == pytest.approx(mllib_scaler.std.toArray())


def test_cross_validation_and_refitted_model_match_mllib(frame):
    grid = [
        ElasticNetParams(1000, 0.01, 1.0),
        ElasticNetParams(1000, 0.1, 0.5),
        ElasticNetParams(1000, 1.0, 0.0),
    ]
    estimator = LinearRegression(labelCol=wide_column("label"), tol=1e-14)
    param_keys = (estimator.maxIter, estimator.regParam, estimator.elasticNetParam)
    mllib_cv = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=[dict(zip(param_keys, params)) for params in grid],
        evaluator=RegressionEvaluator(labelCol=wide_column("label")),
        foldCol="fold",
    ).fit(frame.withColumn("fold", F.col("fold").cast("int")))

    fold_moments = list(collect_moments_by(frame, NAMES, F.col("fold")).values())
    errors = cross_validate(fold_moments, grid)
    pooled_moments = Moments.pool(fold_moments, len(NAMES))
    assert list(errors.values()) == pytest.approx(mllib_cv.avgMetrics, rel=1e-5)

    model = LinearModel.fit(
        pooled_moments, Scaler.fit(FEATURES, pooled_moments), select_best_params(errors)
    )
    converted_model = from_mllib_regression(
        mllib_cv.bestModel, Scaler.identity(FEATURES)
    )
    scored_df = mllib_cv.transform(frame).select(
        "prediction", model.prediction(), converted_model.prediction()
    )
    expected, refitted_predictions, converted_predictions = np.array(
        scored_df.collect()
    ).T
    assert refitted_predictions == pytest.approx(expected, abs=1e-5)
    assert converted_predictions == pytest.approx(expected)
