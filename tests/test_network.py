"""Tests for the neural network, the Adam optimiser and distributed training."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrate.functions.names import wide_columns
from centrate.models import network_training
from centrate.models.adam import AdamTrainer, as_layers, initial_state, layer_shapes
from centrate.models.network_training import NetworkConfig, fit_network
from centrate.models.scaler import Scaler
from centrate.models.store import ModelStore
from centrate.operators.moments import collect_moments
from centrate.plans import evaluation, training
from centrate.plans.common_sql import COMPLETE_SNAPSHOTS, STATE_COLUMNS_SQL
from centrate.plant import TURBIDITY
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql, collect_tuples
from tests.support.fleet import ALL_FEATURES, utc

LAYER_SHAPES = layer_shapes(3, (6, 4))


def train(df, config: NetworkConfig):
    is_validation = F.col("number") % 5 == 0
    moments = collect_moments(df.where(~is_validation), ["a", "b", "label"])
    return fit_network(
        df, "label", is_validation, Scaler.identity(["a", "b"]), moments, config
    )


def make_nonlinear_dataset(spark, n_rows: int):
    """Generate rows with the label |a| * b, which a linear model cannot fit."""
    a, b = np.random.default_rng(0).uniform(-2, 2, (2, n_rows))
    rows = zip(range(n_rows), a.tolist(), b.tolist(), (np.abs(a) * b).tolist())
    return spark.createDataFrame(rows, ["number", *wide_columns(["a", "b", "label"])])


@pytest.fixture(scope="module")
def curved(spark):
    return make_nonlinear_dataset(spark, 8000).cache()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(7, 3))
    labels = rng.normal(size=7)
    state = initial_state(LAYER_SHAPES, 0.5, seed=1)
    state[0] += rng.normal(0, 0.1, state.shape[1])

    def loss(weights: np.ndarray) -> float:
        return np.mean((as_layers(weights, LAYER_SHAPES).predict(inputs) - labels) ** 2)

    expected = [
        (loss(state[0] + delta) - loss(state[0] - delta)) / 2e-6
        for delta in np.eye(state.shape[1]) * 1e-6
    ]
    assert AdamTrainer(state, LAYER_SHAPES, 0.001, 0).gradient(
        inputs, labels
    ) == pytest.approx(expected, abs=1e-6)


def test_first_adam_step_moves_each_weight_by_learning_rate():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(32, 3))
    labels = rng.normal(size=32)
    state = initial_state(LAYER_SHAPES, 0.0, seed=1)
    trainer = AdamTrainer(state, LAYER_SHAPES, 0.001, 0)
    descent_direction = -np.sign(trainer.gradient(inputs, labels))
    trainer.step(inputs, labels)
    assert trainer.state[0] - state[0] == pytest.approx(
        0.001 * descent_direction, abs=5e-5
    )


def test_predictions_are_independent_of_batch_size():
    shapes = layer_shapes(20, (128, 64))
    layers = as_layers(initial_state(shapes, 0.0, seed=1)[0], shapes)
    row = np.random.default_rng(0).normal(size=20)
    assert (
        len(
            {
                value
                for n_rows in (1, 7, 384, 1001)
                for value in layers.predict(np.tile(row, (n_rows, 1)))
            }
        )
        == 1
    )


def test_network_outperforms_linear_model_on_nonlinear_data(curved):
    _, history = train(curved, NetworkConfig(epochs=10))
    rows = np.array(curved.drop("number").collect())
    assert (
        history[-1].validation_mse
        < brute_force.rmse(rows, brute_force.fit(rows)) ** 2 / 20
    )


def test_network_outperforms_linear_model_when_averaging_64_shards(spark, curved):
    _, history = train(
        make_nonlinear_dataset(spark, 80_000), NetworkConfig(epochs=10, shards=64)
    )
    rows = np.array(curved.drop("number").collect())
    assert (
        history[-1].validation_mse
        < brute_force.rmse(rows, brute_force.fit(rows)) ** 2 / 4
    )


def test_training_does_not_overflow_on_large_labels(curved):
    label_col = wide_columns(["label"])[0]
    _, history = train(
        curved.withColumn(label_col, F.col(label_col) * 1e30), NetworkConfig(epochs=1)
    )
    assert np.isfinite(history).all()


def test_training_is_independent_of_partitioning_and_aggregation_fan_in(
    curved, monkeypatch
):
    _, baseline_history = train(curved, NetworkConfig(epochs=2))
    monkeypatch.setattr(network_training, "FAN_IN", 2)
    _, tree_reduce_history = train(curved.repartition(7), NetworkConfig(epochs=2))
    assert_same_rows(tree_reduce_history, baseline_history, 1e-6)


def test_saved_network_reproduces_final_learning_curve_metrics(
    spark, fleet, odd_dir, tmp_path
):
    curve = sorted(
        collect_tuples(evaluation.network_learning_curve(spark, odd_dir, str(tmp_path)))
    )
    rows = brute_force.to_matrix(brute_force.snapshots(fleet.tables["readings"]))
    n_train = int(0.8 * len(rows))
    model = ModelStore(spark, str(tmp_path)).load("network")
    assert model.scaler.means == pytest.approx(rows[:n_train, :-1].mean(axis=0))

    errors = (
        model.layers.predict((rows[:, :-1] - model.scaler.means) / model.scaler.stddevs)
        - rows[:, -1]
    )
    metrics = [
        np.mean(np.abs(subset) ** power)
        for subset in np.split(errors, [n_train])
        for power in (2, 1)
    ]
    assert [row[0] for row in curve] == list(range(1, 51))
    assert curve[-1] == pytest.approx((50, n_train, len(rows) - n_train, *metrics))
    assert curve[-1][3] < curve[0][3]
    assert (
        ModelStore(spark, str(tmp_path)).load_report("network", "recipe").first().shards
        == NetworkConfig.shards
    )


def test_network_outperforms_least_squares_on_validation_snapshots(spark, medium_dir):
    last_epoch = max(evaluation.network_learning_curve(spark, medium_dir).collect())
    query = f"SELECT {STATE_COLUMNS_SQL} FROM {COMPLETE_SNAPSHOTS} ORDER BY data_registrazione, id_macchina"
    train_rows, validation_rows = np.split(
        np.array(run_sql(medium_dir, query)[1]), [last_epoch.n_train]
    )
    assert (
        last_epoch.validation_mse
        < brute_force.rmse(validation_rows, brute_force.fit(train_rows)) ** 2
    )


def test_network_outperforms_least_squares_on_test_states(spark, large_dir):
    result = training.train_network(spark, large_dir).toPandas()
    train_rows, test_rows = (
        result[result.subset == name].iloc[:, 1:7].to_numpy()
        for name in ("train", "test")
    )
    assert (
        len(result) >= 1500
        and result.test_mse[0]
        < brute_force.rmse(test_rows, brute_force.fit(train_rows)) ** 2
    )


def test_network_outperforms_linear_model_on_holdout_snapshots(spark, large_dir):
    pdf = evaluation.compare_linear_network(spark, large_dir).toPandas()
    assert np.mean((pdf.network_prediction - pdf.label) ** 2) < np.mean(
        (pdf.linear_prediction - pdf.label) ** 2
    )


def test_model_comparison_scores_holdout_snapshots_and_saves_metrics(
    spark, fleet, odd_dir, tmp_path
):
    snapshots = brute_force.snapshots(
        fleet.tables["readings"], [*ALL_FEATURES, TURBIDITY]
    )
    linear_model = brute_force.fit(
        brute_force.to_matrix(snapshots, lambda key: key[0] < utc(2024, 10, 1)), 0.01
    )
    expected = [
        (machine, time, values[-1], linear_model @ [*values[:-1], 1])
        for (time, machine), values in snapshots.items()
        if time >= utc(2024, 10, 1)
    ]
    result = evaluation.compare_linear_network(
        spark, odd_dir, str(tmp_path), recipe=NetworkConfig(epochs=3)
    )
    assert_same_rows(result.drop("network_prediction"), expected, 1e-7)

    pdf = result.toPandas()
    metrics_df = ModelStore(spark, str(tmp_path)).load_report("comparison", "metrics")
    assert np.isfinite(pdf.network_prediction).all()
    expected_metrics = [
        (name, np.mean((pdf[name] - pdf.label) ** 2)) for name in pdf.columns[3:]
    ]
    assert_same_rows(metrics_df.select("model", "mse"), expected_metrics)
