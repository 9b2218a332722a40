"""Tests for the training workflows, from the CSV export to a saved model."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from centrate.config import ConfigError, TrainingConfig
from centrate.functions.names import wide_column
from centrate.models.linear import LinearModel
from centrate.models.mllib import resolve_model_path
from centrate.models.scaler import Scaler
from centrate.models.store import ModelStore, UnknownModelError
from centrate.models.training import assign_fold, train_model
from centrate.operators import cleaning
from centrate.plans import training
from centrate.plant import OPERATING_STATE, SETTINGS, TURBIDITY
from centrate.schema import READING_SCHEMA
from centrate.storage import files
from centrate.storage.workspace import get_shared_root
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_records
from tests.support.fleet import (
    ALL_FEATURES,
    CATALOG,
    LATITUDE,
    build_export_rows,
    reports,
)


def check_linear_run(result, states: dict, store: ModelStore, model_name: str) -> None:
    """Assert that predictions match an exact fit on the training states with the selected hyperparameters."""
    assert sorted(result.first_row) == sorted(states)
    rows = np.array([states[row_id] for row_id in result.first_row])
    is_test = result.is_test
    summary = result.iloc[0]
    coefficients = brute_force.fit(
        rows[~is_test], summary.reg_param, summary.elastic_net
    )
    assert result.prediction.to_numpy() == pytest.approx(
        rows[:, :-1] @ coefficients[:-1] + coefficients[-1]
    )
    assert summary.test_rmse == pytest.approx(
        brute_force.rmse(rows[is_test], coefficients)
    )
    assert summary.test_r2 == pytest.approx(
        1 - summary.test_rmse**2 / rows[is_test, -1].var()
    )

    tuning = store.load_report(model_name, "tuning").toPandas()
    best = tuning[tuning.is_best].iloc[0]
    assert len(tuning) == 36 and best.mean_rmse == tuning.mean_rmse.min()
    assert (best.reg_param, best.elastic_net, best.max_iter) == (
        summary.reg_param,
        summary.elastic_net,
        summary.max_iter,
    )
    assert store.load_report(model_name, "metrics").first().rmse == summary.test_rmse
    assert store.load_report(model_name, "profile").count() == rows.shape[1] + 1
    assert store.load(model_name).scaler.means == pytest.approx(
        rows[~is_test, :-1].mean(axis=0)
    )


def test_trains_linear_model_on_machine_settings(spark, medium_dir, tmp_path):
    result = training.train_linear_selected(spark, medium_dir, str(tmp_path)).toPandas()
    states = brute_force.states(brute_force.load_exported_readings(medium_dir))
    assert [tuple(row) for row in result.iloc[:, 1:7].to_numpy()] == [
        states[row_id] for row_id in result.first_row
    ]
    assert 0.1 < result.is_test.mean() < 0.3
    check_linear_run(
        result, states, ModelStore(spark, str(tmp_path)), "linear_selected"
    )


def test_trains_linear_model_on_all_parameters_with_constant_feature(
    spark, odd_dir, tmp_path
):
    result = training.train_linear_all(spark, odd_dir, str(tmp_path)).toPandas()
    features = sorted(ALL_FEATURES)
    store = ModelStore(spark, str(tmp_path))
    states = brute_force.states(
        brute_force.load_exported_readings(odd_dir), [*features, TURBIDITY]
    )
    assert [(*row.features, row.label) for row in result.itertuples()] == [
        states[row_id] for row_id in result.first_row
    ]
    check_linear_run(result, states, store, "linear_all")

    model = store.load("linear_all")
    assert list(model.features) == features
    assert model.scaler.stddevs[features.index(LATITUDE)] == 0


def test_trains_network_on_machine_settings(spark, odd_dir, tmp_path):
    result = training.train_network(spark, odd_dir, str(tmp_path)).toPandas()
    assert sorted(result.first_row) == sorted(
        brute_force.states(brute_force.load_exported_readings(odd_dir))
    )
    errors = (result.prediction - result.pv16).groupby(result.subset)
    mse = errors.agg(lambda values: (values**2).mean())
    mae = errors.agg(lambda values: values.abs().mean())
    assert (result.test_mse[0], result.test_mae[0]) == pytest.approx(
        (mse["test"], mae["test"])
    )
    assert result.test_r2[0] == pytest.approx(
        1 - mse["test"] / result.pv16[result.subset == "test"].var(ddof=0)
    )

    history = sorted(
        ModelStore(spark, str(tmp_path))
        .load_report("network_selected", "history")
        .collect()
    )
    assert history[-1] == pytest.approx(
        (50, mse["train"], mae["train"], mse["validation"], mae["validation"])
    )
    assert len(history) == 50 and history[-1].train_mse < history[0].train_mse


def test_mllib_pipeline_overwrites_previous_version_and_matches_tuned_model(
    spark, small_dir, odd_dir, tmp_path
):
    training.train_mllib_pipeline(spark, small_dir, str(tmp_path))
    result = training.train_mllib_pipeline(spark, odd_dir, str(tmp_path)).toPandas()
    assert sorted(result.first_row) == sorted(
        brute_force.states(brute_force.load_exported_readings(odd_dir))
    )
    best = (
        ModelStore(spark, str(tmp_path))
        .load_report("linear_selected", "tuning")
        .where("is_best")
        .first()
    )
    rows = result.iloc[:, 1:7].to_numpy()
    coefficients = brute_force.fit(
        rows[result.subset == "train"], best.reg_param, best.elastic_net
    )
    assert result.prediction.to_numpy() == pytest.approx(
        rows[:, :-1] @ coefficients[:-1] + coefficients[-1], abs=1e-4
    )

    null_features = spark.range(1).select(
        *[F.lit(None).cast("double").alias(name) for name in SETTINGS]
    )
    pipeline = PipelineModel.load(resolve_model_path(spark, f"{tmp_path}/pipeline"))
    assert np.isnan(pipeline.transform(null_features).first().prediction)


@pytest.mark.parametrize(
    "job",
    [
        training.train_linear_selected,
        training.train_linear_all,
        training.train_network,
        training.train_mllib_pipeline,
    ],
)
def test_empty_input_returns_empty_result_with_same_schema(
    spark, empty_dir, small_dir, job
):
    empty_result = job(spark, empty_dir)
    nonempty_result = job(spark, small_dir)
    assert empty_result.isEmpty() and not nonempty_result.isEmpty()
    assert empty_result.dtypes == nonempty_result.dtypes


def test_validates_configs_and_runs_valid_ones(spark, odd_dir, tmp_path):
    parameter_names = [
        row.nome_parametro for row in brute_force.load_exported_readings(odd_dir)
    ]

    def count_readings(*parameters: str) -> int:
        return sum(name in parameters for name in parameter_names)

    output_dir = tmp_path / "models"
    result = training.train_from_configs(spark, odd_dir, str(output_dir))
    assert_same_rows(
        result.withColumn("test_rmse", result.test_rmse > 0),
        [
            ("plain", "accepted", count_readings(*OPERATING_STATE), SETTINGS, True),
            (
                "same output",
                "accepted",
                count_readings(SETTINGS[0], TURBIDITY),
                SETTINGS[:1],
                True,
            ),
            ("pressure", "accepted", count_readings(*CATALOG), SETTINGS[:2], True),
            (
                "tiny sample",
                "accepted",
                count_readings(*CATALOG),
                sorted(ALL_FEATURES),
                None,
            ),
            ("label only", "accepted", count_readings(TURBIDITY), [], True),
            ("forest", "bad_type", None, None, None),
            ("nameless", "no_output", None, None, None),
            ("percent", "bad_partitioning", None, None, None),
            ("no test", "bad_partitioning", None, None, None),
            ("unfinished", "bad_partitioning", None, None, None),
            ("label not kept", "unknown_parameter", None, None, None),
            ("null feature", "unknown_parameter", None, None, None),
        ],
    )
    store = ModelStore(spark, str(output_dir))
    assert store.load("turbidity").features == SETTINGS[:1]
    assert store.load("../pressure").scaler == Scaler.identity(SETTINGS[:2])
    assert [path.name for path in tmp_path.iterdir()] == ["models"]
    assert not (output_dir / "refused").exists() and not list(
        (output_dir / "mean").rglob("profile")
    )


def test_too_many_parameter_names_rejects_only_configs_that_pivot_all(
    spark, fleet, tmp_path
):
    extra_lines = build_export_rows(
        {"strays.csv": [f",m1,1,,,,stray {number}," for number in range(10_001)]}
    )
    data_dir = fleet.having(
        export_lines=fleet.tables["export_lines"] + extra_lines
    ).write(tmp_path)
    result = {
        row["config_name"]: row
        for row in collect_records(training.train_from_configs(spark, data_dir))
    }
    assert (
        len(result) == len(fleet.tables["train_configs"])
        and result["plain"]["test_rmse"] > 0
    )
    rejected = {
        name for name, row in result.items() if row["status"] == "too_many_parameters"
    }
    assert rejected == {"pressure", "tiny sample"}


def test_failed_training_run_does_not_block_other_configs(spark, odd_dir, tmp_path):
    (tmp_path / "mean").write_text("a file where a model's folder should go")
    result = {
        row["config_name"]: row
        for row in collect_records(
            training.train_from_configs(spark, odd_dir, str(tmp_path))
        )
    }
    assert (
        result["label only"]["status"] == "failed" and result["plain"]["test_rmse"] > 0
    )


def test_training_leaves_no_scratch_copy_of_readings(spark, odd_dir):
    scratch_dir = f"{get_shared_root(spark)}/centrate-scratch"
    entries_before = set(files.children(spark, scratch_dir))
    training.train_linear_selected(spark, odd_dir)
    assert {
        name.partition("-")[0]
        for name in set(files.children(spark, scratch_dir)) - entries_before
    } == {"states"}


@pytest.mark.parametrize("n_states", [3, 10])
def test_small_dataset_populates_all_three_folds(spark, n_states):
    states = spark.range(n_states).select(
        F.col("id").cast("double").alias(wide_column("a"))
    )
    for seed in range(8):
        assert states.select(assign_fold(states, ["a"], seed)).distinct().count() == 3


def test_duplicate_rows_are_sampled_independently_and_deterministically(
    spark, monkeypatch
):
    duplicates = spark.range(1000).select(
        F.lit("a").alias("x"), F.lit(None).cast("double").alias("y")
    )
    n_sampled = cleaning.sample_by_content(duplicates, 0.5, seed=1).count()
    monkeypatch.setattr(cleaning, "_COPIES_PER_TASK", 70)
    assert (
        440 < n_sampled < 560
        and cleaning.sample_by_content(duplicates.repartition(3), 0.5, seed=1).count()
        == n_sampled
    )


def test_training_respects_sample_fraction_split_weights_and_seed(spark, tmp_path):
    readings = spark.createDataFrame(
        reports([(float(value),) for value in range(2000)]), READING_SCHEMA
    )
    split = {"sample": 0.25, "train": 3, "test": 2, "random_state": 7}
    raw_config = {
        "model_name": "m",
        "training_type": "lr",
        "params": SETTINGS[:1],
        "prediction_feature": SETTINGS[0],
    }
    config = TrainingConfig.from_mapping(
        raw_config | {"dataset_partitioning": split, "min_occurrences": 1}
    )

    def get_split_assignments(config: TrainingConfig) -> dict[float, str]:
        run = train_model(
            readings, SETTINGS[:1], config, ModelStore(spark, str(tmp_path))
        )
        return dict(run.states.select(wide_column(SETTINGS[0]), "subset").collect())

    baseline = get_split_assignments(config)
    reseeded = get_split_assignments(replace(config, seed=8))
    assert (
        430 < len(baseline) < 570
        and 0.33 < np.mean([subset == "test" for subset in baseline.values()]) < 0.47
    )
    assert (
        get_split_assignments(config) == baseline
        and len(baseline.keys() & reseeded.keys()) < 200
    )
    assert any(
        reseeded[value] != baseline[value]
        for value in baseline.keys() & reseeded.keys()
    )


def test_named_config_saves_model_under_custom_output_name(spark, odd_dir, tmp_path):
    run = training.train_named_config(spark, odd_dir, "plain", "renamed", str(tmp_path))
    assert ModelStore(spark, str(tmp_path)).load("renamed") == run.model


@pytest.mark.parametrize(
    ("name", "reason"),
    [("missing", "no training configuration"), ("forest", "bad_type")],
)
def test_unknown_or_invalid_config_raises(spark, odd_dir, tmp_path, name, reason):
    with pytest.raises(ConfigError, match=reason):
        training.train_named_config(spark, odd_dir, name, "output", str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_per_machine_training_can_keep_single_occurrence_states(spark, tmp_path):
    rows = np.random.default_rng(0).uniform(1, 2, (40, 6))
    rows[:, -1] = 2 * rows[:, 0] - 3 * rows[:, 1] + 1
    incomplete_report = reports([(9.0,)], "a")
    readings = spark.createDataFrame(
        incomplete_report + reports(rows.tolist(), "b"), READING_SCHEMA
    )
    store = ModelStore(spark, str(tmp_path))
    assert (
        train_model(
            readings,
            OPERATING_STATE,
            TrainingConfig("m", "lr", TURBIDITY, OPERATING_STATE),
            store,
        )
        is None
    )

    config = TrainingConfig(
        "m", "lr", TURBIDITY, OPERATING_STATE, min_occurrences=1, per_machine=True
    )
    run = train_model(readings, OPERATING_STATE, config, store)
    assert len(collect_records(run.states)) == 40 and run.test_errors.r2 > 0.99


def test_saved_model_overwrites_previous_version_and_round_trips_exactly(
    spark, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    new_model = LinearModel(Scaler(("umidità",), (1 / 3,), (0.1,)), (5e-324,), -1e308)
    store.save("Model/1", LinearModel(Scaler.identity(SETTINGS), (1.0,) * 5, 0.0))
    store.save_report("Model/1", "tuning", spark.range(1))
    store.save("Model/1", new_model)
    assert (
        store.load("Model/1")
        == ModelStore(spark, str(tmp_path)).load("Model/1")
        == new_model
    )
    with pytest.raises(FileNotFoundError):
        store.load_report("Model/1", "tuning")
    with pytest.raises(UnknownModelError):
        store.load("model/1")
