"""Check dose recommendations, model promotion, alarms and portable models against brute-force results."""

import math
from collections import defaultdict
from functools import partial
from itertools import product

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel

from centrate.config import ConfigError
from centrate.models.mllib import PortableModel, resolve_model_path
from centrate.models.store import UnknownModelError
from centrate.plans import monitoring, operations, serving
from centrate.plant import MACHINE_TOPIC, OPERATING_STATE, SETTINGS, TURBIDITY
from centrate.sources.tables import load_catalog_ranges, load_network_model
from centrate.storage.table import StoredTable, latest_by
from centrate.streaming.predictions import serve_portable_models
from centrate.streaming.running import stream_recorded_topics
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_records
from tests.support.fleet import Fleet, MessageLog, Reading, reports, utc

CUTOFF_TIME = utc(2024, 10, 1)


def test_recommends_lowest_dose_without_increasing_predicted_turbidity(
    spark, fleet, odd_dir
):
    model = load_network_model(spark, odd_dir, "selected_net")
    ranges = load_catalog_ranges(spark, odd_dir)
    w1, b1, w2, b2, w3, b3 = model.layers
    stddevs = np.where(model.scaler.stddevs, model.scaler.stddevs, np.inf)

    def score_dose(values: list[float], flow: float, concentration: float) -> tuple:
        scaled = (
            np.array([*values[:2], flow, values[3], concentration]) - model.scaler.means
        ) / stddevs
        return (
            flow,
            concentration,
            flow * concentration,
            float(((scaled @ w1 + b1).clip(0) @ w2 + b2).clip(0) @ w3 + b3),
        )

    grid, expected = (
        list(product(*[np.linspace(*ranges[SETTINGS[k]], 6).tolist() for k in (2, 4)])),
        [],
    )
    for (time, machine), values in brute_force.snapshots(
        fleet.tables["readings"], SETTINGS
    ).items():
        current, trials = score_dose(values, values[2], values[4]), [
            score_dose(values, *pair) for pair in grid
        ]
        candidates = [
            trial
            for trial in trials
            if round(trial[2], 6) < round(current[2], 6)
            and trial[3] <= current[3] + 1e-9
        ]
        best = min(
            candidates,
            key=lambda trial: (round(trial[2], 6), trial[0]),
            default=current,
        )
        expected += [(machine, time, *current[2:], *best)] * (values[3] > 0)
    assert_same_rows(operations.recommend_polymer_dose(spark, odd_dir), expected)
    assert {row[2] == row[6] for row in expected} == {True, False}


def test_promotes_new_model_only_if_rmse_improves(spark, fleet, tmp_path):
    def rmse(model: tuple | None, rows: list[dict]) -> float | None:
        if not (model and rows):
            return None
        feature_names, coefficients, intercept = model
        matrix = np.array(
            [[row[name] for name in (*feature_names, TURBIDITY)] for row in rows]
        )
        return brute_force.rmse(matrix, np.array([*coefficients, intercept]))

    states = np.random.default_rng(0).uniform(1, 2, (30, 6))
    states[:, -1] = states[:, 0]
    readings = fleet.tables["readings"] + reports(
        states.tolist(), "exact", utc(2024, 9, 30, 23, 59)
    )
    readings += reports(states.tolist(), "young", utc(2024, 9, 30, 23, 59, 50))
    model_rows = [
        *fleet.tables["machine_models"],
        (99, "exact", utc(2024, 1, 1), [SETTINGS[0]], [1.0], 0.0),
    ]
    old_models = {
        row[1]: row
        for row in sorted(model_rows, key=lambda row: (row[2], row[0]))
        if row[2] < CUTOFF_TIME
    }
    train_by_machine = defaultdict(list)
    test_by_machine = defaultdict(list)
    for (time, machine), values in brute_force.compute_snapshot_values(
        readings
    ).items():
        if values.keys() >= {*OPERATING_STATE}:
            (train_by_machine if time < CUTOFF_TIME else test_by_machine)[
                machine
            ].append(values)

    data_dir = fleet.having(readings=readings, machine_models=model_rows).write(
        tmp_path / "data"
    )
    decisions_df = operations.retrain_and_promote(spark, data_dir, str(tmp_path))
    stored = collect_records(
        StoredTable(
            spark, f"{tmp_path}/machine_models", latest_by("id_macchina")
        ).read()
    )
    active_models = {
        row["id_macchina"]: (
            row["feature_names"],
            row["coefficients"],
            row["intercept"],
        )
        for row in stored
    }
    expected = []
    for machine in {*old_models, *train_by_machine, *test_by_machine}:
        model_id, old_model = (
            (old_models[machine][0], old_models[machine][3:])
            if machine in old_models
            else (None, None)
        )
        test_rows = [
            row
            for row in test_by_machine[machine]
            if not old_model or row.keys() >= {*old_model[0]}
        ]
        train_rows = np.array(
            [
                [row[name] for name in OPERATING_STATE]
                for row in train_by_machine[machine]
            ]
        )
        new_model = None
        if len(train_rows) >= 10:
            *coefficients, intercept = brute_force.fit(train_rows, 0.01)
            new_model = SETTINGS, coefficients, intercept
        old_rmse = rmse(old_model, test_rows)
        new_rmse = rmse(new_model, test_rows)
        promoted = new_rmse is not None and (old_rmse is None or old_rmse > new_rmse)
        expected.append(
            (
                machine,
                model_id,
                len(train_rows),
                len(test_rows),
                old_rmse,
                new_rmse,
                promoted,
            )
        )
        assert (
            rmse(active_models[machine], test_rows) == pytest.approx(new_rmse)
            if promoted
            else active_models.get(machine) == old_model
        )
    assert_same_rows(decisions_df, expected, 1e-7)
    assert {row[-1] for row in expected if row[-2] is not None} == {True, False}


def test_late_messages_shift_merge_split_and_retract_alarms(spark, tmp_path):
    identity_model = ("selected_raw", ["level"], [0.0], [1.0], [1.0], 0.0)
    data_dir = Fleet({"linear_models": [identity_model]}).write(tmp_path / "data")
    log = MessageLog(data_dir)
    day_to_ts = partial(utc, 2025, 1)

    def assert_alarms_after(levels: dict[int, float], *expected: tuple) -> None:
        log.deliver(
            [
                Reading(None, "m", level, day_to_ts(day), nome_parametro="level")
                for day, level in levels.items()
            ]
        )
        alarms = [
            ("m", day_to_ts(raised), cleared and day_to_ts(cleared), *rest)
            for raised, cleared, *rest in expected
        ]
        assert_same_rows(
            monitoring.stream_turbidity_alarms(
                spark, data_dir, str(tmp_path / "output")
            ),
            alarms,
        )

    assert_alarms_after(
        {2: 4.0000004, 3: 5, 4: 3.5, 6: 1, 8: 6, 10: 7},
        (3, 6, 2, 5.0),
        (8, None, 2, 7.0),
    )
    assert_alarms_after({1: 4.5, 6: 3.6}, (1, None, 7, 7.0))
    assert_alarms_after(
        {7: 0, 9: 0, 3: 5}, (1, 7, 5, 5.0), (8, 9, 1, 6.0), (10, None, 1, 7.0)
    )


def test_both_portable_models_score_stream_and_can_be_replaced(
    spark, fleet, odd_dir, tmp_path
):
    model = brute_force.fit(
        brute_force.to_matrix(brute_force.snapshots(fleet.tables["readings"])), 0.01
    )
    expected = []
    for (time, machine), snapshot in brute_force.compute_snapshot_values(
        brute_force.load_streamed_readings(odd_dir)
    ).items():
        values = [snapshot.get(name) for name in SETTINGS]
        prediction = math.nan if None in values else float(model @ [*values, 1])
        expected += [(machine, time, *values, prediction, prediction)] * (
            values != [None] * 5
        )
    for _ in range(2):
        assert_same_rows(
            serving.stream_serve_portable_model(spark, odd_dir, str(tmp_path)),
            expected,
            1e-7,
        )
    pipeline_path, regression_path = (
        resolve_model_path(spark, f"{tmp_path}/{name}") for name in ("bundle", "bare")
    )
    assert (
        pipeline_path.endswith("v00000001")
        and len(PipelineModel.load(pipeline_path).stages) == 3
    )
    assert LinearRegressionModel.load(
        regression_path
    ).coefficients.toArray() == pytest.approx(model[:-1])


def test_serves_external_models_and_rejects_incompatible_or_missing_ones(
    spark, odd_dir, tmp_path
):
    rows = [(a, b, 2.0 * a - 3 * b + 1) for a in range(3) for b in range(3)]
    train_df = spark.createDataFrame(rows, [*SETTINGS[:2], "label"])
    assembler = VectorAssembler(inputCols=train_df.columns[:2], outputCol="x")
    external_model = Pipeline(
        stages=[assembler, LinearRegression(featuresCol="x")]
    ).fit(train_df)
    external_model.save(f"{tmp_path}/bundle")
    external_model.stages[-1].save(f"{tmp_path}/bare")
    models = {"a": PortableModel.load(spark, f"{tmp_path}/bundle")}
    models["b"] = PortableModel.load(spark, f"{tmp_path}/bare", SETTINGS[:2])
    scored_df = serve_portable_models(
        stream_recorded_topics(spark, odd_dir, MACHINE_TOPIC), models, str(tmp_path)
    ).catch_up()
    x1, x2, *predictions = scored_df.toPandas().iloc[:, 2:].to_numpy().T
    assert np.isnan(x1).any() and np.allclose(
        predictions, 2 * x1 - 3 * x2 + 1, equal_nan=True
    )

    with pytest.raises(ConfigError, match="2 features, not 5"):
        PortableModel.load(spark, f"{tmp_path}/bare", SETTINGS)
    with pytest.raises(UnknownModelError):
        PortableModel.load(spark, f"{tmp_path}/missing")


@pytest.mark.parametrize(
    "job",
    [
        operations.recommend_polymer_dose,
        operations.retrain_and_promote,
        serving.stream_serve_portable_model,
    ],
)
def test_empty_input_returns_empty_result_with_same_schema(
    spark, empty_dir, small_dir, job
):
    empty_df = job(spark, empty_dir)
    populated_df = job(spark, small_dir)
    assert empty_df.isEmpty() and not populated_df.isEmpty()
    assert empty_df.dtypes == populated_df.dtypes
