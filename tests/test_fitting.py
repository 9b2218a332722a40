"""Compare the linear fitting and evaluation jobs with brute-force fits on the raw rows."""

from datetime import date

import numpy as np
import pytest

from centrate.models.store import ModelStore
from centrate.models.tuning import ELASTIC_NETS, GRID, REG_PARAMS
from centrate.plans import evaluation, fitting, monitoring, serving
from centrate.plant import SETTINGS
from centrate.schema import MACHINE
from centrate.sources.broker import MAX_FILES_PER_BATCH
from centrate.storage.table import StoredTable, latest_by
from tests.support import brute_force
from tests.support.brute_force import compute_residuals, fit, to_matrix, objective, rmse
from tests.support.compare import assert_same_rows, collect_records, collect_tuples
from tests.support.fleet import MACHINES, reports, utc


@pytest.fixture(scope="module")
def states(fleet):
    return brute_force.states(fleet.tables["readings"])


@pytest.fixture(scope="module")
def snapshots(fleet):
    return brute_force.snapshots(fleet.tables["readings"])


def random_states(n_rows: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).uniform(1, 2, (n_rows, 6))


def test_least_squares(spark, odd_dir, states):
    rows = to_matrix(states)
    model = fit(rows)
    expected = (
        len(rows),
        *model,
        rmse(rows, model),
        1 - rmse(rows, model) ** 2 / rows[:, -1].var(),
    )
    assert_same_rows(fitting.fit_least_squares(spark, odd_dir), [expected], 1e-7)


@pytest.mark.parametrize("slope", [0.0, 3.0], ids=["constant", "collinear"])
def test_least_squares_returns_nulls_for_rank_deficient_features(
    spark, fleet, tmp_path, slope
):
    rows = random_states(20)
    rows[:, 1] = 0.1 + slope * rows[:, 0]
    data_dir = fleet.having(readings=reports(rows.tolist() * 2)).write(tmp_path)
    assert collect_tuples(fitting.fit_least_squares(spark, data_dir)) == [
        (20, *[None] * 8)
    ]


def test_constant_label_gives_intercept_only_model_and_empty_grid(
    spark, fleet, tmp_path
):
    rows = random_states(21)
    rows[:, -1] = 0.1
    data_dir = fleet.having(readings=reports(rows.tolist() * 2)).write(tmp_path)
    assert collect_tuples(fitting.fit_least_squares(spark, data_dir)) == [
        (21, *[0.0] * 5, 0.1, 0.0, None)
    ]
    assert fitting.fit_elastic_net_grid(spark, data_dir).isEmpty()


def test_elastic_net_grid(spark, odd_dir, states):
    rows = to_matrix(states)
    models = {
        (reg, l1_ratio): fit(rows, reg, l1_ratio)
        for reg in REG_PARAMS
        for l1_ratio in ELASTIC_NETS
    }
    expected = [
        (*penalty, *model, objective(rows, model, *penalty))
        for penalty, model in models.items()
    ]
    assert_same_rows(fitting.fit_elastic_net_grid(spark, odd_dir), expected, 1e-7)


def test_cross_validation_scores_grid_and_saves_best_model(
    spark, odd_dir, states, tmp_path
):
    rows = to_matrix(states)
    folds = np.array(list(states)) % 3
    cv_rmse = {
        penalty: np.mean(
            [
                rmse(rows[folds == fold], fit(rows[folds != fold], *penalty))
                for fold in range(3)
            ]
        )
        for penalty in {params[1:] for params in GRID}
    }
    best_params = min(GRID, key=lambda params: (cv_rmse[params[1:]], params))
    expected = [
        (*params, cv_rmse[params[1:]], params == best_params) for params in GRID
    ]
    assert_same_rows(
        fitting.cross_validate_grid(spark, odd_dir, str(tmp_path)), expected, 1e-7
    )

    saved = ModelStore(spark, str(tmp_path)).load("tuned_linear")
    assert np.divide(saved.coefficients, saved.scaler.stddevs) == pytest.approx(
        fit(rows, *best_params[1:])[:-1]
    )


def test_fit_per_machine(spark, odd_dir, snapshots):
    expected = []
    for machine in {machine for _, machine in snapshots}:
        rows = to_matrix(snapshots, lambda key: key[1] == machine)
        expected.append(
            (machine, len(rows), *fit(rows, 0.01), rmse(rows, fit(rows, 0.01)))
        )
    assert_same_rows(fitting.fit_per_machine(spark, odd_dir), expected, 1e-7)


def test_fit_per_machine_upserts_models_by_machine(spark, fleet, tmp_path):
    output_dir = str(tmp_path / "output")
    for run, counts in enumerate([{"a": 10, "b": 11, "too few": 9}, {"a": 12}]):
        readings = [
            row
            for name, count in counts.items()
            for row in reports(random_states(count).tolist(), name)
        ]
        fitting.fit_per_machine(
            spark,
            fleet.having(readings=readings).write(tmp_path / str(run)),
            output_dir,
        )
    stored_df = StoredTable(
        spark, f"{output_dir}/machine_models", latest_by(MACHINE)
    ).read()
    assert_same_rows(
        stored_df.select(MACHINE, "n_train", "feature_names"),
        [("a", 12, SETTINGS), ("b", 11, SETTINGS)],
    )


def leave_one_machine_out_errors(snapshots: dict) -> list[tuple]:
    expected = []
    for machine in {machine for _, machine in snapshots}:
        test_rows = to_matrix(snapshots, lambda key: key[1] == machine)
        train_rows = to_matrix(snapshots, lambda key: key[1] != machine)
        metrics = [None] * 3
        if len(train_rows) >= 10:
            residuals = compute_residuals(test_rows, fit(train_rows, 0.01))
            metrics = [
                np.sqrt(np.mean(residuals**2)),
                np.abs(residuals).mean(),
                residuals.mean(),
            ]
        expected.append((machine, len(train_rows), len(test_rows), *metrics))
    return expected


def test_cross_validation_by_machine(spark, odd_dir, snapshots):
    assert_same_rows(
        evaluation.cross_validate_by_machine(spark, odd_dir),
        leave_one_machine_out_errors(snapshots),
        1e-7,
    )


def test_held_out_machine_outliers_do_not_leak_into_training(spark, fleet, tmp_path):
    inliers = random_states(150)
    outliers = random_states(5, seed=1) * 1e9
    inliers[:, 2] = 0.1
    readings = [
        row
        for index, state in enumerate(inliers.tolist())
        for row in reports([state], f"m{index}")
    ]
    readings += reports(outliers.tolist(), "spiking")
    result = evaluation.cross_validate_by_machine(
        spark, fleet.having(readings=readings).write(tmp_path)
    )
    assert_same_rows(
        result, leave_one_machine_out_errors(brute_force.snapshots(readings)), 1e-6
    )


def test_monthly_backtest(spark, odd_dir, snapshots):
    rows = to_matrix(snapshots)
    months = np.array([date(time.year, time.month, 1) for time, _ in snapshots])
    expected = []
    for month in set(months):
        train_rows = rows[months < month]
        test_rows = rows[months == month]
        metrics = [None] * 3
        if len(train_rows) >= 10:
            residuals = compute_residuals(test_rows, fit(train_rows, 0.01))
            mse = np.mean(residuals**2)
            metrics = [
                np.sqrt(mse),
                np.abs(residuals).mean(),
                1 - mse / test_rows[:, -1].var(),
            ]
        expected.append((month, len(train_rows), len(test_rows), *metrics))
    assert_same_rows(evaluation.backtest_monthly(spark, odd_dir), expected, 1e-7)


def test_alignments_are_evaluated_on_same_holdout_snapshots(
    spark, fleet, odd_dir, snapshots
):
    cutoff = utc(2024, 10, 1)
    history = [
        row
        for row in fleet.tables["readings"]
        if row.data_registrazione and row.data_registrazione < cutoff
    ]
    per_machine = [
        brute_force.states([row for row in history if row.id_macchina == machine])
        for machine in MACHINES
    ]
    training_sets = {
        "fleet_position": to_matrix(brute_force.states(history)),
        "machine_position": np.array(
            [state for states in per_machine for state in states.values()]
        ),
        "time": to_matrix(snapshots, lambda key: key[0] < cutoff),
    }
    test_rows = to_matrix(snapshots, lambda key: key[0] >= cutoff)
    expected = []
    for name, train_rows in training_sets.items():
        test_rmse = rmse(test_rows, fit(train_rows, 0.01))
        expected.append(
            (
                name,
                len(train_rows),
                len(test_rows),
                test_rmse,
                1 - test_rmse**2 / test_rows[:, -1].var(),
            )
        )
    assert_same_rows(evaluation.compare_alignments(spark, odd_dir), expected, 1e-7)


def test_larger_samples_converge_to_full_data_fit(spark, odd_dir, snapshots):
    rows = to_matrix(snapshots)
    best_rmse = rmse(rows, fit(rows))
    trials = collect_records(fitting.fit_on_sample(spark, odd_dir))
    assert [trial["percent"] for trial in trials] == [1, 10, 50, 100]
    for trial in trials:
        fraction = trial["percent"] / 100
        n_sampled = trial["n_sampled"]
        assert (trial["n_snapshots"], trial["best_rmse"]) == (
            len(rows),
            pytest.approx(best_rmse),
        )
        assert abs(n_sampled - len(rows) * fraction) <= 4 * np.sqrt(
            len(rows) * fraction * (1 - fraction)
        )
        assert (
            trial["rmse"] is None
            if n_sampled < 100
            else trial["best_rmse"] <= trial["rmse"] <= best_rmse * (1 + 50 / n_sampled)
        )
    assert trials[-1]["rmse"] == trials[-1]["best_rmse"]


@pytest.mark.parametrize("tables", ["odd_dir", "scattered_dir"])
def test_streaming_refit_matches_batch_fit(spark, settings, request, tmp_path, tables):
    settings({MAX_FILES_PER_BATCH: "1"})
    data_dir = request.getfixturevalue(tables)
    rows = to_matrix(
        brute_force.snapshots(brute_force.load_streamed_readings(data_dir))
    )
    model = fit(rows, 0.01)
    result = monitoring.stream_refit_linear(spark, data_dir, str(tmp_path))
    assert_same_rows(result, [(len(rows), *model, rmse(rows, model))], 1e-7)

    saved = ModelStore(spark, f"{tmp_path}/models").load("refitted")
    assert np.divide(saved.coefficients, saved.scaler.stddevs) == pytest.approx(
        model[:-1]
    )


def test_served_scaled_model_matches_unscaled_fit_predictions(spark, odd_dir):
    model = fit(
        to_matrix(brute_force.states(brute_force.load_exported_readings(odd_dir)))
    )
    first_values = {}
    for row in brute_force.load_streamed_readings(odd_dir):
        if row.id_macchina is not None and brute_force.finite(row.valore):
            first_values.setdefault(row.id_macchina, {}).setdefault(
                row.nome_parametro, row.valore
            )
    inputs = {
        machine: list(map(seen.get, SETTINGS))
        for machine, seen in first_values.items()
        if seen.keys() >= {*SETTINGS}
    }
    expected = [
        (machine, *values, model @ [*values, 1]) for machine, values in inputs.items()
    ]
    assert expected
    assert_same_rows(serving.train_then_serve(spark, odd_dir), expected, 1e-7)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (fitting.fit_least_squares, [(0, *[None] * 8)]),
        (
            fitting.fit_on_sample,
            [(percent, 0, 0, None, None) for percent in (1, 10, 50, 100)],
        ),
        (fitting.fit_elastic_net_grid, []),
        (fitting.cross_validate_grid, []),
        (fitting.fit_per_machine, []),
        (evaluation.cross_validate_by_machine, []),
        (evaluation.backtest_monthly, []),
        (
            evaluation.compare_alignments,
            [
                (name, 0, 0, None, None)
                for name in ("fleet_position", "machine_position", "time")
            ],
        ),
        (evaluation.network_learning_curve, []),
        (evaluation.compare_linear_network, []),
        (monitoring.stream_refit_linear, []),
        (serving.train_then_serve, []),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_empty_input_fits_no_models(spark, empty_dir, job, expected):
    assert_same_rows(job(spark, empty_dir), expected)
