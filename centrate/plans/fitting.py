"""Jobs that fit linear models of turbidity on the five settings. Each computes a single aggregate from the archive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.config import DEFAULT_SEED
from centrate.functions.draws import uniform_draw
from centrate.models.elastic_net import (
    ElasticNetParams,
    has_unique_solution,
    mean_squared_error,
    objective,
    rmse_and_r2,
    solve,
)
from centrate.models.grouped import fit_per_group, tagged_coefficients
from centrate.models.linear import (
    LEAST_SQUARES,
    LIGHT_RIDGE,
    MIN_TRAINING_ROWS,
    LinearModel,
)
from centrate.models.scaler import Scaler
from centrate.models.store import ModelStore
from centrate.models.tuning import (
    ELASTIC_NETS,
    FOLDS,
    REG_PARAMS,
    select_best_params,
    cross_validate,
    tuning_report,
)
from centrate.operators.moments import (
    Moments,
    collect_moments,
    collect_moments_by,
    compute_moments_by,
)
from centrate.operators.small_data import create_local_dataframe
from centrate.operators.snapshots import build_complete_snapshots
from centrate.operators.states import FIRST_ROW, find_complete_states
from centrate.plant import OPERATING_STATE, SETTINGS
from centrate.schema import MACHINE, RECORDED_AT
from centrate.sources.tables import read_archive
from centrate.storage.table import StoredTable, latest_by
from centrate.storage.workspace import resolve_output_folder, scratch_scope

# Below this many rows, a model's error reflects sampling noise more than the effect of sample size.
MIN_SAMPLE_ROWS = 100


@scratch_scope()
def fit_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each setting's effect on turbidity by ordinary least squares on the training states.

    If there is no unique solution, only the number of states is reported.
    """
    moments = collect_moments(
        find_complete_states(read_archive(spark, data_dir), OPERATING_STATE),
        OPERATING_STATE,
    )
    fit_result = (None,) * 4
    if has_unique_solution(moments):
        solution = solve(moments, LEAST_SQUARES)
        fit_result = (*solution, *rmse_and_r2(moments, *solution))
    schema = "n_states bigint, coefficients array<double>, intercept double, rmse double, r2 double"
    return create_local_dataframe(spark, [(moments.count, *fit_result)], schema).select(
        "n_states", *tagged_coefficients(SETTINGS), "intercept", "rmse", "r2"
    )


@scratch_scope()
def fit_elastic_net_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model at each point of the hyperparameter grid to show which features keep nonzero coefficients."""
    moments = collect_moments(
        find_complete_states(read_archive(spark, data_dir), OPERATING_STATE),
        OPERATING_STATE,
    )

    def fit(reg_param: float, l1_ratio: float) -> tuple:
        params = ElasticNetParams(reg_param=reg_param, elastic_net=l1_ratio)
        solution = solve(moments, params)
        return reg_param, l1_ratio, *solution, objective(moments, params, *solution)

    can_fit = moments.count >= MIN_TRAINING_ROWS and moments.stddevs[-1] > 0
    fits = (
        [
            fit(reg_param, l1_ratio)
            for reg_param in REG_PARAMS
            for l1_ratio in ELASTIC_NETS
        ]
        if can_fit
        else []
    )
    schema = "reg_param double, elastic_net double, coefficients array<double>, intercept double, objective double"
    return create_local_dataframe(spark, fits, schema).select(
        "reg_param",
        "elastic_net",
        *tagged_coefficients(SETTINGS),
        "intercept",
        "objective",
    )


@scratch_scope()
def cross_validate_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a cross-validated grid search, then refit on all states with the best hyperparameters and save the model.

    Folds are assigned by each state's first row number for reproducibility. Returns no rows if any fold is empty.
    """
    states = find_complete_states(read_archive(spark, data_dir), OPERATING_STATE)
    fold_moments = list(
        collect_moments_by(states, OPERATING_STATE, F.col(FIRST_ROW) % FOLDS).values()
    )
    if len(fold_moments) < FOLDS:
        return tuning_report(spark, {})
    errors = cross_validate(fold_moments)
    total_moments = Moments.pool(fold_moments, len(OPERATING_STATE))
    store = ModelStore(
        spark, resolve_output_folder(spark, output_dir, "cross_validate_grid")
    )
    store.save(
        "tuned_linear",
        LinearModel.fit(
            total_moments,
            Scaler.fit(SETTINGS, total_moments),
            select_best_params(errors),
        ),
    )
    return tuning_report(spark, errors)


def fit_per_machine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a model for each machine with enough snapshots and upsert it, replacing that machine's previous model."""
    folder = resolve_output_folder(spark, output_dir, "fit_per_machine")
    snapshots = build_complete_snapshots(read_archive(spark, data_dir), OPERATING_STATE)
    moments = compute_moments_by(snapshots, OPERATING_STATE, MACHINE).where(
        F.col("n") >= MIN_TRAINING_ROWS
    )
    models = fit_per_group(moments, MACHINE, LIGHT_RIDGE).withColumn(
        "feature_names", F.lit(list(SETTINGS))
    )
    table = StoredTable(spark, f"{folder}/machine_models", latest_by(MACHINE))
    return table.upsert(models, table.next_version()).select(
        MACHINE,
        F.col("n_train").alias("n_snapshots"),
        *tagged_coefficients(SETTINGS),
        "intercept",
        F.col("train_rmse").alias("rmse"),
    )


def fit_on_sample(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 10, 50, 100),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit models on random samples of increasing size and evaluate each on all snapshots.

    The samples are nested: each snapshot is assigned to one of 100 random buckets, and a sample includes all buckets
    below its percentage. ``best_rmse`` is the error of the model trained on the full dataset.
    """
    snapshots = build_complete_snapshots(read_archive(spark, data_dir), OPERATING_STATE)
    bucket = F.floor(
        uniform_draw(MACHINE, RECORDED_AT, seed=seed, purpose="sample") * 100
    )
    moments_by_bucket = collect_moments_by(snapshots, OPERATING_STATE, bucket)
    n_columns = len(OPERATING_STATE)
    total_moments = Moments.pool(moments_by_bucket.values(), n_columns)

    def fit_and_evaluate(train_moments: Moments, min_rows: int) -> float | None:
        if train_moments.count < min_rows:
            return None
        return math.sqrt(
            mean_squared_error(total_moments, *solve(train_moments, LEAST_SQUARES))
        )

    def evaluate_sample(percent: int) -> tuple:
        sample_moments = Moments.pool(
            (
                moments
                for bucket_id, moments in moments_by_bucket.items()
                if bucket_id < percent
            ),
            n_columns,
        )
        errors = fit_and_evaluate(sample_moments, MIN_SAMPLE_ROWS), fit_and_evaluate(
            total_moments, 1
        )
        return percent, total_moments.count, sample_moments.count, *errors

    schema = "percent int, n_snapshots bigint, n_sampled bigint, rmse double, best_rmse double"
    return create_local_dataframe(spark, map(evaluate_sample, percents), schema)
