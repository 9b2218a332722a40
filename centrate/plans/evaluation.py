"""Model evaluation jobs that train on one subset of the archive and evaluate on another."""

from dataclasses import astuple
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.functions.names import wide_column, wide_columns
from centrate.functions.times import utc_month
from centrate.models.elastic_net import rmse_and_r2, solve
from centrate.models.grouped import (
    FIT_FIELDS,
    fit_leave_one_group_out,
    fit_row,
    predict_from_row,
)
from centrate.models.linear import LIGHT_RIDGE, MIN_TRAINING_ROWS, LinearModel
from centrate.models.metrics import regression_metrics
from centrate.models.network_training import (
    HISTORY_FIELDS,
    EpochMetrics,
    NetworkConfig,
    fit_network,
)
from centrate.models.scaler import Scaler
from centrate.models.store import ModelStore
from centrate.operators.moments import (
    Moments,
    collect_moments,
    collect_moments_by,
    compute_moments_by,
)
from centrate.operators.numbering import number_rows
from centrate.operators.small_data import join_lookup, create_local_dataframe
from centrate.operators.snapshots import build_complete_snapshots
from centrate.operators.states import find_complete_states
from centrate.plans.features import TRAINING_END
from centrate.plant import OPERATING_STATE, SETTINGS, TURBIDITY
from centrate.schema import MACHINE, PREDICTION, RECORDED_AT, ROW_ID
from centrate.sources.tables import load_catalog_parameters, read_archive
from centrate.storage.workspace import materialize, resolve_output_folder, scratch_scope


def cross_validate_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run leave-one-machine-out cross-validation to measure how well a fleet model generalizes to a new machine."""
    snapshots = materialize(
        build_complete_snapshots(read_archive(spark, data_dir), OPERATING_STATE),
        "snapshots",
    )
    moments = materialize(
        compute_moments_by(snapshots, OPERATING_STATE, MACHINE), "moments"
    )
    models = fit_leave_one_group_out(
        moments, MACHINE, len(OPERATING_STATE), LIGHT_RIDGE
    )
    return _compute_holdout_errors(snapshots, models, MACHINE).select(
        MACHINE, "n_train", "n_test", "rmse", "mae", "bias"
    )


def backtest_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining by evaluating each month with a model trained on all earlier months."""
    snapshots = build_complete_snapshots(read_archive(spark, data_dir), OPERATING_STATE)
    monthly_df = snapshots.select(
        utc_month(RECORDED_AT).alias("month_start"), *wide_columns(OPERATING_STATE)
    )
    monthly_df = materialize(monthly_df, "snapshots")
    moments_by_month = collect_moments_by(
        monthly_df, OPERATING_STATE, F.col("month_start")
    )
    cumulative_moments = accumulate(
        moments_by_month.values(), initial=Moments.empty(len(OPERATING_STATE))
    )
    fits = [
        (month, *fit_row(moments, LIGHT_RIDGE))
        for month, moments in zip(moments_by_month, cumulative_moments)
    ]
    errors = _compute_holdout_errors(
        monthly_df,
        create_local_dataframe(spark, fits, f"month_start date, {FIT_FIELDS}"),
        "month_start",
    )
    return errors.select("month_start", "n_train", "n_test", "rmse", "mae", "r2")


@scratch_scope()
def compare_alignments(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Compare the linear model's accuracy across strategies for aligning readings into rows.

    Three models are trained on data before ``training_end``: on recurring rows aligned by position across the fleet,
    on those aligned by position per machine, and on time-aligned snapshots. All are evaluated on the remaining
    snapshots, which are correctly aligned. Differences in error show the cost of misaligned series.
    """
    readings = read_archive(spark, data_dir)
    is_train = F.col(RECORDED_AT) < training_end
    moments_by_split = collect_moments_by(
        build_complete_snapshots(readings, OPERATING_STATE), OPERATING_STATE, is_train
    )
    test_moments = moments_by_split[False]

    def collect_positional_moments(per_machine: bool) -> Moments:
        states = find_complete_states(
            readings.where(is_train), OPERATING_STATE, per_machine
        )
        return collect_moments(states, OPERATING_STATE)

    def fit_and_evaluate(train_moments: Moments) -> tuple[float | None, float | None]:
        if train_moments.count < MIN_TRAINING_ROWS or not test_moments.count:
            return None, None
        return rmse_and_r2(test_moments, *solve(train_moments, LIGHT_RIDGE))

    moments_by_alignment = {
        "fleet_position": collect_positional_moments(False),
        "machine_position": collect_positional_moments(True),
        "time": moments_by_split[True],
    }
    rows = [
        (name, moments.count, test_moments.count, *fit_and_evaluate(moments))
        for name, moments in moments_by_alignment.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "alignment string, n_train bigint, n_test bigint, rmse double, r2 double",
    )


@scratch_scope()
def network_learning_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: NetworkConfig = NetworkConfig(),
) -> DataFrame:
    """Train the network on the earliest 80% of snapshots, save it and return per-epoch metrics.

    The latest 20% form the validation set. A widening gap between training and validation error indicates overfitting.
    """
    snapshots = materialize(
        build_complete_snapshots(read_archive(spark, data_dir), OPERATING_STATE),
        "snapshots",
    )
    n_snapshots, history = snapshots.count(), []
    n_train = 4 * n_snapshots // 5
    if n_snapshots >= MIN_TRAINING_ROWS:
        numbered_df = number_rows(
            snapshots,
            [],
            [RECORDED_AT, MACHINE],
            wide_columns(OPERATING_STATE),
            max_series=1,
        )
        is_validation = F.col(ROW_ID) > n_train
        train_moments = collect_moments(
            numbered_df.where(~is_validation), OPERATING_STATE
        )
        network, history = fit_network(
            numbered_df,
            TURBIDITY,
            is_validation,
            Scaler.fit(SETTINGS, train_moments),
            train_moments,
            recipe,
        )
        store = ModelStore(
            spark, resolve_output_folder(spark, output_dir, "network_learning_curve")
        )
        store.save("network", network)
        store.save_report(
            "network",
            "recipe",
            create_local_dataframe(spark, [astuple(recipe)], NetworkConfig.FIELDS),
        )
    return create_local_dataframe(spark, history, HISTORY_FIELDS).select(
        "epoch",
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.lit(n_snapshots - n_train).cast("bigint").alias("n_validation"),
        *EpochMetrics._fields[1:],
    )


@scratch_scope()
def compare_linear_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
    recipe: NetworkConfig = NetworkConfig(),
) -> DataFrame:
    """Train a linear model and a network on snapshots before ``training_end`` and predict on the rest.

    Both use all catalog parameters. Predictions and metrics are saved as reports under the name ``comparison``.
    """
    features = [
        name for name in load_catalog_parameters(spark, data_dir) if name != TURBIDITY
    ]
    snapshots = materialize(
        build_complete_snapshots(read_archive(spark, data_dir), [*features, TURBIDITY]),
        "snapshots",
    )
    train_df = snapshots.where(F.col(RECORDED_AT) < training_end)
    test_df = snapshots.where(F.col(RECORDED_AT) >= training_end).withColumnRenamed(
        wide_column(TURBIDITY), "label"
    )
    base_columns = [MACHINE, RECORDED_AT, "label"]
    prediction_columns = ["linear_prediction", "network_prediction"]
    train_moments = collect_moments(train_df, [*features, TURBIDITY])
    if train_moments.count < MIN_TRAINING_ROWS:
        return test_df.select(
            *base_columns, *[F.lit(0.0).alias(name) for name in prediction_columns]
        ).where(F.lit(False))

    scaler = Scaler.fit(features, train_moments)
    linear = LinearModel.fit(train_moments, scaler, LIGHT_RIDGE)
    network, _ = fit_network(
        train_df, TURBIDITY, F.lit(False), scaler, train_moments, recipe
    )
    predictions = [
        model.prediction().alias(name)
        for model, name in zip((linear, network), prediction_columns)
    ]

    store = ModelStore(
        spark, resolve_output_folder(spark, output_dir, "compare_linear_network")
    )
    predictions_df = store.save_report(
        "comparison", "predictions", test_df.select(*base_columns, *predictions)
    )
    by_model = predictions_df.unpivot(
        "label", prediction_columns, "model", PREDICTION
    ).groupBy("model")
    store.save_report(
        "comparison", "metrics", by_model.agg(*regression_metrics("label", PREDICTION))
    )
    store.save_report(
        "comparison",
        "recipe",
        create_local_dataframe(spark, [astuple(recipe)], NetworkConfig.FIELDS),
    )
    return predictions_df


def _compute_holdout_errors(
    snapshots: DataFrame, models: DataFrame, group_key: str
) -> DataFrame:
    """Compute each group's holdout metrics with its model; metrics are null if it had too few training rows."""
    prediction = F.when(
        F.col("n_train") >= MIN_TRAINING_ROWS, predict_from_row(SETTINGS)
    )
    return (
        join_lookup(snapshots, models, [group_key])
        .withColumn(PREDICTION, prediction)
        .groupBy(group_key, "n_train")
        .agg(
            F.count("*").alias("n_test"),
            *regression_metrics(wide_column(TURBIDITY), PREDICTION),
        )
    )
