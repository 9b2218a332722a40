"""Streaming jobs that monitor and retrain a served model."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.models.grouped import tagged_coefficients
from centrate.models.store import ModelStore
from centrate.plans.messages import DEFAULT_STOPS
from centrate.plant import MACHINE_TOPIC, SETTINGS, TURBIDITY
from centrate.sources.tables import load_linear_model
from centrate.storage.workspace import resolve_output_folder
from centrate.streaming.alarms import track_alarms
from centrate.streaming.monitoring import (
    refit_incrementally,
    track_drift,
    track_errors,
    track_runs,
)
from centrate.streaming.running import (
    StreamJob,
    stream_recorded_topics,
    replay_with_restarts,
)


def stream_prediction_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "selected_raw",
    max_age: timedelta = timedelta(seconds=10),
) -> DataFrame:
    """Compute the served model's daily errors per machine against the turbidity measured on the same stream."""
    model = load_linear_model(spark, data_dir, model_name)
    folder = resolve_output_folder(spark, output_dir, "stream_prediction_errors")
    return track_errors(
        stream_recorded_topics(spark, data_dir, MACHINE_TOPIC),
        model,
        TURBIDITY,
        max_age,
        folder,
    ).catch_up()


def stream_feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "all_scaled",
) -> DataFrame:
    """Measure each feature's drift from the model's training data over one-week sliding windows."""
    model = load_linear_model(spark, data_dir, model_name)
    folder = resolve_output_folder(spark, output_dir, "stream_feature_drift")
    return track_drift(
        stream_recorded_topics(spark, data_dir, MACHINE_TOPIC), model.scaler, folder
    ).catch_up()


def stream_missing_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "all_raw",
    max_gap: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Report the features missing from each machine run, to diagnose predictions that stay NaN."""
    model = load_linear_model(spark, data_dir, model_name)
    folder = resolve_output_folder(spark, output_dir, "stream_missing_features")
    return track_runs(
        stream_recorded_topics(spark, data_dir, MACHINE_TOPIC),
        model.features,
        max_gap,
        folder,
    ).catch_up()


def stream_refit_linear(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stops: Sequence[datetime] = DEFAULT_STOPS,
) -> DataFrame:
    """Incrementally refit and save a linear model on all labelled reports in the stream, resuming after restarts."""
    folder = resolve_output_folder(spark, output_dir, "stream_refit_linear")
    store = ModelStore(spark, f"{folder}/models")

    def build_job(messages: DataFrame) -> StreamJob:
        return refit_incrementally(
            messages, SETTINGS, TURBIDITY, store, "refitted", folder
        )

    return replay_with_restarts(
        spark, data_dir, MACHINE_TOPIC, stops, folder, build_job
    ).select(
        F.col("n_train").alias("n_snapshots"),
        *tagged_coefficients(SETTINGS),
        "intercept",
        F.col("train_rmse").alias("rmse"),
    )


def stream_turbidity_alarms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "selected_raw",
    raise_above: float = 4.0,
    clear_below: float = 3.5,
) -> DataFrame:
    """Raise an alarm when a machine's predicted turbidity exceeds ``raise_above``; clear it below ``clear_below``.

    The gap between the thresholds (hysteresis) prevents alarms from flapping when a prediction fluctuates near one.
    """
    model = load_linear_model(spark, data_dir, model_name)
    folder = resolve_output_folder(spark, output_dir, "stream_turbidity_alarms")
    messages = stream_recorded_topics(spark, data_dir, MACHINE_TOPIC)
    return track_alarms(messages, model, raise_above, clear_below, folder).catch_up()
