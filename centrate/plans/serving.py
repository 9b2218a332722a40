"""Streaming jobs that predict turbidity from broker messages using a saved model."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.config import ConfigError, ServingConfig
from centrate.functions.names import (
    exact_column,
    tag,
    alias_columns_by_tag,
    wide_columns,
)
from centrate.functions.values import feature_array
from centrate.models.elastic_net import has_unique_solution
from centrate.models.linear import (
    LEAST_SQUARES,
    LIGHT_RIDGE,
    MIN_TRAINING_ROWS,
    LinearModel,
)
from centrate.models.mllib import (
    PortableModel,
    fit_unscaled_regression,
    fit_pipeline,
    save_portable,
)
from centrate.models.scaler import Scaler
from centrate.models.store import Model, ModelStore
from centrate.operators.moments import collect_moments
from centrate.operators.small_data import create_local_dataframe
from centrate.operators.snapshots import build_complete_snapshots
from centrate.operators.states import find_complete_states
from centrate.plans.messages import DEFAULT_STOPS
from centrate.plans.training import stage_export
from centrate.plant import MACHINE_TOPIC, OPERATING_STATE, SETTINGS, TURBIDITY
from centrate.schema import (
    MACHINE,
    MESSAGE_ID,
    PARAMETER,
    PREDICTION,
    RECEIVED_AT,
    RECORDED_AT,
    TOPIC,
    VALUE,
)
from centrate.sources.broker import skip_backlog
from centrate.sources.payloads import decode_parameters
from centrate.sources.tables import (
    load_fleet_models,
    load_linear_model,
    load_network_model,
    read_archive,
    load_serving_configs,
)
from centrate.storage.workspace import materialize, resolve_output_folder, scratch_scope
from centrate.streaming.held_values import (
    count_non_null_parameters,
    get_first_value_updates,
    first_values_by_machine,
    latest_values_by_machine,
)
from centrate.streaming.predictions import (
    score_first_values,
    predict_first_values,
    predict_minutes,
    predict_snapshots,
    serve_portable_models,
)
from centrate.streaming.running import (
    StreamJob,
    stream_recorded_topics,
    replay_with_restarts,
)
from centrate.streaming.sinks import log_updates, upsert_updates

# Default simulated subscription time when replaying the live job.
REPLAYED_SUBSCRIPTION = datetime(2025, 8, 1, tzinfo=UTC)


def stream_predict_selected(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "selected_raw",
) -> DataFrame:
    """Predict from the first value of each of the five settings across all machines, ignoring later values."""
    model = load_linear_model(spark, data_dir, model_name)
    folder = resolve_output_folder(spark, output_dir, "stream_predict_selected")
    scored = predict_first_values(
        stream_recorded_topics(spark, data_dir, MACHINE_TOPIC), model, folder
    ).catch_up()
    return scored.select(
        *[
            exact_column(name).alias(tag(name))
            for name in _get_output_feature_names(model)
        ],
        PREDICTION,
    )


def stream_predict_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "all_raw",
) -> DataFrame:
    """Predict from the first value of each model feature. The prediction is NaN until all features have arrived."""
    model = load_linear_model(spark, data_dir, model_name)
    folder = resolve_output_folder(spark, output_dir, "stream_predict_all")
    scored = predict_first_values(
        stream_recorded_topics(spark, data_dir, MACHINE_TOPIC), model, folder
    ).catch_up()
    return scored.select(
        feature_array(map(exact_column, model.features)).alias("features"),
        "n_seen",
        PREDICTION,
    )


def stream_live_console(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "selected_raw",
    subscribed_at: datetime | None = None,
    until_stopped: bool = False,
) -> DataFrame:
    """Tail the broker log from its end as of ``subscribed_at``, printing the prediction every three seconds.

    With ``until_stopped``, the job runs continuously and ``subscribed_at`` defaults to now. Otherwise it defaults to
    ``REPLAYED_SUBSCRIPTION``, and the job replays the recorded messages and exits once caught up. Returns the last
    printed row. ``centrate serve`` runs the same job on a Kafka topic.
    """
    subscribed_at = subscribed_at or (
        datetime.now(UTC) if until_stopped else REPLAYED_SUBSCRIPTION
    )
    model = load_linear_model(spark, data_dir, model_name)
    folder = resolve_output_folder(spark, output_dir, "stream_live_console")
    messages = skip_backlog(
        stream_recorded_topics(spark, data_dir, MACHINE_TOPIC),
        f"{folder}/subscription",
        subscribed_at,
    )
    return predict_first_values(messages, model, folder, to_console=True).follow(
        until_stopped
    )


def serve_named_config(
    spark: SparkSession,
    data_dir: str,
    config_name: str,
    model_name: str | None = None,
    output_dir: str | None = None,
) -> StreamJob:
    """Build the streaming job for a stored serving config, optionally overriding its model with ``model_name``.

    Raises ``ConfigError`` if the config is unknown or invalid.
    """
    config = load_serving_configs(spark, data_dir).get(config_name)
    if config is None:
        raise ConfigError(f"there is no serving configuration named {config_name!r}")
    config = replace(config, model_name=model_name or config.model_name)
    model = load_fleet_models(spark, data_dir, LinearModel).get(config.model_name)
    if error := config.problem(model and model.features):
        raise ConfigError(f"cannot serve {config_name!r}: {error}")
    folder = resolve_output_folder(spark, output_dir, "serve")
    return predict_first_values(
        stream_recorded_topics(spark, data_dir, config.topic), model, folder
    )


def stream_from_configs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each stored serving config against its model, then serve all valid configs from a single stream."""
    configs = load_serving_configs(spark, data_dir)
    models = load_fleet_models(spark, data_dir, LinearModel)
    features = {name: model.features for name, model in models.items()}
    errors = {
        name: config.problem(features.get(config.model_name))
        for name, config in configs.items()
    }
    default_results = create_local_dataframe(
        spark,
        [
            (name, error, None, None) if error else (name, "accepted", 0, math.nan)
            for name, error in errors.items()
        ],
        "config_name string, status string, n_seen int, prediction double",
    )
    valid_configs = {
        name: configs[name] for name in sorted(configs) if not errors[name]
    }
    if not valid_configs:
        return default_results
    messages = stream_recorded_topics(
        spark, data_dir, *sorted({config.topic for config in valid_configs.values()})
    )
    folder = resolve_output_folder(spark, output_dir, "stream_from_configs")
    parameters = sorted(
        {name for config in valid_configs.values() for name in config.params}
    )
    score = partial(_score_serving_configs, configs=valid_configs, models=models)
    scored = score_first_values(messages, parameters, score, folder).catch_up()
    return default_results.join(scored, "config_name", "left").select(
        "config_name",
        "status",
        *[
            F.coalesce(scored[name], default_results[name]).alias(name)
            for name in ("n_seen", PREDICTION)
        ],
    )


def stream_predict_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "selected_raw",
    stops: Sequence[datetime] = DEFAULT_STOPS,
) -> DataFrame:
    """Upsert each machine's first-value prediction into a table, with no data loss or double counting on restart."""
    model = load_linear_model(spark, data_dir, model_name)
    folder = resolve_output_folder(spark, output_dir, "stream_predict_restart")

    def build_job(messages: DataFrame) -> StreamJob:
        scored = first_values_by_machine(messages, model.features).select(
            MACHINE,
            *alias_columns_by_tag(_get_output_feature_names(model)),
            "n_messages",
            model.prediction().alias(PREDICTION),
        )
        return upsert_updates(scored, [MACHINE], folder)

    return replay_with_restarts(
        spark, data_dir, MACHINE_TOPIC, stops, folder, build_job
    )


def stream_first_value_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "selected_raw",
) -> DataFrame:
    """Log one update for the first value of each feature per machine, until all features are available for prediction.

    The log is append-only and records each update as known at processing time. The results are recomputed from the
    logged messages, so an out-of-order message that arrives in a later batch is still ordered correctly.
    """
    model = load_linear_model(spark, data_dir, model_name)
    folder = resolve_output_folder(spark, output_dir, "stream_first_value_updates")

    def score_updates(readings: DataFrame) -> DataFrame:
        output_columns = [
            *alias_columns_by_tag(_get_output_feature_names(model)),
            model.prediction().alias(PREDICTION),
        ]
        updates = get_first_value_updates(readings, model.features)
        return updates.select(
            MACHINE,
            "n_filled",
            MESSAGE_ID,
            RECEIVED_AT,
            *output_columns,
            PARAMETER,
            VALUE,
        )

    readings = decode_parameters(
        stream_recorded_topics(spark, data_dir, MACHINE_TOPIC), model.features
    )
    return score_updates(
        log_updates(score_updates(readings), [MESSAGE_ID], folder).catch_up()
    ).drop(PARAMETER, VALUE)


def stream_latest_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "selected_scaled",
    stops: Sequence[datetime] = DEFAULT_STOPS,
) -> DataFrame:
    """Upsert each machine's prediction from its latest settings by event time, preserving state across restarts."""
    model = load_linear_model(spark, data_dir, model_name)
    folder = resolve_output_folder(spark, output_dir, "stream_latest_predictions")

    def build_job(messages: DataFrame) -> StreamJob:
        feature_columns = alias_columns_by_tag(_get_output_feature_names(model))
        scored = latest_values_by_machine(messages, model.features).select(
            MACHINE,
            *feature_columns,
            "oldest_time",
            "newest_time",
            model.prediction().alias(PREDICTION),
        )
        return upsert_updates(scored, [MACHINE], folder)

    return replay_with_restarts(
        spark, data_dir, MACHINE_TOPIC, stops, folder, build_job
    )


def stream_minute_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "selected_raw",
) -> DataFrame:
    """Predict from each machine's mean settings per one-minute window, dropping duplicate and late messages."""
    model = load_linear_model(spark, data_dir, model_name)
    folder = resolve_output_folder(spark, output_dir, "stream_minute_predictions")
    scored = predict_minutes(
        stream_recorded_topics(spark, data_dir, MACHINE_TOPIC), model, folder
    ).catch_up()
    return scored.select(
        MACHINE,
        "minute_start",
        "n_readings",
        *alias_columns_by_tag(_get_output_feature_names(model)),
        PREDICTION,
    )


def stream_network_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "selected_net",
) -> DataFrame:
    """Score each streamed machine snapshot with a neural network once all its settings have arrived."""
    model = load_network_model(spark, data_dir, model_name)
    folder = resolve_output_folder(spark, output_dir, "stream_network_predictions")
    return predict_snapshots(
        stream_recorded_topics(spark, data_dir, MACHINE_TOPIC), model, folder
    ).catch_up()


@scratch_scope()
def stream_serve_portable_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear model to the archived snapshots, save it in MLlib format, then reload and serve it.

    Two variants are saved, overwriting any existing ones: ``bundle`` includes the feature order and scaler, and
    ``bare`` is a regression on the unscaled settings. Both score every streamed snapshot. Returns an empty DataFrame
    if there are too few snapshots to fit. To serve a model from another application, use ``PortableModel.load`` and
    ``serve_portable_models``.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_serve_portable_model")
    snapshots = materialize(
        build_complete_snapshots(read_archive(spark, data_dir), OPERATING_STATE),
        "snapshots",
    )
    moments = collect_moments(snapshots, OPERATING_STATE)
    prediction_columns = [PREDICTION, "bare_prediction"]
    if moments.count < MIN_TRAINING_ROWS:
        fields_ddl = ", ".join(
            f"{name} double" for name in [*map(tag, SETTINGS), *prediction_columns]
        )
        return create_local_dataframe(
            spark, [], f"{MACHINE} string, {RECORDED_AT} timestamp, {fields_ddl}"
        )
    save_portable(
        spark,
        fit_pipeline(snapshots, SETTINGS, TURBIDITY, LIGHT_RIDGE),
        f"{folder}/bundle",
    )
    save_portable(
        spark,
        fit_unscaled_regression(snapshots, SETTINGS, TURBIDITY, LIGHT_RIDGE, moments),
        f"{folder}/bare",
    )

    models = PortableModel.load(spark, f"{folder}/bundle"), PortableModel.load(
        spark, f"{folder}/bare", SETTINGS
    )
    job = serve_portable_models(
        stream_recorded_topics(spark, data_dir, MACHINE_TOPIC),
        dict(zip(prediction_columns, models)),
        folder,
    )
    return job.catch_up().select(
        MACHINE, RECORDED_AT, *alias_columns_by_tag(SETTINGS), *prediction_columns
    )


@scratch_scope()
def train_then_serve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a least-squares model to the export, save it, then reload and serve it on each machine's first finite values.

    Nothing is saved or served if the fit has no unique solution on the exported states.
    """
    folder = resolve_output_folder(spark, output_dir, "train_then_serve")
    readings = stage_export(spark, data_dir, OPERATING_STATE)
    moments = collect_moments(
        find_complete_states(readings, OPERATING_STATE), OPERATING_STATE
    )
    if not has_unique_solution(moments):
        fields_ddl = ", ".join(f"{tag(name)} double" for name in SETTINGS)
        return create_local_dataframe(
            spark, [], f"{MACHINE} string, {fields_ddl}, {PREDICTION} double"
        )
    store = ModelStore(spark, f"{folder}/models")
    store.save(
        "least_squares",
        LinearModel.fit(moments, Scaler.fit(SETTINGS, moments), LEAST_SQUARES),
    )

    model = store.load("least_squares")
    scored = (
        first_values_by_machine(
            stream_recorded_topics(spark, data_dir, MACHINE_TOPIC),
            model.features,
            finite_only=True,
        )
        .dropna(subset=wide_columns(model.features))
        .select(
            MACHINE,
            *alias_columns_by_tag(model.features),
            model.prediction().alias(PREDICTION),
        )
    )
    return upsert_updates(scored, [MACHINE], folder).catch_up()


def _get_output_feature_names(model: Model) -> list[str]:
    """Return the model's feature names in output order: settings in ``SETTINGS`` order, then any other features."""
    return [
        name
        for name in dict.fromkeys([*SETTINGS, *model.features])
        if name in model.features
    ]


def _score_serving_configs(
    held: DataFrame, configs: Mapping[str, ServingConfig], models: Mapping[str, Model]
) -> DataFrame:
    """Compute a prediction for each serving config from the wide row for its topic."""
    result_structs = [
        F.struct(
            F.lit(name).alias("config_name"),
            (F.col(TOPIC) == config.topic).alias("applies"),
            count_non_null_parameters(config.params).alias("n_seen"),
            models[config.model_name].prediction().alias(PREDICTION),
        )
        for name, config in configs.items()
    ]
    return (
        held.select(F.inline(F.array(*result_structs))).where("applies").drop("applies")
    )
