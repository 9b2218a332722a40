"""End-to-end training jobs, from the raw CSV export to a saved model."""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.config import ConfigError, TrainingConfig
from centrate.functions.names import (
    tag,
    alias_columns_by_tag,
    wide_column,
    wide_columns,
)
from centrate.functions.values import value_array
from centrate.models.mllib import PortableModel, save_portable
from centrate.models.store import ModelStore
from centrate.models.training import (
    SUBSET,
    TEST,
    TrainingRun,
    refit_as_pipeline,
    stage_readings,
    train_model,
    train_concurrently,
)
from centrate.operators.cleaning import count_by_parameter, filter_parameters
from centrate.operators.small_data import TooManyRowsError, create_local_dataframe
from centrate.operators.states import FIRST_ROW
from centrate.plant import OPERATING_STATE, TURBIDITY
from centrate.schema import PREDICTION
from centrate.sources.tables import open_export, load_training_configs
from centrate.storage.workspace import resolve_output_folder, scratch_scope

_STATE_FIELDS = ", ".join(f"{tag(name)} double" for name in OPERATING_STATE)
_LINEAR_FIELDS = (
    "is_test boolean, prediction double, reg_param double, elastic_net double, max_iter int, "
    "test_rmse double, test_r2 double"
)
_NETWORK_FIELDS = (
    "subset string, prediction double, test_mse double, test_mae double, test_r2 double"
)


def train_linear_selected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune, train, evaluate and save a linear model that predicts turbidity from the five machine settings.

    Returns each operating state with the saved model's prediction, the best hyperparameters and the test metrics.
    """
    run = _train(
        spark,
        data_dir,
        output_dir,
        TrainingConfig("linear_selected", "lr", TURBIDITY, OPERATING_STATE),
    )
    if run is None:
        return create_local_dataframe(
            spark, [], f"first_row bigint, {_STATE_FIELDS}, {_LINEAR_FIELDS}"
        )
    return run.states.select(
        FIRST_ROW, *alias_columns_by_tag(OPERATING_STATE), *_linear_result_columns(run)
    )


def train_linear_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``train_linear_selected``, but use all other exported parameters as features, in code point order."""
    run = _train(
        spark,
        data_dir,
        output_dir,
        TrainingConfig("linear_all", "lr", TURBIDITY, full_dataset=True),
    )
    if run is None:
        return create_local_dataframe(
            spark,
            [],
            f"first_row bigint, features array<double>, label double, {_LINEAR_FIELDS}",
        )
    return run.states.select(
        FIRST_ROW,
        value_array(wide_columns(run.model.features)).alias("features"),
        F.col(wide_column(TURBIDITY)).alias("label"),
        *_linear_result_columns(run),
    )


def train_network(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save a neural network that predicts turbidity from the five machine settings.

    Returns each operating state with its data split, the saved model's prediction and the test metrics.
    """
    run = _train(
        spark,
        data_dir,
        output_dir,
        TrainingConfig("network_selected", "nn", TURBIDITY, OPERATING_STATE),
    )
    if run is None:
        return create_local_dataframe(
            spark, [], f"first_row bigint, {_STATE_FIELDS}, {_NETWORK_FIELDS}"
        )
    metric_cols = _test_metric_columns(run, "mse", "mae", "r2")
    return run.states.select(
        FIRST_ROW,
        *alias_columns_by_tag(OPERATING_STATE),
        SUBSET,
        PREDICTION,
        *metric_cols,
    )


def train_mllib_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the linear model on the five machine settings and save it as a pipeline any Spark application can load.

    The pipeline is saved as the latest version in the ``pipeline`` subfolder. Returns each operating state with its
    data split and the reloaded pipeline's prediction.
    """
    folder = resolve_output_folder(spark, output_dir, "train_mllib_pipeline")
    config = TrainingConfig(
        "linear_selected", "lr", TURBIDITY, OPERATING_STATE, logging=False
    )
    run = _train(spark, data_dir, folder, config)
    if run is None:
        return create_local_dataframe(
            spark,
            [],
            f"first_row bigint, {_STATE_FIELDS}, subset string, prediction double",
        )
    model_path = save_portable(
        spark, refit_as_pipeline(run, config), f"{folder}/pipeline"
    )
    scored = PortableModel.load(spark, model_path).with_prediction(
        run.states.drop(PREDICTION), PREDICTION
    )
    return scored.select(
        FIRST_ROW, *alias_columns_by_tag(OPERATING_STATE), SUBSET, PREDICTION
    )


@scratch_scope()
def train_named_config(
    spark: SparkSession,
    data_dir: str,
    config_name: str,
    model_name: str | None = None,
    output_dir: str | None = None,
) -> TrainingRun | None:
    """Train from a stored config, saving as ``model_name`` if given. Raises if the config is invalid or unknown."""
    config = load_training_configs(spark, data_dir).get(config_name)
    if config is None:
        raise ConfigError(f"there is no training configuration named {config_name!r}")
    config = replace(config, model_name=model_name or config.model_name)
    readings = stage_export(spark, data_dir, config.wanted_parameters)
    store = ModelStore(spark, resolve_output_folder(spark, output_dir, "train"))
    return train_model(readings, count_by_parameter(readings), config, store)


@scratch_scope()
def train_from_configs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all stored training configs, run the valid ones and return one report row per config.

    The export is parsed once for all configs. A rejected config writes nothing, and failures are isolated:
    a run that raises is reported as ``failed``, and a config that would pivot on more parameters than
    ``spark.sql.pivotMaxValues`` as ``too_many_parameters``.
    """
    configs = load_training_configs(spark, data_dir)
    readings = stage_export(spark, data_dir)
    listed_parameters = set().union(
        *(config.listed_parameters for config in configs.values())
    )
    counts = count_by_parameter(filter_parameters(readings, listed_parameters))
    errors = {name: config.problem(counts) for name, config in configs.items()}
    if full_dataset_names := [
        name
        for name, config in configs.items()
        if config.full_dataset and not errors[name]
    ]:
        try:
            counts = count_by_parameter(readings)
        except TooManyRowsError:
            errors |= dict.fromkeys(full_dataset_names, "too_many_parameters")
    valid_configs = {
        name: configs[name] for name in sorted(configs) if not errors[name]
    }
    store = ModelStore(
        spark, resolve_output_folder(spark, output_dir, "train_from_configs")
    )
    runs = train_concurrently(readings, counts, valid_configs, store)

    def build_report_row(name: str, config: TrainingConfig) -> tuple:
        if errors[name] or isinstance(runs[name], Exception):
            return name, errors[name] or "failed", None, None, None
        n_readings = sum(
            counts[parameter] for parameter in config.kept_parameters(counts)
        )
        return (
            name,
            "accepted",
            n_readings,
            config.features(counts),
            runs[name] and runs[name].test_errors.rmse,
        )

    schema = "config_name string, status string, n_readings bigint, feature_names array<string>, test_rmse double"
    return create_local_dataframe(
        spark,
        [build_report_row(name, config) for name, config in configs.items()],
        schema,
    )


def stage_export(
    spark: SparkSession, data_dir: str, parameters: Sequence[str] | None = None
) -> DataFrame:
    """Parse the export once into a staging table for training, optionally filtered to ``parameters``."""
    with open_export(spark, data_dir) as readings:
        return stage_readings(readings, parameters)


@scratch_scope()
def _train(
    spark: SparkSession, data_dir: str, output_dir: str | None, config: TrainingConfig
) -> TrainingRun | None:
    """Train from a built-in config. A parameter missing from the export yields no states instead of an error."""
    readings = stage_export(spark, data_dir, config.wanted_parameters)
    parameters: Collection[str] = (
        count_by_parameter(readings) if config.full_dataset else config.params
    )
    store = ModelStore(
        spark, resolve_output_folder(spark, output_dir, f"train_{config.model_name}")
    )
    return train_model(
        readings, {*parameters, config.prediction_feature}, config, store
    )


def _linear_result_columns(run: TrainingRun) -> list[Column]:
    hyperparams = [
        F.lit(getattr(run.setting, name)).alias(name)
        for name in ("reg_param", "elastic_net", "max_iter")
    ]
    return [
        (F.col(SUBSET) == TEST).alias("is_test"),
        F.col(PREDICTION),
        *hyperparams,
        *_test_metric_columns(run, "rmse", "r2"),
    ]


def _test_metric_columns(run: TrainingRun, *metrics: str) -> list[Column]:
    return [
        F.lit(run.test_errors[name]).cast("double").alias(f"test_{name}")
        for name in metrics
    ]
