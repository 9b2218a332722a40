"""Training workflow: preprocess long-format readings, then fit, save and evaluate a model."""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import astuple, dataclass
from typing import NamedTuple, Self

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from centrate.config import ConfigError, TrainingConfig
from centrate.functions.draws import uniform_draw
from centrate.functions.names import wide_column, wide_columns
from centrate.functions.values import all_finite
from centrate.models.elastic_net import ElasticNetParams
from centrate.models.linear import MIN_TRAINING_ROWS, LinearModel
from centrate.models.metrics import regression_metrics
from centrate.models.mllib import fit_pipeline
from centrate.models.network_training import HISTORY_FIELDS, NetworkConfig, fit_network
from centrate.models.scaler import Scaler
from centrate.models.store import Model, ModelStore
from centrate.models.tuning import (
    FOLDS,
    select_best_params,
    cross_validate,
    tuning_report,
)
from centrate.operators.alignment import SERIES_ORDER
from centrate.operators.cleaning import filter_parameters, sample_by_content
from centrate.operators.moments import Moments, collect_moments_by
from centrate.operators.profiling import profile_states
from centrate.operators.small_data import create_local_dataframe
from centrate.operators.states import N_ROWS, count_states
from centrate.schema import PARAMETER, PREDICTION
from centrate.storage.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

SUBSET = "subset"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Fraction of a network's training states held out to monitor training progress.
VALIDATION_SHARE = 0.2

# Training alternates between large scans and small steps, so a few concurrent runs improve cluster utilisation.
PARALLEL_RUNS = 8


@dataclass(frozen=True)
class TrainingRun:
    """The result of a training run.

    Attributes:
        model: The model as reloaded from the store.
        states: Every complete state with its ``subset`` and the model's ``prediction``.
        test_errors: The error metrics on the test subset.
        setting: The hyperparameters selected by cross-validation; None for a network.
    """

    model: Model
    states: DataFrame
    test_errors: Row
    setting: ElasticNetParams | None


class PreprocessingConfig(NamedTuple):
    """Settings for deriving recurring states from readings. Runs with equal settings can share the costly alignment."""

    parameters: tuple[str, ...]
    per_machine: bool
    min_occurrences: int
    sample: float
    sample_seed: int

    @classmethod
    def of(cls, config: TrainingConfig, available_params: Collection[str]) -> Self:
        """Derive the preprocessing settings from a valid training config and the available parameter names."""
        parameters = tuple(config.kept_parameters(available_params))
        seed = config.seed if config.sample < 1 else 0
        return cls(
            parameters, config.per_machine, config.min_occurrences, config.sample, seed
        )

    @scratch_scope()
    def run(self, readings: DataFrame) -> DataFrame:
        """Write the recurring states to a scratch table and delete the much larger intermediate tables."""
        readings = filter_parameters(readings, self.parameters)
        if self.sample < 1:
            readings = materialize(
                sample_by_content(readings, self.sample, self.sample_seed), "sample"
            )
        state_counts = count_states(readings, self.parameters, self.per_machine)
        return materialize(
            state_counts.where(F.col(N_ROWS) >= self.min_occurrences),
            "states",
            lasting=True,
        )


def assign_subset(
    parameters: Sequence[str],
    test_share: float,
    seed: int,
    validation_share: float = 0.0,
) -> Column:
    """Assign each state to the train, validation or test subset. Validation is sampled from the non-test states.

    The split depends on a state's values rather than its row number, so held-out states stay held out when
    late-arriving readings renumber the rows.
    """
    columns = wide_columns(parameters)
    return (
        F.when(uniform_draw(*columns, seed=seed, purpose=TEST) < test_share, TEST)
        .when(
            uniform_draw(*columns, seed=seed, purpose=VALIDATION) < validation_share,
            VALIDATION,
        )
        .otherwise(TRAIN)
    )


def assign_fold(train_df: DataFrame, parameters: Sequence[str], seed: int) -> Column:
    """Assign each state to a fold. The training states with the lowest draws get one fold each, so none is empty."""
    draw = uniform_draw(*wide_columns(parameters), seed=seed, purpose="fold")
    lowest_draws = [
        row.draw
        for row in train_df.select(draw.alias("draw"))
        .distinct()
        .orderBy("draw")
        .take(FOLDS)
    ]
    position = F.array_position(F.lit(lowest_draws).cast("array<double>"), draw)
    return F.when(position > 0, position - 1).otherwise(F.floor(draw * 2**40) % FOLDS)


def stage_readings(
    readings: DataFrame, parameters: Sequence[str] | None = None
) -> DataFrame:
    """Write the rows and columns needed for training to a scratch table, so that text input is parsed only once."""
    if parameters is not None:
        readings = filter_parameters(readings, parameters)
    return materialize(readings.select(PARAMETER, *SERIES_ORDER), "readings")


def train_model(
    readings: DataFrame,
    available_params: Collection[str],
    config: TrainingConfig,
    store: ModelStore,
) -> TrainingRun | None:
    """Train the configured model on the recurring, complete, position-aligned rows of the readings.

    ``available_params`` lists the parameter names in the readings. The model and its reports are saved under the
    configured name. If there are too few states, training is skipped, any existing model is kept and None is returned.
    The profile is then saved as ``untrained_profile`` to help identify the column responsible.
    """
    if config_error := config.problem(available_params):
        raise ConfigError(f"cannot train {config.model_name!r}: {config_error}")
    return train_on_states(
        PreprocessingConfig.of(config, available_params).run(readings),
        available_params,
        config,
        store,
    )


def train_on_states(
    recurring_df: DataFrame,
    available_params: Collection[str],
    config: TrainingConfig,
    store: ModelStore,
) -> TrainingRun | None:
    """Like ``train_model``, but takes precomputed recurring states and an already validated config."""
    name = config.model_name
    features = config.features(available_params)
    label = config.prediction_feature
    states = _split_complete_states(recurring_df, [*features, label], config)

    def save_profile(report_name: str) -> None:
        if config.logging:
            store.save_report(
                name,
                report_name,
                profile_states(recurring_df, config.kept_parameters(available_params)),
            )

    fold = assign_fold(
        states.where(F.col(SUBSET) == TRAIN), [*features, label], config.seed
    )
    moments_by_group = collect_moments_by(
        states, [*features, label], F.struct(SUBSET, fold)
    )
    folds = [
        moments for (subset, _), moments in moments_by_group.items() if subset == TRAIN
    ]
    if (
        sum(moments.count for moments in moments_by_group.values()) < MIN_TRAINING_ROWS
        or not folds
    ):
        log.warning("%s: too few recurring complete states, nothing was trained", name)
        save_profile("untrained_profile")
        return None

    train_moments = Moments.pool(folds, len(features) + 1)
    scaler = (
        Scaler.fit(features, train_moments)
        if config.feature_scaling
        else Scaler.identity(features)
    )
    if config.training_type == "lr":
        cv_errors = cross_validate(folds)
        best_params = select_best_params(cv_errors)
        store.save(name, LinearModel.fit(train_moments, scaler, best_params))
        store.save_report(name, "tuning", tuning_report(store.spark, cv_errors))
    else:
        best_params = None
        fit_df = states.where(F.col(SUBSET) != TEST)
        recipe = NetworkConfig(seed=config.seed, shards=config.shards)
        network, history = fit_network(
            fit_df, label, fit_df[SUBSET] == VALIDATION, scaler, train_moments, recipe
        )
        store.save(name, network)
        store.save_report(
            name,
            "history",
            create_local_dataframe(store.spark, history, HISTORY_FIELDS),
        )
        store.save_report(
            name,
            "recipe",
            create_local_dataframe(
                store.spark, [astuple(recipe)], NetworkConfig.FIELDS
            ),
        )
    save_profile("profile")

    model = store.load(name)
    scored_df = states.withColumn(PREDICTION, model.prediction())
    metrics_df = scored_df.where(F.col(SUBSET) == TEST).agg(
        *regression_metrics(wide_column(label), PREDICTION)
    )
    test_errors = store.save_report(name, "metrics", metrics_df).first()
    log.info(
        "%s: trained on %d states, test errors %s",
        name,
        train_moments.count,
        test_errors.asDict(),
    )
    return TrainingRun(model, scored_df, test_errors, best_params)


def train_concurrently(
    readings: DataFrame,
    available_params: Collection[str],
    configs: Mapping[str, TrainingConfig],
    store: ModelStore,
) -> dict[str, TrainingRun | Exception | None]:
    """Run several validated configs concurrently, aligning the readings once per distinct preprocessing config.

    Configs with the same model name run sequentially, so later models overwrite earlier ones. A failed run
    returns its exception as its result and does not stop the others.
    """
    prep_configs = {
        name: PreprocessingConfig.of(config, available_params)
        for name, config in configs.items()
    }
    names_by_model = defaultdict(list)
    for name, config in configs.items():
        names_by_model[config.model_name].append(name)

    with ThreadPoolExecutor(PARALLEL_RUNS) as pool:

        def submit(func: Callable, arg: object) -> Future:
            return pool.submit(inheritable_thread_target(store.spark)(func), arg)

        def try_train(name: str) -> TrainingRun | Exception | None:
            try:
                return train_on_states(
                    prep_futures[prep_configs[name]].result(),
                    available_params,
                    configs[name],
                    store,
                )
            except Exception as error:
                log.exception("%s: the training failed", name)
                return error

        def train_sequentially(
            names: Sequence[str],
        ) -> dict[str, TrainingRun | Exception | None]:
            return {name: try_train(name) for name in names}

        # Submit preprocessing first, so a training run never blocks on a task that is still waiting for a thread.
        prep_futures = {
            prep: submit(prep.run, readings)
            for prep in dict.fromkeys(prep_configs.values())
        }
        train_futures = [
            submit(train_sequentially, names) for names in names_by_model.values()
        ]
        return {
            name: run
            for future in train_futures
            for name, run in future.result().items()
        }


def refit_as_pipeline(run: TrainingRun, config: TrainingConfig) -> PipelineModel:
    """Refit a linear model as an MLlib pipeline, using the same training states and the best hyperparameters."""
    train_df = run.states.where(F.col(SUBSET) == TRAIN).drop(PREDICTION)
    return fit_pipeline(
        train_df,
        run.model.features,
        config.prediction_feature,
        run.setting,
        config.feature_scaling,
    )


def _split_complete_states(
    recurring_df: DataFrame, parameters: Sequence[str], config: TrainingConfig
) -> DataFrame:
    """Keep the states where all given parameters are finite, and assign each to a subset."""
    validation_share = VALIDATION_SHARE if config.training_type == "nn" else 0.0
    subset = assign_subset(parameters, config.test_share, config.seed, validation_share)
    return recurring_df.where(all_finite(wide_columns(parameters))).withColumn(
        SUBSET, subset
    )
