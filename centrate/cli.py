"""The command line: train from a JSON request, serve or inspect a model, adopt an MLlib model, or run a job."""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from centrate.config import ConfigError, ServingConfig, TrainingConfig
from centrate.models.mllib import (
    from_mllib_regression,
    resolve_model_path,
    save_portable,
)
from centrate.models.scaler import Scaler
from centrate.models.store import ModelStore, UnknownModelError
from centrate.models.training import refit_as_pipeline, stage_readings, train_model
from centrate.operators.cleaning import count_by_parameter
from centrate.session import get_session
from centrate.sources.broker import (
    read_kafka_stream,
    read_message_log_stream,
    skip_backlog,
)
from centrate.sources.export import read_by_header, read_export
from centrate.storage.table import save_table
from centrate.storage.workspace import resolve_output_folder, scratch_scope
from centrate.streaming.predictions import predict_first_values


@scratch_scope()
def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the model that a request describes on its folder of CSV files, and save it."""
    request = options.config
    config = TrainingConfig.from_mapping(
        {**request, "model_name": options.out or request.get("model_name")}
    )
    if not request.get("source"):
        raise ConfigError("the request names no source folder")
    if options.pipeline and config.training_type != "lr":
        raise ConfigError("only a linear model can be saved as an MLlib pipeline")
    read = (
        read_export
        if options.strict
        else partial(read_by_header, epoch_unit=request.get("epoch_unit"))
    )
    exported = read(spark, request["source"], request.get("dataset_encoding", "UTF-8"))
    readings = stage_readings(exported, config.wanted_parameters)
    run = train_model(
        readings,
        count_by_parameter(readings),
        config,
        ModelStore(spark, options.models),
    )
    if run is None:
        raise ConfigError(
            "the readings hold too few recurring complete states to train on"
        )
    outcome = {"model_name": config.model_name, **run.test_errors.asDict()}
    if options.pipeline:
        outcome["pipeline"] = save_portable(
            spark, refit_as_pipeline(run, config), options.pipeline
        )
    print(json.dumps(outcome))


def serve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Follow a topic from its newest message and print the prediction every three seconds until interrupted."""
    request = options.config
    config = ServingConfig.from_mapping({**request, "model_name": options.model})
    model = ModelStore(spark, options.models).load(options.model)
    if problem := config.problem(model.features):
        raise ConfigError(f"cannot serve {options.model!r}: {problem}")
    folder = resolve_output_folder(spark, options.state, "serve")
    if options.log:
        messages = read_message_log_stream(spark, options.log, config.topic)
        if options.start == "latest":
            messages = skip_backlog(
                messages, f"{folder}/subscription", datetime.now(UTC)
            )
    elif "broker_address" in request and "broker_port" in request:
        servers = f"{request['broker_address']}:{request['broker_port']}"
        messages = read_kafka_stream(
            spark,
            servers,
            config.topic,
            options.start,
            **request.get("kafka_options", {}),
        )
    else:
        raise ConfigError("the request names no broker_address and broker_port")
    lenient = bool(request.get("lenient_numbers"))
    job = predict_first_values(
        messages, model, folder, to_console=True, lenient_numbers=lenient
    )
    job.follow(until_stopped=not options.once)


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print a report of the run that trained a model."""
    try:
        rows = ModelStore(spark, options.models).load_report(
            options.model, options.report
        )
    except FileNotFoundError:
        raise ConfigError(f"{options.model!r} has no {options.report} report") from None
    rows.show(rows.count(), truncate=False)


def adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save an MLlib linear model in the store, to be applied to the unscaled values of a request's params."""
    scaler = Scaler.identity(options.config["params"])
    model = from_mllib_regression(
        LinearRegressionModel.load(resolve_model_path(spark, options.mllib_model)),
        scaler,
    )
    ModelStore(spark, options.models).save(options.out, model)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of tables, and show the start of its result."""
    stores_output = "output_dir" in inspect.signature(options.job).parameters
    result = options.job(
        spark, options.data, **({"output_dir": options.output} if stores_output else {})
    )
    (
        save_table(result, f"{options.output}/result") if options.output else result
    ).show()


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A refused request ends the program with its reason and no stack trace."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("centrate").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or get_session(), options)
    except (ConfigError, UnknownModelError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="centrate", description=__doc__)
    commands = parser.add_subparsers(required=True)
    request = argparse.ArgumentParser(add_help=False)
    store = argparse.ArgumentParser(add_help=False)
    request.add_argument(
        "-c", "--config", type=_request, required=True, help="JSON file of the request"
    )
    store.add_argument("--models", required=True, help="folder of the model store")

    def arguments_of(command: Callable, *shared: argparse.ArgumentParser) -> Callable:
        summary = command.__doc__
        subparser = commands.add_parser(
            command.__name__, help=summary, description=summary, parents=shared
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add = arguments_of(train, request, store)
    add("-o", "--out", help="name to save the model under")
    add(
        "--strict",
        action="store_true",
        help="accept only the eight declared fields, in their exact formats",
    )
    add(
        "--pipeline",
        help="folder in which to save the linear model as an MLlib pipeline, too",
    )

    add = arguments_of(serve, request, store)
    add("-m", "--model", required=True, help="name of the saved model")
    add("--state", help="folder for progress and held values; reuse it to resume")
    add("--log", help="read this Parquet log of messages instead of Kafka")
    add("--start", choices=["latest", "earliest"], default="latest")
    add("--once", action="store_true", help="stop when no message is left")

    add = arguments_of(report, store)
    add(
        "report",
        choices=[
            "profile",
            "tuning",
            "history",
            "recipe",
            "metrics",
            "untrained_profile",
        ],
    )
    add("-m", "--model", required=True, help="name of the saved model")

    add = arguments_of(adopt, request, store)
    add("mllib_model", help="folder of a saved LinearRegressionModel")
    add("-o", "--out", required=True, help="name to save the model under")

    add = arguments_of(run)
    add(
        "job",
        type=_job,
        help="module and function in centrate.plans, like states.steady_periods",
    )
    add("--data", required=True, help="folder of the tables")
    add("--output", help="folder for the result and whatever else the job stores")
    return parser


def _request(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from None


def _job(name: str) -> Callable[..., DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"centrate.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no job named {name}") from None
