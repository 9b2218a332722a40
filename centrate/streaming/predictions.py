"""Streaming inference: predictions per topic, per machine snapshot, and per machine and minute."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrate.functions.names import wide_column, wide_columns
from centrate.functions.times import micros, micros_between, utc_minute
from centrate.models.mllib import PortableModel
from centrate.models.store import Model
from centrate.operators.alignment import pivot_aggregates
from centrate.operators.snapshots import build_snapshots, filter_valid_readings
from centrate.schema import (
    MACHINE,
    PARAMETER,
    PAYLOAD,
    PREDICTION,
    RECEIVED_AT,
    RECORDED_AT,
    TOPIC,
    VALUE,
)
from centrate.sources.payloads import decode_measurements, decode_parameters
from centrate.storage.table import StoredTable, latest_by
from centrate.streaming.held_values import (
    count_non_null_parameters,
    first_values_by_topic,
)
from centrate.streaming.ledger import SLICE, TimeSlicedStore
from centrate.streaming.running import StreamJob
from centrate.streaming.sinks import replace_on_change

MAX_DELAY = timedelta(minutes=10)

# Transforms wide feature rows into a job's output rows.
Scorer = Callable[[DataFrame], DataFrame]


def is_late(max_delay: timedelta = MAX_DELAY) -> Column:
    """Return whether a message reached the broker more than ``max_delay`` after its event time."""
    return micros_between(RECORDED_AT, RECEIVED_AT) > micros(max_delay)


def score_first_values(
    messages: DataFrame,
    parameters: Sequence[str],
    scorer: Scorer,
    folder: str,
    to_console: bool = False,
    lenient_numbers: bool = False,
) -> StreamJob:
    """Pivot each non-empty topic's first parameter values into a wide row, apply ``scorer`` and store the result."""

    def pivot_and_score(df: DataFrame) -> DataFrame:
        return scorer(df.groupBy(TOPIC).agg(*pivot_aggregates(parameters)))

    first_values = first_values_by_topic(messages, parameters, lenient_numbers)
    return replace_on_change(first_values, pivot_and_score, folder, to_console)


def predict_first_values(
    messages: DataFrame,
    model: Model,
    folder: str,
    to_console: bool = False,
    lenient_numbers: bool = False,
) -> StreamJob:
    """Score each topic's first values, using the exact parameter names for the output feature columns."""
    columns = [
        TOPIC,
        *[
            F.col(wide_column(name)).alias(name)
            for name in dict.fromkeys(model.features)
        ],
        count_non_null_parameters(model.features).alias("n_seen"),
        model.prediction().alias(PREDICTION),
    ]
    return score_first_values(
        messages,
        model.features,
        lambda df: df.select(*columns),
        folder,
        to_console,
        lenient_numbers,
    )


def score_snapshots(
    messages: DataFrame, parameters: Sequence[str], scorer: Scorer, folder: str
) -> StreamJob:
    """Apply ``scorer`` to a snapshot whenever one of its readings arrives, however late, and upsert the result."""
    spark = messages.sparkSession
    keys = [MACHINE, RECORDED_AT]
    snapshot_store = TimeSlicedStore.of_snapshots(
        spark, f"{folder}/snapshots", parameters
    )
    prediction_table = StoredTable(spark, f"{folder}/table", latest_by(*keys))
    stream = decode_measurements(messages, parameters)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        added_df = snapshot_store.add(build_snapshots(batch_df, parameters), batch_id)
        prediction_table.upsert(
            scorer(snapshot_store.matching(added_df.select(SLICE, *keys))), batch_id
        )

    def read_predictions() -> DataFrame:
        return prediction_table.read_or_empty(
            scorer(build_snapshots(stream, parameters)).schema
        )

    return StreamJob(
        spark, folder, stream.writeStream.foreachBatch(process_batch), read_predictions
    )


def predict_snapshots(messages: DataFrame, model: Model, folder: str) -> StreamJob:
    """Score each snapshot once all its features have arrived, and again whenever one of them changes."""

    def score(snapshots: DataFrame) -> DataFrame:
        complete_df = snapshots.dropna(subset=wide_columns(model.features))
        return complete_df.select(
            MACHINE, RECORDED_AT, model.prediction().alias(PREDICTION)
        )

    return score_snapshots(messages, model.features, score, folder)


def serve_portable_models(
    messages: DataFrame, models: Mapping[str, PortableModel], folder: str
) -> StreamJob:
    """Score every snapshot that has at least one feature, adding one prediction column per MLlib model.

    A model's prediction is NaN until all of its features have arrived.
    """
    features = list(
        dict.fromkeys(name for model in models.values() for name in model.features)
    )

    def score(snapshots: DataFrame) -> DataFrame:
        scored_df = snapshots.select(MACHINE, RECORDED_AT, *wide_columns(features))
        for name, model in models.items():
            scored_df = model.with_prediction(scored_df, name)
        return scored_df

    return score_snapshots(messages, features, score, folder)


def predict_minutes(
    messages: DataFrame, model: Model, folder: str, max_delay: timedelta = MAX_DELAY
) -> StreamJob:
    """Score each machine's per-minute feature means after deduplicating identical payloads.

    Late messages go to the ``late`` table. Lateness is based on each message's own delay rather than a
    watermark, because one machine with a fast clock would advance the watermark past all other machines' readings.
    """
    spark = messages.sparkSession
    keys = [MACHINE, "minute_start"]
    reading_store = TimeSlicedStore(
        spark,
        f"{folder}/readings",
        [MACHINE, RECORDED_AT, PARAMETER, "digest"],
        [VALUE],
    )
    prediction_table = StoredTable(spark, f"{folder}/table", latest_by(*keys))
    late_table = StoredTable(spark, f"{folder}/late")
    means = [
        F.avg(F.when(F.col(PARAMETER) == name, F.col(VALUE))).alias(wide_column(name))
        for name in model.features
    ]

    def score(readings: DataFrame) -> DataFrame:
        by_minute = readings.groupBy(
            MACHINE, utc_minute(RECORDED_AT).alias("minute_start")
        )
        return by_minute.agg(F.count("*").alias("n_readings"), *means).withColumn(
            PREDICTION, model.prediction()
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        digest = F.unhex(F.sha2(PAYLOAD, 256)).alias("digest")
        on_time_df = batch_df.where(~is_late(max_delay)).select(
            MACHINE, RECORDED_AT, PARAMETER, digest, VALUE
        )
        batch_df.persist()
        try:
            late_table.upsert(batch_df.where(is_late(max_delay)), batch_id)
            added_df = reading_store.add(on_time_df.distinct(), batch_id)
        finally:
            batch_df.unpersist()
        prediction_table.upsert(
            score(reading_store.matching(added_df.select(SLICE, MACHINE))), batch_id
        )

    valid_df = filter_valid_readings(
        decode_parameters(messages, model.features), model.features
    )
    writer = valid_df.select(
        *messages.columns, MACHINE, RECORDED_AT, PARAMETER, VALUE
    ).writeStream
    return StreamJob(
        spark,
        folder,
        writer.foreachBatch(process_batch),
        lambda: prediction_table.read_or_empty(score(valid_df).schema),
    )
