"""Monitoring for a served model: prediction errors, feature drift, input gaps and incremental refitting."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrate.functions.names import wide_column, wide_columns
from centrate.functions.times import time_bucket_index, utc_date
from centrate.functions.values import all_finite, is_finite, sample_stddev
from centrate.models.grouped import FIT_FIELDS, fit_row, pool_groups
from centrate.models.linear import LIGHT_RIDGE, MIN_TRAINING_ROWS, LinearModel
from centrate.models.metrics import regression_metrics
from centrate.models.scaler import Scaler
from centrate.models.store import Model, ModelStore
from centrate.operators.moments import compute_moments_by
from centrate.operators.small_data import create_local_dataframe
from centrate.operators.snapshots import build_snapshots
from centrate.operators.timeline import (
    ENDED_AT,
    SLICE_LENGTH,
    STARTED_AT,
    forward_fill,
    merge_intervals,
)
from centrate.schema import MACHINE, PARAMETER, PREDICTION, RECORDED_AT, VALUE
from centrate.sources.payloads import (
    decode_measurements,
    decode_parameters,
    decode_payloads,
)
from centrate.storage.table import StoredTable, latest_by
from centrate.streaming.ledger import SLICE, TimeSlicedStore
from centrate.streaming.running import StreamJob
from centrate.streaming.sinks import merge_rows, upsert_updates

_SLICE_ERRORS_SCHEMA = f"{MACHINE} string, recorded_on date, n_labels bigint, n_scored bigint, mse double, mae double, bias double"


def track_errors(
    messages: DataFrame, model: Model, label: str, max_age: timedelta, folder: str
) -> StreamJob:
    """Compare each observed label with the prediction from the machine's features, forward-filled up to ``max_age``.

    Error metrics are stored per machine and time slice; the results aggregate them by machine and UTC day.
    """
    if max_age > SLICE_LENGTH:
        raise ValueError(f"features can be at most {SLICE_LENGTH} old")
    spark = messages.sparkSession
    parameters = [*model.features, label]
    feature_columns = wide_columns(model.features)
    snapshot_store = TimeSlicedStore.of_snapshots(
        spark, f"{folder}/snapshots", parameters
    )
    metrics_table = StoredTable(spark, f"{folder}/table", latest_by(MACHINE, SLICE))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        added_df = snapshot_store.add(build_snapshots(batch_df, parameters), batch_id)
        # Forward fill crosses slices: a value can affect the next slice, and scoring can need the previous one.
        slice_range = F.sequence(
            F.col(SLICE), time_bucket_index(RECORDED_AT, SLICE_LENGTH, max_age)
        )
        affected_slices = added_df.select(
            MACHINE, F.explode(slice_range).alias(SLICE)
        ).distinct()
        input_slices = affected_slices.select(
            MACHINE, F.explode(F.array(F.col(SLICE) - 1, SLICE)).alias(SLICE)
        )
        snapshots = snapshot_store.matching(input_slices).withColumn(
            "label", F.col(wide_column(label))
        )
        slice_metrics = (
            forward_fill(snapshots, feature_columns, max_age)
            .dropna(subset="label")
            .withColumn(
                PREDICTION, F.when(all_finite(feature_columns), model.prediction())
            )
            .groupBy(MACHINE, SLICE, utc_date(RECORDED_AT).alias("recorded_on"))
            .agg(
                F.count("*").alias("n_labels"), *regression_metrics("label", PREDICTION)
            )
        )
        metrics_table.upsert(
            slice_metrics.join(affected_slices, [MACHINE, SLICE], "left_semi"), batch_id
        )

    def compute_daily_errors() -> DataFrame:
        mse, mae, bias = (
            F.try_divide(F.sum(F.col(name) * F.col("n_scored")), F.sum("n_scored"))
            for name in ("mse", "mae", "bias")
        )
        return (
            metrics_table.read_or_empty(_SLICE_ERRORS_SCHEMA)
            .groupBy(MACHINE, "recorded_on")
            .agg(
                F.sum("n_labels").alias("n_labels"),
                F.sum("n_scored").alias("n_scored"),
                F.sqrt(mse).alias("rmse"),
                mae.alias("mae"),
                bias.alias("bias"),
            )
        )

    writer = decode_measurements(messages, parameters).writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(spark, folder, writer, compute_daily_errors)


def track_drift(
    messages: DataFrame, scaler: Scaler, folder: str, window_days: int = 7
) -> StreamJob:
    """Measure each feature's drift from the scaler's statistics over sliding windows starting every UTC midnight.

    ``shift`` is the window mean standardized with the scaler's mean and standard deviation. State is only one row
    per day and feature, so no watermark is needed and late messages are still included.
    """
    readings = decode_parameters(messages, scaler.feature_names).where(is_finite(VALUE))
    names = F.lit(list(scaler.feature_names))
    expected_mean, expected_stddev = (
        F.map_from_arrays(names, F.lit(list(values)))[F.col(PARAMETER)]
        for values in (scaler.means, scaler.stddevs)
    )
    window_stats = (
        readings.groupBy(
            F.window(RECORDED_AT, f"{window_days} days", "1 day"), PARAMETER
        )
        .agg(
            F.count("*").alias("n_values"),
            F.avg(VALUE).alias("mean"),
            sample_stddev(VALUE).alias("stddev"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            PARAMETER,
            "n_values",
            "mean",
            "stddev",
            F.try_divide(F.col("mean") - expected_mean, expected_stddev).alias("shift"),
        )
    )
    return upsert_updates(
        window_stats, ["window_start", PARAMETER], folder, few_keys=True
    )


def track_runs(
    messages: DataFrame, features: Sequence[str], max_gap: timedelta, folder: str
) -> StreamJob:
    """Sessionize each machine's messages into runs and list the features with no finite value in each run.

    A batch's runs are merged with the stored runs using the same gap rule, so a late message can extend a
    run or merge two runs.
    """
    columns = wide_columns(features)
    agg_exprs = [
        F.sum("n_messages").alias("n_messages"),
        *[F.bool_or(name).alias(name) for name in columns],
    ]

    def sessionize(intervals: DataFrame) -> DataFrame:
        # Intervals that start in the same max_gap-sized bucket always merge. Pre-aggregating them limits each
        # machine to one row per bucket, regardless of its message volume.
        bucketed_df = intervals.groupBy(
            MACHINE, time_bucket_index(STARTED_AT, max_gap)
        ).agg(
            F.min(STARTED_AT).alias(STARTED_AT),
            F.max(ENDED_AT).alias(ENDED_AT),
            *agg_exprs,
        )
        return merge_intervals(bucketed_df, [MACHINE], max_gap, agg_exprs)

    finite_parameter = F.when(is_finite(VALUE), F.col(PARAMETER))
    point_intervals = (
        decode_payloads(messages)
        .dropna(subset=[MACHINE, RECORDED_AT])
        .select(
            MACHINE,
            F.col(RECORDED_AT).alias(STARTED_AT),
            F.col(RECORDED_AT).alias(ENDED_AT),
            F.lit(1).alias("n_messages"),
            *[
                finite_parameter.eqNullSafe(name).alias(wide_column(name))
                for name in features
            ],
        )
    )
    job = merge_rows(point_intervals, sessionize, folder)
    missing_features = F.array_compact(
        F.array(*[F.when(~F.col(wide_column(name)), name) for name in features])
    )
    return job._replace(
        results=lambda: job.results()
        .withColumn("missing_features", missing_features)
        .drop(*columns)
    )


def refit_incrementally(
    messages: DataFrame,
    features: Sequence[str],
    label: str,
    model_store: ModelStore,
    model_name: str,
    folder: str,
) -> StreamJob:
    """Refit a linear model on all complete snapshots whenever a batch affects one, and save it as ``model_name``.

    Moments are stored per hour and recomputed only for affected hours, so each snapshot counts once with its
    current values and refitting never scans the full history. The job's results are the latest fit report.
    """
    spark = messages.sparkSession
    parameters = [*features, label]
    snapshot_store = TimeSlicedStore.of_snapshots(
        spark, f"{folder}/snapshots", parameters, timedelta(hours=1)
    )
    moments_table = StoredTable(spark, f"{folder}/moments", latest_by(SLICE))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        added_df = snapshot_store.add(build_snapshots(batch_df, parameters), batch_id)
        complete_df = snapshot_store.matching(added_df.select(SLICE)).dropna(
            subset=wide_columns(parameters)
        )
        if moments_table.upsert(
            compute_moments_by(complete_df, parameters, SLICE), batch_id
        ).isEmpty():
            return
        moments = pool_groups(moments_table.read(), SLICE, len(parameters))
        report_rows = []
        if moments.count >= MIN_TRAINING_ROWS:
            model_store.save(
                model_name,
                LinearModel.fit(moments, Scaler.fit(features, moments), LIGHT_RIDGE),
            )
            report_rows.append(fit_row(moments, LIGHT_RIDGE))
        model_store.save_report(
            model_name, "fit", create_local_dataframe(spark, report_rows, FIT_FIELDS)
        )

    def load_fit_report() -> DataFrame:
        try:
            return model_store.load_report(model_name, "fit")
        except FileNotFoundError:
            return create_local_dataframe(spark, [], FIT_FIELDS)

    writer = decode_measurements(messages, parameters).writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(spark, folder, writer, load_fit_report)
