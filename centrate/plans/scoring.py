"""Batch jobs that score the archive with saved models and maintain the per-machine model store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.functions.names import wide_column, wide_columns
from centrate.functions.values import feature_array
from centrate.models.grouped import predict_from_map
from centrate.models.linear import LinearModel
from centrate.models.metrics import regression_metrics
from centrate.models.network import NetworkModel
from centrate.operators.alignment import align_by_position
from centrate.operators.profiling import aggregate_columns
from centrate.operators.snapshots import (
    VALUES,
    build_complete_snapshots,
    build_snapshot_maps,
    build_snapshots,
)
from centrate.operators.states import top_n_per_machine
from centrate.operators.timeline import join_as_of
from centrate.operators.versions import newest_models
from centrate.plant import TURBIDITY
from centrate.schema import MACHINE, PREDICTION, RECORDED_AT, ROW_ID
from centrate.sources.tables import (
    load_fleet_models,
    load_linear_model,
    load_network_model,
    read_archive,
    read_table,
)
from centrate.storage.table import StoredTable, save_table
from centrate.storage.workspace import materialize, resolve_output_folder, scratch_scope


@scratch_scope()
def score_aligned_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "selected_scaled",
) -> DataFrame:
    """Score each position-aligned row with a linear model and save the predictions. Incomplete rows get NaN."""
    model = load_linear_model(spark, data_dir, model_name)
    scored = align_by_position(read_archive(spark, data_dir), model.features).select(
        ROW_ID,
        feature_array(wide_columns(model.features)).alias("features"),
        model.prediction().alias(PREDICTION),
    )
    return save_table(
        scored,
        f"{resolve_output_folder(spark, output_dir, 'score_aligned_rows')}/predictions",
    )


def score_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "all_net",
) -> DataFrame:
    """Score each snapshot that has all required features with a neural network and save the predictions."""
    model = load_network_model(spark, data_dir, model_name)
    snapshots = build_complete_snapshots(read_archive(spark, data_dir), model.features)
    scored = snapshots.select(
        MACHINE, RECORDED_AT, model.prediction().alias(PREDICTION)
    )
    return save_table(
        scored,
        f"{resolve_output_folder(spark, output_dir, 'score_network')}/predictions",
    )


def score_machine_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest by scoring each turbidity measurement with its machine's latest model as of that timestamp."""
    model_versions = read_table(spark, data_dir, "machine_models")
    snapshots = build_snapshot_maps(
        read_archive(spark, data_dir), model_versions, [TURBIDITY]
    )
    return join_as_of(
        materialize(snapshots, "snapshots"),
        model_versions,
        "saved_at",
        "model_id",
        "model",
    ).select(
        MACHINE,
        RECORDED_AT,
        F.col(VALUES)[TURBIDITY].alias("label"),
        "model.model_id",
        predict_from_map(F.col("model"), F.col(VALUES)).alias(PREDICTION),
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all fleet-wide models in a single pass, each on the snapshots that have its features."""
    models = [
        item
        for model_cls in (LinearModel, NetworkModel)
        for item in load_fleet_models(spark, data_dir, model_cls).items()
    ]
    parameters = sorted({TURBIDITY}.union(*(model.features for _, model in models)))
    labelled = build_snapshots(read_archive(spark, data_dir), parameters).dropna(
        subset=wide_column(TURBIDITY)
    )
    predictions = [F.nanvl(model.prediction(), F.lit(None)) for _, model in models]
    label = F.col(wide_column(TURBIDITY))
    metrics = aggregate_columns(
        labelled, predictions, regression_metrics(label, "value"), beside=[label]
    )
    kinds = F.lit([model.KIND for _, model in models])
    names = F.lit([name for name, _ in models])
    return metrics.select(
        kinds[F.col("position")].alias("kind"),
        names[F.col("position")].alias("model_name"),
        "*",
    ).drop("position", "bias")


def largest_residuals(
    spark: SparkSession, data_dir: str, model_name: str = "all_scaled", top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` snapshots per machine by absolute turbidity residual, to help diagnose faults.

    Residuals are rounded to six decimals for ranking, and ties are broken by earliest timestamp.
    """
    model = load_linear_model(spark, data_dir, model_name)
    scored = (
        build_complete_snapshots(
            read_archive(spark, data_dir), [*model.features, TURBIDITY]
        )
        .withColumns(
            {"label": F.col(wide_column(TURBIDITY)), PREDICTION: model.prediction()}
        )
        .withColumn("residual", F.col("label") - F.col(PREDICTION))
    )
    top_residuals = top_n_per_machine(
        scored, [F.round(F.abs("residual"), 6).desc(), RECORDED_AT], top_n
    )
    return top_residuals.select(
        MACHINE, "place", RECORDED_AT, "label", PREDICTION, "residual"
    )


def model_store_overwrite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_batch_start: datetime = datetime(2024, 6, 1, tzinfo=UTC),
) -> DataFrame:
    """Upsert the latest model for each machine into the model store and return one row per coefficient.

    Versions saved before ``second_batch_start`` are loaded first, then overwritten by later ones. Each model is
    a single row, so replacing it leaves no stale coefficients.
    """
    folder = resolve_output_folder(spark, output_dir, "model_store_overwrite")
    store = StoredTable(spark, f"{folder}/machine_models", newest_models)
    model_versions = read_table(spark, data_dir, "machine_models")
    is_second_batch = F.col("saved_at") >= second_batch_start
    for batch in (
        model_versions.where(~is_second_batch),
        model_versions.where(is_second_batch),
    ):
        store.upsert(newest_models(batch), store.next_version())
    terms = store.read().select(
        "*", F.posexplode("feature_names").alias("index", "feature_name")
    )
    return terms.select(
        MACHINE,
        (F.col("index") + 1).alias("position"),
        "model_id",
        "feature_name",
        F.get("coefficients", "index").alias("coefficient"),
        "intercept",
    )
