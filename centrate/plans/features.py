"""Feature engineering jobs that assemble, scale and split training data."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.config import DEFAULT_SEED
from centrate.functions.names import (
    tag,
    alias_columns_by_tag,
    wide_column,
    wide_columns,
)
from centrate.functions.values import all_finite, value_array
from centrate.models.scaler import Scaler
from centrate.models.store import ModelStore
from centrate.models.training import SUBSET, assign_subset
from centrate.operators.moments import collect_moments
from centrate.operators.snapshots import build_complete_snapshots
from centrate.operators.states import (
    FIRST_ROW,
    find_complete_states,
    find_recurring_states,
)
from centrate.plant import OPERATING_STATE, SETTINGS, TURBIDITY
from centrate.schema import MACHINE, RECORDED_AT
from centrate.sources.tables import load_catalog_parameters, read_archive
from centrate.storage.table import save_table
from centrate.storage.workspace import materialize, resolve_output_folder, scratch_scope

# Default cutoff for time-based train/test splits.
TRAINING_END = datetime(2024, 10, 1, tzinfo=UTC)


@scratch_scope()
def labelled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the recurring states over all catalog parameters as feature vectors labelled with turbidity.

    Rows with a missing feature are dropped; rows with a missing label are kept with ``trainable`` set to false. The
    ``features`` column lists its parameters in the metadata key ``feature_names``.
    """
    folder = resolve_output_folder(spark, output_dir, "labelled_features")
    parameters = load_catalog_parameters(spark, data_dir)
    features = [name for name in parameters if name != TURBIDITY]
    label = (
        F.col(wide_column(TURBIDITY))
        if TURBIDITY in parameters
        else F.lit(None).cast("double")
    )
    labelled_df = (
        find_recurring_states(read_archive(spark, data_dir), parameters)
        .where(all_finite(wide_columns(features)))
        .select(
            FIRST_ROW,
            value_array(wide_columns(features)).alias(
                "features", metadata={"feature_names": features}
            ),
            label.alias("label"),
            all_finite([label]).alias("trainable"),
        )
    )
    return save_table(labelled_df, f"{folder}/labelled")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training states with each setting scaled to mean 0 and sample standard deviation 1."""
    states = materialize(
        find_complete_states(read_archive(spark, data_dir), OPERATING_STATE), "states"
    )
    scaler = Scaler.fit(SETTINGS, collect_moments(states, SETTINGS))
    return states.select(
        FIRST_ROW, *_scaled_feature_and_label_columns(scaler.scaled_columns())
    )


@scratch_scope()
def split_train_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply a reproducible random train/test split to the states and save them partitioned by subset."""
    folder = resolve_output_folder(spark, output_dir, "split_train_test")
    split_df = find_complete_states(
        read_archive(spark, data_dir), OPERATING_STATE
    ).select(
        FIRST_ROW,
        *alias_columns_by_tag(OPERATING_STATE),
        assign_subset(OPERATING_STATE, test_share, seed).alias(SUBSET),
    )
    return save_table(split_df, f"{folder}/states", [SUBSET])


def scale_on_training_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Fit and save a scaler on the snapshots before ``training_end``, and apply it to the remaining snapshots.

    If the training period is empty, no scaler is saved and the scaled values are null.
    """
    store = ModelStore(
        spark, resolve_output_folder(spark, output_dir, "scale_on_training_period")
    )
    snapshots = build_complete_snapshots(read_archive(spark, data_dir), OPERATING_STATE)
    train_moments = collect_moments(
        snapshots.where(F.col(RECORDED_AT) < training_end), SETTINGS
    )
    z_scores = [F.lit(None).cast("double")] * len(SETTINGS)
    if train_moments.count:
        store.save("settings_scaler", Scaler.fit(SETTINGS, train_moments))
        z_scores = store.load("settings_scaler").scaled_columns()
    return snapshots.where(F.col(RECORDED_AT) >= training_end).select(
        MACHINE, RECORDED_AT, *_scaled_feature_and_label_columns(z_scores)
    )


def _scaled_feature_and_label_columns(z_scores: list[Column]) -> list[Column]:
    return [
        *(z_score.alias(f"z_{tag(name)}") for z_score, name in zip(z_scores, SETTINGS)),
        *alias_columns_by_tag([TURBIDITY]),
    ]
