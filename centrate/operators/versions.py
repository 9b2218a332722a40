"""Deduplication of readings and models, keeping the latest version among duplicates and corrections.

Uses aggregates rather than ranking windows, so heavily duplicated keys are reduced before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrate.operators.repeats import DuplicateKeyFilter
from centrate.schema import (
    CREATED_AT,
    MACHINE,
    MESSAGE_ID,
    PARAMETER,
    READING_COLUMNS,
    READING_ID,
    RECEIVED_AT,
    RECORDED_AT,
    TYPE_TAG,
    UPDATED_AT,
    VALUE,
)


def newest_readings(
    readings: DataFrame, repeats: DuplicateKeyFilter | None = None
) -> DataFrame:
    """Return the most recently updated version of each reading id. Other columns break ties deterministically.

    If the duplicate key filter ``repeats`` is given, only possible duplicates are shuffled.
    """
    if repeats is not None:
        return repeats.merge(newest_readings, readings)
    sort_key = F.struct(
        UPDATED_AT, VALUE, RECORDED_AT, MACHINE, PARAMETER, CREATED_AT, TYPE_TAG
    )
    latest_df = readings.groupBy(READING_ID).agg(F.max(sort_key).alias("winner"))
    return latest_df.select(READING_ID, "winner.*").select(*READING_COLUMNS)


def filter_new_or_updated(
    incoming: DataFrame, stored: DataFrame, repeats: DuplicateKeyFilter | None = None
) -> DataFrame:
    """Return the incoming readings that are new (``is_new``) or more recent than the stored version.

    Both inputs must have one row per id. Ties keep the stored version, so merging is idempotent. If ``repeats`` is
    given, built from the ids of both inputs, readings with a unique id are identified as new without a shuffle.
    """
    if repeats is not None:
        new_df = repeats.single(incoming).withColumn("is_new", F.lit(True))
        return filter_new_or_updated(repeats.possible(incoming), stored).unionByName(
            new_df
        )
    stored_versions_df = stored.select(READING_ID, F.struct(UPDATED_AT).alias("known"))
    joined_df = incoming.join(stored_versions_df, READING_ID, "left").withColumn(
        "is_new", F.isnull("known")
    )
    return joined_df.where(
        F.col("is_new") | (F.struct(UPDATED_AT) > F.col("known"))
    ).drop("known")


def merge_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by reading id, keeping the earliest delivery of the latest version and summing ``n_deliveries``."""
    payload_cols = [name for name in READING_COLUMNS if name != READING_ID]
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    sort_key = F.struct(
        UPDATED_AT, F.bitwise_not(F.unix_micros(RECEIVED_AT)), F.bitwise_not(MESSAGE_ID)
    )
    return (
        deliveries.groupBy(READING_ID)
        .agg(
            F.max_by(F.struct(*payload_cols, MESSAGE_ID, RECEIVED_AT), sort_key).alias(
                "winner"
            ),
            F.sum("n_deliveries").alias("n_deliveries"),
        )
        .select(READING_ID, "winner.*", "n_deliveries")
    )


def newest_models(saves: DataFrame) -> DataFrame:
    """Return each machine's most recently saved model, breaking ties by highest ``model_id``."""
    model = F.struct(
        "saved_at", "model_id", "feature_names", "coefficients", "intercept"
    )
    return (
        saves.groupBy(MACHINE)
        .agg(F.max(model).alias("model"))
        .select(MACHINE, "model.*")
    )
