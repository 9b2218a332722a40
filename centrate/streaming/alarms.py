"""Maintain a table of turbidity alarms that stays correct under arbitrarily late data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrate.functions.names import wide_columns
from centrate.models.store import Model
from centrate.operators.alarms import ALARM_FIELDS, build_alarms, find_alarm_segments
from centrate.operators.snapshots import build_snapshots
from centrate.schema import MACHINE, PREDICTION
from centrate.sources.payloads import decode_measurements
from centrate.storage.table import StoredTable, latest_by
from centrate.streaming.ledger import SLICE, TimeSlicedStore
from centrate.streaming.running import StreamJob


def track_alarms(
    messages: DataFrame,
    model: Model,
    raise_above: float,
    clear_below: float,
    folder: str,
) -> StreamJob:
    """Incrementally update each machine's alarms, including open ones.

    Each batch rescores the affected hours and stores a summary per hour. Alarms for the affected machines are
    rebuilt from the summaries alone, and only new, moved, merged, split or withdrawn alarms are written.
    """
    if clear_below > raise_above:
        raise ValueError("an alarm cannot be cleared above the level that raises it")
    spark = messages.sparkSession
    hour_keys = [MACHINE, SLICE]
    alarm_keys = [MACHINE, "raised_at"]
    snapshot_store = TimeSlicedStore.of_snapshots(
        spark, f"{folder}/snapshots", model.features, timedelta(hours=1)
    )
    summary_table = StoredTable(
        spark, f"{folder}/hours", latest_by(*hour_keys), cluster_by=MACHINE
    )
    alarm_table = StoredTable(
        spark, f"{folder}/table", latest_by(*alarm_keys), cluster_by=MACHINE
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        added_df = snapshot_store.add(
            build_snapshots(batch_df, model.features), batch_id
        )
        complete_df = snapshot_store.matching(added_df.select(*hour_keys)).dropna(
            subset=wide_columns(model.features)
        )
        segments = find_alarm_segments(
            complete_df.withColumn(PREDICTION, model.prediction()),
            hour_keys,
            raise_above,
            clear_below,
        )
        segment = F.struct(*segments.drop(*hour_keys).columns)
        updated_hours = summary_table.upsert(
            segments.groupBy(*hour_keys).agg(F.collect_list(segment).alias("pieces")),
            batch_id,
        )

        def filter_affected_machines(df: DataFrame) -> DataFrame:
            return df.join(
                updated_hours.select(MACHINE).distinct(), MACHINE, "left_semi"
            )

        changes = build_alarms(
            summary_table.read(filter_affected_machines).select(
                MACHINE, F.inline("pieces")
            )
        )
        changes = changes.withColumn("withdrawn", F.lit(False))
        if batch_id:
            existing_df = alarm_table.read(filter_affected_machines).where(
                "NOT withdrawn"
            )
            withdrawn_df = existing_df.join(
                changes, alarm_keys, "left_anti"
            ).withColumn("withdrawn", F.lit(True))
            changes = changes.subtract(existing_df).unionByName(withdrawn_df)
        alarm_table.upsert(changes, batch_id)

    def read_current_alarms() -> DataFrame:
        return (
            alarm_table.read_or_empty(f"{ALARM_FIELDS}, withdrawn boolean")
            .where("NOT withdrawn")
            .drop("withdrawn")
        )

    writer = decode_measurements(messages, model.features).writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(spark, folder, writer, read_current_alarms)
