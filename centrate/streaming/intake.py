"""Message ingestion: archive the decoded readings and track consumption metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrate.operators.versions import merge_deliveries
from centrate.schema import (
    MESSAGE_ID,
    PAYLOAD,
    READING_COLUMNS,
    READING_ID,
    RECEIVED_AT,
)
from centrate.sources.payloads import WELL_FORMED, decode_payloads
from centrate.storage.table import StoredTable
from centrate.streaming.predictions import is_late
from centrate.streaming.running import StreamJob
from centrate.streaming.sinks import upsert_updates


def archive_readings(messages: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest version of each reading, handling arbitrarily late redeliveries and corrections.

    Messages that are malformed or have no reading ID go to the ``quarantine`` table. A batch processes only its
    own rows: it uses no state store and does not read the archived readings.
    """
    spark = messages.sparkSession
    archive_table = StoredTable(spark, f"{folder}/table", merge_deliveries)
    quarantine_table = StoredTable(spark, f"{folder}/quarantine")

    def deduplicate_valid_readings(df: DataFrame) -> DataFrame:
        return merge_deliveries(
            df.where(F.isnull("reason")).withColumn("n_deliveries", F.lit(1))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = batch_df.where(F.isnotnull("reason")).select(
            MESSAGE_ID, RECEIVED_AT, PAYLOAD, "reason"
        )
        batch_df.persist()
        try:
            quarantine_table.upsert(rejected_df, batch_id)
            archive_table.upsert(deduplicate_valid_readings(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    rejection_reason = F.when(~F.col(WELL_FORMED), "malformed").when(
        F.isnull(READING_ID), "no_id"
    )
    stream = decode_payloads(messages).select(
        MESSAGE_ID,
        RECEIVED_AT,
        *READING_COLUMNS,
        rejection_reason.alias("reason"),
        F.when(rejection_reason.isNotNull(), F.col(PAYLOAD)).alias(PAYLOAD),
    )
    writer = stream.writeStream.foreachBatch(process_batch)
    return StreamJob(
        spark,
        folder,
        writer,
        lambda: archive_table.read_or_empty(deduplicate_valid_readings(stream).schema),
    )


def count_consumption(messages: DataFrame, folder: str) -> StreamJob:
    """Track the consumed offset range and total, malformed and late message counts per partition of a single topic."""
    partition_stats = (
        decode_payloads(messages)
        .groupBy("partition_no")
        .agg(
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            F.count("*").alias("n_messages"),
            F.count_if(~F.col(WELL_FORMED)).alias("n_malformed"),
            F.count_if(is_late()).alias("n_late"),
        )
    )
    return upsert_updates(partition_stats, ["partition_no"], folder, few_keys=True)
