"""Streaming sources for broker messages. Live Kafka topics and recorded logs share the same schema."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.operators.small_data import create_local_dataframe
from centrate.schema import MESSAGE_ID, MESSAGE_SCHEMA, PAYLOAD, RECEIVED_AT, TOPIC
from centrate.settings import PARSING_TASKS
from centrate.storage.table import StoredTable

MAX_FILES_PER_BATCH = "spark.centrate.maxFilesPerBatch"

# Kafka has no message ID, so derive one from offset and partition. It is unique per topic and preserves offset order.
_MAX_KAFKA_PARTITIONS = 2**16


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    **options: str,
) -> DataFrame:
    """Subscribe to a Kafka topic. ``starting_offsets`` is ignored once the query has a checkpoint.

    ``options`` are passed to Spark's Kafka source, e.g. ``maxOffsetsPerTrigger`` or security settings.
    """
    subscription = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    return from_kafka_records(
        spark.readStream.load(format="kafka", **options | subscription)
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the broker message schema."""
    return records.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            MESSAGE_ID
        ),
        TOPIC,
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias(RECEIVED_AT),
        F.col("value").alias(PAYLOAD),
    )


def read_message_log_stream(spark: SparkSession, path: str, *topics: str) -> DataFrame:
    """Stream the given topics from a Parquet message log. ``path`` may be a file, a folder or a folder glob.

    Each micro-batch reads all new files by default. Set ``spark.centrate.maxFilesPerBatch`` to limit the batch
    size so that progress is checkpointed while processing a large backlog.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files := spark.conf.get(MAX_FILES_PER_BATCH, None):
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source rejects a literal path to a single file, but accepts a glob that matches only that file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    messages = reader.parquet(f"{parent}{separator}{{{name}}}").where(
        F.col(TOPIC).isin(*topics)
    )
    n_partitions = PARSING_TASKS.of(spark)
    return messages.repartition(n_partitions, MESSAGE_ID) if n_partitions else messages


def skip_backlog(messages: DataFrame, folder: str, now: datetime) -> DataFrame:
    """Filter out logged messages received before the job first started.

    The first start time is persisted in ``folder``, so a restart does not skip messages received during downtime.
    """
    spark = messages.sparkSession
    state_table = StoredTable(spark, folder)
    if state_table.next_version() == 0:
        state_table.replace(
            create_local_dataframe(
                spark, [(now.astimezone().isoformat(),)], "first_start string"
            )
        )
    first_start = datetime.fromisoformat(state_table.read().first().first_start)
    return messages.where(F.col(RECEIVED_AT) >= first_start)
