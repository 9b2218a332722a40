"""Run streaming jobs, either live on a processing-time trigger or to the end of a recorded log."""

import threading
from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from centrate.schema import RECEIVED_AT, TOPIC
from centrate.sources.broker import read_message_log_stream
from centrate.sources.tables import read_table, table_path
from centrate.storage.table import StoredTable

LIVE_TRIGGER_INTERVAL = "3 seconds"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = threading.Lock()


class StreamJob(NamedTuple):
    """A streaming query that is ready to start, with a callable that reads its current results.

    ``folder`` holds its checkpoint and tables. Rebuilding the job with the same folder resumes from the checkpoint.

    Every state store partition writes files in every batch, so a shuffle partition count sized for the archive would
    stall a live job. ``max_state_partitions`` caps the count for this query only, starting with its first run.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    results: Callable[[], DataFrame]
    max_state_partitions: int | None = None

    def start(self, trigger_interval: str = LIVE_TRIGGER_INTERVAL) -> StreamingQuery:
        """Start the query in the background with a processing-time trigger. It runs until stopped."""
        return self._start(processingTime=trigger_interval)

    def follow(self, until_stopped: bool = True) -> DataFrame:
        """Run the query live and return its results.

        Blocks until interrupted or, if ``until_stopped`` is false, until all available messages are processed.
        """
        query = self.start()
        try:
            if until_stopped:
                query.awaitTermination()
            else:
                query.processAllAvailable()
        finally:
            query.stop()
        return self.results()

    def catch_up(self) -> DataFrame:
        """Process the messages that have arrived since the last run, stop, and return the results."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.results()

    def _start(self, **trigger_options) -> StreamingQuery:
        writer = self.writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger_options)
        # A query copies the session config on start, so the original value can be restored immediately.
        with _QUERY_START_LOCK:
            shuffle_partitions = int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
            if shuffle_partitions <= (self.max_state_partitions or shuffle_partitions):
                return writer.start()
            self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, self.max_state_partitions)
            try:
                return writer.start()
            finally:
                self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, shuffle_partitions)


def stream_recorded_topics(
    spark: SparkSession, data_dir: str, *topics: str
) -> DataFrame:
    """Stream the recorded messages of the given topics directly from the broker log."""
    return read_message_log_stream(
        spark, table_path(data_dir, "broker_messages"), *topics
    )


def replay_with_restarts(
    spark: SparkSession,
    data_dir: str,
    topic: str,
    restart_times: Sequence[datetime],
    folder: str,
    build_job: Callable[[DataFrame], StreamJob],
) -> DataFrame:
    """Replay a recorded topic through a job, restarting it at each of ``restart_times``, and return its results.

    Messages are written to a staging table in ``folder`` one time range at a time. The job is rebuilt for each
    range, so only persisted state carries over between runs.
    """
    messages = read_table(spark, data_dir, "broker_messages").where(
        F.col(TOPIC) == topic
    )
    staging_table = StoredTable(spark, f"{folder}/inbox")
    for version, (start, end) in enumerate(
        pairwise([None, *sorted(restart_times), None])
    ):
        chunk_df = (
            messages if start is None else messages.where(F.col(RECEIVED_AT) >= start)
        )
        staging_table.upsert(
            chunk_df if end is None else chunk_df.where(F.col(RECEIVED_AT) < end),
            version,
        )
        results = build_job(
            read_message_log_stream(spark, staging_table.path_pattern(), topic)
        ).catch_up()
    return results
