"""SparkSession factory for the CLI and tests. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Write timestamp statistics for predicate pushdown, and avoid a sort when writing to only a few partitions.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Reduce planning overhead for jobs with many columns and transformations.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Configure memory, cores and shuffle partitions through ``spark-submit``."""
    builder = SparkSession.builder.appName("centrate").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
