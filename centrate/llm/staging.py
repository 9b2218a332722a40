"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from centrate.storage.workspace import scoped_temp_folder, create_scratch_folder

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def staging(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to a staging table and reads it back. Tables are deleted on exit."""
    with scoped_temp_folder(spark, label) as folder:
        table_ids = count()
        yield lambda df: _write_and_read(df, f"{folder}/{next(table_ids)}")


def keep(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame that a result depends on. It is deleted when the caller's ``scratch_scope`` exits."""
    return _write_and_read(df, f"{create_scratch_folder(df.sparkSession, label)}/rows")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read back. Shuffle files are obsolete after the write, so delete them without awaiting GC."""
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path)
