"""Filtering, sampling and validation of long-format readings."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrate.functions.draws import uniform_draw
from centrate.functions.names import exact_column
from centrate.operators.small_data import collect_at_most, join_lookup
from centrate.schema import MACHINE, PARAMETER, READING_COLUMNS, RECORDED_AT, VALUE

_COPIES_PER_TASK = 100_000


def filter_parameters(readings: DataFrame, parameters: Iterable[str]) -> DataFrame:
    """Keep the readings whose parameter exactly matches one of the given names."""
    return readings.where(F.col(PARAMETER).isin(list(parameters)))


def count_by_parameter(readings: DataFrame) -> dict[str, int]:
    """Count the readings per parameter, sorted by name in code point order.

    Each name later becomes a column, so Spark's limit on distinct pivot values is enforced.
    """
    limit = int(readings.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    counts = readings.where(F.col(PARAMETER).isNotNull()).groupBy(PARAMETER).count()
    return dict(
        sorted(
            collect_at_most(counts, limit, "parameter names (spark.sql.pivotMaxValues)")
        )
    )


def has_content() -> Column:
    """Check whether any column of a reading is non-null. NaN and empty strings count as non-null."""
    return F.greatest(*[F.isnotnull(name) for name in READING_COLUMNS])


def sample_by_content(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row with probability ``fraction``, independent of file layout and partitioning.

    Exact duplicates are counted, then sampled individually by index. Large duplicate groups are split across tasks
    to avoid skew.
    """
    columns = list(map(exact_column, df.columns))
    chunk_start = F.col("_first")
    n_copies = F.col("_n_copies")
    counts = df.groupBy(*columns).agg(F.count("*").alias("_n_copies"))
    chunks = counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), n_copies, F.lit(_COPIES_PER_TASK)))
    )
    overflow = chunks.where(chunk_start > 1).repartition(
        df.sparkSession.sparkContext.defaultParallelism, chunk_start
    )
    copy_indices = F.sequence(
        chunk_start, F.least(chunk_start + _COPIES_PER_TASK - 1, n_copies)
    )
    exploded_df = (
        chunks.where(chunk_start == 1)
        .union(overflow)
        .withColumn("_copy", F.explode(copy_indices))
    )
    return exploded_df.where(
        uniform_draw(*columns, "_copy", seed=seed, purpose="sample") < fraction
    ).select(*columns)


def sample_stored_rows(scan_df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet scan with probability ``fraction``, treating duplicates independently.

    The file name and row index distinguish duplicates, regardless of how the files are split across tasks.
    """
    metadata_cols = ["_metadata.file_name", "_metadata.row_index"]
    return scan_df.where(
        uniform_draw(*scan_df.columns, *metadata_cols, seed=seed, purpose="sample")
        < fraction
    )


def with_rejection_reason(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation check a reading fails, or null if it is valid for training."""
    value = F.col(VALUE)
    reason = (
        F.when(~has_content(), "empty_row")
        .when(F.isnull(MACHINE), "no_machine")
        .when(F.isnull(RECORDED_AT), "no_time")
        .when(F.isnull("low_limit"), "unknown_parameter")
        .when(value.isNull() | value.isNaN(), "no_value")
        .when(~value.between(F.col("low_limit"), F.col("high_limit")), "out_of_range")
    )
    limits = catalog.select(PARAMETER, "low_limit", "high_limit")
    return join_lookup(readings, limits, [PARAMETER], "left").select(
        *readings.columns, reason.alias("reason")
    )
