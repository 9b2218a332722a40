"""Distributed row numbering for series that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centrate.operators.small_data import join_lookup
from centrate.schema import ROW_ID
from centrate.storage.workspace import materialize

# Each (series, partition) offset row is three numbers, so broadcasting this many takes a few tens of megabytes.
MAX_UNMEASURED_STRETCHES = 1_000_000

# A task needs about 200 MB to sort this many readings.
ROWS_PER_RANGE = 1_000_000


def number_rows(
    df: DataFrame,
    series_keys: Sequence[str],
    order_cols: Sequence[str],
    keep_cols: Sequence[str],
    cluster_by: Sequence[str] = (),
    max_series: int | None = None,
    shuffled: bool = False,
) -> DataFrame:
    """Number each series from 1 in ascending order; return ``series_keys``, ``keep_cols`` and ``row_id``.

    Equivalent to ``row_number`` over a window, but avoids sorting a whole series in a single task. Rows are
    range-partitioned by the sort key, each partition is sorted and counted independently, and a small offset
    table converts positions within a partition to positions within a series.

    - The range key ends with an input block ID, so even heavily duplicated rows are spread over many partitions.
    - Series keys are part of the range key only if listed in ``cluster_by``. A partition therefore covers the same
      interval of every series, so a later grouping by ``row_id`` aggregates most rows map-side, before its shuffle.
    - The sorted partitions are materialized because Spark resamples the range bounds each time a plan is used.
    - Counting rows and sampling bounds each re-read the input, so it should be a scan rather than an expensive plan.
    - ``max_series``, if known, bounds the size of the offset table, so its size check can be skipped.
    - ``shuffled`` must be set if the input comes from a shuffle, where row order is non-deterministic.
    """
    n_ranges = _estimate_num_ranges(df)
    sorted_df = materialize(
        df.select(
            *dict.fromkeys([*series_keys, *order_cols, *keep_cols]),
            _input_block_id(shuffled).alias("_source"),
        )
        .repartitionByRange(n_ranges, *cluster_by, *order_cols, "_source")
        .sortWithinPartitions(*series_keys, *order_cols)
        .select(
            *series_keys,
            *keep_cols,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_place"),
        ),
        "ranges",
    )
    partition_stats = sorted_df.groupBy(*series_keys, "_range").agg(
        F.count("*").alias("_length"), F.max("_place").alias("_last_place")
    )
    last_position = F.sum("_length").over(
        Window.partitionBy(*series_keys).orderBy("_range")
    )
    offsets = partition_stats.select(
        *series_keys, "_range", (last_position - F.col("_last_place")).alias("_shift")
    )
    if max_series is not None and max_series * n_ranges <= MAX_UNMEASURED_STRETCHES:
        joined_df = sorted_df.join(F.broadcast(offsets), [*series_keys, "_range"])
    else:
        joined_df = join_lookup(sorted_df, offsets, [*series_keys, "_range"])
    return joined_df.select(
        *series_keys, *keep_cols, (F.col("_place") + F.col("_shift")).alias(ROW_ID)
    )


def _input_block_id(shuffled: bool) -> Column:
    """Return an ID for the row's input partition and its 1,024-row block within that partition.

    Blocks are needed because duplicates compress so well that one file can hold millions. The ID must be stable
    across task retries, and after a shuffle only the partition ID is guaranteed to be.
    """
    return (
        F.spark_partition_id()
        if shuffled
        else F.shiftright(F.monotonically_increasing_id(), 10)
    )


def _estimate_num_ranges(df: DataFrame) -> int:
    """Return the range partition count: one per ``ROWS_PER_RANGE`` rows, and at least one per input partition and core.

    The input partition count alone is too low: splits are based on bytes on disk, and sorting takes many times that.
    Without an explicit count, adaptive query execution would coalesce partitions by compressed size. Heavily
    duplicated rows compress to almost nothing, so they would end up in a single task again.
    """
    n_ranges_by_rows = df.count() // ROWS_PER_RANGE + 1
    return max(
        n_ranges_by_rows,
        df.sparkSession.sparkContext.defaultParallelism,
        df.rdd.getNumPartitions(),
    )
