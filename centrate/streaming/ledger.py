"""Table-backed streaming state for results that must account for arbitrarily late data."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.functions.names import wide_columns
from centrate.functions.times import time_bucket_index
from centrate.operators.timeline import SLICE_LENGTH
from centrate.schema import MACHINE, RECORDED_AT
from centrate.storage.table import StoredTable

SLICE = "time_slice"

# Scans are pruned with an IN list for up to this many affected slices, and with a few range predicates beyond that.
MAX_LISTED_SLICES = 200
_MAX_RANGES = 32


class TimeSlicedStore:
    """Records bucketed by event-time slice and merged by taking the maximum of each value column per key.

    After adding a batch, callers recompute results from the store for the affected slices only. Unlike a
    watermark, this never drops late data, and unlike an unbounded state store, it does not accumulate state on
    the executors. Adding a record is idempotent, so redeliveries and replays are safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        values: Sequence[str],
        slice_length: timedelta = SLICE_LENGTH,
    ):
        self._keys = [SLICE, *keys]
        self._values = values
        self._slice_length = slice_length
        self._table = StoredTable(spark, folder, self._merge, cluster_by=SLICE)

    @classmethod
    def of_snapshots(
        cls,
        spark: SparkSession,
        folder: str,
        parameters: Sequence[str],
        slice_length: timedelta = SLICE_LENGTH,
    ) -> Self:
        """Create a store that merges partial snapshots by machine and event time."""
        return cls(
            spark,
            folder,
            [MACHINE, RECORDED_AT],
            wide_columns(dict.fromkeys(parameters)),
            slice_length,
        )

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch of records, one row per key, and return them with their ``time_slice``."""
        return self._table.upsert(
            df.withColumn(SLICE, time_bucket_index(RECORDED_AT, self._slice_length)),
            batch_id,
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current records that match a row of ``keys_df``.

        ``keys_df`` consists of ``time_slice`` and any other key columns, and must cover the last batch added.
        """
        if self._table.next_version() == 1:
            return self._table.read()
        predicate = _build_slice_predicate(keys_df)
        distinct_keys = keys_df.distinct()
        return self._table.read(
            lambda df: df.where(predicate).join(
                distinct_keys, distinct_keys.columns, "left_semi"
            )
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(
            *[F.max(name).alias(name) for name in self._values]
        )


def _build_slice_predicate(df: DataFrame) -> Column:
    slices = df.select(SLICE).distinct().take(MAX_LISTED_SLICES + 1)
    if len(slices) <= MAX_LISTED_SLICES:
        return F.col(SLICE).isin([row[SLICE] for row in slices])
    min_slice, max_slice = df.agg(F.min(SLICE), F.max(SLICE)).first()
    bucket = F.width_bucket(SLICE, F.lit(min_slice), F.lit(max_slice + 1), _MAX_RANGES)
    ranges = df.groupBy(bucket).agg(F.min(SLICE), F.max(SLICE)).collect()
    return reduce(or_, [F.col(SLICE).between(low, high) for _, low, high in ranges])
