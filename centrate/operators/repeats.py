"""Duplicate key detection, so that rows with unique keys can skip the shuffles in a merge.

A reading takes many times more disk space in a shuffle than in storage, and most ids have only one version.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from centrate.settings import overridden
from centrate.storage.workspace import materialize

MAYBE_DUPLICATE = "_may_repeat"

KEYS_PER_TASK = 1_000_000
KEYS_PER_WORD = 4
MAX_WORDS = 2**21

_BITS_PER_KEY = 4


class DuplicateKeyFilter(NamedTuple):
    """A Bloom filter of the duplicate keys in a set of tables, stored as a DataFrame of 64-bit words.

    There are no false negatives, and a false positive only shuffles a row unnecessarily. The filter's size, which
    is capped because it is broadcast, therefore never affects results.

    Rows that already have the ``MAYBE_DUPLICATE`` flag are not looked up again, which lets Spark prune union
    branches and Parquet files on the flag. Flags set by a different filter must be recomputed with ``mark``.
    """

    key: str
    n_words: int
    words: DataFrame

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be a duplicate."""
        return self._marked(df).where(F.col(MAYBE_DUPLICATE)).select(*df.columns)

    def single(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is guaranteed to be unique (the complement of ``possible``)."""
        return self._marked(df).where(~F.col(MAYBE_DUPLICATE)).select(*df.columns)

    def merge(
        self, deduplicate: Callable[[DataFrame], DataFrame], df: DataFrame
    ) -> DataFrame:
        """Return ``deduplicate(df)`` with the ``MAYBE_DUPLICATE`` flag. The function must pick one row per key."""
        deduped_df = deduplicate(self.possible(df)).withColumn(
            MAYBE_DUPLICATE, F.lit(True)
        )
        return deduped_df.unionByName(
            self.single(df)
            .withColumn(MAYBE_DUPLICATE, F.lit(False))
            .select(*deduped_df.columns)
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the ``MAYBE_DUPLICATE`` flag, overwriting any existing value."""
        hashed_df = df.withColumn("_digest", F.xxhash64(self.key)).withColumns(
            _bloom_filter_position(self.n_words)
        )
        maybe_duplicate = (
            F.col("_bits").bitwiseAND(F.col("_mask")).eqNullSafe(F.col("_mask"))
        )
        joined_df = hashed_df.join(F.broadcast(self.words), "_word", "left")
        return joined_df.select(
            *df.drop(MAYBE_DUPLICATE).columns, maybe_duplicate.alias(MAYBE_DUPLICATE)
        )

    def _marked(self, df: DataFrame) -> DataFrame:
        return df if MAYBE_DUPLICATE in df.columns else self.mark(df)


def build_duplicate_key_filter(
    tables: Sequence[DataFrame], key: str, n_rows: int | None = None
) -> DuplicateKeyFilter:
    """Build a filter of the keys duplicated within or across the tables. Only key hashes are shuffled.

    The tables are scanned once if their total row count ``n_rows`` is given, and twice otherwise. The filter
    persists for the lifetime of the application.
    """
    spark = tables[0].sparkSession
    hashes_df = reduce(
        DataFrame.union, [df.select(F.xxhash64(key).alias("_digest")) for df in tables]
    )
    if n_rows is None:
        n_rows = hashes_df.count()
    # Spark sizes partitions by compressed bytes, a poor estimate of the memory this aggregation needs.
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // KEYS_PER_TASK + 1
    )
    partition_conf = {
        "spark.sql.files.minPartitionNum": n_partitions,
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    duplicates_df = (
        hashes_df.groupBy("_digest").count().where("count > 1").drop("count")
    )
    observation = Observation()
    with overridden(spark, partition_conf):
        duplicates_df = materialize(
            duplicates_df.observe(observation, F.count("*").alias("n_keys")), "repeated"
        )
    n_words = min(observation.get["n_keys"] // KEYS_PER_WORD + 1, MAX_WORDS)
    words_df = (
        duplicates_df.withColumns(_bloom_filter_position(n_words))
        .groupBy("_word")
        .agg(F.bit_or("_mask").alias("_bits"))
    )
    return DuplicateKeyFilter(
        key, n_words, materialize(words_df, "repeats", lasting=True)
    )


def _bloom_filter_position(n_words: int) -> dict[str, Column]:
    """Derive the word index from the upper half of ``_digest`` and the bit mask from the lower half."""
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(_digest, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    ]
    return {
        "_word": F.shiftrightunsigned("_digest", 32) % n_words,
        "_mask": F.expr(" | ".join(bit_exprs)),
    }
