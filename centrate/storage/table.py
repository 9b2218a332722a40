"""Parquet tables that can be replaced and upserted safely on any file system."""

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from centrate.functions.names import exact_column
from centrate.settings import RETAINED_VERSIONS, overridden
from centrate.storage import files

VERSION = "_version"
COMPACT_EVERY = 8

# Unless a task can keep one file open per partition, Spark sorts all its rows by partition before writing.
MIN_OPEN_FILES = 4

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_OWN_ROWS = "single"

# Reduces rows from multiple writes, tagged with VERSION, to the current rows. Must be associative.
MergeRule = Callable[[DataFrame], DataFrame]

# Selects all rows for a subset of keys. Applied before the merge to avoid shuffling unrelated rows.
KeyFilter = Callable[[DataFrame], DataFrame]


def latest_by(*keys: str) -> MergeRule:
    """Return a last-write-wins merge rule that keeps the latest row for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in (*keys, VERSION)]
        return df.groupBy(*keys).agg(
            *[
                F.max_by(exact_column(name), VERSION).alias(name)
                for name in value_columns
            ]
        )

    return merge


class _VersionFolder(NamedTuple):
    """A subfolder containing the merged changes of versions ``first`` through ``last``."""

    first: int
    last: int
    path: str


class StoredTable:
    """A versioned table where each write creates a Parquet subfolder that becomes visible once Spark commits it.

    Files are never overwritten, so readers never see a partial write and a failed job loses no data. An upsert
    writes only its changes; ``merge`` combines them with earlier rows on read or during compaction. Compaction
    sorts the data by ``cluster_by`` so that filters on that column skip most files. ``compression`` overrides
    the session's Parquet codec.

    Only one writer at a time is supported. It deletes the folders it created once they have been superseded
    for ``spark.centrate.retainedVersions`` versions, which bounds the number of folders a running stream keeps.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: MergeRule | None = None,
        cluster_by: str | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._merge = merge
        self._cluster_by = cluster_by
        self._compression = compression
        self._schema: StructType | None = None
        self._known_writes: list[_VersionFolder] = []
        self._own_folders: dict[int, files.ManagedFolder] = {}
        self._last_needed: dict[int, int] = {}

    def next_version(self) -> int:
        """Return the next version number, which equals the number of committed versions."""
        active_writes = self._current_writes()
        return active_writes[0].last + 1 if active_writes else 0

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by key. Later writes do not affect the returned DataFrame."""
        active_writes = self._current_writes()
        if not active_writes:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        return self._combine(active_writes, key_filter)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the current rows, or return an empty DataFrame with ``schema`` if nothing has been written."""
        return (
            self.read()
            if self.next_version()
            else self.spark.createDataFrame([], schema)
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return self._scan(self._write(df, 0, self.next_version(), partition_by))

    def upsert(self, changes: DataFrame, version: int) -> DataFrame:
        """Write ``changes`` (at most one row per key) as the given version and return the stored changes.

        An already committed version is skipped, so replaying a batch is idempotent.
        """
        expected = self.next_version()
        if version < expected:
            return changes
        if version > expected:
            raise ValueError(f"{self.folder} expects version {expected}, not {version}")
        stored_df = self._scan(self._write(changes, version, version))
        self._compact_if_due(version)
        return stored_df

    def path_pattern(self) -> str:
        """Return a glob matching all single-version subfolders, so that a file stream can consume the upserts."""
        return f"{self.folder}/v*/*-{_OWN_ROWS}"

    def obsolete_folders(self) -> list[str]:
        """List the subfolders that new readers no longer need, such as those left by an earlier run."""
        active_writes = self._current_writes()
        versions = [
            version
            for version in self._versions()
            if active_writes and version <= active_writes[0].last
        ]
        return [
            write.path
            for version in versions
            for write in self._writes_of(version)
            if write not in active_writes
        ]

    def _compact_if_due(self, version: int) -> None:
        """Compact the last 8, 64, 512, ... versions when due. Tiered compaction limits write amplification."""
        tier_size = 1
        while (version + 1) % (tier_size * COMPACT_EVERY) == 0:
            tier_size *= COMPACT_EVERY
        writes_to_compact = [
            write
            for write in self._current_writes()
            if write.first > version - tier_size
        ]
        if len(writes_to_compact) < 2:
            return
        df = self._combine(writes_to_compact)
        if self._cluster_by:
            df = df.orderBy(
                self._cluster_by, F.xxhash64(*map(exact_column, df.columns))
            )
        self._write(df, writes_to_compact[-1].first, version)

    def _version_folder(self, version: int) -> str:
        return f"{self.folder}/v{version:08d}"

    def _versions(self) -> list[int]:
        """List all versions, including uncommitted ones, newest first."""
        names = files.children(self.spark, self.folder)
        return sorted(
            (int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)),
            reverse=True,
        )

    def _writes_of(self, version: int) -> list[_VersionFolder]:
        """List the committed and uncommitted writes ending at ``version``, widest version range first."""
        folder = self._version_folder(version)
        matches = (
            re.fullmatch(r"from(\d+)-\w+-\w+", name)
            for name in files.children(self.spark, folder)
        )
        return sorted(
            _VersionFolder(int(match[1]), version, f"{folder}/{match[0]}")
            for match in matches
            if match
        )

    def _current_writes(self) -> list[_VersionFolder]:
        """Return the committed writes that cover every version exactly once, newest first.

        The folder grows with every micro-batch, so the writer of the latest version uses its cache to avoid a listing.
        """
        cached_writes = self._known_writes
        if cached_writes and not files.exists(
            self.spark, self._version_folder(cached_writes[0].last + 1)
        ):
            return cached_writes
        active_writes: list[_VersionFolder] = []
        for version in self._versions():
            if not active_writes or version < active_writes[-1].first:
                active_writes += islice(
                    filter(self._is_finished, self._writes_of(version)), 1
                )
        self._schema, self._known_writes = None, []
        return active_writes

    def _is_finished(self, write: _VersionFolder) -> bool:
        return files.exists(self.spark, f"{write.path}/_SUCCESS")

    def _write(
        self, df: DataFrame, first: int, last: int, partition_by: Sequence[str] = ()
    ) -> _VersionFolder:
        older_writes = [write for write in self._current_writes() if write.last < first]
        name = f"from{first:08d}-{uuid.uuid4().hex[:8]}-{_OWN_ROWS if first == last else 'span'}"
        new_write = _VersionFolder(first, last, f"{self._version_folder(last)}/{name}")
        if last not in self._own_folders:
            self._own_folders[last] = files.ManagedFolder(
                self.spark, self._version_folder(last)
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        max_open_files = max(
            MIN_OPEN_FILES, int(df.sparkSession.conf.get(_MAX_FILE_WRITERS_KEY))
        )
        with overridden(
            df.sparkSession,
            {_MAX_FILE_WRITERS_KEY: max_open_files} if partition_by else {},
        ):
            writer.parquet(
                new_write.path,
                partitionBy=list(partition_by),
                compression=self._compression,
            )
        self._schema, self._known_writes = df.schema, [new_write, *older_writes]
        self._remove_expired(last)
        return new_write

    def _remove_expired(self, latest: int) -> None:
        self._last_needed |= {
            write.last: latest
            for write in self._known_writes
            if write.last in self._own_folders
        }
        oldest_retained = latest - max(0, RETAINED_VERSIONS.of(self.spark))
        for version in [
            version
            for version, last_needed in self._last_needed.items()
            if last_needed < oldest_retained
        ]:
            del self._last_needed[version]
            self._own_folders.pop(version).remove()

    def _scan(self, write: _VersionFolder) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(write.path)

    def _combine(
        self, writes: list[_VersionFolder], key_filter: KeyFilter | None = None
    ) -> DataFrame:
        scans = [
            self._scan(write).withColumn(VERSION, F.lit(write.last)) for write in writes
        ]
        df = reduce(DataFrame.unionByName, scans)
        columns = [exact_column(name) for name in df.columns if name != VERSION]
        if key_filter:
            df = key_filter(df)
        if self._merge and len(writes) > 1:
            df = self._merge(df)
        return df.select(*columns)


def save_table(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Replace the table in ``folder`` with ``df`` and return the stored rows."""
    return StoredTable(df.sparkSession, folder, compression=compression).replace(
        df, partition_by
    )


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table that ``save_table`` last wrote to a folder."""
    return StoredTable(spark, folder).read()
