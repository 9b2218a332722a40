"""Library-specific Spark session settings. None of them affects results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class SessionSetting(NamedTuple):
    """An optional integer setting stored under ``key`` in the session config."""

    key: str
    default: int | None

    def of(self, spark: SparkSession) -> int | None:
        """Return the session's configured value, or the default if unset."""
        value = spark.conf.get(self.key, None)
        return self.default if value is None else int(value)


@contextmanager
def overridden(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings. Other threads see the overrides, so they must not affect results."""
    previous = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Row limit for manually maintained tables (catalog, configs and fleet-wide models). Exceeding it raises an error.
MAX_REFERENCE_TABLE_ROWS = SessionSetting("spark.centrate.maxHandKeptRows", 10_000)

# Limit on covariance matrix cells collected to the driver (256 MB by default). Exceeding it raises an error.
MAX_COLLECTED_CELLS = SessionSetting("spark.centrate.maxCollectedCells", 2**25)

# Repartition a message log into this many partitions before parsing. Useful when it has too few files to use all cores.
PARSING_TASKS = SessionSetting("spark.centrate.parsingTasks", None)

# Number of versions for which a writer retains its own superseded folders, so that slow readers can finish.
RETAINED_VERSIONS = SessionSetting("spark.centrate.retainedVersions", 200)
