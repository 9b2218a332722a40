"""Size-checked collect and broadcast helpers. Rows should only be collected or broadcast through these."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from centrate.storage.workspace import materialize

# Measured as serialized JSON, which overestimates the in-memory size of narrow lookup rows.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
MAX_ONE_TO_ONE_BROADCAST_BYTES = 32 * 1024 * 1024
NUM_SALT_BUCKETS = 32


class TooManyRowsError(ValueError):
    """Raised when a result exceeds its row limit."""


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising instead of truncating if there are more than ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise TooManyRowsError(f"expected at most {limit} {description}")
    return collected


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid a Python stage."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, schema=to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    one_to_one: bool = False,
) -> DataFrame:
    """Join a large table to a derived lookup table that has one row per join key and is usually small.

    The lookup is materialized and measured in a single pass. A small lookup is broadcast to avoid shuffling the
    large side. Otherwise the join is salted to spread hot keys across tasks.

    Set ``one_to_one`` if ``rows`` also has only one or a few rows per key. Broadcasting then saves less, and there
    is no skew to justify replicating the lookup for every salt bucket.
    """
    observation = Observation()
    size_bytes = F.coalesce(
        F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0)
    ).alias("bytes")
    lookup_df = materialize(lookup_df.observe(observation, size_bytes), "lookup")
    if observation.get["bytes"] <= (
        MAX_ONE_TO_ONE_BROADCAST_BYTES if one_to_one else MAX_BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    if one_to_one:
        return rows.join(lookup_df.hint("merge"), list(on), how)
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.spark_partition_id(), F.lit(NUM_SALT_BUCKETS))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
