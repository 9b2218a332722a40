"""Weight duplicate texts so that each duplicate cluster counts once in a statistic."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrate.llm.components import COMPONENT, connected_components
from centrate.llm.corpus import ID, TEXT, text_or_empty
from centrate.llm.groups import with_group_aggregates
from centrate.llm.minhash import MinHash
from centrate.llm.staging import Stage
from centrate.operators.small_data import join_lookup

# With 16 LSH bands of 8 hashes, pairs with 90% similarity almost always collide and pairs with 30% almost never do.
_MINHASH = MinHash(permutations=128, max_miss=0.1)


def with_duplicate_weights(
    df: DataFrame, group_col: str, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``text``, ``group_col`` and weight (``share``), and the cluster ``count`` per group.

    Texts are exact or near duplicates if their word-level MinHash bands collide, directly or transitively. Case and
    non-letter characters are ignored. A cluster's weights sum to one for each value of ``group_col``, which must
    not be null. Candidate pairs are not verified against the text, so only hashes are shuffled to find them.
    """

    @F.arrow_udf("array<long>")
    def compute_band_keys(texts: pa.Array) -> pa.Array:
        keys = _MINHASH.band_keys(
            np.stack(
                [_MINHASH.minima(_MINHASH.shingles(text.as_py())) for text in texts]
            )
        )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    normalized_text = F.regexp_replace(
        F.lower(text_or_empty()), r"[^\p{L} ]+", " "
    ).cast("binary")
    df = df.select(F.xxhash64(text_or_empty()).alias(ID), TEXT, group_col)
    sketches = stage(
        df.select(ID, group_col, compute_band_keys(normalized_text).alias("bands"))
    )
    members = stage(_filter_colliding_buckets(sketches))
    id_range_aggs = [F.min(ID).alias("parent"), F.max(ID).alias("last")]
    edges = with_group_aggregates(
        members, ["bucket"], id_range_aggs, ID, F.col("parent") < F.col("last")
    )
    components = connected_components(edges.select(ID, "parent").distinct(), stage)
    counts = sketches.groupBy(ID, group_col).count().join(components, ID, "left")
    counts = stage(counts.withColumn(COMPONENT, F.coalesce(COMPONENT, ID)))
    duplicates = with_group_aggregates(
        counts,
        [COMPONENT, group_col],
        [F.sum("count").alias("copies")],
        ID,
        F.col("copies") > 1,
    )
    df = join_lookup(
        df, duplicates.select(ID, group_col, "copies"), [ID, group_col], "left"
    )
    weighted_df = df.select(
        TEXT, group_col, (1 / F.coalesce("copies", F.lit(1))).alias("share")
    )
    return (
        weighted_df,
        counts.select(COMPONENT, group_col).distinct().groupBy(group_col).count(),
    )


def _filter_colliding_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with multiple distinct texts. Most are singletons, dropped after one shuffle.

    Two members per batch are enough to detect a collision. The rest are partitioned by id to avoid hot-bucket skew.
    """
    members = sketches.select(ID, "bands").mapInArrow(
        _emit_bucket_members, f"{ID} long, bucket long, surplus boolean"
    )
    members = members.select(
        ID, "bucket", F.when(F.col("surplus"), F.col(ID)).alias("surplus_id")
    )
    bucket_window = Window.partitionBy("bucket", "surplus_id")
    is_shared = F.isnotnull("surplus_id") | (
        F.min(ID).over(bucket_window) < F.max(ID).over(bucket_window)
    )
    return (
        members.withColumn("is_shared", is_shared)
        .where("is_shared")
        .select(ID, "bucket")
    )


def _emit_bucket_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit a row per distinct text and bucket in each batch, flagging all but two members per bucket as ``surplus``."""
    for batch in batches:
        texts = batch.take(np.unique(batch[ID].to_numpy(), return_index=True)[1])
        ids = texts[ID].take(texts["bands"].value_parent_indices())
        buckets = texts["bands"].flatten().to_numpy()
        order = np.argsort(buckets)
        is_surplus = np.zeros(len(buckets), bool)
        is_surplus[order[2:]] = buckets[order[2:]] == buckets[order[:-2]]
        yield pa.record_batch({ID: ids, "bucket": buckets, "surplus": is_surplus})
