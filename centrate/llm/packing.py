"""Pack tokenised documents into as few training sequences as possible, splitting only those that exceed capacity."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrate.functions.names import exact_column
from centrate.llm.arrays import binary_slices, ranks_within_groups
from centrate.llm.corpus import ID, select_docs_with_id
from centrate.llm.packing_plan import Layout, plan_layouts
from centrate.llm.staging import keep
from centrate.llm.tokenization import Vocabulary, map_tokens
from centrate.operators.small_data import create_local_dataframe

CAPACITY = 2048

_CHUNK_SCHEMA = f"{ID} long, piece int, start long, length long, ids binary"
_SLOT_SCHEMA = "slot_length long, first_rank long, end_rank long, first_sequence long, first_offset long, copies long"

# Rank the chunks of each length in this many hash buckets to avoid skew, since most chunks may share one length.
_BUCKETS_PER_LENGTH = 4096


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it into chunks of at most ``capacity`` tokens.

    The first chunk holds the remainder and the others are full. Returns ``doc_id``, ``piece`` (zero-based chunk index),
    ``start`` (token offset in the document), ``length`` and ``ids`` (token ids as little-endian uint32).

    Null or empty text yields only ``eos_id``, and texts are never truncated. Rows with a null id are dropped, and
    duplicate rows produce duplicate chunks. Other columns are ignored. Empty input returns an empty DataFrame.
    """

    def split_into_chunks(
        batch: pa.RecordBatch, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        doc_lengths = np.diff(offsets) + 1
        n_chunks = -(-doc_lengths // capacity)
        chunk_indices = ranks_within_groups(n_chunks)
        ends = (
            np.repeat(doc_lengths - (n_chunks - 1) * capacity, n_chunks)
            + chunk_indices * capacity
        )
        lengths = ends.clip(max=capacity)
        chunk_tokens = binary_slices(
            np.insert(token_ids, offsets[1:], eos_id), np.append(0, np.cumsum(lengths))
        )
        return pa.record_batch(
            {
                ID: np.repeat(batch[ID].to_numpy(), n_chunks),
                "piece": chunk_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": chunk_tokens.cast(pa.binary()),
            }
        )

    return map_tokens(
        select_docs_with_id(docs), vocabulary, split_into_chunks, _CHUNK_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    n_groups: int = 512,
    small_share: float = 1 / 3,
) -> DataFrame:
    """Assign each chunk (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``, contiguous from 0.

    Only the length histogram is collected to the driver, and only the packing plan is broadcast (see ``plan_layouts``);
    both are bounded by the capacity. The k-th chunk of each length fills the k-th slot of that length. Ties are broken
    by a hash of ``doc_id`` and ``piece``, so the result does not depend on the cluster configuration.

    Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved. Duplicate rows each get
    a slot. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``. Empty input returns no rows.
    """
    columns = [
        exact_column(name)
        for name in chunks.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    salt = F.pmod(F.xxhash64(ID, "piece"), F.lit(_BUCKETS_PER_LENGTH))
    chunks = keep(
        chunks.select(
            length.alias("length"), salt.alias("part"), F.struct(*columns).alias("row")
        ),
        "pieces",
    )
    histogram = dict(chunks.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots = create_local_dataframe(
        chunks.sparkSession,
        _generate_slots(plan_layouts(histogram, capacity, n_groups, small_share)),
        _SLOT_SCHEMA,
    )
    rank = F.col("rank")
    rank_in_slot = F.col("rank") - F.col("first_rank")
    join_cond = (
        (F.col("length") == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    return (
        _rank_within_length(chunks)
        .join(F.broadcast(slots), join_cond)
        .select(
            "row.*",
            (F.col("first_sequence") + F.expr("(rank - first_rank) div copies")).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + rank_in_slot % F.col("copies") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and list its chunks' ``doc_ids`` and ``lengths`` for the attention mask."""
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", ID, "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col(f"pieces.{ID}").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _generate_slots(layouts: list[Layout]) -> Iterator[tuple]:
    """Yield one row per layout slot, with the rank range of its chunks and the sequence and offset of the first."""
    n_assigned, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.slots:
            first_rank = n_assigned[length]
            n_assigned[length] += copies * layout.n_sequences
            yield length, first_rank, n_assigned[length], sequence_id, offset, copies
            offset += length * copies
        sequence_id += layout.n_sequences


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 0, offsetting row numbers in each bucket by the size of earlier buckets."""
    cumulative_window = Window.partitionBy("length").orderBy("part")
    sizes = chunks.groupBy("length", "part").count()
    offsets = sizes.select(
        "length",
        "part",
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("before"),
    )
    bucket_window = Window.partitionBy("length", "part").orderBy(
        f"row.{ID}", "row.piece"
    )
    with_offsets = chunks.join(offsets, ["length", "part"])
    return with_offsets.withColumn(
        "rank", F.col("before") + F.row_number().over(bucket_window) - 1
    )
