"""Multi-pass corpus processing in which blocks of documents look up corpus-wide results for their keys.

Each document has hundreds of keys, too many for one row per key. Instead, a block sends its distinct keys as packed
requests to the shards that own them, and each shard responds in request order. In the next pass the block recomputes
the same keys and matches the responses by position. Even a hot key is sent only once per block.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from centrate.llm.arrays import run_starts
from centrate.llm.corpus import ID, TEXT, select_docs_with_id, text_or_empty
from centrate.llm.exchange import BLOCK, Route

# Per-document overhead added to the text size, so that empty documents cannot produce oversized blocks.
_ROW_BYTES = 64


class Block(NamedTuple):
    """A block of complete documents, sorted by id, with UTF-8 encoded text."""

    number: int
    route: Route
    ids: np.ndarray
    texts: list[bytes]

    def ask(self, keys: np.ndarray, records: np.ndarray) -> dict:
        """Build requests that route each key's record to the owning shard. Keys must be 64-bit and sorted ascending."""
        return self.route.ask(self.number, keys, records)


class BlockedCorpus:
    """A corpus hash-partitioned by id into blocks of about ``block_bytes``, stable across passes and retries.

    Rows with a null id are dropped, null text is treated as empty, and duplicate ids keep the text that sorts last.
    """

    def __init__(self, docs: DataFrame, block_bytes: int, max_fan_out: int):
        df = select_docs_with_id(docs).select(
            ID, text_or_empty().cast("binary").alias(TEXT)
        )
        n_bytes = df.agg(F.sum(F.octet_length(TEXT) + _ROW_BYTES)).first()[0] or 1
        self._n_blocks = ceil(n_bytes / block_bytes)
        self._rows = df.withColumn(BLOCK, self.block_of_document())
        self.route = Route.to(ceil(self._n_blocks / 2), max_fan_out)

    def block_of_document(self) -> Column:
        """Return the block number for each row's document id."""
        return F.pmod(F.xxhash64(ID), F.lit(self._n_blocks))

    def map(self, func: Callable[[Block], dict], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return its output columns as a DataFrame."""
        route = self.route
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return self._rows.groupBy(BLOCK).applyInArrow(
            lambda docs: pa.table(func(_build_block(docs, route)), arrow_schema), schema
        )

    def map_with(
        self, messages: DataFrame, func: Callable[[Block, pa.Table], dict], schema: str
    ) -> DataFrame:
        """Cogroup the corpus with ``messages`` by block and apply ``func`` to each block and its messages."""
        route = self.route
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        groups = self._rows.groupBy(BLOCK).cogroup(messages.groupBy(BLOCK))
        return groups.applyInArrow(
            lambda docs, msgs: pa.table(
                func(_build_block(docs, route), msgs), arrow_schema
            ),
            schema,
        )


def _build_block(docs: pa.Table, route: Route) -> Block:
    docs = docs.sort_by([(ID, "ascending"), (TEXT, "descending")])
    docs = docs.take(run_starts(docs[ID].to_numpy()))
    return Block(
        docs[BLOCK][0].as_py(), route, docs[ID].to_numpy(), docs[TEXT].to_pylist()
    )
