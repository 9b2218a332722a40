"""Incrementally maintained token totals by source, language and tokenizer version."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.llm.corpus import ID, TEXT, select_docs_with_id, text_or_empty
from centrate.llm.staging import staging
from centrate.llm.tokenization import Vocabulary, map_tokens
from centrate.operators.small_data import create_local_dataframe
from centrate.storage.table import MergeRule, StoredTable

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_documents", "n_tokens", "n_bytes")

_ENTRY_SCHEMA = f"{ID} long, source string, lang string, tokenizer string, n_documents long, n_tokens long, n_bytes long"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` (version), ``n_tokens`` and ``n_bytes`` for each row.

    Null or empty text has zero tokens, and texts are never truncated. Rows with a null id are dropped, other columns
    are ignored, and empty input produces an empty result.
    """

    def add_token_counts(
        batch: pa.RecordBatch, _: np.ndarray, bounds: np.ndarray
    ) -> pa.RecordBatch:
        return batch.drop_columns(TEXT).append_column(
            "n_tokens", pa.array(np.diff(bounds))
        )

    group_cols = [F.col(name).cast("string").alias(name) for name in ("source", "lang")]
    input_df = select_docs_with_id(
        docs, *group_cols, F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    )
    schema = f"{ID} long, source string, lang string, n_bytes long, n_tokens long"
    return map_tokens(input_df, vocabulary, add_token_counts, schema).withColumn(
        "tokenizer", F.lit(vocabulary.version)
    )


class TokenTotals:
    """Token totals updated with signed deltas from sequentially numbered batches, without recounting the corpus.

    The folder holds two tables of additive deltas: one per document, used to retract counts on delete or update, and
    one per group. Each batch writes only its own deltas to both. Only a single writer is supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._documents = StoredTable(
            spark,
            f"{folder}/documents",
            _make_sum_merge_rule(ID, *GROUP_COLUMNS),
            cluster_by=ID,
        )
        self._totals = StoredTable(
            spark, f"{folder}/totals", _make_sum_merge_rule(*GROUP_COLUMNS)
        )

    def next_batch(self) -> int:
        """Return the next expected batch id, starting at 0."""
        return self._documents.next_version()

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if it was already committed.

        The ``doc_id``s in ``deleted`` are removed for all tokenizers; unknown, duplicate and null ids are ignored.
        Rows in ``counts`` (see ``count_tokens``) are then upserted by document and tokenizer. Duplicate rows are
        resolved by keeping the one with the most tokens. A null source or language forms its own group. An
        interrupted batch must be retried with the same changes.
        """
        expected_id = self.next_batch()
        if batch_id > expected_id:
            raise ValueError(
                f"batch {expected_id} has to be committed before batch {batch_id}"
            )
        if batch_id < expected_id:
            return False
        empty_df = create_local_dataframe(self._spark, [], _ENTRY_SCHEMA)
        with staging(self._spark, "token-counts") as stage:
            deltas_df = (
                empty_df if counts is None else stage(_deduplicate_by_document(counts))
            )
            if batch_id:
                deltas_df = stage(
                    self._less_what_is_replaced(
                        deltas_df, empty_df if deleted is None else deleted
                    )
                )
            # Write the documents table last so that a retry after a partial failure computes the same deltas.
            self._totals.upsert(
                _make_sum_merge_rule(*GROUP_COLUMNS)(deltas_df), batch_id
            )
            self._documents.upsert(deltas_df, batch_id)
        return True

    def read(self, by: Sequence[str] = GROUP_COLUMNS) -> DataFrame:
        """Return current ``n_documents``, ``n_tokens`` and ``n_bytes`` by the given group columns, omitting empty groups."""
        totals_df = (
            self._totals.read()
            if self._totals.next_version()
            else create_local_dataframe(self._spark, [], _ENTRY_SCHEMA)
        )
        return _make_sum_merge_rule(*by)(totals_df)

    def _less_what_is_replaced(
        self, upserts_df: DataFrame, deleted: DataFrame
    ) -> DataFrame:
        """Subtract stored counts of updated or deleted documents. Id range pushdown lets batches of new ids skip old files."""
        changed_keys_df = (
            upserts_df.select(ID, "tokenizer")
            .union(deleted.select(ID, F.lit(None)))
            .toDF("named_id", "named_tokenizer")
        )
        same_tokenizer = F.coalesce(
            F.col("tokenizer") == F.col("named_tokenizer"), F.lit(True)
        )
        join_condition = (F.col(ID) == F.col("named_id")) & same_tokenizer
        in_range = F.col(ID).between(
            *changed_keys_df.agg(F.min("named_id"), F.max("named_id")).first()
        )
        existing_df = self._documents.read(
            lambda df: df.where(in_range).join(
                changed_keys_df, join_condition, "left_semi"
            )
        )
        return _make_sum_merge_rule(ID, *GROUP_COLUMNS)(
            upserts_df.unionByName(
                existing_df.withColumns(
                    {name: -F.col(name) for name in MEASURE_COLUMNS}
                )
            )
        )


def _deduplicate_by_document(counts: DataFrame) -> DataFrame:
    max_record = F.max(F.struct("n_tokens", "n_bytes", "source", "lang")).alias(
        "greatest"
    )
    deduplicated_df = (
        counts.groupBy(ID, "tokenizer")
        .agg(max_record)
        .select(ID, "tokenizer", "greatest.*")
    )
    return deduplicated_df.withColumn("n_documents", F.lit(1).cast("long")).select(
        ID, *GROUP_COLUMNS, *MEASURE_COLUMNS
    )


def _make_sum_merge_rule(*keys: str) -> MergeRule:
    """Build a merge rule that sums signed deltas by key and drops rows whose measures all net to zero."""

    def sum_deltas(deltas_df: DataFrame) -> DataFrame:
        sums_df = deltas_df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in MEASURE_COLUMNS]
        )
        return sums_df.where(F.greatest(*[F.abs(name) for name in MEASURE_COLUMNS]) > 0)

    return sum_deltas
