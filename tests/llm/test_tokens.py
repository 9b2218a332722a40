"""Tests for token IDs, token totals and sequence packing, using whole-text tokenization as the reference."""

import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from centrate.llm import jobs
from centrate.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from centrate.llm.packing_plan import plan_layouts
from centrate.llm.token_counts import TokenTotals, count_tokens
from centrate.llm.tokenization import TOKEN_DTYPE, Vocabulary
from centrate.operators.small_data import create_local_dataframe
from centrate.storage.table import StoredTable
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus,
    prose,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.support.compare import collect_records, collect_tuples


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def word_vocabulary() -> Vocabulary:
    return Vocabulary.load("word_bpe_49k.json")


def encode_token_ids(vocabulary: Vocabulary, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def compute_expected_token_counts(
    vocabulary: Vocabulary, rows: list[tuple]
) -> set[tuple]:
    totals = defaultdict(lambda: np.zeros(3, int))
    for (_, text, lang, source), ids in zip(
        rows, encode_token_ids(vocabulary, [row[1] for row in rows])
    ):
        totals[source, lang, vocabulary.version] += (
            1,
            len(ids),
            len((text or "").encode()),
        )
    return {(*group, *sums.tolist()) for group, sums in totals.items()}


def assert_contiguous_packing(chunks: list[dict], capacity: int) -> int:
    """Assert that chunks are packed contiguously within capacity, and return the number of sequences."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packing_round_trips_document_tokens(spark, vocabulary):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "　",
        "\x85",
        "a",
        "'s",
        "é",
        "7",
        "!",
        "<|endoftext|>",
    ]
    fuzzed_texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        prose(1, 20_000),
        *[" a" * n for n in (62, 63, 64, 127)] * 2,
    ]
    docs_df = with_conflicting_columns(
        create_corpus(spark, [*enumerate(texts), (None, "no id")]), "length", "ids"
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(docs_df, vocabulary, capacity=64), capacity=64
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], TOKEN_DTYPE)
        for row in collect_records(assemble_sequences(packed_df))
    }
    chunks = collect_records(packed_df.orderBy("doc_id", "piece"))
    restored = defaultdict(list)
    for chunk in chunks:
        assert chunk["start"] == len(restored[chunk["doc_id"]]) and (
            chunk["piece"] == 0 or chunk["length"] == 64
        )
        restored[chunk["doc_id"]] += sequences[chunk["sequence_id"]][chunk["offset"] :][
            : chunk["length"]
        ].tolist()
    assert list(restored.values()) == [
        [*ids, 0] for ids in encode_token_ids(vocabulary, texts)
    ]
    assert assert_contiguous_packing(chunks, 64) == len(sequences)


def test_packing_preserves_duplicate_chunks_and_extra_columns(spark):
    chunks_df = create_local_dataframe(
        spark,
        [(k % 50, 0, 3) for k in range(300)],
        "doc_id long, piece int, length long",
    )
    packed = collect_records(
        pack_chunks(
            with_conflicting_columns(chunks_df, "Offset", "rank", "row", "part"),
            capacity=10,
        )
    )
    assert len(packed) == 300 and assert_contiguous_packing(packed, 10) == 100
    assert {(chunk["rank"], chunk["row"], chunk["odd.name"]) for chunk in packed} == {
        ("mine",) * 3
    }


@pytest.mark.parametrize("length", [None, 0, 11])
def test_packing_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_chunks(
            create_local_dataframe(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            capacity=10,
        )


@pytest.mark.parametrize("seed", range(40))
def test_packing_plan_allocates_one_slot_per_chunk(seed):
    rng = random.Random(seed)
    histogram = {
        rng.randint(1, 100): rng.choice([1, 2, 7, 1000, 10**11])
        for _ in range(seed * 2)
    }
    slot_counts = Counter()
    for layout in plan_layouts(histogram, 100, n_groups=1 + seed, small_share=0.1):
        assert (
            0
            <= layout.free
            == 100 - sum(length * count for length, count in layout.slots)
            < 100
        )
        for length, count in layout.slots:
            slot_counts[length] += count * layout.n_sequences
    assert slot_counts == histogram


def test_packing_plan_beats_best_fit_decreasing_worst_case():
    """Best-fit decreasing needs 11,000 sequences for this length histogram."""
    layouts = plan_layouts(
        {51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100, n_groups=5, small_share=0.1
    )
    assert sum(layout.n_sequences for layout in layouts) == 9000


def test_packing_report_matches_reference(spark, medium_dir, vocabulary):
    texts, expected = read_texts_by_id(medium_dir), []
    for doc_id, ids in zip(texts, encode_token_ids(vocabulary, texts.values())):
        ends = range(len(ids) + 1, 0, -2048)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(np.array([*ids, 0][start:end], "<u4")),
                )
            )
    chunks = collect_records(jobs.packing_report(spark, medium_dir))
    assert sorted(tuple(chunk.values())[:5] for chunk in chunks) == sorted(expected)
    assert assert_contiguous_packing(chunks, 2048) <= 1.005 * ceil(
        sum(chunk["length"] for chunk in chunks) / 2048
    )


def test_packing_and_totals_handle_empty_input(spark, tmp_path, vocabulary):
    assert (
        pack_chunks(tokenize_and_chunk(create_corpus(spark, []), vocabulary)).count()
        == 0
    )
    totals = TokenTotals(spark, str(tmp_path))
    assert totals.read().count() == 0
    assert totals.commit(
        0, count_tokens(create_corpus(spark, []), vocabulary)
    ) and totals.commit(1)
    assert totals.read().count() == 0


def test_totals_reflect_inserts_updates_and_deletes(
    spark, tmp_path, vocabulary, word_vocabulary
):
    def compute_counts(rows: list[tuple], vocab: Vocabulary = vocabulary):
        return count_tokens(
            with_conflicting_columns(
                create_corpus(spark, rows), "n_tokens", "tokenizer"
            ),
            vocab,
        )

    texts = [*EDGE_CASE_TEXTS, prose(1, 20_000), prose(2, 9)]
    rows = [
        (k, text, ["en", None][k % 2], ["a", "b", None][k % 3])
        for k, text in enumerate(texts)
    ]
    totals = TokenTotals(spark, str(tmp_path))
    totals.commit(
        0, compute_counts([*rows, rows[7], (8, "", "fr", "shorter"), (None, "no id")])
    )
    assert set(collect_tuples(totals.read())) == compute_expected_token_counts(
        vocabulary, rows
    )

    changes = [(7, "revised", "de", "a"), (20, "new", "en", "a"), rows[3]]
    rows = [*rows[1:7], *changes[:2]]
    totals.commit(
        1,
        compute_counts(changes),
        deleted=create_corpus(spark, [(k, None) for k in (0, 0, 3, 8, 99, None)]),
    )
    assert set(collect_tuples(totals.read())) == compute_expected_token_counts(
        vocabulary, rows
    )

    totals.commit(2, compute_counts(rows, word_vocabulary))
    totals.commit(3, deleted=create_corpus(spark, rows[-1:]))
    reopened = TokenTotals(spark, str(tmp_path))
    assert set(collect_tuples(reopened.read())) == compute_expected_token_counts(
        vocabulary, rows[:-1]
    ) | compute_expected_token_counts(word_vocabulary, rows[:-1])
    assert {
        row["n_documents"] for row in collect_records(reopened.read(by=["tokenizer"]))
    } == {7}


def test_commit_is_idempotent_across_retries(spark, tmp_path, vocabulary, monkeypatch):
    def fail_documents_upsert(table: StoredTable, changes, version: int):
        if table.folder.endswith("documents"):
            raise OSError("made-up failure")
        return original_upsert(table, changes, version)

    totals = TokenTotals(spark, str(tmp_path))
    original_upsert = StoredTable.upsert
    initial_df = count_tokens(create_corpus(spark, [(1, "one two three")]), vocabulary)
    updated_df = initial_df.withColumn("n_tokens", F.lit(10).cast("long"))
    totals.commit(0, initial_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "upsert", fail_documents_upsert)
        totals.commit(1, updated_df)
    with pytest.raises(ValueError, match="batch 1 has to be committed"):
        totals.commit(2, initial_df)
    assert [
        totals.commit(1, updated_df),
        totals.commit(1, updated_df),
        totals.commit(0, initial_df),
    ] == [True, False, False]
    assert collect_tuples(totals.read().select("n_documents", "n_tokens")) == [(1, 10)]


def test_commit_pushes_down_doc_id_range_filter(
    spark, tmp_path, vocabulary, monkeypatch, capsys
):
    def read_and_explain(table: StoredTable, *args):
        (df := original_read(table, *args)).explain("formatted")
        return df

    totals = TokenTotals(spark, str(tmp_path))
    original_read = StoredTable.read
    totals.commit(0, count_tokens(create_corpus(spark, [(1, "old")]), vocabulary))
    monkeypatch.setattr(StoredTable, "read", read_and_explain)
    totals.commit(
        1,
        count_tokens(create_corpus(spark, [(70, "new")]), vocabulary),
        deleted=create_corpus(spark, [(90, None)]),
    )
    assert (
        "GreaterThanOrEqual(doc_id,70), LessThanOrEqual(doc_id,90)"
        in capsys.readouterr().out
    )
