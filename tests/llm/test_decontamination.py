"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from centrate.llm import jobs
from centrate.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
    remove_hit_spans,
)
from centrate.operators.small_data import create_local_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_corpus,
    prose,
    read_table_records,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples

BENCHMARK_ITEM = prose(1, 20, "abcdefgh")
BENCHMARK_ITEMS = [
    (10, BENCHMARK_ITEM),
    (9, BENCHMARK_ITEM),
    (9, BENCHMARK_ITEM),
    (2, "Two + two?"),
    (3, None),
    (4, "?!"),
    (None, "no name"),
    (5, "É_x"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_dataframe(spark, items, "item_id long, text string")


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(texts: dict, items: list[tuple]) -> dict[int, tuple]:
    """Return each document's word count, matched word count and matching benchmark item ids."""
    item_ids_by_ngram, result = defaultdict(set), {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := words[start : start + size]) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        result[doc_id] = len(words), len(hit_positions), sorted(item_ids)
    return result


@pytest.mark.parametrize(
    "max_broadcast_bytes", [10**6, 0], ids=["broadcast", "too large to broadcast"]
)
def test_finds_contamination_in_edge_case_and_long_texts(spark, max_broadcast_bytes):
    words = BENCHMARK_ITEM.split()
    item_variants = [
        BENCHMARK_ITEM.upper().replace(" ", ",\n"),
        " ".join(words[:12]),
        " ".join(words[3:16]),
        "two TWO two",
        "two",
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *item_variants,
                "No name",
                "É x é x",
                f"{prose(2, 30_000)} {BENCHMARK_ITEM}",
            ]
        )
    )
    docs = with_conflicting_columns(
        create_corpus(spark, texts.items()), "N_Hit", "n_words", "item_id"
    )
    annotated_df = find_contamination(
        docs, benchmark(spark), max_broadcast_bytes=max_broadcast_bytes
    )
    result = collect_by_doc_id(annotated_df)
    actual = {
        doc_id: (row["n_words"], row["n_hit"], row["item_ids"])
        for doc_id, row in result.items()
    }
    assert actual == brute_force_contamination(texts, BENCHMARK_ITEMS)
    assert all(
        row[name] == "mine"
        for row in result.values()
        for name in CONFLICTING_COLUMN_NAMES
    )


def test_drops_documents_at_five_percent_overlap(spark):
    rows = [(380, f"{BENCHMARK_ITEM} {prose(3, 380)}")] * 2 + [
        (381, f"{BENCHMARK_ITEM} {prose(3, 381)}"),
        (0, None),
        (None, BENCHMARK_ITEM),
    ]
    filtered_df = remove_contaminated_documents(
        find_contamination(create_corpus(spark, rows), benchmark(spark))
    )
    assert set(collect_by_doc_id(filtered_df)) == {381, 0, None}


def test_removes_hit_spans_from_original_text(spark):
    rows = [
        (1, f'  "Before", {BENCHMARK_ITEM}!\nBetween: two-two. After'),
        (2, " Clean,  text "),
        (3, None),
    ]
    cleaned_df = remove_hit_spans(
        find_contamination(create_corpus(spark, rows), benchmark(spark))
    )
    assert sorted(collect_tuples(cleaned_df.select("doc_id", "text"))) == [
        (1, '  "Before", Between: After'),
        *rows[1:],
    ]


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert find_contamination(create_corpus(spark, []), benchmark(spark)).count() == 0
    unmatched_df = find_contamination(
        create_corpus(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert collect_tuples(
        unmatched_df.select("n_words", "n_hit", "item_ids", "contaminated")
    ) == [(20, 0, [], False)]


def test_contamination_report_matches_brute_force(spark, medium_dir):
    items = [
        (item["item_id"], item["text"])
        for item in read_table_records(medium_dir, "benchmark")
    ]
    expected = []
    for doc_id, (n_words, n_hit, item_ids) in brute_force_contamination(
        read_texts_by_id(medium_dir), items
    ).items():
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                digest,
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )
    assert sorted(
        collect_tuples(jobs.contamination_report(spark, medium_dir))
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
