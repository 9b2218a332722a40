"""Tests for byte, word and line deduplication against a brute-force index of all windows."""

import re
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest

from centrate.llm import jobs
from centrate.llm.external_queue import MemoryBudget
from centrate.llm.line_dedup import remove_repeated_lines
from centrate.llm.substring_dedup import (
    SKETCH_ENTRY,
    estimate_counts,
    remove_repeated_windows,
)
from centrate.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_corpus,
    edited,
    prose,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.support.compare import collect_records, collect_tuples

PASSAGE, PAGE = prose(1, 60), prose(2, 150)
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            *[f"{prose(10 + k, 20)} {PASSAGE}\n{prose(30 + k, 20)}" for k in range(8)],
            *[PAGE] * 6,
            *[edited(PAGE, k, 2) for k in range(8)],
            PAGE.replace(" ", " \t"),
            *[
                "x" * 99,
                "x" * 100,
                "x" * 101,
                "ab" * 51,
                "é" * 5000,
                "the " * 200,
                "the " * 13,
            ],
            prose(3, 20_000) + PASSAGE,
            prose(3, 9_000),
            prose(4, 40) * 2,
        ],
        start=-5,
    )
)


def compute_removal_masks(
    sequences: dict,
    window_size: int,
    within_document: bool,
    is_eligible=lambda window: True,
) -> dict[int, list[bool]]:
    first_occurrences, masks = {}, {}
    for doc_id, sequence in sorted(sequences.items()):
        masks[doc_id] = [False] * len(sequence)
        for start in range(len(sequence) - window_size + 1):
            window = sequence[start : start + window_size]
            position = (doc_id, start if within_document else 0)
            if (
                is_eligible(window)
                and first_occurrences.setdefault(window, position) < position
            ):
                masks[doc_id][start : start + window_size] = [True] * window_size
    return masks


def mask_to_spans(mask: list[bool]) -> list[dict]:
    runs = [
        list(run)
        for removed, run in groupby(range(len(mask)), mask.__getitem__)
        if removed
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def drop_masked_items(sequence, mask: list[bool]) -> list:
    return [item for item, removed in zip(sequence, mask) if not removed]


def as_bytes(texts: dict) -> dict[int, bytes]:
    return {doc_id: (text or "").encode() for doc_id, text in texts.items()}


def as_words(texts: dict) -> dict[int, tuple]:
    return {
        doc_id: tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text in texts.items()
    }


def compute_line_masks(texts: dict) -> tuple[dict, dict]:
    lines = {
        doc_id: () if text is None else tuple(text.split("\n"))
        for doc_id, text in texts.items()
    }
    return lines, compute_removal_masks(
        lines, 3, True, lambda window: "".join(window).encode().strip()
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {
            "crowd": 3,
            "shard_bytes": 30_000,
            "block_bytes": 20_000,
            "budget": MemoryBudget(1000, 2000),
        },
        {"min_length": 7, "crowd": 20},
        {"crowd": 9, "block_bytes": 20_000, "max_fan_out": 3},
    ],
    ids=["defaults", "crowded, sharded and on disk", "short strings", "relayed"],
)
def test_removes_repeated_bytes(spark, options):
    result = collect_by_doc_id(
        remove_repeated_bytes(
            with_conflicting_columns(create_corpus(spark, TEXTS.items()), "kept"),
            **options,
        )
    )
    contents = as_bytes(TEXTS)
    assert result == {
        doc_id: {
            "doc_id": doc_id,
            "kept": bytes(drop_masked_items(contents[doc_id], mask)),
            "n_bytes": len(mask),
            "n_removed": sum(mask),
            "removed_spans": mask_to_spans(mask),
        }
        for doc_id, mask in compute_removal_masks(
            contents, options.get("min_length", 100), True
        ).items()
    }


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 20_000},
        {"depth": 1, "counters_per_entry": 0.001},
        {"block_bytes": 20_000, "max_fan_out": 3},
    ],
    ids=["defaults", "many blocks", "overfull sketch", "relayed"],
)
def test_removes_repeated_word_windows(spark, options):
    result = collect_by_doc_id(
        remove_repeated_windows(
            with_conflicting_columns(create_corpus(spark, TEXTS.items()), "n_words"),
            **options,
        )
    )
    words = as_words(TEXTS)
    masks = compute_removal_masks(words, 13, False)
    assert {doc_id: row["removed_spans"] for doc_id, row in result.items()} == {
        doc_id: mask_to_spans(mask) for doc_id, mask in masks.items()
    }
    for doc_id, remaining_words in as_words(
        {doc_id: row["text"] for doc_id, row in result.items()}
    ).items():
        assert list(remaining_words) == drop_masked_items(words[doc_id], masks[doc_id])
        assert any(masks[doc_id]) or result[doc_id]["text"] == (TEXTS[doc_id] or "")


def test_sketch_never_underestimates_and_has_few_false_positives():
    hashes = np.random.default_rng(0).choice(2**32, 20_000, replace=False)
    entries = np.array(
        [(window_hash, 1) for window_hash in [*hashes, *hashes[:500]]], SKETCH_ENTRY
    )
    estimates = estimate_counts(entries, depth=3, counters_per_entry=4)
    assert estimates[:500].min() >= 2
    assert np.mean(estimates[500:20_000] > 1) < 0.02


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_windows])
def test_deduplicates_doc_ids_and_drops_null_ids(spark, remove):
    rows = [(None, PAGE), (1, PAGE), (1, PAGE), (2, ""), (2, PASSAGE), (3, PASSAGE)]
    result_df = remove(create_corpus(spark, rows)).selectExpr("doc_id", "n_removed > 0")
    assert sorted(collect_tuples(result_df)) == [(1, False), (2, False), (3, True)]


@pytest.mark.parametrize(
    "remove", [remove_repeated_bytes, remove_repeated_windows, remove_repeated_lines]
)
def test_handles_empty_corpus_and_null_text(spark, remove):
    assert remove(create_corpus(spark, [])).count() == 0
    assert collect_tuples(
        remove(create_corpus(spark, [(1, None)])).select("doc_id", "removed_spans")
    ) == [(1, [])]


def test_line_dedup_keeps_only_first_occurrence(spark):
    pages = [
        "a b c d e",
        "x b c d e y",
        "a b z c d",
        "p q r p q r p",
        "s s s s",
        "a b c w c d e",
        "a b",
    ]
    long_page = "\n".join(prose(k % 4000, 3) for k in range(5000))
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                *[page.replace(" ", "\n") for page in pages],
                long_page,
            ],
            start=2**62,
        )
    )
    result = collect_by_doc_id(
        remove_repeated_lines(
            with_conflicting_columns(create_corpus(spark, texts.items()), "N_LINES")
        )
    )
    lines, masks = compute_line_masks(texts)
    assert [result[2**62 + 14 + k]["text"] for k in (1, 3, 4, 5)] == [
        "x\ny",
        "p\nq\nr",
        "s",
        "w",
    ]
    for doc_id, mask in masks.items():
        row = result[doc_id]
        assert row["text"] == (
            None
            if texts[doc_id] is None
            else "\n".join(drop_masked_items(lines[doc_id], mask))
        )
        assert (row["n_lines"], row["n_removed_lines"], row["removed_spans"]) == (
            len(mask),
            sum(mask),
            mask_to_spans(mask),
        )
        assert all(row[name] == "mine" for name in CONFLICTING_COLUMN_NAMES)


def test_line_dedup_preserves_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (None, "a\nb\nc"),
        (2, "a\nb\nc"),
        (2, "a\nb\nc"),
    ]
    result = collect_records(
        remove_repeated_lines(create_corpus(spark, rows)).orderBy("doc_id")
    )
    assert [row["text"] for row in result] == ["a\nb\nc"] * 3 + [""] * 2


def test_repeated_bytes_report_matches_reference(spark, small_dir):
    contents = as_bytes(read_texts_by_id(small_dir))
    assert sorted(collect_tuples(jobs.repeated_bytes_report(spark, small_dir))) == [
        (
            doc_id,
            len(mask),
            sum(mask),
            len(mask_to_spans(mask)),
            sha256(bytes(drop_masked_items(contents[doc_id], mask))).hexdigest(),
        )
        for doc_id, mask in compute_removal_masks(contents, 100, True).items()
    ]


def test_repeated_words_report_matches_reference(spark, medium_dir):
    words = as_words(read_texts_by_id(medium_dir))
    assert sorted(collect_tuples(jobs.repeated_words_report(spark, medium_dir))) == [
        (
            doc_id,
            len(mask),
            sum(mask),
            sha256(
                " ".join(drop_masked_items(words[doc_id], mask)).encode()
            ).hexdigest(),
        )
        for doc_id, mask in compute_removal_masks(words, 13, False).items()
    ]


def test_repeated_lines_report_matches_reference(spark, medium_dir):
    lines, masks = compute_line_masks(read_texts_by_id(medium_dir))
    deduplicated = {
        doc_id: "\n".join(drop_masked_items(lines[doc_id], mask)).encode()
        for doc_id, mask in masks.items()
    }
    assert sorted(collect_tuples(jobs.repeated_lines_report(spark, medium_dir))) == [
        (
            doc_id,
            len(mask),
            sum(mask),
            len(mask_to_spans(mask)),
            sha256(deduplicated[doc_id]).hexdigest(),
        )
        for doc_id, mask in masks.items()
    ]
