"""Tests for the quality rules, checked against a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict

from centrate.llm import jobs
from centrate.llm.quality import SIGNALS, QualityRules, apply_quality_rules
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_corpus,
    prose,
    read_table_records,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples

STRICT_RULES = QualityRules(max_documents_per_line=2)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_expected_signals(text: str | None) -> tuple[int, ...]:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_computes_signals_for_edge_case_and_long_texts(spark):
    signal_cases = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "x\n\nx\n \n \nx \nx",
        "<#>|*$%&+",
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *signal_cases, prose(1, 30_000) + " " + prose(1, 70)]
        )
    )
    result = collect_by_doc_id(
        apply_quality_rules(
            with_conflicting_columns(
                create_corpus(spark, texts.items()), "Kept", "n_words"
            )
        )
    )
    for doc_id, text in texts.items():
        assert tuple(
            result[doc_id][name] for name in SIGNALS
        ) == compute_expected_signals(text)
        assert result[doc_id]["text"] == text
        assert all(result[doc_id][name] == "mine" for name in CONFLICTING_COLUMN_NAMES)
    assert [doc_id for doc_id, row in result.items() if row["kept"]] == [len(texts) - 1]


def test_removes_boilerplate_lines_per_host(spark):
    footers = ["Page 1 of 20", "PAGE  7 of 300\r", " page 12\tof 9"]
    hosts = ["busy"] * 3 + [None] * 3 + ["quiet"] * 2
    rows = [
        (k, f"{prose(k, 20)}\n\n{footers[k % 3]}\nend{'x' * k}", None, host)
        for k, host in enumerate(hosts)
    ]
    result = collect_by_doc_id(
        apply_quality_rules(create_corpus(spark, rows), rules=STRICT_RULES)
    )
    for doc_id, text, _, host in rows:
        expected_text = (
            text if host == "quiet" else text.replace(footers[doc_id % 3] + "\n", "")
        )
        row = result[doc_id]
        assert (row["text"], row["n_removed_words"], row["kept"]) == (
            expected_text,
            4 * (host != "quiet"),
            True,
        )


def test_line_frequency_counts_distinct_documents(spark):
    text = "menu\nmenu\nmenu"
    rows = [(1, text), (1, text), (1, text), (2, text), (None, text)]
    assert {
        row
        for row in collect_tuples(
            apply_quality_rules(create_corpus(spark, rows), rules=STRICT_RULES).select(
                "text"
            )
        )
    } == {(text,)}


def test_rejects_documents_with_too_much_boilerplate(spark):
    rows = [
        (n_content_words, f"{prose(0, 70)}\n{prose(n_content_words, n_content_words)}")
        for n_content_words in (5, 29, 30)
    ]
    result_df = apply_quality_rules(
        create_corpus(spark, rows), rules=STRICT_RULES
    ).select("doc_id", "base_failed", "kept")
    assert sorted(collect_tuples(result_df)) == [
        (5, False, False),
        (29, False, False),
        (30, False, True),
    ]


def test_handles_empty_corpus(spark):
    assert apply_quality_rules(create_corpus(spark, [])).count() == 0


def test_quality_report_matches_reference(spark, medium_dir):
    def get_host_line_keys(doc: dict) -> list[tuple]:
        lines = [
            tuple(tokenize_words(re.sub("[0-9]+", "0", line.lower())))
            for line in doc["text"].split("\n")
        ]
        return [(doc["source"], line) for line in lines if line]

    docs = read_table_records(medium_dir)
    doc_ids_by_line = defaultdict(set)
    expected = []
    for doc in docs:
        for key in get_host_line_keys(doc):
            doc_ids_by_line[key].add(doc["doc_id"])
    for doc in docs:
        n_words, *_, n_repeated = signals = compute_expected_signals(doc["text"])
        removed_word_counts = [
            len(key[1])
            for key in get_host_line_keys(doc)
            if len(doc_ids_by_line[key]) > 10
        ]
        base_failed = n_words < 10 or 100 * n_repeated > 20 * n_words
        is_kept = (
            not base_failed
            and n_words - sum(removed_word_counts) >= 10
            and 100 * sum(removed_word_counts) <= 70 * n_words
        )
        expected.append(
            (
                doc["doc_id"],
                *signals,
                base_failed,
                is_kept,
                len(removed_word_counts),
                sum(removed_word_counts),
            )
        )
    assert sorted(collect_tuples(jobs.quality_report(spark, medium_dir))) == sorted(
        expected
    )
