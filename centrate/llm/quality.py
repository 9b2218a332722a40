"""Quality filtering based on per-document text signals and per-host boilerplate line removal."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrate.llm.corpus import ID, TEXT, Annotated, select_docs_with_id, text_or_empty
from centrate.llm.expressions import (
    WORD,
    bind_once,
    covered_spans,
    split_lines,
    filter_outside_spans,
    span_length,
    array_sum,
    window_starts,
    extract_words,
)
from centrate.llm.groups import with_group_aggregates
from centrate.llm.staging import keep, staging

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WIDTH = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass quality filtering."""

    # A line is boilerplate if it appears in more than this many documents from the same host.
    max_documents_per_line: int = 10
    # Minimum word count, checked both before and after boilerplate removal.
    min_words: int = 10
    # Maximum percentage of a document's words that may be removed as boilerplate.
    max_removed_percent: int = 70
    # Maximum percentage of words covered by five-word windows that repeat within the document.
    max_repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove per-host boilerplate lines and flag whether each document passes the quality rules.

    Returns every input row with boilerplate removed from ``text`` and these columns added or overwritten:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: see ``text_signals``.
    - ``base_failed``: the original text has too few words or too much repetition.
    - ``n_removed_lines``, ``n_removed_words``: the number of lines and words removed.
    - ``kept``: the document passes both the base checks and the checks after boilerplate removal.

    Null text stays null and, like empty text, has no words and fails. Null hosts form their own group. Rows with the
    same id count as one document, and rows with a null id are excluded from boilerplate detection and removal. Texts
    are never truncated, and empty input produces an empty result.
    """
    with_signals = Annotated.computed(docs, text_signals(text_or_empty()))
    with_boilerplate = Annotated.joined(
        with_signals.with_columns({name: with_signals[name] for name in SIGNALS}),
        _find_frequent_lines(docs, host_col, rules.max_documents_per_line),
    )
    n_words = F.col("n_words")
    n_removed = array_sum(with_boilerplate["lines"]["n_words"])
    spans = covered_spans(with_boilerplate["lines"]["position"], 1)
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    failed_after_removal = (n_words - n_removed < rules.min_words) | (
        100 * n_removed > rules.max_removed_percent * n_words
    )
    cleaned_text = F.array_join(
        filter_outside_spans(split_lines(F.col(TEXT)), spans), "\n"
    )
    return with_boilerplate.with_columns(
        {
            TEXT: F.when(with_boilerplate["lines"].isNull(), F.col(TEXT)).otherwise(
                cleaned_text
            ),
            "base_failed": base_failed,
            "n_removed_lines": span_length(spans),
            "n_removed_words": n_removed,
            "kept": ~base_failed & ~failed_after_removal,
        }
    )


def text_signals(text: Column) -> Column:
    """Return a struct of quality signals for a non-null text column.

    The fields count words, code points in those words, the symbols ``#*$%&|<>``, duplicates of an earlier line
    (ignoring lines without words), and words covered by repeated five-word windows (including the first occurrence).
    """
    lines = F.filter(split_lines(text), lambda line: line.rlike(WORD))

    def compute_signals(words: Column) -> Column:
        counts = (
            F.size(words),
            F.char_length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL)),
            bind_once(
                lines,
                lambda all_lines: F.size(all_lines)
                - F.size(F.array_distinct(all_lines)),
            ),
            _repeated_words(words),
        )
        return F.struct(
            *[count.cast("long").alias(name) for count, name in zip(counts, SIGNALS)]
        )

    return bind_once(extract_words(text), compute_signals)


def normalized_line(line: Column) -> Column:
    """Lowercase, replace numbers with 0 and collapse whitespace, so templates match despite dates and counters."""
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower(line), "[0-9]+", "0"), r"\s{2,}|[\x09-\x0D]", " "
        )
    )


def _find_frequent_lines(
    docs: DataFrame, host_col: str, max_documents: int
) -> DataFrame:
    """Return one row per document with frequent lines, listing their positions and word counts in ``lines``."""
    line, host = F.col("line"), F.col("host")
    lines_df = (
        select_docs_with_id(docs, docs[host_col].alias("host"))
        .select(
            ID, host, F.posexplode(split_lines(F.col(TEXT))).alias("position", "line")
        )
        .where(line.rlike(WORD))
        .select(
            ID,
            F.xxhash64(host.isNull(), host, normalized_line(line)).alias("hosted_line"),
            F.struct(
                "position", F.regexp_count(line, F.lit(WORD)).alias("n_words")
            ).alias("place"),
        )
    )
    per_document_df = (
        lines_df.repartition(ID)
        .groupBy(ID, "hosted_line")
        .agg(F.collect_set("place").alias("places"))
    )
    n_documents = F.count("*").alias("n_documents")
    is_frequent = F.col("n_documents") > max_documents
    with staging(docs.sparkSession, "lines") as stage:
        frequent_df = with_group_aggregates(
            stage(per_document_df), ["hosted_line"], [n_documents], ID, is_frequent
        )
        occurrences = F.sort_array(F.flatten(F.collect_list("places")))
        return keep(
            frequent_df.groupBy(ID).agg(occurrences.alias("lines")), "frequent-lines"
        )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Most texts have none, so a hash check lets them skip the sort."""

    def hash_windows(word_hashes: Column) -> Column:
        offsets = range(1, _REPEAT_WIDTH)
        return F.transform(
            word_hashes,
            lambda first, i: F.xxhash64(
                first, *[F.get(word_hashes, i + k) for k in offsets]
            ),
        )

    def build_window(start: Column) -> Column:
        window_text = F.concat_ws(
            " ", *[F.get(words, start + k) for k in range(_REPEAT_WIDTH)]
        )
        return F.struct(window_text.alias("words"), start.alias("start"))

    def find_duplicate_starts(windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                F.get(windows, i - 1)["words"], F.get(windows, i + 1)["words"]
            )

        return F.sort_array(F.filter(windows, has_duplicate)["start"])

    hashes = bind_once(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)
    sorted_windows = F.sort_array(
        F.transform(window_starts(words, _REPEAT_WIDTH), build_window)
    )
    repeated_spans = covered_spans(
        bind_once(sorted_windows, find_duplicate_starts), _REPEAT_WIDTH
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(words), span_length(repeated_spans)
    ).otherwise(0)
