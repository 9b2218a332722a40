"""Line deduplication: keep only the first occurrence of each run of consecutive lines in the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrate.llm.corpus import (
    ID,
    TEXT,
    Annotated,
    select_docs_with_id,
    corpus_position,
)
from centrate.llm.expressions import (
    WORD,
    bind_once,
    covered_spans,
    split_lines,
    filter_outside_spans,
    span_length,
    spans_or_empty,
    window_starts,
)
from centrate.llm.groups import with_group_aggregates


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove every line covered by a sliding window of ``width`` lines that duplicates an earlier window.

    Windows are ordered by document id, then by line number. They overlap and are all computed on the original input.
    Lines are split on line feeds and compared without normalisation, using a 128-bit digest. Windows with no words
    are treated as formatting and never count as duplicates.

    Returns every row with duplicate lines removed from ``text``. Adds or overwrites ``n_lines`` (before removal),
    ``n_removed_lines`` and ``removed_spans`` (maximal ranges of removed line numbers).

    Null text stays null and has zero lines; empty text has one. Texts shorter than a window and rows with a null id
    are left unchanged. Rows sharing an id are treated as one document and are not deduplicated against each other.
    Texts are never truncated. Empty input returns an empty DataFrame.
    """
    if width < 1:
        raise ValueError("a window needs at least one line")
    annotated = Annotated.joined(docs, _find_duplicate_spans(docs, width))
    lines = split_lines(F.col(TEXT))
    spans = annotated["spans"]
    return annotated.with_columns(
        {
            TEXT: F.when(spans.isNull(), F.col(TEXT)).otherwise(
                F.array_join(filter_outside_spans(lines, spans), "\n")
            ),
            "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
            "n_removed_lines": span_length(spans),
            "removed_spans": spans_or_empty(spans),
        }
    )


def _find_duplicate_spans(docs: DataFrame, width: int) -> DataFrame:
    """Return the line ``spans`` covered by duplicate windows, for each document that has any."""
    position = corpus_position("start")
    windows = (
        select_docs_with_id(docs)
        .select(
            ID,
            F.posexplode(_window_digests(F.col(TEXT), width)).alias("start", "digest"),
        )
        .where(F.col("digest").isNotNull())
    )
    aggregates = [F.min(position).alias("first_place"), F.count("*").alias("n_places")]
    repeated = with_group_aggregates(
        windows, ["digest"], aggregates, ID, F.col("n_places") > 1
    )
    duplicates = (
        repeated.where(position > F.col("first_place"))
        .groupBy(ID)
        .agg(F.collect_set("start").alias("starts"))
    )
    return duplicates.select(
        ID, covered_spans(F.sort_array("starts"), width).alias("spans")
    )


def _window_digests(text: Column, width: int) -> Column:
    def hash_window(window: Column) -> Column:
        return F.when(window.rlike(WORD), F.unhex(F.md5(window)))

    def hash_windows(lines: Column) -> Column:
        starts = window_starts(lines, width)
        return F.transform(
            F.transform(
                starts, lambda i: F.concat_ws("\n", F.slice(lines, i + 1, width))
            ),
            hash_window,
        )

    return bind_once(split_lines(text), hash_windows)
