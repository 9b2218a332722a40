"""Benchmark decontamination: find and remove n-grams of test items in training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrate.llm.corpus import ID, TEXT, Annotated, select_docs_with_id, text_or_empty
from centrate.llm.expressions import (
    covered_spans,
    lower_ascii,
    filter_outside_spans,
    span_length,
    spans_or_empty,
    window_starts,
    extract_words,
)

MAX_BROADCAST_BYTES = 128 * 1024 * 1024

# Any non-alphanumeric ASCII character is a word separator.
_WORD = r"[\p{Alnum}\P{ASCII}]+"
_SEPARATORS = r"[\p{ASCII}&&\P{Alnum}]*"

# Per-entry overhead of a broadcast hash table, excluding string data.
_ENTRY_BYTES = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    min_hit_percent: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words in each document that are covered by an n-gram of a benchmark item (``item_id``, ``text``).

    Matching ignores ASCII case and punctuation. An n-gram is ``width`` consecutive words of an item, or the whole
    item if it is shorter. Document n-grams are joined to benchmark n-grams by hash, and every hit is verified against
    the text. The benchmark n-grams are broadcast if their estimated size is at most ``max_broadcast_bytes``;
    otherwise a sort-merge join is used, with the same result.

    Returns every input row with these columns added or replaced: ``n_words``, ``n_hit``, ``hit_spans`` (maximal
    runs of word indices), ``item_ids`` (ascending) and ``contaminated``, which is true if there are hits and they
    cover at least ``min_hit_percent`` of the words.

    Null or empty text has no words, in either table. Items with a null id are matched but not listed, and rows with
    a null document id never match. Duplicate rows do not affect the hits, and an n-gram shared by several items
    lists them all. Text is never truncated. An empty benchmark gives no hits, and an empty corpus an empty result.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    hits = _find_verified_hits(
        docs, _item_windows(benchmark, width), max_broadcast_bytes
    )
    hits_by_doc = hits.groupBy(ID).agg(
        F.collect_set(F.struct("start", "width")).alias("windows"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    positions = F.transform(
        "windows", lambda hit: F.sequence(hit["start"], hit["start"] + hit["width"] - 1)
    )
    spans = covered_spans(F.sort_array(F.array_distinct(F.flatten(positions))), 1)
    annotated = Annotated.joined(
        docs.withColumn(
            "n_words", F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long")
        ),
        hits_by_doc.select(ID, spans.alias("spans"), "item_ids"),
    )
    n_hit = span_length(annotated["spans"])
    return annotated.with_columns(
        {
            "n_hit": n_hit,
            "hit_spans": spans_or_empty(annotated["spans"]),
            "item_ids": F.coalesce(annotated["item_ids"], F.array()),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_hit_percent * F.col("n_words")),
        }
    )


def remove_contaminated_documents(annotated_docs: DataFrame) -> DataFrame:
    """Drop contaminated rows from the output of ``find_contamination``."""
    return annotated_docs.where(~F.col("contaminated"))


def remove_hit_spans(annotated_docs: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators from the text in the output of ``find_contamination``."""
    text, spans = F.col(TEXT), F.col("hit_spans")
    prefix = F.regexp_extract(text, f"^{_SEPARATORS}", 0)
    clean_words = filter_outside_spans(extract_words(text, _WORD + _SEPARATORS), spans)
    return annotated_docs.withColumn(
        TEXT,
        F.when(
            F.size(spans) > 0, F.concat(prefix, F.concat_ws("", clean_words))
        ).otherwise(text),
    )


def _normalized_words() -> Column:
    return extract_words(lower_ascii(text_or_empty()), _WORD).alias("words")


def _window_text(width: Column | int) -> Column:
    return F.concat_ws(" ", F.slice("words", F.col("start") + 1, width))


def _item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct benchmark n-grams as ``(item_id, width, item_window)`` rows."""
    items = benchmark.select("item_id", _normalized_words()).withColumn(
        "width", F.least(F.size("words"), F.lit(width))
    )
    exploded = items.where("width > 0").withColumn(
        "start", F.explode(window_starts(F.col("words"), F.col("width")))
    )
    return exploded.select(
        "item_id", "width", _window_text(F.col("width")).alias("item_window")
    ).distinct()


def _find_verified_hits(
    docs: DataFrame, item_ngrams: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return a ``(doc_id, start, width, item_id)`` row for each occurrence of a benchmark n-gram."""
    entry_bytes = (
        F.octet_length(F.concat_ws("", "item_window", F.col("item_id").cast("string")))
        + _ENTRY_BYTES
    )
    widths, n_bytes = item_ngrams.agg(
        F.collect_set("width"), F.coalesce(F.sum(entry_bytes), F.lit(0))
    ).first()
    doc_ngrams = (
        select_docs_with_id(docs)
        .select(ID, _normalized_words())
        .withColumn(
            "probed", F.explode(F.array(*map(F.lit, sorted(widths))).cast("array<int>"))
        )
        .withColumn("start", F.explode(window_starts(F.col("words"), F.col("probed"))))
        .select(ID, "start", _window_text(F.col("probed")).alias("window"))
    )
    lookup_df = item_ngrams.hint(
        "broadcast" if n_bytes <= max_broadcast_bytes else "merge"
    )
    # Avoid an equality predicate, which Spark would add to the join key, so the key stays a single 64-bit hash.
    text_matches = F.col("window").between(F.col("item_window"), F.col("item_window"))
    hits = doc_ngrams.join(
        lookup_df, (F.xxhash64("window") == F.xxhash64("item_window")) & text_matches
    )
    return hits.select(ID, "start", "width", "item_id")
