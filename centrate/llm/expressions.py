"""Column expressions for words, lines and spans. A span is a zero-based, end-exclusive ``(start, end)`` struct."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regex this matches all but the six ASCII whitespace characters, several times faster than listing them.
WORD = r"\S+"
SPANS = "array<struct<start: int, end: int>>"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), func)[0]


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """Extract the words matching ``pattern``. By default, words are delimited by ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_lines(text: Column) -> Column:
    """Split text into lines, keeping empty lines."""
    return F.split(text, "\n")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def window_starts(items: Column, width: Column | int) -> Column:
    """Return the start index of each sliding window of ``width`` array elements."""
    last_start = F.size(items) - width
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def array_sum(values: Column) -> Column:
    """Sum an integer array, returning 0 if it is empty or null."""
    return F.coalesce(
        F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x), F.lit(0)
    )


def covered_spans(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent fixed-width windows into spans. ``starts`` must be in ascending order."""

    def merge_windows(positions: Column) -> Column:
        first_starts = F.filter(
            positions,
            lambda start, i: F.coalesce(
                start > F.get(positions, i - 1) + width, F.lit(True)
            ),
        )
        last_starts = F.filter(
            positions,
            lambda start, i: F.coalesce(
                F.get(positions, i + 1) > start + width, F.lit(True)
            ),
        )
        return F.zip_with(
            first_starts,
            last_starts,
            lambda a, b: F.struct(a.alias("start"), (b + width).alias("end")),
        )

    return bind_once(starts, merge_windows)


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return F.coalesce(spans, F.array().cast(SPANS))


def span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return array_sum(F.transform(spans, lambda span: span["end"] - span["start"]))


def filter_outside_spans(items: Column, spans: Column) -> Column:
    """Return the array elements outside all spans. Spans must be disjoint and in ascending order."""

    def extract_gaps(array: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(array)))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
            )
        )

    return bind_once(items, extract_gaps)
