"""DuckDB reference queries for the exact corpus reports, written for readability and intended for small tables."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWER_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_BARE_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _build_windows_sql(table: str, width: int | str) -> str:
    """Build SQL for each row's sliding windows of ``width`` ``items``, as ``start`` (one-based) and ``content``."""
    return f"""
    SELECT * EXCLUDE (items), array_to_string(list_slice(items, start, start + {width} - 1), chr(10)) AS content
    FROM (SELECT *, unnest(range(1, len(items) - {width} + 2)) AS start FROM {table})"""


def _build_coverage_sql(
    items_expr: str,
    width: int,
    duplicate_condition: str,
    separator: str,
    windows_sql: str | None = None,
) -> str:
    """Build the ``coverage`` CTEs: per-document counts of items in duplicate windows, and the remaining text."""
    return f"""
sequences AS (SELECT doc_id, {items_expr} AS items FROM documents),
repeats AS (SELECT doc_id, start FROM ({windows_sql or _build_windows_sql("sequences", width)}) QUALIFY {duplicate_condition}),
covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + {width})) AS place FROM repeats),
spans AS (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS span FROM covered),
places AS (SELECT doc_id, unnest(range(1, len(items) + 1)) AS place, unnest(items) AS item FROM sequences),
coverage AS (
    SELECT doc_id, count(item) AS n_items, count(span) AS n_covered, count(DISTINCT span) AS n_spans,
        coalesce(string_agg(item, {separator} ORDER BY place) FILTER (WHERE span IS NULL), '') AS rest
    FROM documents LEFT JOIN places USING (doc_id) LEFT JOIN spans USING (doc_id, place)
    GROUP BY doc_id
)"""


_WORDS = f"regexp_extract_all({_TEXT}, {_WORD})"
_HEX_BYTES = f"regexp_extract_all(hex(encode({_TEXT})), '..')"
_BYTE_WINDOWS = """
    SELECT doc_id, start, bytes[start : start + 99] AS content
    FROM (SELECT doc_id, encode(text) AS bytes, unnest(range(1, strlen(text) - 98)) AS start FROM documents)"""
_IS_LATER_OCCURRENCE = (
    "row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1"
)
_HAS_WORD = f"regexp_matches(content, {_WORD})"

QUALITY_VERDICTS = f"""
WITH {_build_coverage_sql(_WORDS, 5, "count(*) OVER (PARTITION BY doc_id, content) > 1", "' '")},
lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(content), '[0-9]+', '0', 'g'), {_WORD}) AS normalized
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS content FROM documents)
    WHERE {_HAS_WORD}
),
counted AS (
    SELECT doc_id, count(*) - count(DISTINCT content) AS n_dup_lines,
        count(*) FILTER (WHERE n_holders > 10) AS n_removed_lines,
        sum(len(normalized)) FILTER (WHERE n_holders > 10) AS n_removed_words
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalized) AS n_holders FROM lines)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, n_items AS n_words,
        length({_TEXT}) - length(regexp_replace({_TEXT}, {_WORD}, '', 'g')) AS word_chars,
        len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, n_covered AS n_repeat_words,
        n_items < 10 OR 100 * n_covered > 20 * n_items AS base_failed,
        coalesce(n_removed_lines, 0) AS n_removed_lines, coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM documents JOIN coverage USING (doc_id) LEFT JOIN counted USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND n_words - n_removed_words >= 10 AND 100 * n_removed_words <= 70 * n_words AS kept,
    n_removed_lines, n_removed_words
FROM measured
"""

REPEATED_BYTES = f"""
WITH {_build_coverage_sql(_HEX_BYTES, 100, _IS_LATER_OCCURRENCE, "''", _BYTE_WINDOWS)}
SELECT doc_id, n_items AS n_bytes, n_covered AS n_removed, n_spans, sha256(unhex(rest)) AS kept_sha256 FROM coverage
"""

REPEATED_WORDS = f"""
WITH {_build_coverage_sql(_WORDS, 13, "doc_id > min(doc_id) OVER (PARTITION BY content)", "' '")}
SELECT doc_id, n_items AS n_words, n_covered AS n_removed, sha256(rest) AS kept_sha256 FROM coverage
"""

REPEATED_LINES = f"""
WITH {_build_coverage_sql("string_split(text, chr(10))", 3, f"{_HAS_WORD} AND {_IS_LATER_OCCURRENCE}", "chr(10)")}
SELECT doc_id, n_items AS n_lines, n_covered AS n_removed_lines, n_spans, sha256(rest) AS kept_sha256 FROM coverage
"""

BENCHMARK_HITS = f"""
WITH sequences AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_BARE_WORD}) AS items FROM documents),
tests AS (
    SELECT *, least(len(items), 13) AS width
    FROM (SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWER_TEXT}, {_BARE_WORD}) AS items FROM benchmark)
    WHERE len(items) > 0
),
probes AS (SELECT *, unnest((SELECT list(DISTINCT width) FROM tests)) AS width FROM sequences),
hits AS (
    SELECT doc_id, item_id, unnest(range(found.start, found.start + found.width)) AS place
    FROM ({_build_windows_sql("probes", "width")}) AS found JOIN ({_build_windows_sql("tests", "width")}) AS sought USING (content)
),
counted AS (
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM (SELECT doc_id, len(items) AS n_words FROM sequences) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counted
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sequences AS (
    SELECT *, least(len(items), 3) AS width
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD}) AS items FROM documents)
    WHERE len(items) > 0
),
shingles AS (SELECT DISTINCT doc_id, content FROM ({_build_windows_sql("sequences", "width")})),
sizes AS (SELECT doc_id, count(content) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT own.doc_id, other.doc_id AS other_id, count(*) AS n_shared
    FROM shingles AS own JOIN shingles AS other USING (content)
    GROUP BY own.doc_id, other.doc_id
),
links AS MATERIALIZED (
    SELECT pairs.doc_id, other_id
    FROM pairs JOIN sizes AS own ON own.doc_id = pairs.doc_id JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * n_shared >= 85 * (own.n_shingles + other.n_shingles - n_shared)
),
reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
