"""DuckDB SQL queries that reproduce the results of the CSV export jobs."""

from centrate.plans.common_sql import (
    ARCHIVE,
    EXPORT_FIELDS,
    EXPORT_READINGS,
    READING_COLUMNS_SQL,
    parse_timestamp_sql,
    number,
)
from centrate.schema import READING_COLUMNS, WIRE_FIELDS

LOADED_LINES = f"""
SELECT file_name,
    CASE WHEN fields IS NULL THEN 'bad_shape'
        WHEN (fields[3] IS NOT NULL AND valore IS NULL)
            OR (fields[4] IS NOT NULL AND data_registrazione IS NULL)
            OR (fields[5] IS NOT NULL AND createdat IS NULL)
            OR (fields[6] IS NOT NULL AND updatedat IS NULL) THEN 'bad_value'
        ELSE 'ok' END AS status,
    {READING_COLUMNS_SQL}
FROM {EXPORT_READINGS}"""

COLUMN_TYPES = f"""
WITH columns AS (SELECT DISTINCT file_name, unnest({list(WIRE_FIELDS)}) AS column_name FROM export_lines),
texts AS (
    SELECT file_name, unnest({list(WIRE_FIELDS)}) AS column_name, unnest(fields) AS text FROM {EXPORT_FIELDS})
SELECT file_name, column_name, count(text) AS n_values,
    count({number("text")}) AS n_numbers, count({parse_timestamp_sql("text")}) AS n_times,
    CASE WHEN n_values = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+')) THEN 'integer'
        WHEN n_numbers = n_values THEN 'double'
        WHEN n_times = n_values THEN 'timestamp'
        ELSE 'string' END AS inferred_type
FROM columns LEFT JOIN texts USING (file_name, column_name)
GROUP BY file_name, column_name"""

MERGED_ARCHIVE = f"""
SELECT id, id_macchina, nome_parametro, data_registrazione, valore, updatedat,
    CASE WHEN archived THEN 'kept'
        WHEN bool_or(archived) OVER (PARTITION BY id) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM (
    SELECT {READING_COLUMNS_SQL}, true AS archived FROM {ARCHIVE}
    UNION ALL SELECT {READING_COLUMNS_SQL}, false FROM {EXPORT_READINGS})
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY updatedat DESC NULLS LAST, archived DESC,
    valore DESC NULLS LAST, data_registrazione DESC NULLS LAST, id_macchina DESC NULLS LAST,
    nome_parametro DESC NULLS LAST)"""

_SITE_FIELDS = """(
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(CASE WHEN line_no = 1 THEN lower(ltrim(line_text, chr(65279))) ELSE line_text END || ',',
            '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM site_lines WHERE line_no = 1 OR line_text <> '')"""

_TYPED_TEXTS = {"valore": number("texts.valore")} | {
    name: parse_timestamp_sql(
        f"regexp_replace(regexp_replace(texts.{name}, ' ', 'T'), '^.{{19}}(\\.\\d+)?$', '\\0Z')"
    )
    for name in ("data_registrazione", "createdat", "updatedat")
}
_NAMED_TEXTS = ", ".join(
    f"{name} := nullif(fields[list_position(names, '{name}')], '')"
    for name in READING_COLUMNS
)

LINES_BY_HEADER = f"""
WITH shaped AS (
    SELECT file_name, line.fields, header.fields AS names,
        CASE WHEN NOT list_has_all(names, ['nome_parametro', 'data_registrazione', 'valore'])
                OR len(list_filter(names, lambda name: name IN {READING_COLUMNS}))
                    > len(list_intersect(names, {list(READING_COLUMNS)})) THEN 'bad_header'
            WHEN len(line.fields) <> len(names) THEN 'bad_shape' END AS fault
    FROM {_SITE_FIELDS} AS line JOIN {_SITE_FIELDS} AS header USING (file_name)
    WHERE line.line_no <> 1 AND header.line_no = 1),
typed AS (
    SELECT *, {", ".join(f"{_TYPED_TEXTS.get(name, 'texts.' + name)} AS {name}" for name in READING_COLUMNS)}
    FROM (SELECT file_name, fault, CASE WHEN fault IS NULL THEN struct_pack({_NAMED_TEXTS}) END AS texts FROM shaped))
SELECT file_name,
    CASE WHEN fault IS NOT NULL THEN fault
        WHEN {" OR ".join(f"(texts.{name} IS NOT NULL AND {name} IS NULL)" for name in _TYPED_TEXTS)} THEN 'bad_value'
        ELSE 'ok' END AS status,
    {READING_COLUMNS_SQL}
FROM typed"""
