"""DuckDB SQL queries that reproduce the final results of the message jobs."""

from centrate.plans.common_sql import MESSAGES, READING_COLUMNS_SQL

DECODED_MESSAGES = f"SELECT message_id, {READING_COLUMNS_SQL} FROM {MESSAGES}"

REPAIRED_MESSAGES = f"""
WITH mended AS (
    SELECT message_id, doc, nome_parametro AS sent_name,
        CASE WHEN regexp_full_match(doc ->> 'valore', '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(doc ->> 'valore' AS DOUBLE) END AS value,
        (SELECT min(c.nome_parametro) FROM sensor_catalog AS c
            WHERE lower(strip_accents(trim(c.nome_parametro, ' ')))
                = lower(strip_accents(trim(m.nome_parametro, ' ')))) AS proper_name
    FROM {MESSAGES} AS m)
SELECT message_id, proper_name AS nome_parametro, CASE WHEN isfinite(value) THEN value END AS valore,
    CASE WHEN doc IS NULL THEN 'malformed'
        WHEN proper_name IS NULL THEN 'unknown_parameter'
        WHEN valore IS NULL THEN 'no_value'
        WHEN json_type(doc, 'valore') = 'VARCHAR' OR sent_name <> proper_name THEN 'repaired'
        ELSE 'ok' END AS status
FROM mended"""

ARCHIVED_READINGS = f"""
SELECT {READING_COLUMNS_SQL}, message_id, count(*) OVER (PARTITION BY id) AS n_deliveries
FROM {MESSAGES} WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY updatedat DESC NULLS LAST, received_at, message_id)"""

CONSUMPTION_SINCE_SUBSCRIBING = f"""
SELECT partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset, count(*) AS n_messages,
    count(*) FILTER (doc IS NULL) AS n_malformed,
    count(*) FILTER (received_at > data_registrazione + INTERVAL 10 MINUTES) AS n_late
FROM {MESSAGES} WHERE received_at >= TIMESTAMP '2025-08-01'
GROUP BY partition_no"""
