"""DuckDB SQL queries that reproduce the final results of the serving jobs."""

from centrate.plans.common_sql import (
    ALL_MESSAGES,
    FEATURE_NAMES,
    MESSAGES,
    render_per_parameter,
    linear_predictions_sql,
    network_predictions_sql,
    snapshots,
)
from centrate.plant import MACHINE_TOPIC, SETTINGS

_SETTING_COLUMNS_SQL = render_per_parameter("by_name['{name}'] AS {tag}", SETTINGS)
_BY_NAME = "map_from_entries(list((nome_parametro, valore)) FILTER (nome_parametro IS NOT NULL)) AS by_name"
_FIRST_VALUE = "first(valore ORDER BY received_at, message_id) FILTER (valore IS NOT NULL) AS valore"
_N_SEEN = "len(list_filter(feature_names, lambda name: by_name[name] IS NOT NULL))::INT AS n_seen"
_RAW_MODEL = "model_name = 'selected_raw'"

_SETTING_MESSAGES = f"""(
    SELECT * FROM {MESSAGES} WHERE id_macchina IS NOT NULL AND nome_parametro IN ({FEATURE_NAMES}))"""

_TOPIC_VALUES = f"""(
    SELECT topic, {_BY_NAME}
    FROM (SELECT topic, nome_parametro, {_FIRST_VALUE} FROM {ALL_MESSAGES} GROUP BY topic, nome_parametro)
    GROUP BY topic)"""

FIRST_SETTINGS_PREDICTION = f"""
SELECT {_SETTING_COLUMNS_SQL}, prediction FROM {linear_predictions_sql(_TOPIC_VALUES, _RAW_MODEL)}
WHERE topic = '{MACHINE_TOPIC}'"""

FIRST_FEATURES_PREDICTION = f"""
SELECT list_transform(feature_names, lambda name: coalesce(by_name[name], 'NaN'::DOUBLE)) AS features,
    {_N_SEEN}, prediction
FROM {linear_predictions_sql(_TOPIC_VALUES, "model_name = 'all_raw'")} WHERE topic = '{MACHINE_TOPIC}'"""

SERVED_CONFIGS = f"""
WITH checked AS (
    SELECT config_name, model_name AS wanted_model, by_name,
        CASE WHEN coalesce(topic, '') = '' THEN 'no_topic'
            WHEN feature_names IS NULL THEN 'unknown_model'
            WHEN list_sort(params) IS DISTINCT FROM list_sort(feature_names) THEN 'feature_mismatch'
            ELSE 'accepted' END AS status
    FROM stream_configs LEFT JOIN linear_models USING (model_name) LEFT JOIN {_TOPIC_VALUES} USING (topic)),
served AS (
    SELECT config_name, {_N_SEEN}, prediction
    FROM {linear_predictions_sql("checked", "model_name = wanted_model")} WHERE status = 'accepted')
SELECT config_name, status, n_seen, prediction FROM checked LEFT JOIN served USING (config_name)"""

FIRST_VALUE_PREDICTIONS = f"""
WITH held AS (
    SELECT id_macchina, {_BY_NAME}, sum(n)::BIGINT AS n_messages
    FROM (
        SELECT id_macchina, nome_parametro, {_FIRST_VALUE}, count(*) AS n
        FROM {_SETTING_MESSAGES} GROUP BY id_macchina, nome_parametro)
    GROUP BY id_macchina)
SELECT id_macchina, {_SETTING_COLUMNS_SQL}, n_messages, prediction FROM {linear_predictions_sql("held", _RAW_MODEL)}"""

FIRST_VALUE_UPDATES = f"""
WITH fillings AS (
    SELECT * FROM {_SETTING_MESSAGES} WHERE valore IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY id_macchina, nome_parametro ORDER BY received_at, message_id)),
held AS (
    SELECT id_macchina, row_number() OVER so_far::INT AS n_filled, message_id, received_at,
        map_from_entries(list((nome_parametro, valore)) OVER so_far) AS by_name
    FROM fillings WINDOW so_far AS (PARTITION BY id_macchina ORDER BY received_at, message_id))
SELECT id_macchina, n_filled, message_id, received_at, {_SETTING_COLUMNS_SQL}, prediction
FROM {linear_predictions_sql("held", _RAW_MODEL)}"""

LATEST_PREDICTIONS = f"""
WITH latest AS (
    SELECT * FROM {_SETTING_MESSAGES} WHERE data_registrazione IS NOT NULL AND isfinite(valore)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id_macchina, nome_parametro ORDER BY data_registrazione DESC, received_at DESC, message_id DESC)),
held AS (
    SELECT id_macchina, {_BY_NAME}, min(data_registrazione) AS oldest_time, max(data_registrazione) AS newest_time
    FROM latest GROUP BY id_macchina)
SELECT id_macchina, {_SETTING_COLUMNS_SQL}, oldest_time, newest_time, prediction
FROM {linear_predictions_sql("held", "model_name = 'selected_scaled'")}"""

MINUTE_PREDICTIONS = f"""
WITH timely AS (
    SELECT DISTINCT payload, id_macchina, date_trunc('minute', data_registrazione) AS minute_start,
        nome_parametro, valore
    FROM {_SETTING_MESSAGES} WHERE isfinite(valore) AND received_at <= data_registrazione + INTERVAL 10 MINUTES),
held AS (
    SELECT id_macchina, minute_start, sum(n)::BIGINT AS n_readings, {_BY_NAME}
    FROM (
        SELECT id_macchina, minute_start, nome_parametro, avg(valore) AS valore, count(*) AS n
        FROM timely GROUP BY ALL)
    GROUP BY id_macchina, minute_start)
SELECT id_macchina, minute_start, n_readings, {_SETTING_COLUMNS_SQL}, prediction FROM {linear_predictions_sql("held", _RAW_MODEL)}"""

SNAPSHOT_PREDICTIONS = f"""
SELECT id_macchina, data_registrazione, prediction
FROM {network_predictions_sql(snapshots(MESSAGES), "model_name = 'selected_net'")}"""
