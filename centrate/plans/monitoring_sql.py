"""DuckDB SQL queries that reproduce the final results of the monitoring jobs."""

from centrate.plans.common_sql import (
    MESSAGES,
    linear_predictions_sql,
    snapshot_values_sql,
    snapshots,
    mean_stddev_sql,
)
from centrate.plant import TURBIDITY

DAILY_ERRORS = f"""
WITH cells AS {snapshot_values_sql(MESSAGES)},
recent AS (
    SELECT label.id_macchina, label.data_registrazione, label.valore AS measured, feature.nome_parametro,
        arg_max(feature.valore, feature.data_registrazione) AS valore
    FROM cells AS label JOIN cells AS feature ON feature.id_macchina = label.id_macchina
        AND feature.data_registrazione BETWEEN label.data_registrazione - INTERVAL 10 SECONDS
            AND label.data_registrazione
    WHERE label.nome_parametro = '{TURBIDITY}' GROUP BY ALL),
labels AS (
    SELECT id_macchina, data_registrazione, measured, map_from_entries(list((nome_parametro, valore))) AS by_name
    FROM recent GROUP BY id_macchina, data_registrazione, measured)
SELECT id_macchina, data_registrazione::DATE AS recorded_on, count(*) AS n_labels, count(error) AS n_scored,
    sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, avg(error) AS bias
FROM (
    SELECT *, CASE WHEN has_features THEN prediction - measured END AS error
    FROM {linear_predictions_sql("labels", "model_name = 'selected_raw'")})
GROUP BY id_macchina, recorded_on"""

WEEKLY_DRIFT = f"""
WITH expected AS (
    SELECT unnest(feature_names) AS nome_parametro, unnest(means) AS centre, unnest(stddevs) AS spread
    FROM linear_models WHERE model_name = 'all_scaled'),
windowed AS (
    SELECT (data_registrazione::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start, nome_parametro, valore
    FROM {MESSAGES} WHERE data_registrazione IS NOT NULL AND isfinite(valore))
SELECT window_start, nome_parametro, count(*) AS n_values, {mean_stddev_sql("valore")},
    (avg(valore) - centre) / nullif(spread, 0) AS shift
FROM windowed JOIN expected USING (nome_parametro)
GROUP BY window_start, nome_parametro, centre, spread"""

RUNS_WITH_MISSING_FEATURES = f"""
WITH flagged AS (
    SELECT *, data_registrazione - INTERVAL 60 SECONDS
        > lag(data_registrazione) OVER (PARTITION BY id_macchina ORDER BY data_registrazione) AS opens
    FROM {MESSAGES} WHERE id_macchina IS NOT NULL AND data_registrazione IS NOT NULL),
runs AS (
    SELECT id_macchina, min(data_registrazione) AS started_at, max(data_registrazione) AS ended_at,
        count(*) AS n_messages, coalesce(list(DISTINCT nome_parametro) FILTER (isfinite(valore)), []) AS delivered,
        (SELECT feature_names FROM linear_models WHERE model_name = 'all_raw') AS wanted
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id_macchina ORDER BY data_registrazione) AS run
        FROM flagged)
    GROUP BY id_macchina, run)
SELECT id_macchina, started_at, ended_at, n_messages,
    list_filter(wanted, lambda name: NOT list_contains(delivered, name)) AS missing_features
FROM runs"""

TURBIDITY_ALARMS = f"""
WITH scored AS (
    SELECT id_macchina, data_registrazione AS moment, prediction, round(prediction, 6) AS level
    FROM {linear_predictions_sql(snapshots(MESSAGES), "model_name = 'selected_raw'")} WHERE has_features),
alarms AS (
    SELECT high.id_macchina, min(high.moment) AS raised_at, low.moment AS cleared_at
    FROM (SELECT * FROM scored WHERE level > 4) AS high
    ASOF LEFT JOIN (SELECT * FROM scored WHERE level < 3.5) AS low
        ON high.id_macchina = low.id_macchina AND high.moment < low.moment
    GROUP BY ALL)
SELECT id_macchina, raised_at, cleared_at, count(*) AS n_snapshots, max(prediction) AS peak_prediction
FROM alarms JOIN scored USING (id_macchina)
WHERE moment >= raised_at AND (cleared_at IS NULL OR moment < cleared_at)
GROUP BY ALL"""
