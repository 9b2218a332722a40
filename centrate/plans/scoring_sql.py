"""DuckDB SQL equivalents of the scoring jobs."""

from centrate.plans.common_sql import (
    aligned_cells_sql,
    select_with_utc_timestamps,
    linear_predictions_sql,
    network_predictions_sql,
    snapshots,
)

_FEATURE_ROWS = aligned_cells_sql(
    "SELECT feature_names FROM linear_models WHERE model_name = 'selected_scaled'"
)

ALIGNED_ROW_PREDICTIONS = f"""
SELECT row_id, list_transform(cells, lambda cell: coalesce(cell, 'NaN'::DOUBLE)) AS features, prediction
FROM {linear_predictions_sql(_FEATURE_ROWS, "model_name = 'selected_scaled'")}"""

NETWORK_PREDICTIONS = f"""
SELECT id_macchina, data_registrazione, prediction FROM {network_predictions_sql(snapshots(), "model_name = 'all_net'")}"""

REPLAYED_PREDICTIONS = f"""
SELECT s.id_macchina, data_registrazione, pv16 AS label, model_id,
    CASE WHEN list_has_all(map_keys(by_name), feature_names) THEN intercept
        + list_sum(list_transform(feature_names, lambda name, i: by_name[name] * coefficients[i])) END AS prediction
FROM {snapshots()} AS s
LEFT JOIN (SELECT {select_with_utc_timestamps("saved_at")} FROM machine_models) AS m
    ON m.id_macchina = s.id_macchina AND saved_at <= data_registrazione
WHERE pv16 IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY s.id_macchina, data_registrazione ORDER BY saved_at DESC, model_id DESC)"""

MODEL_ERRORS = f"""
WITH labelled AS (SELECT * FROM {snapshots()} WHERE pv16 IS NOT NULL),
models AS (
    SELECT 'linear' AS kind, model_name FROM linear_models
    UNION ALL SELECT 'network', model_name FROM network_models),
errors AS (
    SELECT 'linear' AS kind, model_name, pv16, prediction - pv16 AS error
    FROM {linear_predictions_sql("labelled", "true")} WHERE has_features
    UNION ALL SELECT 'network', model_name, pv16, prediction - pv16 FROM {network_predictions_sql("labelled", "true")})
SELECT kind, model_name, count(error) AS n_scored, avg(error * error) AS mse, sqrt(mse) AS rmse,
    avg(abs(error)) AS mae, CASE WHEN min(pv16) < max(pv16) THEN 1 - mse / var_pop(pv16) END AS r2
FROM models LEFT JOIN errors USING (kind, model_name)
GROUP BY kind, model_name"""

LARGEST_RESIDUALS = f"""
SELECT id_macchina,
    row_number() OVER (
        PARTITION BY id_macchina ORDER BY round(abs(pv16 - prediction), 6) DESC, data_registrazione)::INT AS place,
    data_registrazione, pv16 AS label, prediction, pv16 - prediction AS residual
FROM {linear_predictions_sql(snapshots(), "model_name = 'all_scaled'")}
WHERE has_features AND pv16 IS NOT NULL
QUALIFY place <= 5"""

LATEST_MACHINE_MODELS = """
SELECT id_macchina, generate_subscripts(feature_names, 1)::INT AS position, model_id,
    unnest(feature_names) AS feature_name, unnest(coefficients) AS coefficient, intercept
FROM (
    SELECT * FROM machine_models
    QUALIFY 1 = row_number() OVER (PARTITION BY id_macchina ORDER BY saved_at DESC, model_id DESC))"""
