"""DuckDB SQL equivalents of the profiling jobs."""

from centrate.plans.common_sql import (
    ARCHIVE,
    RECURRING_STATES_SUBQUERY,
    render_per_parameter,
    snapshot_values_sql,
    mean_stddev_sql,
)

_WITH_FINITE = "*, CASE WHEN isfinite(valore) THEN valore END AS finite"
_DESCRIPTION = f"count(finite) AS n_finite, {mean_stddev_sql('finite')}, min(finite) AS minimum, max(finite) AS maximum"
_COLUMN_PROFILE = f"""
SELECT '{{name}}' AS column_name, count(valore) AS n_values, {_DESCRIPTION}
FROM (SELECT {_WITH_FINITE} FROM (SELECT {{tag}}::DOUBLE AS valore FROM recurring))"""

STATE_PROFILE = f"""
WITH recurring AS {RECURRING_STATES_SUBQUERY}
{render_per_parameter(_COLUMN_PROFILE, separator=" UNION ALL ")}
UNION ALL {_COLUMN_PROFILE.format(name="count", tag="n_rows")}"""

SENSOR_PROFILE = f"""
SELECT id_macchina, nome_parametro, count(*) AS n_readings, {_DESCRIPTION},
    min(data_registrazione) AS first_time, max(data_registrazione) AS last_time
FROM (SELECT {_WITH_FINITE} FROM {ARCHIVE})
WHERE id_macchina IS NOT NULL AND nome_parametro IS NOT NULL
GROUP BY id_macchina, nome_parametro"""

CORRELATIONS = f"""
WITH cells AS {snapshot_values_sql()},
pairs AS (
    SELECT a.nome_parametro AS parameter_a, b.nome_parametro AS parameter_b
    FROM sensor_catalog AS a JOIN sensor_catalog AS b ON a.nome_parametro < b.nome_parametro),
shared AS (
    SELECT a.nome_parametro AS parameter_a, b.nome_parametro AS parameter_b, a.valore AS x, b.valore AS y
    FROM cells AS a JOIN cells AS b USING (id_macchina, data_registrazione))
SELECT parameter_a, parameter_b, count(x) AS n_snapshots,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN shared USING (parameter_a, parameter_b)
GROUP BY parameter_a, parameter_b"""
