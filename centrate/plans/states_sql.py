"""DuckDB SQL equivalents of the operating state jobs."""

from centrate.plans.archive_sql import IS_EMPTY
from centrate.plans.common_sql import (
    CATALOG_ROWS,
    COMPLETE_SNAPSHOTS,
    FEATURE_COLUMNS_SQL,
    RECURRING_STATES_SUBQUERY,
    STATE_COLUMNS_SQL,
    STATE_IS_FINITE,
    STATE_NAMES,
    aligned,
    render_per_parameter,
)
from centrate.plant import SETTINGS

RECURRING_STATES = f"SELECT * FROM {RECURRING_STATES_SUBQUERY}"

DISTINCT_STATES = f"""
SELECT min(row_id) AS first_row, max(row_id) AS last_row, cells FROM {CATALOG_ROWS} GROUP BY cells"""

TOP_STATES = f"""
SELECT id_macchina, row_number() OVER (PARTITION BY id_macchina ORDER BY n_rows DESC, first_row)::INT AS place,
    {STATE_COLUMNS_SQL}, n_rows, first_row, count(*) OVER (PARTITION BY {STATE_COLUMNS_SQL}) AS n_machines
FROM (
    SELECT id_macchina, {STATE_COLUMNS_SQL}, count(*) AS n_rows, min(row_id) AS first_row
    FROM {aligned(per_machine=True)} WHERE {STATE_IS_FINITE} GROUP BY ALL HAVING count(*) > 1)
QUALIFY place <= 3"""

STEADY_PERIODS = f"""
WITH flagged AS (
    SELECT *, coalesce(lag(({STATE_COLUMNS_SQL})) OVER in_time <> ({STATE_COLUMNS_SQL})
        OR data_registrazione > lag(data_registrazione) OVER in_time + INTERVAL 60 SECONDS, true) AS opens
    FROM {COMPLETE_SNAPSHOTS} WINDOW in_time AS (PARTITION BY id_macchina ORDER BY data_registrazione))
SELECT id_macchina, min(data_registrazione) AS started_at, max(data_registrazione) AS ended_at,
    count(*) AS n_snapshots, {STATE_COLUMNS_SQL}
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id_macchina ORDER BY data_registrazione) AS period FROM flagged)
GROUP BY id_macchina, period, {STATE_COLUMNS_SQL} HAVING count(*) > 1"""

BEST_SETTINGS = f"""
SELECT id_macchina, {FEATURE_COLUMNS_SQL}, count(*) AS n_snapshots, avg(pv16) AS mean_label,
    any_value(machine_mean) AS machine_mean_label
FROM (SELECT *, avg(pv16) OVER (PARTITION BY id_macchina) AS machine_mean FROM {COMPLETE_SNAPSHOTS} WHERE pv05 > 0)
GROUP BY id_macchina, {FEATURE_COLUMNS_SQL} HAVING count(*) >= 3
QUALIFY 1 = row_number() OVER (
    PARTITION BY id_macchina ORDER BY round(avg(pv16), 6), count(*) DESC, min(data_registrazione))"""

FUNNEL_COUNTS = f"""
SELECT 'read' AS stage, count(*) AS n_rows FROM readings
UNION ALL SELECT 'not_empty', count(*) FROM readings WHERE NOT ({IS_EMPTY})
UNION ALL SELECT 'selected', count(*) FROM readings WHERE nome_parametro IN ({STATE_NAMES})
UNION ALL SELECT 'aligned', count(*) FROM {aligned()}
UNION ALL SELECT 'distinct', count(*) FROM (SELECT DISTINCT {STATE_COLUMNS_SQL} FROM {aligned()})
UNION ALL SELECT 'recurring', count(*) FROM {RECURRING_STATES_SUBQUERY}
UNION ALL SELECT 'complete', count(*) FROM {RECURRING_STATES_SUBQUERY} WHERE {render_per_parameter("isfinite({tag})", SETTINGS, " AND ")}
UNION ALL SELECT 'labelled', count(*) FROM {RECURRING_STATES_SUBQUERY} WHERE {STATE_IS_FINITE}"""

EXACT_STATE_COUNTS = f"""
WITH dated AS (SELECT date_trunc('month', data_registrazione)::DATE AS month_start, * FROM {COMPLETE_SNAPSHOTS})
SELECT month_start, count(*) AS n_snapshots, count(DISTINCT ({STATE_COLUMNS_SQL})) AS states_in_month,
    (SELECT count(DISTINCT ({STATE_COLUMNS_SQL})) FROM dated AS past WHERE past.month_start <= dated.month_start)
        AS states_so_far
FROM dated GROUP BY month_start"""
