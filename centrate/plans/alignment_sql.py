"""DuckDB reference queries for the alignment jobs."""

from centrate.plans.common_sql import (
    ARCHIVE,
    STATE_NAMES,
    aligned,
    aligned_cells_sql,
    render_per_parameter,
    numbered_readings_sql,
    snapshots,
)
from centrate.plant import SETTINGS

READING_POSITIONS = f"SELECT nome_parametro, row_id, id, id_macchina, data_registrazione, valore FROM {numbered_readings_sql()}"

FLEET_ROWS = f"SELECT * FROM {aligned()}"

MACHINE_ROWS = f"SELECT * FROM {aligned(per_machine=True)}"

_ALL_NAMES = "SELECT list_sort(list(DISTINCT nome_parametro)) FROM readings WHERE nome_parametro IS NOT NULL"

ROWS_OF_ALL_PARAMETERS = (
    f"SELECT row_id, cells, n_present FROM {aligned_cells_sql(_ALL_NAMES)}"
)

LAST_KNOWN_SETTINGS = f"""
SELECT id_macchina, data_registrazione,
    {render_per_parameter("last_value({tag} IGNORE NULLS) OVER recent AS {tag}", SETTINGS)}, pv16
FROM {snapshots()}
WINDOW recent AS (PARTITION BY id_macchina ORDER BY data_registrazione RANGE INTERVAL 60 SECONDS PRECEDING)
QUALIFY pv16 IS NOT NULL"""

_INITIAL_READINGS = f"(SELECT * FROM {ARCHIVE} WHERE createdat IS NULL OR createdat < TIMESTAMP '2024-10-01')"

UPDATED_MACHINE_ROWS = f"""
SELECT final.*,
    CASE WHEN earlier.row_id IS NULL THEN 'inserted'
        WHEN {render_per_parameter("final.{tag} IS DISTINCT FROM earlier.{tag}", separator=" OR ")} THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM {aligned(per_machine=True)} AS final
LEFT JOIN {aligned(_INITIAL_READINGS, per_machine=True)} AS earlier USING (id_macchina, row_id)"""

MISALIGNED_ROWS = f"""
SELECT row_id, count(*)::INT AS n_readings, count(DISTINCT id_macchina)::INT AS n_machines,
    (count(*) - count(data_registrazione))::INT AS n_untimed,
    min(data_registrazione) AS first_time, max(data_registrazione) AS last_time
FROM {numbered_readings_sql()} WHERE nome_parametro IN ({STATE_NAMES})
GROUP BY row_id
HAVING n_readings < 6 OR n_machines <> 1 OR n_untimed > 0 OR first_time < last_time"""
