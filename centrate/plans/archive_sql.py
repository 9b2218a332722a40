"""DuckDB reference queries for the archive jobs."""

from centrate.plans.common_sql import ARCHIVE, STATE_NAMES
from centrate.schema import READING_COLUMNS

IS_EMPTY = " AND ".join(f"{name} IS NULL" for name in READING_COLUMNS)

SELECTED_READINGS = f"""
SELECT id_macchina, data_registrazione, nome_parametro, valore
FROM {ARCHIVE} WHERE nome_parametro IN ({STATE_NAMES})"""

NON_EMPTY_READINGS = f"SELECT * FROM {ARCHIVE} WHERE NOT ({IS_EMPTY})"

REJECTED_READINGS = f"""
SELECT id, id_macchina, data_registrazione, nome_parametro, valore,
    CASE WHEN {IS_EMPTY} THEN 'empty_row'
        WHEN id_macchina IS NULL THEN 'no_machine'
        WHEN data_registrazione IS NULL THEN 'no_time'
        WHEN low_limit IS NULL THEN 'unknown_parameter'
        WHEN valore IS NULL OR isnan(valore) THEN 'no_value'
        WHEN valore < low_limit OR valore > high_limit THEN 'out_of_range' END AS reason
FROM {ARCHIVE} LEFT JOIN sensor_catalog USING (nome_parametro)
WHERE reason IS NOT NULL"""
