"""DuckDB SQL queries that reproduce the results of the feature engineering jobs."""

from centrate.plans.common_sql import (
    CATALOG_ROWS,
    COMPLETE_SNAPSHOTS,
    RECURRING_STATES_SUBQUERY,
    STATE_IS_FINITE,
    render_per_parameter,
)
from centrate.plant import SETTINGS, TURBIDITY

LABELLED_ROWS = f"""
SELECT min(row_id) AS first_row, features, label, coalesce(isfinite(label), false) AS trainable
FROM (
    SELECT row_id, list_filter(cells, lambda cell, i: names[i] <> '{TURBIDITY}') AS features,
        by_name['{TURBIDITY}'] AS label
    FROM {CATALOG_ROWS})
WHERE len(list_filter(features, lambda cell: isfinite(cell))) = len(features)
GROUP BY features, label HAVING count(*) > 1"""

_Z_SCORES = render_per_parameter(
    """CASE WHEN (SELECT min({tag}) = max({tag}) FROM fitted) THEN 0
        ELSE ({tag} - (SELECT avg({tag}) FROM fitted)) / (SELECT stddev_samp({tag}) FROM fitted) END AS z_{tag}""",
    SETTINGS,
)

STANDARDIZED_STATES = f"""
WITH fitted AS (SELECT * FROM {RECURRING_STATES_SUBQUERY} WHERE {STATE_IS_FINITE})
SELECT first_row, {_Z_SCORES}, pv16 FROM fitted"""

SCALED_LATER_SNAPSHOTS = f"""
WITH complete AS {COMPLETE_SNAPSHOTS},
fitted AS (SELECT * FROM complete WHERE data_registrazione < TIMESTAMP '2024-10-01')
SELECT id_macchina, data_registrazione, {_Z_SCORES}, pv16
FROM complete WHERE data_registrazione >= TIMESTAMP '2024-10-01'"""
