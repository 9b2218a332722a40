"""DuckDB subqueries shared by the jobs' reference queries.

They favor simplicity over scalability so that they provide an independent check of the jobs.
All timestamps are timezone-naive and in UTC.
"""

from centrate.functions.names import tag
from centrate.plant import MACHINE_TOPIC, OPERATING_STATE, SETTINGS


def render_per_parameter(
    template: str, parameters=OPERATING_STATE, separator: str = ", "
) -> str:
    """Render the template with each parameter's ``{name}`` and ``{tag}`` and join the results."""
    return separator.join(
        template.format(name=name, tag=tag(name)) for name in parameters
    )


def select_with_utc_timestamps(*columns: str) -> str:
    """Build a select list of all columns, converting the given ones to naive UTC timestamps."""
    return "* REPLACE ({})".format(
        ", ".join(f"make_timestamp(epoch_us({name})) AS {name}" for name in columns)
    )


STATE_COLUMNS_SQL = render_per_parameter("{tag}")
FEATURE_COLUMNS_SQL = render_per_parameter("{tag}", SETTINGS)
STATE_NAMES = render_per_parameter("'{name}'")
FEATURE_NAMES = render_per_parameter("'{name}'", SETTINGS)
STATE_IS_FINITE = render_per_parameter("isfinite({tag})", separator=" AND ")
STATE_PIVOT_SQL = render_per_parameter(
    "max(valore) FILTER (nome_parametro = '{name}') AS {tag}"
)
READING_COLUMNS_SQL = "id, id_macchina, valore, data_registrazione, createdat, updatedat, nome_parametro, tipo_dato"

ARCHIVE = f"(SELECT {select_with_utc_timestamps('data_registrazione', 'createdat', 'updatedat')} FROM readings)"


def number(expr: str) -> str:
    """Build SQL that parses a numeric string as a double, or yields null if it is invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses an ISO 8601 instant as a timestamp, or yields null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    parsed = f"make_timestamp(epoch_us(try_cast({expr} AS TIMESTAMPTZ)))"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


EXPORT_FIELDS = """(
    SELECT file_name, CASE WHEN len(raw) = 8 THEN list_transform(raw, lambda field: nullif(
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) END AS fields
    FROM (
        SELECT file_name, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
        FROM export_lines WHERE line_no <> 1 AND line_text <> ''))"""

EXPORT_READINGS = f"""(
    SELECT file_name, fields, fields[1] AS id, fields[2] AS id_macchina, {number("fields[3]")} AS valore,
        {parse_timestamp_sql("fields[4]")} AS data_registrazione, {parse_timestamp_sql("fields[5]")} AS createdat,
        {parse_timestamp_sql("fields[6]")} AS updatedat, fields[7] AS nome_parametro, fields[8] AS tipo_dato
    FROM {EXPORT_FIELDS})"""


def _json_timestamp_sql(key: str) -> str:
    expr = f"(doc ->> '{key}')"
    return f"""CASE WHEN json_type(doc, '{key}') IN ('BIGINT', 'UBIGINT')
        THEN make_timestamp({expr}::BIGINT * 1000000) ELSE {parse_timestamp_sql(expr)} END"""


ALL_MESSAGES = f"""(
    SELECT {select_with_utc_timestamps("received_at")}, doc ->> 'id' AS id, doc ->> 'id_macchina' AS id_macchina,
        CASE WHEN json_type(doc, 'valore') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (doc ->> 'valore') = 'NaN'
            THEN try_cast(doc ->> 'valore' AS DOUBLE) END AS valore,
        {_json_timestamp_sql("data_registrazione")} AS data_registrazione,
        {_json_timestamp_sql("createdAt")} AS createdat, {_json_timestamp_sql("updatedAt")} AS updatedat,
        doc ->> 'nome_parametro' AS nome_parametro, doc ->> 'tipo_dato' AS tipo_dato
    FROM (
        SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS doc
        FROM (SELECT *, try(decode(payload)) AS text FROM broker_messages)))"""

MESSAGES = f"(SELECT * FROM {ALL_MESSAGES} WHERE topic = '{MACHINE_TOPIC}')"


def numbered_readings_sql(source: str = ARCHIVE, per_machine: bool = False) -> str:
    """Build a subquery that numbers the readings within each series, excluding null partition keys."""
    partition_cols = (
        ["id_macchina", "nome_parametro"] if per_machine else ["nome_parametro"]
    )
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {", ".join(partition_cols)} ORDER BY data_registrazione NULLS FIRST,
            id_macchina NULLS FIRST, id NULLS FIRST, valore NULLS FIRST) AS row_id
        FROM {source} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in partition_cols)})"""


def aligned(source: str = ARCHIVE, per_machine: bool = False) -> str:
    """Build a subquery that aligns the operating state parameters by position."""
    group_keys = "id_macchina, row_id" if per_machine else "row_id"
    return f"""(
        SELECT {group_keys}, {STATE_PIVOT_SQL} FROM {numbered_readings_sql(source, per_machine)}
        WHERE nome_parametro IN ({STATE_NAMES}) GROUP BY {group_keys})"""


def aligned_cells_sql(names_query: str) -> str:
    """Build a subquery of position-aligned rows as lists. ``names_query`` must return one list of parameter names."""
    return f"""(
        SELECT row_id, names, list_transform(names, lambda name: by_name[name]) AS cells, n_present, by_name
        FROM (
            SELECT row_id, ({names_query}) AS names, count(*)::INT AS n_present,
                map_from_entries(list((nome_parametro, valore))) AS by_name
            FROM {numbered_readings_sql()} WHERE list_contains(({names_query}), nome_parametro) GROUP BY row_id))"""


CATALOG_ROWS = aligned_cells_sql(
    "SELECT list(nome_parametro ORDER BY nome_parametro) FROM sensor_catalog"
)

RECURRING_STATES_SUBQUERY = f"""(
    SELECT min(row_id) AS first_row, {STATE_COLUMNS_SQL}, count(*) AS n_rows
    FROM {aligned()} GROUP BY {STATE_COLUMNS_SQL} HAVING count(*) > 1)"""


def snapshot_values_sql(source: str = ARCHIVE) -> str:
    """Build a subquery of the maximum finite value per machine, timestamp and parameter."""
    return f"""(
        SELECT id_macchina, data_registrazione, nome_parametro, max(valore) AS valore FROM {source}
        WHERE id_macchina IS NOT NULL AND data_registrazione IS NOT NULL AND nome_parametro IS NOT NULL
            AND isfinite(valore)
        GROUP BY ALL)"""


def snapshots(source: str = ARCHIVE) -> str:
    """Build a subquery of snapshots, with the operating state as columns and all values in the ``by_name`` map."""
    return f"""(
        SELECT id_macchina, data_registrazione, {STATE_PIVOT_SQL},
            map_from_entries(list((nome_parametro, valore))) AS by_name
        FROM {snapshot_values_sql(source)} GROUP BY id_macchina, data_registrazione)"""


COMPLETE_SNAPSHOTS = (
    f"(SELECT * EXCLUDE (by_name) FROM {snapshots()} WHERE {STATE_IS_FINITE})"
)


def model_inputs_sql(source: str, models: str, join_condition: str) -> str:
    """Build a subquery that joins rows to models and adds the standardized features ``z`` and ``has_features``.

    ``source`` must have a ``by_name`` map column.
    """
    return f"""(
        SELECT r.*, m.*,
            len(list_filter(feature_names, lambda name: isfinite(by_name[name]))) = len(feature_names)
                AS has_features,
            list_transform(feature_names, lambda name, i:
                CASE WHEN stddevs[i] = 0 THEN 0 ELSE (by_name[name] - means[i]) / stddevs[i] END) AS z
        FROM {source} AS r JOIN {models} AS m ON {join_condition})"""


def linear_predictions_sql(source: str, join_condition: str) -> str:
    """Build a subquery that scores rows with each matching linear model, predicting NaN if a feature is missing."""
    return f"""(
        SELECT *, CASE WHEN has_features
            THEN intercept + list_sum(list_transform(z, lambda x, i: x * coefficients[i]))
            ELSE 'NaN'::DOUBLE END AS prediction
        FROM {model_inputs_sql(source, "linear_models", join_condition)})"""


def network_predictions_sql(source: str, join_condition: str) -> str:
    """Build a subquery that scores snapshots with each matching neural network, skipping those missing a feature."""

    def relu_layer_sql(inputs: str, weights_col: str, biases_col: str) -> str:
        return f"""(
            SELECT id_macchina, data_registrazione, pv16, model_name,
                list(greatest(0, list_dot_product(z, weights) + bias) ORDER BY unit) AS z
            FROM {inputs} JOIN (
                SELECT model_name, unit, {biases_col}[unit] AS bias,
                    list_transform({weights_col}, lambda line: line[unit]) AS weights
                FROM (SELECT *, generate_subscripts({biases_col}, 1) AS unit FROM network_models)
            ) USING (model_name)
            GROUP BY id_macchina, data_registrazione, pv16, model_name)"""

    inputs = f"(SELECT * FROM {model_inputs_sql(source, 'network_models', join_condition)} WHERE has_features)"
    return f"""(
        SELECT id_macchina, data_registrazione, pv16, model_name, list_dot_product(z, w3) + b3 AS prediction
        FROM {relu_layer_sql(relu_layer_sql(inputs, "w1", "b1"), "w2", "b2")} JOIN network_models USING (model_name))"""


def mean_stddev_sql(expr: str) -> str:
    """Build mean and sample standard deviation aggregates. The latter is exactly 0 when all values are equal."""
    return f"""avg({expr}) AS mean,
        CASE WHEN count({expr}) > 1 AND min({expr}) = max({expr}) THEN 0 ELSE stddev_samp({expr}) END AS stddev"""
