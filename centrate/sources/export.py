"""Read the CSV export of readings: a folder of files, each with a header followed by one reading per line."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampType

from centrate.config import ConfigError
from centrate.functions.parsing import (
    EPOCH_UNITS,
    evaluate_once,
    is_integer,
    parse_date_time,
    parse_instant,
    parse_number,
)
from centrate.operators.small_data import join_lookup
from centrate.schema import (
    PARAMETER,
    READING_COLUMNS,
    READING_SCHEMA,
    RECORDED_AT,
    VALUE,
    WIRE_FIELDS,
)
from centrate.sources.csv_lines import (
    FILE,
    read_headers,
    read_lines,
    split_fields,
    select_data_lines,
    write_lines,
)
from centrate.storage.workspace import materialize

HEADER = ",".join(WIRE_FIELDS)

# Spark's built-in casts are too lenient, so fields are read as strings and converted by the strict parsers.
_RAW_STRING_SCHEMA = ", ".join(f"{name} string" for name in READING_COLUMNS)
_PARSERS_BY_TYPE = {DoubleType(): parse_number, TimestampType(): parse_instant}
_PARSERS = {
    field.name: parse
    for field in READING_SCHEMA
    if (parse := _PARSERS_BY_TYPE.get(field.dataType))
}

_REQUIRED_COLUMNS = (PARAMETER, RECORDED_AT, VALUE)

# Plain text is many times larger than the source table. Compressed files are not splittable, so keep each one small.
_RESTORE_WRITE_OPTIONS = {"compression": "lz4", "maxRecordsPerFile": 50_000}


def read_export(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """Load readings from all lines with exactly eight fields; empty and unparseable fields become null."""
    # With column pruning enabled, the reader does not check field counts and would not drop malformed lines.
    reader = spark.read.options(
        header=True,
        escape='"',
        mode="DROPMALFORMED",
        columnPruning=False,
        encoding=encoding,
    )
    return reader.csv(folder, _RAW_STRING_SCHEMA).withColumns(
        {name: parse(F.col(name)) for name, parse in _PARSERS.items()}
    )


def read_by_header(
    spark: SparkSession,
    folder: str,
    encoding: str = "UTF-8",
    epoch_unit: str | None = None,
) -> DataFrame:
    """Load readings from CSV files with per-file column layouts, dropping malformed lines; see ``parse_by_header``.

    Raises ``ConfigError`` if a file has an invalid header, since all its readings would otherwise be silently lost.
    """
    if epoch_unit not in (None, *EPOCH_UNITS):
        raise ConfigError(f"epoch_unit must be one of {', '.join(EPOCH_UNITS)}")
    headers = materialize(read_headers(spark, folder, encoding), "headers")
    if (
        invalid_header := _parse_header_layouts(headers)
        .where("positions IS NULL")
        .first()
    ):
        raise ConfigError(
            f"{invalid_header[FILE]} must name {', '.join(_REQUIRED_COLUMNS)}, and no column twice"
        )
    lines = parse_by_header(read_lines(spark, folder, encoding), headers, epoch_unit)
    return lines.where("status != 'bad_shape'").select(*READING_COLUMNS)


def restore_readings(stored_lines: DataFrame, folder: str) -> DataFrame:
    """Restore an export stored as a table of lines to a new folder of CSV files, then load its readings."""
    write_lines(
        select_data_lines(stored_lines),
        F.col("line_text"),
        HEADER,
        folder,
        **_RESTORE_WRITE_OPTIONS,
    )
    return read_export(stored_lines.sparkSession, folder)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding the typed reading columns and ``status``.

    The status is ``bad_shape`` if the line does not have exactly eight fields (all reading columns are null),
    ``bad_value`` if a number or timestamp fails to parse (only that column is null), and ``ok`` otherwise.
    """
    positions = {name: position for position, name in enumerate(READING_COLUMNS)}
    return _with_typed_columns(
        _with_fields(lines, len(READING_COLUMNS)), positions, _PARSERS
    )


def parse_by_header(
    lines: DataFrame, headers: DataFrame, epoch_unit: str | None = None
) -> DataFrame:
    """Like ``parse_lines``, but resolve columns from each file's header, ignoring order, case and extra columns.

    Missing columns are null, and timestamps are parsed by ``parse_date_time``. If a header lacks the parameter,
    timestamp or value column, or duplicates a reading column, all lines of that file get null reading columns and
    the status ``bad_header``.
    """
    positions = {name: F.col("positions")[name] for name in READING_COLUMNS}
    parse_timestamp = partial(parse_date_time, epoch_unit=epoch_unit)
    parsers = {
        name: parse_timestamp if parse is parse_instant else parse
        for name, parse in _PARSERS.items()
    }
    lines_with_layout = join_lookup(
        lines, _parse_header_layouts(headers), [FILE], "left"
    )
    parsed_lines = _with_typed_columns(
        _with_fields(lines_with_layout, F.col("n_fields")), positions, parsers
    )
    status = F.when(F.isnull("positions"), "bad_header").otherwise(F.col("status"))
    return parsed_lines.withColumn("status", status).drop("n_fields", "positions")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count numeric and timestamp values per file and column, and infer the type that fits all values.

    All lines are scanned, without sampling. A line that is null or does not have exactly eight fields contributes
    no values, but its file still appears in the result.
    """
    text = F.col("text")
    kind = F.col("kind")
    n_values = F.col("n_values")
    narrowest_type = (
        F.when(text.isNull(), "empty")
        .when(parse_instant(text).isNotNull(), "timestamp")
        .when(parse_number(text).isNull(), "string")
        .when(is_integer(text), "integer")
        .otherwise("double")
    )
    inferred_type = (
        F.when(n_values == 0, "string")
        .when(n_values == F.col("n_integers"), "integer")
        .when(n_values == F.col("n_numbers"), "double")
        .when(n_values == F.col("n_times"), "timestamp")
        .otherwise("string")
    )
    raw_fields = F.array(*map(_get_field, range(len(READING_COLUMNS))))
    type_counts = (
        _with_fields(lines, len(READING_COLUMNS))
        .select("file_name", F.posexplode(raw_fields).alias("position", "text"))
        .withColumn("kind", narrowest_type)
        .groupBy("file_name", "position")
        .agg(
            F.count_if(kind != "empty").alias("n_values"),
            F.count_if(kind.isin("integer", "double")).alias("n_numbers"),
            F.count_if(kind == "timestamp").alias("n_times"),
            F.count_if(kind == "integer").alias("n_integers"),
        )
    )
    column_name = F.lit(list(WIRE_FIELDS))[F.col("position")].alias("column_name")
    return type_counts.select(
        "file_name",
        column_name,
        "n_values",
        "n_numbers",
        "n_times",
        inferred_type.alias("inferred_type"),
    )


def _parse_header_layouts(headers: DataFrame) -> DataFrame:
    """Return each file's ``n_fields`` and reading column ``positions`` (null if the header is invalid)."""
    names = split_fields(F.lower(F.regexp_replace("line_text", "^\ufeff", "")))
    known_names = F.filter(names, lambda name: name.isin(*READING_COLUMNS))
    has_required = F.size(F.array_except(F.lit(list(_REQUIRED_COLUMNS)), names)) == 0
    positions = F.struct(
        *[
            (F.array_position(names, name) - 1).cast("int").alias(name)
            for name in READING_COLUMNS
        ]
    )
    valid_positions = F.when(
        has_required & (known_names == F.array_distinct(known_names)), positions
    )
    return headers.select(
        FILE, F.size(names).alias("n_fields"), valid_positions.alias("positions")
    )


def _with_fields(lines: DataFrame, n_fields: Column | int) -> DataFrame:
    """Add a ``fields`` array column, which is null unless the line has exactly ``n_fields`` fields."""
    split_lines = lines.withColumn(
        "fields", evaluate_once(split_fields(F.col("line_text")))
    )
    return split_lines.withColumn(
        "fields", F.when(F.size("fields") == n_fields, F.col("fields"))
    )


def _get_field(position: Column | int) -> Column:
    return F.nullif(F.get("fields", position), F.lit(""))


def _with_typed_columns(
    split_lines: DataFrame,
    positions: Mapping[str, Column | int],
    parsers: Mapping[str, Callable],
) -> DataFrame:
    raw_fields = {name: _get_field(position) for name, position in positions.items()}
    columns = {
        name: parsers[name](text) if name in parsers else text
        for name, text in raw_fields.items()
    }
    has_parse_error = F.greatest(
        *[raw_fields[name].isNotNull() & F.isnull(name) for name in parsers]
    )
    status = (
        F.when(F.isnull("fields"), "bad_shape")
        .when(has_parse_error, "bad_value")
        .otherwise("ok")
    )
    return split_lines.withColumns(columns).withColumn("status", status).drop("fields")
