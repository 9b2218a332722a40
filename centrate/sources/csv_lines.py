"""Line-level CSV I/O and field splitting, for jobs that must account for every input line."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE = "file"

# These delimiters never occur within a line, so the CSV source treats each line as a single, unmodified field.
_WHOLE_LINE_CSV_OPTIONS = {
    "sep": f"\x1f{uuid.uuid4().hex}",
    "quote": "\r",
    "escape": "\r",
    "comment": "\r",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'


def read_lines(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """Read raw lines as ``file`` (the path), ``file_name`` and ``line_text``, skipping headers and blank lines."""
    file_name = F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    )  # Spark URI-encodes the name.
    lines = _scan(spark, folder, header=True, encoding=encoding)
    return lines.select(
        F.col("_metadata.file_path").alias(FILE),
        file_name.alias("file_name"),
        "line_text",
    )


def read_headers(
    spark: SparkSession, folder: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read the first line of each file as ``file`` and ``line_text``."""
    first_blocks = _scan(spark, folder, header=False, encoding=encoding).where(
        "_metadata.file_block_start = 0"
    )
    indexed = first_blocks.withColumns(
        {FILE: F.col("_metadata.file_path"), "place": F.monotonically_increasing_id()}
    )
    return indexed.groupBy(FILE).agg(F.min_by("line_text", "place").alias("line_text"))


def select_data_lines(stored_lines: DataFrame) -> DataFrame:
    """Filter out headers and empty lines from a table of numbered CSV lines."""
    return stored_lines.where((F.col("line_no") != 1) & (F.col("line_text") != ""))


def select_header_lines(stored_lines: DataFrame) -> DataFrame:
    """Like ``read_headers``, but select the headers from a table of numbered CSV lines."""
    return stored_lines.where(F.col("line_no") == 1).select(
        F.url_encode("file_name").alias(FILE), "line_text"
    )


def write_lines(
    lines: DataFrame, line: Column, header: str, folder: str, **options
) -> None:
    """Write one line per row to a new folder of CSV files. Each task writes its own files, avoiding a shuffle."""
    lines.select(line.alias(header)).write.options(
        **_WHOLE_LINE_CSV_OPTIONS, **options, header=True
    ).csv(folder)


def restore_lines(stored_lines: DataFrame, folder: str) -> DataFrame:
    """Write a table of CSV lines to a new folder and read it back with the same schema as ``read_lines``.

    An output file can mix lines from several source files, so each line is prefixed with its source file name.
    """
    prefixed_line = F.concat_ws(",", F.url_encode("file_name"), "line_text")
    write_lines(select_data_lines(stored_lines), prefixed_line, f"{FILE},line", folder)
    parts = F.split("line_text", ",", 2)
    lines = _scan(stored_lines.sparkSession, folder, header=True)
    return lines.select(
        parts[0].alias(FILE),
        F.url_decode(parts[0]).alias("file_name"),
        parts[1].alias("line_text"),
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping empty ones. Within a quoted field, quotes are escaped by doubling."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _scan(spark: SparkSession, folder: str, **options) -> DataFrame:
    return spark.read.options(**_WHOLE_LINE_CSV_OPTIONS, **options).csv(
        folder, "line_text string"
    )
