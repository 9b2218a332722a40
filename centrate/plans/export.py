"""Jobs that load, inspect and merge the CSV export."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from centrate.operators.repeats import build_duplicate_key_filter
from centrate.operators.routing import ACCEPTED, DESTINATION, destination
from centrate.operators.small_data import join_lookup
from centrate.operators.versions import filter_new_or_updated, newest_readings
from centrate.schema import (
    MACHINE,
    PARAMETER,
    READING_COLUMNS,
    READING_ID,
    RECORDED_AT,
    UPDATED_AT,
    VALUE,
)
from centrate.sources.csv_lines import FILE
from centrate.sources.export import infer_column_types, parse_by_header, parse_lines
from centrate.sources.tables import (
    open_export,
    open_export_lines,
    open_site_files,
    read_archive,
    read_table,
)
from centrate.storage.table import StoredTable, latest_by, save_table
from centrate.storage.workspace import materialize, resolve_output_folder, scratch_scope

# IDs account for most of a stored reading's size, and zstd roughly halves them compared with the default codec.
ARCHIVE_CODEC = "zstd"


def csv_load_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export as typed readings, and quarantine malformed lines with their file, text and status.

    Returns both accepted and quarantined lines. A rerun overwrites both outputs.
    """
    folder = resolve_output_folder(spark, output_dir, "csv_load_readings")
    with open_export_lines(spark, data_dir) as lines:
        return _store_lines(parse_lines(lines), folder)


@scratch_scope()
def csv_read_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load site files like ``csv_load_readings``, mapping columns by each file's header.

    Lines from a file with an invalid header are quarantined without affecting the other files.
    """
    folder = resolve_output_folder(spark, output_dir, "csv_read_by_header")
    with open_site_files(spark, data_dir) as (lines, headers):
        return _store_lines(parse_by_header(lines, headers), folder)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to find files that would widen a numeric column to string."""
    lines = read_table(spark, data_dir, "export_lines")
    return infer_column_types(
        lines.withColumn("line_text", F.when(F.col("line_no") != 1, F.col("line_text")))
    )


@scratch_scope()
def csv_merge_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export into the ``merged`` table, initialized with the latest version of each archived reading.

    Export rows are compared only with stored readings that have a matching ID, and only new or updated rows are
    written. Rows with a null ID cannot be matched and are quarantined in ``archive`` and ``export``. A rerun with the
    same ``output_dir`` merges into the existing table. Returns that table with this run's outcome for each row.

    Duplicate IDs are detected first so that later steps avoid shuffling unique readings. Duplicate and unique rows are
    stored with a flag and in separate files, so the initial run scans only the files it needs.
    """
    folder = resolve_output_folder(spark, output_dir, "csv_merge_archive")
    raw_table = StoredTable(spark, f"{folder}/merged")
    has_id = F.isnotnull(READING_ID)
    export_metrics = Observation()
    archive_metrics = Observation()
    n_ids = F.count(READING_ID).alias("n_ids")

    def route_and_save(readings: DataFrame, table_name: str) -> DataFrame:
        routed_df = readings.withColumn(DESTINATION, destination(has_id))
        return save_table(
            routed_df, f"{folder}/{table_name}", [DESTINATION], ARCHIVE_CODEC
        )

    with open_export(spark, data_dir) as export_df:
        incoming_df = route_and_save(
            export_df.observe(export_metrics, n_ids), "export"
        ).where(F.col(DESTINATION) == ACCEPTED)
    is_first_run = raw_table.next_version() == 0
    archive_df = read_archive(spark, data_dir) if is_first_run else raw_table.read()
    if is_first_run:
        route_and_save(
            archive_df.observe(archive_metrics, n_ids).where(~has_id), "archive"
        )
    n_archived = archive_metrics.get["n_ids"] if is_first_run else archive_df.count()
    duplicate_filter = build_duplicate_key_filter(
        [archive_df.where(has_id), incoming_df],
        READING_ID,
        n_archived + export_metrics.get["n_ids"],
    )

    def refresh_duplicate_flags(stored_df: DataFrame) -> DataFrame:
        """Recompute flags stored by an earlier run, since they do not account for this export's IDs."""
        return stored_df if is_first_run else duplicate_filter.mark(stored_df)

    def deduplicate(stored_df: DataFrame) -> DataFrame:
        return duplicate_filter.merge(
            latest_by(READING_ID), refresh_duplicate_flags(stored_df)
        )

    table = StoredTable(spark, raw_table.folder, deduplicate, compression=ARCHIVE_CODEC)
    if is_first_run:
        initial_df = newest_readings(archive_df.where(has_id), duplicate_filter)
        table.replace(
            initial_df.withColumns({"is_new": F.lit(True), "revision": F.lit(0)})
        )

    revision = table.next_version()
    # Both the lookup and the comparison need the export's duplicate IDs, so deduplicate and materialize them once.
    latest_df = duplicate_filter.merge(
        lambda df: materialize(df, "newest"),
        newest_readings(incoming_df, duplicate_filter),
    )
    candidate_ids = duplicate_filter.possible(latest_df).select(READING_ID)
    matched_df = table.read(
        lambda df: join_lookup(
            duplicate_filter.possible(refresh_duplicate_flags(df)),
            candidate_ids,
            [READING_ID],
            one_to_one=True,
        )
    )
    changes_df = filter_new_or_updated(latest_df, matched_df, duplicate_filter)
    table.upsert(
        changes_df.withColumn("revision", F.lit(revision)).select(*matched_df.columns),
        revision,
    )
    outcome = (
        F.when(F.col("revision") < revision, "kept")
        .when(F.col("is_new"), "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        READING_ID,
        MACHINE,
        PARAMETER,
        RECORDED_AT,
        VALUE,
        UPDATED_AT,
        outcome.alias("outcome"),
    )


def _store_lines(parsed_df: DataFrame, folder: str) -> DataFrame:
    is_valid = F.col("status") == "ok"
    routed_df = parsed_df.withColumns(
        {
            "line_text": F.when(~is_valid, F.col("line_text")),
            DESTINATION: destination(is_valid),
        }
    )
    stored_df = save_table(routed_df.drop(FILE), f"{folder}/readings", [DESTINATION])
    return stored_df.select("file_name", "status", *READING_COLUMNS)
