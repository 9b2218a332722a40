"""Tests for the number of rows jobs read, shuffle and sort, and the disk usage of their temporary files."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pytest

from centrate.operators import numbering, repeats, small_data
from centrate.operators.cleaning import with_rejection_reason
from centrate.operators.small_data import join_lookup
from centrate.plans import (
    alignment,
    alignment_sql,
    archive,
    archive_sql,
    export,
    export_sql,
)
from centrate.sources.export import restore_readings
from centrate.sources.tables import read_archive, read_table
from centrate.storage import table
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.fleet import Fleet, Reading, csv_line, build_export_rows, utc


@contextmanager
def recorded_stages(spark) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the Spark stages run inside the block."""
    context = spark.sparkContext
    tag = uuid4().hex
    stages = []
    context.addJobTag(tag)
    try:
        yield stages
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    stages += map(
        jvm_context.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )


def make_fleet_with_archive_and_export(
    archived: list[Reading], exported: list[Reading]
) -> Fleet:
    return Fleet(
        {
            "readings": archived,
            "export_lines": build_export_rows({"a.csv": list(map(csv_line, exported))}),
        }
    )


def test_merge_does_not_shuffle_single_version_readings(spark, tmp_path):
    # Use synthetic, random machine names so that shuffle compression cannot shrink them.
    rng, name_length = random.Random(0), 1000
    readings = [
        Reading(
            str(k), rng.randbytes(name_length // 2).hex(), updatedat=utc(2024, 1, 1)
        )
        for k in range(3000)
    ]
    exported = [row._replace(updatedat=utc(2024, 1, 2)) for row in readings[1980:]]
    data_dir = make_fleet_with_archive_and_export(
        readings[:2000] + readings[:10], exported + exported[-10:]
    ).write(tmp_path)
    with recorded_stages(spark) as stages:
        assert_matches_sql(
            export.csv_merge_archive(spark, data_dir),
            data_dir,
            export_sql.MERGED_ARCHIVE,
        )
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < len(readings) * name_length / 4
    )


@pytest.mark.parametrize("n_archived, n_exported", [(3000, 30), (30, 3000)])
def test_merge_does_not_rescan_to_count_or_split_rows(
    spark, tmp_path, n_archived, n_exported
):
    archived = [Reading(str(k), updatedat=utc(2024, 1, 1)) for k in range(n_archived)]
    exported = [
        Reading(str(9 - k), updatedat=utc(2024, 1, 2)) for k in range(n_exported)
    ]
    edge_cases = [
        Reading(None, valore=1.0),
        Reading("1"),
        Reading("tied", valore=float("nan")),
        Reading("tied"),
    ] * 2
    data_dir = make_fleet_with_archive_and_export(
        archived + edge_cases, exported + edge_cases
    ).write(tmp_path)
    with recorded_stages(spark) as merge_stages:
        merged = export.csv_merge_archive(spark, data_dir)
    with recorded_stages(spark) as read_stages:
        assert_matches_sql(merged, data_dir, export_sql.MERGED_ARCHIVE)
    # Two of the passes over the export restore and parse its files.
    assert (
        0
        < sum(stage.inputRecords() for stage in merge_stages)
        < 4.2 * n_archived + 5.2 * n_exported
    )
    assert (
        0
        < sum(stage.inputRecords() for stage in read_stages)
        < 1.1 * (n_archived + n_exported)
    )


def test_merge_resumes_from_table_without_marker_columns(spark, tmp_path):
    archived = [Reading(key, valore=1.0, updatedat=utc(2024, 1, 1)) for key in "ab"]
    exported = [Reading(key, valore=2.0, updatedat=utc(2024, 1, 2)) for key in "bc"]
    data_dir = make_fleet_with_archive_and_export(archived, exported).write(
        tmp_path / "data"
    )
    without_markers = read_archive(spark, data_dir).selectExpr(
        "*", "true AS is_new", "0 AS revision"
    )
    table.save_table(without_markers, f"{tmp_path}/merged")
    for outcome_b, outcome_c in [("updated", "inserted"), ("kept", "kept")]:
        merged = export.csv_merge_archive(spark, data_dir, str(tmp_path)).select(
            "id", "valore", "outcome"
        )
        assert_same_rows(
            merged, [("a", 1.0, "kept"), ("b", 2.0, outcome_b), ("c", 2.0, outcome_c)]
        )


def test_merge_matches_sql_with_saturated_filter_and_no_id_broadcast(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(repeats, "MAX_WORDS", 1)
    monkeypatch.setattr(small_data, "MAX_ONE_TO_ONE_BROADCAST_BYTES", -1)
    assert_matches_sql(
        export.csv_merge_archive(spark, odd_dir), odd_dir, export_sql.MERGED_ARCHIVE
    )


@pytest.mark.parametrize("compact_every", [3, 8])
def test_later_export_does_not_restore_superseded_version(
    spark, tmp_path, monkeypatch, compact_every
):
    monkeypatch.setattr(table, "COMPACT_EVERY", compact_every)
    archived = [Reading(key, valore=1.0, updatedat=utc(2024, 1, 1)) for key in "abc"]
    for day, keys in [(2, "ad"), (3, "de")]:
        exported = [
            Reading(key, valore=float(day), updatedat=utc(2024, 1, day)) for key in keys
        ]
        data_dir = make_fleet_with_archive_and_export(archived, exported).write(
            tmp_path / keys
        )
        merged = export.csv_merge_archive(spark, data_dir, str(tmp_path / "output"))
    assert_same_rows(
        merged.select("id", "valore", "outcome"),
        [
            ("a", 2.0, "kept"),
            ("b", 1.0, "kept"),
            ("c", 1.0, "kept"),
            ("d", 3.0, "updated"),
            ("e", 3.0, "inserted"),
        ],
    )


def test_large_one_to_one_lookup_is_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(small_data, "MAX_ONE_TO_ONE_BROADCAST_BYTES", -1)
    with recorded_stages(spark) as stages:
        joined = join_lookup(
            spark.range(1000), spark.range(900, 1500), ["id"], one_to_one=True
        ).collect()
    assert sorted(row.id for row in joined) == list(range(900, 1000))
    assert sum(stage.shuffleWriteRecords() for stage in stages) == 1600


def test_restored_export_is_smaller_than_raw_text(spark, tmp_path):
    exported = [
        Reading(str(k), "machine", 1.0, utc(2024, 1, 1), updatedat=utc(2024, 1, 1))
        for k in range(2000)
    ]
    export_lines = read_table(
        spark,
        make_fleet_with_archive_and_export([], exported).write(tmp_path / "data"),
        "export_lines",
    )
    assert restore_readings(export_lines, str(tmp_path / "files")).count() == len(
        exported
    )
    bytes_on_disk = sum(path.stat().st_size for path in tmp_path.glob("files/part-*"))
    assert 0 < bytes_on_disk < sum(len(csv_line(row)) for row in exported) / 2


def test_single_small_file_is_sorted_in_bounded_range_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(numbering, "ROWS_PER_RANGE", 100)
    n_readings = 500 * spark.sparkContext.defaultParallelism
    readings = [
        Reading(str(k), "m", float(k), nome_parametro="ab"[k % 2])
        for k in range(n_readings)
    ]
    data_dir = Fleet({"readings": readings}).write(tmp_path)
    numbered = alignment.reading_ordinals(spark, data_dir)
    assert_matches_sql(numbered, data_dir, alignment_sql.READING_POSITIONS)
    ranges = spark.read.parquet(
        *[file for file in numbered.inputFiles() if "/ranges-" in file]
    )
    assert (
        max(row["count"] for row in ranges.groupBy("_range").count().collect()) <= 200
    )


def test_readings_are_routed_without_sort_under_default_session_config(
    spark, settings, fleet, odd_dir, tmp_path
):
    settings({"spark.sql.maxConcurrentOutputFileWriters": "0"})
    with recorded_stages(spark) as stages:
        rejected = archive.validate_readings(spark, odd_dir, str(tmp_path))
    (routing_stage,) = [
        stage
        for stage in stages
        if stage.outputRecords() == len(fleet.tables["readings"])
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert_matches_sql(rejected, odd_dir, archive_sql.REJECTED_READINGS)

    validated = with_rejection_reason(
        read_archive(spark, odd_dir), read_table(spark, odd_dir, "sensor_catalog")
    )
    with recorded_stages(spark) as baseline_stages:
        validated.write.parquet(str(tmp_path / "unrouted"))
    assert routing_stage.peakExecutionMemory() <= sum(
        stage.peakExecutionMemory() for stage in baseline_stages
    )
