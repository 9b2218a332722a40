"""Tests for overwriting, upserting and compacting stored tables, and for scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from centrate.operators.small_data import create_local_dataframe
from centrate.settings import RETAINED_VERSIONS
from centrate.storage import files
from centrate.storage import table as table_module
from centrate.storage.table import StoredTable, latest_by, load_table, save_table
from centrate.storage.workspace import materialize, scratch_scope, get_shared_root
from tests.support.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(
        spark, values, "key string, `the.value` int"
    )


def test_overwrite_preserves_snapshot_for_existing_readers(spark, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    old_snapshot = save_table(rows(("a", 1), ("b", 2)), str(tmp_path))
    save_table(rows(("c", 3)), str(tmp_path))
    assert_same_rows(load_table(spark, str(tmp_path)), [("c", 3)])
    assert_same_rows(old_snapshot, [("a", 1), ("b", 2)])
    assert len(StoredTable(spark, str(tmp_path)).obsolete_folders()) == 1
    assert (tmp_path / "notes.txt").exists()


def test_upsert_replaces_whole_rows_and_is_idempotent_per_version(
    spark, rows, tmp_path
):
    table = StoredTable(spark, str(tmp_path), latest_by("key"))
    table.upsert(rows(("a", 1), ("b", 1), (None, 1)), 0)
    table.upsert(rows(("b", None), (None, 2), ("c", 2)), 1)
    table.upsert(rows(("a", 9)), 1)
    table.upsert(rows(("b", 9)), 0)
    assert_same_rows(table.read(), [("a", 1), ("b", None), (None, 2), ("c", 2)])


def test_upsert_raises_on_version_gap(spark, rows, tmp_path):
    with pytest.raises(ValueError, match="expects version 0"):
        StoredTable(spark, str(tmp_path)).upsert(rows(("a", 1)), 3)


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), latest_by("key"))
    table.upsert(rows(("a", 1)), 0)
    failing_df = spark.range(4).select(
        F.lit("a").alias("key"), F.raise_error("lost").cast("int").alias("the.value")
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, 1)
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(rows(("a", 2)), 1)
    assert_same_rows(table.read(), [("a", 2)])


def test_compaction_counts_each_version_once_and_limits_directories_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_EVERY", 3)
    table = StoredTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        "key",
    )
    for version in range(13):
        table.upsert(
            create_local_dataframe(spark, [(version % 2, 1)], "key int, n bigint"),
            version,
        )
    assert_same_rows(table.read(), [(0, 7), (1, 6)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert sorted(StoredTable(spark, str(tmp_path)).read().inputFiles()) == sorted(
        table.read().inputFiles()
    )


def test_long_running_writer_does_not_relist_table_directory(
    spark, rows, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), latest_by("key"))
    table.upsert(rows(("a", 1)), 0)
    with monkeypatch.context() as patch:
        patch.delattr(files, "children")
        table.upsert(rows(("a", 2)), 1)
        assert_same_rows(table.read(), [("a", 2)])
    assert_same_rows(
        StoredTable(spark, str(tmp_path), latest_by("key")).read(), [("a", 2)]
    )


def test_writer_deletes_only_its_own_superseded_directories(
    spark, settings, rows, tmp_path
):
    settings({RETAINED_VERSIONS.key: "3"})
    StoredTable(spark, str(tmp_path)).upsert(rows(("a", 0)), 0)
    table = StoredTable(spark, str(tmp_path))
    # The first eight versions are compacted into version 7, then retained for three more versions.
    for version in range(1, 12):
        table.upsert(rows(("a", version)), version)
        assert (tmp_path / "v00000001").exists() == (version <= 10)
    assert sorted(int(path.name[1:]) for path in tmp_path.iterdir()) == [
        0,
        7,
        8,
        9,
        10,
        11,
    ]
    assert_same_rows(
        load_table(spark, str(tmp_path)), [("a", version) for version in range(12)]
    )


def test_scratch_tables_are_deleted_on_scope_exit_unless_retained(spark):
    with scratch_scope():
        temp_file, retained_file = (
            materialize(spark.range(3), "x", retain).inputFiles()[0]
            for retain in (False, True)
        )
    assert files.exists(spark, retained_file) and not files.exists(spark, temp_file)


def test_alternating_writers_see_each_others_commits(spark, rows, tmp_path):
    writer_a, writer_b = (
        StoredTable(spark, str(tmp_path), latest_by("key")) for _ in range(2)
    )
    writer_a.upsert(rows(("a", 1)), 0)
    writer_b.upsert(rows(("b", 2)), 1)
    writer_a.upsert(rows(("c", 3)), writer_a.next_version())
    assert_same_rows(writer_b.read(), [("a", 1), ("b", 2), ("c", 3)])
    writer_b.replace(spark.range(1))
    assert_same_rows(writer_a.read(), [(0,)])


def test_cleanup_after_failure_deletes_only_temporary_directory(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    with pytest.raises(InterruptedError), files.temporary_folder(
        spark, f"{tmp_path}/mine"
    ) as temp_dir:
        Path(temp_dir, "half written").touch()
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["mine"]


def test_scratch_tables_are_written_under_shared_root(spark):
    scratch_files = materialize(spark.range(3), "x").inputFiles()
    assert scratch_files and all(
        get_shared_root(spark).removeprefix("file:") in file for file in scratch_files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_shared_root_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
