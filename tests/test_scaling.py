"""Tests that the operators scale to large and skewed data."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from centrate.operators import small_data
from centrate.operators.cleaning import count_by_parameter
from centrate.operators.numbering import _input_block_id, number_rows
from centrate.operators.small_data import (
    collect_at_most,
    join_lookup,
    create_local_dataframe,
)
from centrate.operators.timeline import find_constant_periods
from centrate.plans import (
    alignment,
    alignment_sql,
    archive,
    scoring,
    serving,
    serving_sql,
    states,
)
from centrate.schema import MACHINE, RECORDED_AT, ROW_ID
from centrate.sources.broker import MAX_FILES_PER_BATCH
from centrate.sources.payloads import decode_payloads, repair_readings
from centrate.sources.tables import read_archive, read_table
from centrate.storage.workspace import materialize
from centrate.streaming import ledger
from centrate.streaming.held_values import (
    first_values_by_machine,
    first_values_by_topic,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.fleet import Fleet, reports, utc


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_number_rows_matches_row_number_window(spark):
    rng = random.Random(0)
    values = [None, float("nan"), float("-inf"), 0.0, 1.0, 2.0]
    rows = [
        (rng.choice("aAb"), rng.choice(values), rng.choice([None, "", "é", "z"]))
        for _ in range(500)
    ]
    df = create_local_dataframe(
        spark, rows, "series string, x double, y string"
    ).repartition(5)
    expected = df.withColumn(
        ROW_ID, F.row_number().over(Window.partitionBy("series").orderBy("x", "y"))
    )
    assert_same_rows(number_rows(df, ["series"], ["x", "y"], ["x", "y"]), expected)


@pytest.mark.parametrize("n_inputs", [1, 16])
def test_duplicate_rows_in_one_series_are_numbered_in_parallel(
    spark, settings, n_inputs
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    duplicates = spark.range(0, 40_000, numPartitions=n_inputs).select(
        F.lit("a").alias("series"), F.lit(1).alias("x")
    )
    numbered = number_rows(duplicates, ["series"], ["x"], [])
    assert tuple(
        numbered.agg(F.min(ROW_ID), F.max(ROW_ID), F.count_distinct(ROW_ID)).first()
    ) == (1, 40_000, 40_000)
    ranges = spark.read.parquet(
        *[file for file in numbered.inputFiles() if "/ranges-" in file]
    )
    assert (
        ranges.groupBy("_metadata.file_name").count().agg(F.max("count")).first()[0]
        <= 15_000
    )


def test_range_partitions_are_independent_of_shuffle_row_order(spark):
    df = spark.range(0, 5000, numPartitions=1)
    for shuffled, n_blocks in [(False, 5), (True, 1)]:
        assert df.select(_input_block_id(shuffled)).distinct().count() == n_blocks


def test_range_count_scales_with_input_size_not_shuffle_partitions(spark):
    numbered = number_rows(spark.range(0, 40_000, numPartitions=100), [], ["id"], [])
    assert sum("/ranges-" in file for file in numbered.inputFiles()) >= 100


def test_incremental_alignment_pushes_down_filter_and_sorts_only_tails(
    spark, tmp_path, monkeypatch, plan_of
):
    readings = [
        row._replace(createdat=utc(2024, 1, 1))
        for row in reports([(float(k),) * 6 for k in range(100)])
    ]
    readings[-18] = readings[-18]._replace(createdat=utc(2024, 11, 1))
    data_dir = Fleet({"readings": readings}).write(tmp_path)
    materialize_calls = []

    def materialize_spy(df, label):
        materialize_calls.append((label, df.count(), plan_of(df)))
        return materialize(df, label)

    monkeypatch.setattr(small_data, "materialize", materialize_spy)
    monkeypatch.setattr("centrate.operators.alignment.materialize", materialize_spy)
    assert (
        alignment.align_incremental(spark, data_dir)
        .where("outcome = 'updated'")
        .count()
        == 3
    )
    tail_start_plan = next(
        plan for *_, plan in materialize_calls if "tail_start" in plan
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(createdat", tail_start_plan)
    assert [n_rows for label, n_rows, _ in materialize_calls if label == "tails"] == [3]


@pytest.mark.parametrize(
    "first_values", [first_values_by_topic, first_values_by_machine]
)
def test_first_values_are_aggregated_without_sort(
    spark, odd_dir, plan_of, first_values
):
    assert "Sort" not in plan_of(
        first_values(read_table(spark, odd_dir, "broker_messages"), ["a", "b"])
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch, plan_of, how):
    df = spark.range(0, 300, numPartitions=6).withColumn("key", F.least("id", F.lit(5)))
    lookup = spark.range(2, 9).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("found")
    )
    broadcast_join = join_lookup(df, lookup, ["key"], how)
    monkeypatch.setattr(small_data, "MAX_BROADCAST_BYTES", 10)
    shuffle_join = join_lookup(df, lookup, ["key"], how)
    assert "BroadcastHashJoin" in plan_of(
        broadcast_join
    ) and "Broadcast" not in plan_of(shuffle_join)
    assert_same_rows(broadcast_join, df.join(lookup, "key", how))
    assert_same_rows(shuffle_join, broadcast_join)


def test_incremental_alignment_matches_sql_with_broadcast_disabled(
    spark, odd_dir, monkeypatch, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(small_data, "MAX_BROADCAST_BYTES", -1)
    assert_matches_sql(
        alignment.align_incremental(spark, odd_dir),
        odd_dir,
        alignment_sql.UPDATED_MACHINE_ROWS,
    )


def test_batch_exceeding_slice_limit_is_still_joined_with_history(
    spark, settings, scattered_dir, monkeypatch
):
    settings({MAX_FILES_PER_BATCH: "1"})
    monkeypatch.setattr(ledger, "MAX_LISTED_SLICES", 1)
    result = serving.stream_network_predictions(spark, scattered_dir)
    assert_matches_sql(result, scattered_dir, serving_sql.SNAPSHOT_PREDICTIONS)


def test_sparse_pivot_of_wide_rows_matches_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("centrate.operators.alignment.MAX_DENSE_WIDTH", 2)
    assert_matches_sql(
        alignment.align_all_parameters(spark, odd_dir),
        odd_dir,
        alignment_sql.ROWS_OF_ALL_PARAMETERS,
    )
    assert_matches_sql(
        alignment.align_per_machine(spark, odd_dir), odd_dir, alignment_sql.MACHINE_ROWS
    )


def test_oversized_result_raises_instead_of_truncating(spark, odd_dir, settings):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    settings({"spark.sql.pivotMaxValues": "5"})
    with pytest.raises(ValueError, match="at most 5 parameter names"):
        count_by_parameter(read_archive(spark, odd_dir))


def test_constant_period_spans_time_slices_and_splits_on_brief_change(spark):
    timestamps = [
        utc(2024, 1, 1) + timedelta(seconds=second)
        for second in (0, 1, 2, *range(50, 4000, 50))
    ]
    rows = [
        ("m", timestamp, 2.0 if timestamp.second == 1 else 1.0)
        for timestamp in timestamps
    ]
    snapshots = create_local_dataframe(
        spark, rows, f"{MACHINE} string, {RECORDED_AT} timestamp, x double"
    )
    assert_same_rows(
        find_constant_periods(snapshots, ["x"], timedelta(seconds=60)),
        [
            ("m", timestamps[0], timestamps[0], 1.0, 1),
            ("m", timestamps[1], timestamps[1], 2.0, 1),
            ("m", timestamps[2], timestamps[-1], 1.0, len(timestamps) - 2),
        ],
    )


def test_parameter_filter_and_column_pruning_are_pushed_down(spark, odd_dir, plan_of):
    for job in (
        archive.select_parameters,
        states.steady_periods,
        alignment.align_last_known,
    ):
        plan = plan_of(job(spark, odd_dir))
        assert (
            "In(nome_parametro" in plan
            and "tipo_dato" not in plan
            and "EvalPython" not in plan
        )


def test_hot_codegen_methods_stay_below_jit_size_limit(
    spark, settings, small_dir, capsys
):
    settings({"spark.sql.adaptive.enabled": "false"})
    decoded = decode_payloads(read_table(spark, small_dir, "broker_messages"))
    repaired = repair_readings(decoded, read_table(spark, small_dir, "sensor_catalog"))
    for df in (decoded, repaired, scoring.evaluate_saved_models(spark, small_dir)):
        df.explain("codegen")
        assert (
            max(
                map(
                    int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
                )
            )
            < 8000
        )


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        scoring.largest_residuals(spark, odd_dir)
    )
