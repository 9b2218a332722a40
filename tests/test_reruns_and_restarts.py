"""Tests for persisted job output, idempotent reruns and crash recovery."""

import shutil
from datetime import timedelta
from functools import partial

import pytest

from centrate.config import ConfigError
from centrate.functions.names import tag
from centrate.plans import (
    alignment,
    alignment_sql,
    export,
    features,
    serving,
    serving_sql,
)
from centrate.plant import MACHINE_TOPIC, SETTINGS
from centrate.sources.broker import MAX_FILES_PER_BATCH, read_message_log_stream
from centrate.sources.tables import load_linear_model
from centrate.storage import table
from centrate.storage.table import load_table
from centrate.streaming.predictions import predict_first_values
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.fleet import (
    ALL_FEATURES,
    Fleet,
    Reading,
    csv_line,
    build_export_rows,
    payload,
    utc,
    write_table,
)


def test_wide_table_metadata_preserves_exact_parameter_names(
    spark, fleet, odd_dir, tmp_path
):
    alignment.align_all_parameters(spark, odd_dir, str(tmp_path))
    names = [
        field.metadata["parameter"]
        for field in load_table(spark, f"{tmp_path}/wide").schema
        if field.metadata
    ]
    assert names == sorted(
        {row.nome_parametro for row in fleet.tables["readings"]} - {None}
    )


def test_labelled_table_metadata_preserves_feature_order(spark, odd_dir, tmp_path):
    features.labelled_features(spark, odd_dir, str(tmp_path))
    stored_df = load_table(spark, f"{tmp_path}/labelled")
    assert stored_df.schema["features"].metadata == {
        "feature_names": sorted(ALL_FEATURES)
    }


def test_incremental_alignment_is_idempotent(spark, odd_dir, tmp_path):
    first_run_df = alignment.align_incremental(spark, odd_dir, str(tmp_path))
    rerun_df = alignment.align_incremental(spark, odd_dir, str(tmp_path))
    assert {row.outcome for row in first_run_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert {row.outcome for row in rerun_df.collect()} == {"unchanged"}
    assert_matches_sql(rerun_df.drop("outcome"), odd_dir, alignment_sql.MACHINE_ROWS)


def test_export_merge_is_idempotent(spark, fleet, odd_dir, tmp_path):
    first_run_df = export.csv_merge_archive(spark, odd_dir, str(tmp_path))
    rerun_df = export.csv_merge_archive(spark, odd_dir, str(tmp_path))
    assert {row.outcome for row in first_run_df.collect()} == {
        "inserted",
        "updated",
        "kept",
    }
    assert {row.outcome for row in rerun_df.collect()} == {"kept"}
    assert_same_rows(rerun_df.drop("outcome"), first_run_df.drop("outcome"))
    quarantined_df = load_table(spark, f"{tmp_path}/archive").where(
        "destination = 'quarantine'"
    )
    assert quarantined_df.count() == sum(
        row.id is None for row in fleet.tables["readings"]
    )


def test_small_export_writes_only_upserted_rows(spark, tmp_path):
    archive = [
        Reading(str(index), valore=1.0, updatedat=utc(2024, 1, 2))
        for index in range(500)
    ]
    update_day_by_id = {"1": 1, "2": 2, "3": 3, "new": 1}
    exported = [
        Reading(key, valore=2.0, updatedat=utc(2024, 1, day))
        for key, day in update_day_by_id.items()
    ]
    tables = {
        "readings": archive,
        "export_lines": build_export_rows({"a.csv": list(map(csv_line, exported))}),
    }
    assert (
        export.csv_merge_archive(
            spark, Fleet(tables).write(tmp_path / "data"), str(tmp_path)
        ).count()
        == 501
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/merged/v00000001/*").select("id"),
        [("3",), ("new",)],
    )


def test_replay_does_not_duplicate_messages_after_input_compaction(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(table, "COMPACT_EVERY", 2)
    result = serving.stream_predict_restart(
        spark, odd_dir, stops=[utc(2025, 7, 15), utc(2025, 8, 15)]
    )
    assert_matches_sql(result, odd_dir, serving_sql.FIRST_VALUE_PREDICTIONS)


def test_restarted_job_recovers_state_without_earlier_messages(
    spark, odd_dir, tmp_path
):
    model = load_linear_model(spark, odd_dir, "selected_raw")
    log_dir = tmp_path / "log"

    def restart_with_batch(batch_id: int, values: dict[str, float]) -> tuple:
        shutil.rmtree(log_dir, ignore_errors=True)
        log_dir.mkdir()
        payloads = [
            payload(Reading(valore=value, nome_parametro=name))
            for name, value in values.items()
        ]
        rows = [
            (batch_id * 10 + i, MACHINE_TOPIC, 0, 0, utc(2025, 1, 1), text)
            for i, text in enumerate(payloads)
        ]
        write_table("broker_messages", rows, log_dir / f"{batch_id}.parquet")
        job = predict_first_values(
            read_message_log_stream(spark, str(log_dir), MACHINE_TOPIC),
            model,
            str(tmp_path / "state"),
        )
        return tuple(job.catch_up().select(*SETTINGS[:2], "n_seen").first())

    assert restart_with_batch(0, {SETTINGS[0]: 1}) == (1, None, 1)
    assert restart_with_batch(1, {SETTINGS[1]: 2, SETTINGS[0]: 50}) == (1, 2, 2)
    assert restart_with_batch(2, {SETTINGS[0]: 99, SETTINGS[1]: 98}) == (1, 2, 2)


def test_each_first_value_update_is_written_exactly_once(
    spark, settings, fleet, tmp_path
):
    settings({MAX_FILES_PER_BATCH: "1"})
    data_dir = Fleet({"linear_models": fleet.tables["linear_models"]}).write(
        tmp_path / "data"
    )
    log_dir = tmp_path / "data" / "broker_messages.parquet"
    output_dir = str(tmp_path / "output")
    log_dir.mkdir()
    sorted_messages = sorted(
        fleet.tables["broker_messages"], key=lambda message: (message[4], message[0])
    )
    for batch_id, batch in enumerate(
        [sorted_messages[:15], sorted_messages[15:60], sorted_messages[60:]]
    ):
        write_table("broker_messages", batch, log_dir / f"{batch_id}.parquet")
        serving.stream_first_value_updates(spark, data_dir, output_dir)
    written_df = spark.read.parquet(f"{output_dir}/table/*/*").drop(
        "nome_parametro", "valore"
    )
    assert_matches_sql(written_df, data_dir, serving_sql.FIRST_VALUE_UPDATES)


def test_late_messages_are_routed_to_late_table(spark, odd_dir, tmp_path):
    serving.stream_minute_predictions(spark, odd_dir, str(tmp_path))
    delays = [
        row.received_at - row.data_registrazione
        for row in load_table(spark, f"{tmp_path}/late").collect()
    ]
    assert min(delays) == timedelta(minutes=10, microseconds=1)


def test_serves_model_with_different_feature_set(spark, odd_dir):
    scored_df = serving.stream_latest_predictions(
        spark, odd_dir, model_name="all_raw", stops=()
    )
    model = load_linear_model(spark, odd_dir, "all_raw")
    row = scored_df.where("id_macchina = 'm1'").first()
    terms = [
        row[tag(name)] * coefficient
        for name, coefficient in zip(model.features, model.coefficients)
    ]
    assert row.prediction == pytest.approx(model.intercept + sum(terms))


def test_replayed_live_job_prints_prediction_from_messages_since_subscription(
    spark, fleet, odd_dir, tmp_path, capsys
):
    messages = [
        message
        for message in fleet.tables["broker_messages"]
        if message[4] >= serving.REPLAYED_SUBSCRIPTION
    ]
    (expected,) = run_sql(
        fleet.having(broker_messages=messages).write(tmp_path),
        serving_sql.FIRST_SETTINGS_PREDICTION,
    )[1]
    assert_same_rows(
        serving.stream_live_console(spark, odd_dir).select(*SETTINGS, "prediction"),
        [expected],
    )
    assert SETTINGS[0] in capsys.readouterr().out


def test_serves_named_config_and_rejects_invalid_configs(spark, odd_dir):
    serve = partial(serving.serve_named_config, spark, odd_dir)
    assert serve("retired", "selected_scaled").catch_up().first().n_seen == 5
    error_cases = [
        (["missing"], "no serving"),
        (["retired"], "unknown_model"),
        (["plain", "all_raw"], "mismatch"),
    ]
    for args, error_pattern in error_cases:
        with pytest.raises(ConfigError, match=error_pattern):
            serve(*args)
