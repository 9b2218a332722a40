"""Tests for reading CSV files and decoding payloads. The malformed lines and payloads are synthetic."""

import gzip
import json
import math

import pytest
from pyspark.sql import functions as F

from centrate.config import ConfigError
from centrate.functions.parsing import parse_instant, parse_number
from centrate.models.store import UnknownModelError
from centrate.operators.small_data import create_local_dataframe
from centrate.plans import export, monitoring, scoring, serving
from centrate.schema import MESSAGE_SCHEMA, PARAMETER, READING_ID, RECORDED_AT, VALUE
from centrate.sources.broker import from_kafka_records
from centrate.sources.csv_lines import restore_lines
from centrate.sources.export import (
    HEADER,
    parse_lines,
    read_by_header,
    read_export,
    restore_readings,
)
from centrate.sources.payloads import (
    WELL_FORMED,
    decode_parameters,
    decode_payloads,
    repair_readings,
)
from centrate.sources.tables import open_export, open_export_lines, read_table
from centrate.storage import files
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.fleet import SITE_FILES, Fleet, build_export_rows, utc


def make_payload_df(spark, payloads):
    return create_local_dataframe(
        spark, [(payload,) for payload in payloads], "payload binary"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parse_number,
            {"-7": -7.0, "+.5": 0.5, "2.": 2.0, "1E-2": 0.01, "NaN": math.nan},
            ["", ".", "1d", "0x10", " 1", "1\n", "1,5", "nan", "Infinity", "٣"],
        ),
        (
            parse_instant,
            {
                "2025-03-04T05:06:07.890+01:00": utc(2025, 3, 4, 4, 6, 7, 890_000),
                "2024-02-29T05:06Z": utc(2024, 2, 29, 5, 6),
                "1969-12-31T23:59:59-0030": utc(1970, 1, 1, 0, 29, 59),
            },
            [
                "2025-02-29T00:00:00Z",
                "2025-03-04T25:00:00Z",
                "2025-03-04T05:06:07",
                "2025-03-04",
                "2025",
                "now",
            ],
        ),
    ],
    ids=["numbers", "instants"],
)
def test_parsers_accept_only_strict_formats(
    spark, settings, ansi, parse, readable, unreadable
):
    settings({"spark.sql.ansi.enabled": ansi})
    expected = readable | dict.fromkeys(unreadable)
    df = create_local_dataframe(spark, [(text,) for text in expected], "text string")
    assert_same_rows(df.select("text", parse(F.col("text"))), expected.items())


def test_csv_directory_load_quarantines_malformed_lines_verbatim(spark, tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    malformed = ['"b",m,"1,5",,,,p,', 'c,"cut, short']
    (export_dir / "one day.csv").write_bytes(
        "\r\n".join(["﻿" + HEADER, 'a,m,1.5,,,,"à, ""x""",', *malformed]).encode()
    )
    (export_dir / "two+1%.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n\n{HEADER}\n".encode())
    )
    for _ in range(2):
        loaded = export.csv_load_readings(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert_same_rows(
        loaded.select("file_name", "status", READING_ID, VALUE, PARAMETER),
        [
            ("one day.csv", "ok", "a", 1.5, 'à, "x"'),
            ("one day.csv", "bad_value", "b", None, "p"),
            ("one day.csv", "bad_shape", None, None, None),
            ("two+1%.csv.gz", "bad_value", "id", None, PARAMETER),
        ],
    )
    quarantine = spark.read.parquet(
        *[file for file in loaded.inputFiles() if "destination=quarantine" in file]
    )
    assert_same_rows(
        quarantine.select("line_text"), [(line,) for line in (*malformed, HEADER)]
    )


def test_read_export_supports_custom_encoding(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(f"{HEADER}\n,,,,,,umidità,\n".encode("latin-1"))
    assert (
        read_export(spark, str(tmp_path), "ISO-8859-1").first()[PARAMETER] == "umidità"
    )


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "sites").mkdir()
    for file_name, lines in SITE_FILES.items():
        (tmp_path / "sites" / file_name).write_text("\n".join(lines), encoding="utf-8")
    loaded = export.csv_read_by_header(spark, str(tmp_path))
    assert_same_rows(
        loaded.select("file_name", "status", READING_ID, PARAMETER, VALUE, RECORDED_AT),
        [
            ("città 1.csv", "ok", None, 'p, "q"', 1.5, utc(2025, 10, 4, 5, 6, 7)),
            (
                "città 1.csv",
                "bad_value",
                None,
                "p",
                None,
                utc(2025, 10, 4, 4, 6, 7, 250_000),
            ),
            ("città 1.csv", "bad_value", None, None, None, None),
            ("città 1.csv", "bad_shape", None, None, None, None),
            ("other order.csv", "bad_value", " r ", "p", math.nan, None),
            *[
                (f"{name}.csv", "bad_header", None, None, None, None)
                for name in ("twice", "padded", "semicolons")
            ],
        ],
    )


def test_read_by_header_supports_epoch_units_and_requires_valid_header(spark, tmp_path):
    lines = ["1.5,x,a,1970-01-01 00:00:01Z", "n/d,x,b,2000", "4,x,c,never", "5,x,d"]
    (tmp_path / "other.csv").write_text(
        "\n".join(["VALORE,site.name,nome_parametro,data_registrazione", *lines])
    )
    expected_by_unit = {
        None: None,
        "seconds": utc(1970, 1, 1, 0, 33, 20),
        "milliseconds": utc(1970, 1, 1, 0, 0, 2),
    }
    for unit, timestamp in expected_by_unit.items():
        assert_same_rows(
            read_by_header(spark, str(tmp_path), epoch_unit=unit).select(
                PARAMETER, VALUE, RECORDED_AT, READING_ID
            ),
            [
                ("a", 1.5, utc(1970, 1, 1, 0, 0, 1), None),
                ("b", None, timestamp, None),
                ("c", 4.0, None, None),
            ],
        )
    (tmp_path / "other.csv").write_text("valore,nome_parametro\n1,a")
    with pytest.raises(ConfigError, match=RECORDED_AT):
        read_by_header(spark, str(tmp_path))


def test_long_file_names_and_special_characters_do_not_corrupt_lines(spark, tmp_path):
    file_name = "выгрузка_показаний_центрифуги_2025.csv"
    ids = [
        "x\uffffy",
        "clean",
        "\ufffe",
        "\ufdd0",
        "\ufdd1",
        "a\x00b",
        "\x1f",
        "#",
        "last",
    ]
    lines = [f"{reading_id},m,1,,,,p," for reading_id in ids]
    table_dir = Fleet({"export_lines": build_export_rows({file_name: lines})}).write(
        tmp_path / "table"
    )
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / file_name).write_text(
        "\n".join([HEADER, *lines]), encoding="utf-8"
    )
    for data_dir in (table_dir, str(tmp_path)):
        loaded = export.csv_load_readings(spark, data_dir).select(
            "file_name", "status", READING_ID
        )
        assert_same_rows(loaded, [(file_name, "ok", reading_id) for reading_id in ids])
        with open_export(spark, data_dir) as readings:
            assert_same_rows(readings.select(READING_ID), loaded.select(READING_ID))


def test_large_file_is_restored_as_part_files_without_data_loss(
    spark, odd_dir, tmp_path, settings
):
    settings({"spark.sql.files.maxRecordsPerFile": "400"})
    export_lines = read_table(spark, odd_dir, "export_lines")
    restored = restore_lines(export_lines, str(tmp_path / "files")).drop("file")
    assert_same_rows(
        restored,
        export_lines.where("line_no > 1 AND line_text != ''").select(
            "file_name", "line_text"
        ),
    )
    parts = [
        path.read_text(encoding="utf-8").splitlines()
        for path in tmp_path.rglob("part-*")
    ]
    assert len(parts) > 1 and all(
        lines[0] == "file,line" and len(lines) <= 401 for lines in parts
    )
    assert not any(path.is_dir() for path in (tmp_path / "files").iterdir())


def test_restore_preserves_whitespace_and_csv_special_characters(spark, tmp_path):
    lines = [
        " ",
        "\t ",
        "#a,m,1,,,,p,",
        ' a ,"m",1,,,,"p, ""q""", ',
        "\\,m,1,,,,\\,\\",
        '"',
    ]
    rows = build_export_rows({"": lines, "_hidden": lines[:1]})
    export_lines = create_local_dataframe(
        spark, rows, "line_id bigint, file_name string, line_no int, line_text string"
    )
    restored = restore_lines(export_lines, str(tmp_path / "lines")).drop("file")
    assert_same_rows(restored, [("_hidden", " "), *(("", line) for line in lines)])
    readings = restore_readings(export_lines, str(tmp_path / "readings"))
    assert_same_rows(
        readings.select(READING_ID, PARAMETER),
        [("#a", "p"), (" a ", 'p, "q"'), ("\\", "\\")],
    )


def test_malformed_lines_are_dropped_regardless_of_column_pruning(spark, odd_dir):
    with open_export(spark, odd_dir) as readings, open_export_lines(
        spark, odd_dir
    ) as lines:
        expected = parse_lines(lines).where("status != 'bad_shape'")
        for columns in (readings.columns, [READING_ID]):
            assert_same_rows(readings.select(*columns), expected.select(*columns))
        assert readings.count() == expected.count()
        restored_files = readings.inputFiles()
    assert restored_files and not any(
        files.exists(spark, path) for path in restored_files
    )


def test_payload_fields_are_decoded_independently(spark):
    expected = [
        (
            b'{"id":"a","valore":"0","data_registrazione":60}',
            True,
            "a",
            None,
            utc(1970, 1, 1, 0, 1),
        ),
        (
            b'{"valore":1e2,"data_registrazione":"soon","id":"\\u00e0"}',
            True,
            "à",
            100.0,
            None,
        ),
        (
            b' {"valore" : "NaN", "x":{"id":"inner"}, "ID":"other"}\n',
            True,
            None,
            math.nan,
            None,
        ),
        (
            b'{"valore":true,"data_registrazione":99999999999999999999}',
            True,
            None,
            None,
            None,
        ),
        (
            b'{"id":"7","valore":7,"x":{"valore":"7"},"data_registrazione":"7"}',
            True,
            "7",
            7.0,
            None,
        ),
        (
            b'{"valore":"\\u0037","data_registrazione":7}',
            True,
            None,
            None,
            utc(1970, 1, 1, 0, 0, 7),
        ),
        (b'{"id":"d","valore":0,"extra":{"k":"0","k":"1"}}', True, "d", 0.0, None),
        (b'{"id":"d","valore":"0","extra":{"k":0,"k":1}}', True, "d", None, None),
        (b'{"valore":1e400}', True, None, math.inf, None),
        (b'{"valore":-1e400}', True, None, -math.inf, None),
        (b'{"valore":"Infinity"}', True, None, None, None),
        (
            b'{"id":"x","valore":1},{"id":"end of payload"}]junk',
            False,
            None,
            None,
            None,
        ),
        (b'{"id":"a"} {"id":"b"}', False, None, None, None),
        (b'{"id":"a","valore":NaN}', False, None, None, None),
        (b'{"id":"a",}', False, None, None, None),
        (b'{"id":"a","x":' + b"[" * 5000, False, None, None, None),
    ]
    decoded = decode_payloads(make_payload_df(spark, [row[0] for row in expected]))
    assert_same_rows(
        decoded.select("payload", WELL_FORMED, READING_ID, VALUE, RECORDED_AT), expected
    )


def test_quoted_numbers_are_parsed_only_in_lenient_mode(spark):
    payloads = make_payload_df(
        spark,
        [b'{"valore":"0"}', b'{"valore":1}', b'{"valore":"n/d"}', b'{"valore":"NaN"}'],
    )
    assert_same_rows(
        decode_payloads(payloads).select(VALUE), [(None,), (1.0,), (None,), (math.nan,)]
    )
    assert_same_rows(
        decode_payloads(payloads, lenient_numbers=True).select(VALUE),
        [(0.0,), (1.0,), (None,), (math.nan,)],
    )


def test_filters_on_decoded_fields_do_not_reparse_json(spark, odd_dir, capsys):
    messages = read_table(spark, odd_dir, "broker_messages")
    decode_parameters(messages, ["a", "b"]).dropna(subset=[VALUE, RECORDED_AT]).explain(
        "formatted"
    )
    assert capsys.readouterr().out.count("from_json(ArrayType") == 1


def test_ambiguous_name_resolves_to_lexicographically_smallest_catalog_entry(spark):
    catalog = create_local_dataframe(
        spark, [("umidità",), ("Umidita",)], f"{PARAMETER} string"
    )
    decoded = decode_payloads(
        make_payload_df(
            spark, ['{"nome_parametro":" UMIDITÀ ","valore":"1e1"}'.encode()]
        )
    )
    assert collect_tuples(
        repair_readings(decoded, catalog).select(PARAMETER, VALUE, "status")
    ) == [("Umidita", 10, "repaired")]


def test_only_quoted_json_numbers_are_repaired(spark):
    expected = {
        "-0.5E1": -5.0,
        "0": 0.0,
        **dict.fromkeys(["+1", ".5", "5.", "007", " 1", "1e999", "NaN"]),
    }
    payloads = [
        json.dumps({"id": text, "valore": text, "nome_parametro": "p"}).encode()
        for text in expected
    ]
    catalog = create_local_dataframe(spark, [("p",)], f"{PARAMETER} string")
    repaired = repair_readings(
        decode_payloads(make_payload_df(spark, payloads)), catalog
    )
    assert_same_rows(repaired.select(READING_ID, VALUE), expected.items())


def test_kafka_records_convert_to_messages_in_offset_order(spark):
    records = create_local_dataframe(
        spark,
        [
            (None, b"{}", "t", partition, offset, utc(2025, 1, 1))
            for partition, offset in [(0, 8), (1, 7), (0, 7)]
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    messages = from_kafka_records(records)
    assert messages.dtypes == create_local_dataframe(spark, [], MESSAGE_SCHEMA).dtypes
    assert collect_tuples(
        messages.orderBy("message_id").select("partition_no", "offset_no")
    ) == [(0, 7), (1, 7), (0, 8)]


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_aligned_rows,
        scoring.score_network,
        serving.stream_predict_selected,
        serving.stream_predict_all,
        monitoring.stream_turbidity_alarms,
    ],
)
def test_unknown_model_raises_before_writing_output(spark, odd_dir, tmp_path, job):
    with pytest.raises(UnknownModelError):
        job(spark, odd_dir, str(tmp_path), model_name="retired")
    assert not list(tmp_path.iterdir())
