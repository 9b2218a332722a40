"""A small fleet dataset with every kind of edge-case row. All data, including the corrupted text, is synthetic."""

import csv
import io
import json
import math
import random
import unicodedata
from collections import namedtuple
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from centrate.plant import MACHINE_TOPIC, OPERATING_STATE, SETTINGS, TURBIDITY
from centrate.schema import READING_COLUMNS, WIRE_FIELDS

Reading = namedtuple("Reading", READING_COLUMNS, defaults=[None] * len(READING_COLUMNS))

PRESSURE = "PV03_Pressione"
LATITUDE = "PV32_Latitudine"
SIGNAL = "gw.signal `raw` (dBm)"
CATALOG = (*OPERATING_STATE, PRESSURE, LATITUDE, SIGNAL)
ALL_FEATURES = tuple(name for name in CATALOG if name != TURBIDITY)
MACHINES = ("m1", "m2", "M2", "macchina-è", "")

_SETTING_RANGES = dict(
    zip(SETTINGS, [(1600, 3000), (3050, 3300), (1.1, 1.6), (0, 7), (0.7, 1)])
)
_INVALID_PARAMETER_NAMES = (
    None,
    "",
    TURBIDITY.lower(),
    f" {SETTINGS[0]} ",
    unicodedata.normalize("NFD", TURBIDITY),
    TURBIDITY.replace("à", "a"),
    "../" + "x" * 300,
    "row_id",
)

SITE_FILES = {
    "città 1.csv": [
        '\ufeff"VALORE","a,b",,Nome_Parametro,data_registrazione,note,note',
        '1.5,x,,"p, ""q""",2025-10-04 05:06:07,,',
        "",
        '"1,35",x,,p,2025-10-04T05:06:07.25+01:00,,',
        '"","","","","04/10/2025 05:06:07","",""',
        "2,x,,p,2025-10-04 05:06:07,",
    ],
    "other order.csv": [
        "data_registrazione,id,nome_parametro,valore",
        "2025-02-30 00:00:00, r ,p,NaN",
    ],
    "twice.csv": ["valore,Valore,nome_parametro,data_registrazione", "1,2,p,"],
    "padded.csv": ["valore, nome_parametro,data_registrazione", "1,p,"],
    "semicolons.csv": ["valore;nome_parametro;data_registrazione", "1;p;"],
    "header only.csv": ["valore,nome_parametro,data_registrazione"],
}

_TEXT = pa.string()
_REAL = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_REALS = pa.list_(_REAL)
_SCALER_FIELDS = {
    "model_name": _TEXT,
    "feature_names": pa.list_(_TEXT),
    "means": _REALS,
    "stddevs": _REALS,
}
_SPLIT = pa.struct(
    {"sample": _REAL, "train": _REAL, "test": _REAL, "random_state": pa.int64()}
)
SCHEMAS = {
    "readings": dict(
        zip(READING_COLUMNS, [_TEXT, _TEXT, _REAL, _TIME, _TIME, _TIME, _TEXT, _TEXT])
    ),
    "export_lines": {
        "line_id": pa.int64(),
        "file_name": _TEXT,
        "line_no": pa.int32(),
        "line_text": _TEXT,
    },
    "site_lines": {
        "line_id": pa.int64(),
        "file_name": _TEXT,
        "line_no": pa.int32(),
        "line_text": _TEXT,
    },
    "broker_messages": {
        "message_id": pa.int64(),
        "topic": _TEXT,
        "partition_no": pa.int32(),
        "offset_no": pa.int64(),
        "received_at": _TIME,
        "payload": pa.binary(),
    },
    "machine_models": {
        "model_id": pa.int64(),
        "id_macchina": _TEXT,
        "saved_at": _TIME,
        "feature_names": pa.list_(_TEXT),
        "coefficients": _REALS,
        "intercept": _REAL,
    },
    "linear_models": {**_SCALER_FIELDS, "coefficients": _REALS, "intercept": _REAL},
    "network_models": {
        **_SCALER_FIELDS,
        "w1": pa.list_(_REALS),
        "b1": _REALS,
        "w2": pa.list_(_REALS),
        "b2": _REALS,
        "w3": _REALS,
        "b3": _REAL,
    },
    "sensor_catalog": {
        "nome_parametro": _TEXT,
        "unit": _TEXT,
        "low_limit": _REAL,
        "high_limit": _REAL,
    },
    "train_configs": {
        "config_name": _TEXT,
        "training_type": _TEXT,
        "logging": pa.bool_(),
        "full_dataset": pa.bool_(),
        "params": pa.list_(_TEXT),
        "dataset_partitioning": _SPLIT,
        "prediction_feature": _TEXT,
        "feature_scaling": pa.bool_(),
        "model_name": _TEXT,
    },
    "stream_configs": {
        "config_name": _TEXT,
        "topic": _TEXT,
        "params": pa.list_(_TEXT),
        "model_name": _TEXT,
    },
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def write_table(name: str, rows: list[tuple], path: Path) -> None:
    schema = pa.schema(SCHEMAS[name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


@dataclass(frozen=True)
class Fleet:
    """An in-memory test dataset, with rows keyed by table name."""

    tables: dict[str, list[tuple]]

    def having(self, **tables: list[tuple]) -> "Fleet":
        return Fleet({**self.tables, **tables})

    def write(self, data_dir: Path) -> str:
        data_dir.mkdir(exist_ok=True)
        for name, rows in self.tables.items():
            write_table(name, rows, data_dir / f"{name}.parquet")
        return str(data_dir)


class MessageLog:
    """A file-backed broker log that appends one Parquet file per delivered batch."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self._folder = Path(data_dir, "broker_messages.parquet")
        self._folder.mkdir()

    def deliver(
        self,
        readings: list[Reading],
        first_id: int | None = None,
        received_at=utc(2025, 1, 1),
    ) -> None:
        file_index = len(list(self._folder.iterdir()))
        messages = enumerate(
            map(payload, readings), start=first_id or 1000 * file_index
        )
        rows = [
            (message_id, MACHINE_TOPIC, 0, message_id, received_at, body)
            for message_id, body in messages
        ]
        # Write, then rename atomically, so a running streaming job never reads a partial file.
        write_table("broker_messages", rows, self._folder / "_next")
        (self._folder / "_next").rename(self._folder / f"{file_index}.parquet")


def payload(reading: Reading, **overrides) -> bytes:
    fields = dict(zip(WIRE_FIELDS, reading)) | overrides
    return json.dumps(fields, default=datetime.isoformat, ensure_ascii=False).encode()


def csv_line(reading: Reading, quoting: int = csv.QUOTE_MINIMAL) -> str:
    def format_field(value) -> str:
        if isinstance(value, datetime):
            return value.isoformat()
        return "" if value is None else "NaN" if value != value else str(value)

    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        map(format_field, reading)
    )
    return buffer.getvalue()


def build_line_rows(lines_by_file: dict[str, list[str]]) -> list[tuple]:
    """Build a (line_id, file_name, line_no, line_text) row for each line of each file."""
    numbered_lines = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered_lines)]


def build_export_rows(lines_by_file: dict[str, list[str]]) -> list[tuple]:
    """Build ``export_lines`` rows, prepending a header to each file."""
    return build_line_rows(
        {name: [",".join(WIRE_FIELDS), *lines] for name, lines in lines_by_file.items()}
    )


def reports(
    states: list[tuple], machine: str = "m1", start: datetime = utc(2024, 1, 1)
) -> list[Reading]:
    """Build valid readings for a machine that reports the given operating states at four-second intervals."""
    return [
        Reading(
            f"{machine}/{step}/{name}",
            machine,
            value,
            start + timedelta(seconds=4 * step),
            None,
            None,
            name,
        )
        for step, state in enumerate(states)
        for name, value in zip(OPERATING_STATE, state)
    ]


def build_fleet(seed: int = 1) -> Fleet:
    rng = random.Random(seed)
    archive = _corrupt_readings(
        _runs(
            rng, [utc(1970, 1, 1), *(utc(2024, month, 1) for month in (3, 9, 10, 11))]
        ),
        rng,
    )
    archive += [
        archive[0]._replace(nome_parametro=name, valore=1.0)
        for name in _INVALID_PARAMETER_NAMES
    ]
    exported = _corrupt_readings(
        _runs(rng, [utc(2025, month, 1) for month in (2, 3, 4)]), rng
    )
    streamed = _corrupt_readings(
        _runs(rng, [utc(2025, month, 1) for month in (7, 8, 9)]), rng
    )
    tables = {
        "readings": archive,
        "export_lines": _build_export(exported, archive, rng),
        "site_lines": build_line_rows(SITE_FILES),
        "broker_messages": _build_messages(streamed, rng),
        "machine_models": _build_machine_models(archive, rng),
        "sensor_catalog": [
            (name, None, *_SETTING_RANGES.get(name, (0, 8))) for name in CATALOG
        ],
        **_build_fleet_models(np.random.default_rng(seed)),
        **_build_configs(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return Fleet(tables)


def _runs(rng: random.Random, midnights: list[datetime]) -> list[Reading]:
    """Generate a run per machine spanning each midnight, with timestamp ties and gaps at and just over the limits."""
    readings = []
    for midnight in midnights:
        for machine in MACHINES:
            event_time = midnight - timedelta(seconds=rng.choice([4, 60, 100]))
            values = _random_state(rng)
            for _ in range(24):
                if rng.random() < 0.2:
                    values = _random_state(rng)
                for name, value in values.items():
                    stored_at = event_time + rng.choice(
                        [timedelta(seconds=1)] * 30 + [timedelta(days=70)]
                    )
                    reading_id = f"{event_time.timestamp()}/{machine}/{name}"
                    readings.append(
                        Reading(
                            reading_id,
                            machine,
                            value,
                            event_time,
                            stored_at,
                            stored_at,
                            name,
                            "number",
                        )
                    )
                event_time += timedelta(
                    seconds=rng.choice([4] * 12 + [10, 10.000001, 60, 60.000001])
                )
    return readings


def _constant_state(value: float | None) -> dict[str, float | None]:
    return {**dict.fromkeys(CATALOG, value), LATITUDE: 0.1}


def _random_state(rng: random.Random) -> dict[str, float]:
    if rng.random() < 0.15:
        return _constant_state(0.0)
    values = {name: rng.uniform(*limits) for name, limits in _SETTING_RANGES.items()}
    turbidity = (
        abs(values[SETTINGS[3]] - 3) * values[SETTINGS[2]]
        + values[SETTINGS[0]] / 700
        + rng.random() / 5
    )
    return {
        **values,
        TURBIDITY: turbidity,
        PRESSURE: rng.uniform(0, 8),
        LATITUDE: 0.1,
        SIGNAL: rng.random(),
    }


def _corrupt_readings(readings: list[Reading], rng: random.Random) -> list[Reading]:
    """Inject invalid values, null keys, duplicates and corrections. Lost readings misalign the parameter series."""
    faults = [
        {"valore": value}
        for value in (None, math.nan, math.inf, -math.inf, -999.0, -0.0)
    ]
    faults += [{name: None} for name in READING_COLUMNS] + [
        {"tipo_dato": 'said "no", twice \\'}
    ]
    corrupted = [Reading(), Reading(), Reading(tipo_dato=""), Reading(valore=math.nan)]
    for reading in readings:
        corrupted.append(
            reading._replace(**rng.choice(faults)) if rng.random() < 0.02 else reading
        )
    corrupted += rng.sample(readings, 6)
    for reading in rng.sample(readings, 6):
        corrupted.append(
            reading._replace(
                valore=reading.valore + 1,
                updatedat=reading.updatedat + timedelta(days=1),
            )
        )
    # Simulate a gateway that repeatedly sends the same invalid readings without timestamps.
    for state in map(_constant_state, (None, math.nan, 2.0)):
        corrupted += [
            Reading("stuck", "m1", value, nome_parametro=name)
            for name, value in state.items()
        ] * 20
    return corrupted


def _build_export(
    readings: list[Reading], archive: list[Reading], rng: random.Random
) -> list[tuple]:
    for reading in rng.sample(
        [row for row in archive if row.updatedat and row.nome_parametro in CATALOG], 12
    ):
        updated_at = reading.updatedat + timedelta(days=rng.choice([-1, 0, 1]))
        readings = [
            *readings,
            reading._replace(
                valore=5.5, updatedat=updated_at, data_registrazione=utc(2025, 5, 1)
            ),
        ]
    lines = [
        csv_line(reading, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for reading in readings
    ]
    lines += [
        "",
        "cut",
        "#not,a,comment",
        ",,,,,,",
        ",,,,,,,",
        ",,,,,,,,",
        '"","",,,,,,""',
        ",".join(WIRE_FIELDS)[:40],
    ]
    lines += [
        f"v,m1,{value},,,,, padded "
        for value in ('"1,35"', "n/d", "1d", " 1", "+.5E-3", "7.", "Infinity")
    ]
    lines += [
        f"t,m1,1,{timestamp},,,,"
        for timestamp in (
            "2025-02-30T00:00:00Z",
            "2025-03-04",
            "2025-03-04T05:06:07",
            "2025-03-04T05:06:07.89+01:00",
        )
    ]
    rng.shuffle(lines)
    files = {
        "a.csv": lines[:900],
        "città 100%/b=1.csv": lines[900:1000],
        "007": lines[1000:],
        "header only.csv": [],
    }
    return build_export_rows({**files, "numbers.csv": ["1,-2,3.5,,,,,NaN"]})


def _build_messages(readings: list[Reading], rng: random.Random) -> list[tuple]:
    def encode(reading: Reading) -> bytes:
        event_time = reading.data_registrazione or utc(2025, 7, 1)
        variants = [
            {
                "valore": rng.choice(
                    [
                        str(reading.valore),
                        "0",
                        True,
                        "n/d",
                        "1,5",
                        "Infinity",
                        [1],
                        {"a": 1},
                    ]
                )
            },
            {"nome_parametro": rng.choice(_INVALID_PARAMETER_NAMES)},
            {
                "data_registrazione": rng.choice(
                    [int(event_time.timestamp()), "no clock", "1750000000", 1.5]
                )
            },
            {"data_registrazione": event_time.astimezone(timezone(timedelta(hours=2)))},
            {"nested": {"valore": -1, "nome_parametro": SETTINGS[0]}, "VALORE": 3},
        ]
        overrides = (
            {}
            if reading.valore is None or math.isfinite(reading.valore)
            else {"valore": "NaN"}
        )
        body = payload(
            reading, **overrides | (rng.choice(variants) if rng.random() < 0.1 else {})
        )
        return body.replace(b"PV", b"\\u0050V") if rng.random() < 0.1 else body

    delays = [timedelta(seconds=1)] * 20 + [
        timedelta(seconds=s) for s in (-3600, 600, 600.000001, 3_500_000)
    ]
    messages = [
        (reading.data_registrazione or utc(2025, 8, 15), encode(reading))
        for reading in readings
    ]
    messages += rng.sample(messages, 200)
    valid = payload(readings[10])
    malformed = [
        None,
        b"",
        b"\xff\xfe",
        b"42",
        b"null",
        b"[]",
        b"{}",
        b"[" + valid + b"]",
        valid[:50],
        valid + b" x",
    ]
    malformed += [
        valid + b"]",
        valid + b"," + valid,
        valid.replace(b'"', b"'"),
        valid.replace(b"number", b"\xff"),
    ]
    messages += [(utc(2025, 8, 2), body) for body in malformed]
    messages += [
        (
            utc(2025, 9, 2),
            payload(Reading("r", "silent", None, nome_parametro=SETTINGS[0])),
        )
    ]
    messages += [
        (
            utc(2025, 9, 2),
            payload(
                Reading("r", "lonely", 1.0, utc(2025, 9, 2), nome_parametro=SETTINGS[1])
            ),
        )
    ]
    rng.shuffle(messages)
    return [
        (
            index,
            "bench" if index % 23 == 0 else MACHINE_TOPIC,
            index % 3,
            index,
            sent_at + rng.choice(delays),
            body,
        )
        for index, (sent_at, body) in enumerate(messages)
    ]


def _build_machine_models(archive: list[Reading], rng: random.Random) -> list[tuple]:
    """Build models saved long before and during the runs, some with tied timestamps. One machine has no model."""
    candidates = [row for row in archive if row.data_registrazione and row.id_macchina]
    versions = [
        (row.id_macchina, row.data_registrazione) for row in rng.sample(candidates, 8)
    ] * 2
    versions += [(MACHINES[0], utc(2023, 9, 1)), ("retired", utc(2024, 6, 1))]
    features = [
        rng.sample([*ALL_FEATURES, "unheard of"], rng.randint(1, 4)) for _ in versions
    ]
    return [
        (model_id, *version, names, [rng.uniform(-1, 1) for _ in names], rng.random())
        for model_id, (version, names) in enumerate(zip(versions, features))
    ]


def _build_fleet_models(rng: np.random.Generator) -> dict[str, list[tuple]]:
    def build_scaler(name: str, features: tuple[str, ...]) -> tuple:
        if name.endswith("_raw"):
            return name, features, [0.0] * len(features), [1.0] * len(features)
        limits = np.array(
            [_SETTING_RANGES.get(feature, (0, 8)) for feature in features]
        )
        return (
            name,
            features,
            limits.mean(axis=1),
            [0.0, *np.ptp(limits, axis=1)[1:] / 3],
        )

    def init_weights(*shapes: tuple[int, ...]) -> list:
        return [np.array(rng.normal(0, 0.3, shape)).tolist() for shape in shapes]

    linear_features = {
        "selected_raw": SETTINGS[::-1],
        "selected_scaled": SETTINGS,
        "all_raw": ALL_FEATURES,
    }
    linear_features |= {
        "all_scaled": ALL_FEATURES[::-1],
        "useless_raw": (PRESSURE, "unheard of"),
    }
    return {
        "linear_models": [
            (*build_scaler(name, names), *init_weights((len(names),), ()))
            for name, names in linear_features.items()
        ],
        "network_models": [
            (
                *build_scaler(name, names),
                *init_weights((len(names), 128), (128,), (128, 64), (64,), (64,), ()),
            )
            for name, names in {
                "selected_net": SETTINGS,
                "all_net": ALL_FEATURES,
            }.items()
        ],
    }


def _build_configs() -> dict[str, list[tuple]]:
    default_split = (1.0, 0.8, 0.2, 42)
    minimal_params = (SETTINGS[0], TURBIDITY)
    return {
        "train_configs": [
            (
                "plain",
                "lr",
                True,
                False,
                OPERATING_STATE,
                default_split,
                TURBIDITY,
                True,
                "turbidity",
            ),
            (
                "same output",
                "lr",
                False,
                False,
                minimal_params,
                default_split,
                TURBIDITY,
                True,
                "turbidity",
            ),
            (
                "pressure",
                "lr",
                None,
                True,
                SETTINGS[:2],
                (1.0, 3.0, 1.0, None),
                PRESSURE,
                None,
                "../pressure",
            ),
            (
                "tiny sample",
                "nn",
                False,
                True,
                None,
                (0.001, 0.8, 0.2, -7),
                TURBIDITY,
                False,
                "tiny",
            ),
            (
                "label only",
                "lr",
                False,
                False,
                (TURBIDITY,),
                default_split,
                TURBIDITY,
                True,
                "mean",
            ),
            ("forest", "LR", True, False, minimal_params, None, TURBIDITY, True, None),
            ("nameless", "lr", True, False, minimal_params, None, TURBIDITY, True, ""),
            (
                "percent",
                "nn",
                True,
                False,
                minimal_params,
                (50.0, 0.8, 0.2, 1),
                None,
                True,
                "refused",
            ),
            (
                "no test",
                "nn",
                True,
                False,
                minimal_params,
                (1.0, 0.8, 0.0, 1),
                TURBIDITY,
                True,
                "refused",
            ),
            ("unfinished", "lr", None, None, None, None, None, None, "refused"),
            (
                "label not kept",
                "lr",
                True,
                False,
                SETTINGS,
                default_split,
                TURBIDITY,
                True,
                "refused",
            ),
            (
                "null feature",
                "lr",
                True,
                True,
                (None,),
                default_split,
                TURBIDITY,
                True,
                "refused",
            ),
        ],
        "stream_configs": [
            ("plain", MACHINE_TOPIC, SETTINGS, "selected_raw"),
            ("bench", "bench", ALL_FEATURES, "all_scaled"),
            ("never complete", MACHINE_TOPIC, ("unheard of", PRESSURE), "useless_raw"),
            ("quiet", "unused", SETTINGS, "selected_scaled"),
            ("blank topic", "", SETTINGS, None),
            ("retired", MACHINE_TOPIC, SETTINGS, "selected_net"),
            (
                "repeated feature",
                MACHINE_TOPIC,
                (*SETTINGS, SETTINGS[0]),
                "selected_raw",
            ),
            ("null feature", MACHINE_TOPIC, (*SETTINGS[1:], None), "selected_raw"),
            ("no features", MACHINE_TOPIC, None, "selected_raw"),
        ],
    }
