"""End-to-end CLI tests, from a directory of CSV files to printed predictions."""

import json

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from centrate.cli import main
from centrate.models.store import ModelStore
from centrate.plant import MACHINE_TOPIC, OPERATING_STATE, SETTINGS, TURBIDITY
from centrate.sources.export import HEADER
from centrate.storage.table import load_table
from tests.support.fleet import csv_line, reports


@pytest.fixture
def command(spark, tmp_path):
    def run(subcommand: str, config: dict, *args: str) -> None:
        (tmp_path / "request.json").write_text(json.dumps(config))
        main(
            [
                subcommand,
                "-c",
                str(tmp_path / "request.json"),
                "--models",
                str(tmp_path / "models"),
                *args,
            ]
        )

    return run


def test_trains_and_serves_model_from_csv(command, odd_dir, tmp_path, capsys):
    states = np.random.default_rng(0).uniform(1, 2, (50, 6))
    states[:, -1] = 2 * states[:, 0] - 3 * states[:, 1] + 1
    (tmp_path / "csv").mkdir()
    lines = [HEADER, *map(csv_line, reports(states.tolist() * 2))]
    (tmp_path / "csv" / "readings.csv").write_text("\n".join(lines), encoding="utf-8")
    config = {
        "training_type": "lr",
        "source": str(tmp_path / "csv"),
        "params": OPERATING_STATE,
        "prediction_feature": TURBIDITY,
        "dataset_partitioning": {"sample": 1, "train": 3, "test": 1, "seed": 7},
    }
    command("train", config, "-o", "daily", "--pipeline", str(tmp_path / "pipeline"))
    result = json.loads(capsys.readouterr().out)
    assert result["r2"] > 0.99
    regression = PipelineModel.load(result["pipeline"]).stages[-1]
    assert regression.coefficients.toArray() == pytest.approx([2, -3, 0, 0, 0], abs=0.1)

    main(["report", "tuning", "-m", "daily", "--models", str(tmp_path / "models")])
    assert capsys.readouterr().out.count("false") == 35

    replay_args = [
        "-m",
        "daily",
        "--log",
        f"{odd_dir}/broker_messages.parquet",
        "--start",
        "earliest",
        "--once",
    ]
    command("serve", {"topic": MACHINE_TOPIC, "params": SETTINGS[::-1]}, *replay_args)
    assert MACHINE_TOPIC in capsys.readouterr().out

    with pytest.raises(SystemExit):
        command("serve", {"topic": MACHINE_TOPIC, "params": SETTINGS[1:]}, *replay_args)
    assert "feature_mismatch" in capsys.readouterr().err


def test_adopt_imports_mllib_model_with_configured_feature_names(
    spark, command, tmp_path
):
    rows = [
        (Vectors.dense(a, b), 2.0 * a - 3 * b + 1) for a in range(3) for b in range(3)
    ]
    LinearRegression().fit(spark.createDataFrame(rows, ["features", "label"])).save(
        str(tmp_path / "old")
    )
    command("adopt", {"params": ["a", "b"]}, str(tmp_path / "old"), "-o", "adopted")
    model = ModelStore(spark, str(tmp_path / "models")).load("adopted")
    assert model.features == ("a", "b")
    assert (*model.coefficients, model.intercept) == pytest.approx((2, -3, 1))


def test_runs_job_by_name(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "states.preparation_funnel",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert load_table(spark, f"{tmp_path}/result").count() == 8


def test_rejects_unknown_jobs_and_models(command, odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "states.nothing", "--data", odd_dir])
    assert "no job named" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        command("serve", {}, "-m", "nothing")
    assert "no model named" in capsys.readouterr().err
