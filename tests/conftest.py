"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from centrate.session import get_session
from tests.support.fleet import Fleet, build_fleet, write_table


@pytest.fixture(scope="session")
def spark():
    """Spark session that keeps small inputs in multiple partitions. The unusual time zone exposes time zone bugs."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder of the sf* tables"
    )


@pytest.fixture(scope="session")
def small_dir(tables_dir) -> str:
    return os.path.join(tables_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(tables_dir) -> str:
    return os.path.join(tables_dir, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(tables_dir) -> str:
    return os.path.join(tables_dir, "sf0.1")


@pytest.fixture(scope="session")
def fleet() -> Fleet:
    return build_fleet()


@pytest.fixture(scope="session")
def odd_dir(fleet, tmp_path_factory) -> str:
    return fleet.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(fleet, tmp_path_factory) -> str:
    """Fleet dataset with a catalog, configurations and models, but no telemetry."""
    empty_fleet = fleet.having(
        readings=[], export_lines=[], broker_messages=[], machine_models=[]
    )
    return empty_fleet.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def scattered_dir(fleet, tmp_path_factory) -> str:
    """Edge-case fleet dataset with broker messages split round-robin across three files, ignoring arrival order."""
    tables = dict(fleet.tables)
    messages = tables.pop("broker_messages")
    folder = tmp_path_factory.mktemp("scattered")
    (folder / "broker_messages.parquet").mkdir()
    for part in range(3):
        write_table(
            "broker_messages",
            messages[part::3],
            folder / "broker_messages.parquet" / f"{part}.parquet",
        )
    return Fleet(tables).write(folder)
