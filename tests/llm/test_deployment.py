"""Tests that operators running Python code in Spark tasks work on executors without the package installed."""

import os
import subprocess
import sys
from pathlib import Path

import centrate

PROGRAM = """
import sys

package_folder, data_dir, *reports = sys.argv[1:]
sys.path.insert(0, package_folder)
from centrate.llm import jobs
from centrate.session import get_session

spark = get_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
assert all(getattr(jobs, report)(spark, data_dir).collect() for report in reports)
"""


def test_jobs_run_without_package_installed_on_executors(small_dir, tmp_path):
    reports = [
        "repeated_bytes",
        "repeated_words",
        "near_duplicate",
        "language",
        "toxicity",
        "packing",
    ]
    args = [
        str(Path(centrate.__file__).parents[1]),
        small_dir,
        *(f"{name}_report" for name in reports),
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", PROGRAM, *args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=600,
    )
