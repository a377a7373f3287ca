"""Tests that scratch directories are created under the shared root and each run cleans up only its own."""

import subprocess
import sys
from pathlib import Path

import reqwatch

JOB = """
import sys

from reqwatch.session import build_session
from reqwatch.sources.scratch import materialize

spark = build_session("local[1]", {"spark.checkpoint.dir": sys.argv[1]})
print(*materialize(spark.range(3), "numbers").inputFiles())
jvm = spark.sparkContext._gateway.proc
spark.stop()
jvm.stdin.close()
jvm.wait()
"""


def test_run_removes_only_its_own_scratch_tables_on_exit(tmp_path):
    other_run_table = tmp_path / "reqwatch" / "run-other" / "table"
    other_run_table.parent.mkdir(parents=True)
    other_run_table.touch()
    root = Path(reqwatch.__file__).parents[1]
    stdout = subprocess.check_output(
        [sys.executable, "-c", JOB, str(tmp_path)], cwd=root, text=True, timeout=300
    )
    assert f"{tmp_path}/reqwatch/run-" in stdout
    assert sorted((tmp_path / "reqwatch").rglob("*")) == [
        other_run_table.parent,
        other_run_table,
    ]
