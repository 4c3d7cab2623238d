"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq

from tests.conftest import data_root


def test_runs_a_job(scratch_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = os.path.join(scratch_dir, "out")
    cmd = [sys.executable, "-m", "quaystone", "plans.retail_reports:monthly_quantity",
           os.path.join(data_root(), "sf0.001"), out, "--master", "local[2]",
           "--conf", "spark.sql.shuffle.partitions=4",
           "--conf", f"spark.sql.warehouse.dir={scratch_dir}/warehouse"]
    done = subprocess.run(cmd, cwd=root, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.column_names == ["year", "month", "location", "quantity"]
    assert table.num_rows > 0
