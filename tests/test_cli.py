from __future__ import annotations

import os
import tempfile

from quarry.__main__ import  main


def test_runs_a_job_to_parquet(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["salary_bands", sf_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf_dir, "employees.parquet")).count()
