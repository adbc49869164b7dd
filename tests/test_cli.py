"""The command line runs a job by name and writes its result to a new folder."""

from __future__ import annotations

import os

from sample_tables import data_dir
from ledgerlens.__main__ import JOBS, main


def test_every_job_name_maps_to_a_callable():
    assert len(JOBS) >= 70 and all(callable(f) for f in JOBS.values())


def test_cli_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "panel")
    assert main(["monthly_panel", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
