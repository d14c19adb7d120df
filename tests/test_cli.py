"""The command-line runner."""

from __future__ import annotations

import tempfile

from storagebench import cli
from tests.conftest import data_dir


def test_runs_a_job_and_writes_its_result(spark):
    out = tempfile.mkdtemp(prefix="storagebench-cli-") + "/summary"
    assert cli.main(["run", "monthly_summary", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_passes_typed_parameters(spark):
    import pytest

    out = tempfile.mkdtemp(prefix="storagebench-cli-") + "/latest"
    assert cli.main(["run", "latest_transactions", data_dir("sf0.001"), "--param", "n=3", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 3
    assert cli.job_arguments(cli.available_jobs()["small_file_report"], ["threshold=10"]) == {"threshold": 10}
    with pytest.raises(ValueError):
        cli.job_arguments(cli.available_jobs()["latest_transactions"], ["nope=1"])
