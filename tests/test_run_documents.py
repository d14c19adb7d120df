"""Run documents, file listings and repeated benchmarks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from storagebench.plans import batches as bj
from storagebench.plans import report as rj
from storagebench.plans import storage as sj
from tests.conftest import data_dir, duck, norm


def _iso(ts):
    if ts is None:
        return None
    ts = ts.astimezone(dt.timezone.utc)
    text = ts.strftime("%Y-%m-%dT%H:%M:%S")
    if ts.microsecond:
        text += f".{ts.microsecond:06d}"
    return text + "+00:00"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_report_matches_its_parts(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    stats = {(r[0], r[1]): r for r in con.execute(sj.OBJECT_STATS_SQL).fetchall()}
    usage = {r[0]: r for r in con.execute(bj.JOB_RESOURCE_USAGE_SQL).fetchall()}
    jobs: dict = {}
    for r in con.execute(bj.RUN_BATCHES_SQL).fetchall():
        execution_id, fmt, stage, batch_id, state, create, start, end = r
        u = usage[batch_id]
        jobs.setdefault((execution_id, fmt), []).append(
            (stage != "read-data", (batch_id, state, _iso(create), _iso(start), _iso(end), u[2], u[3], u[4]))
        )
    out = tempfile.mkdtemp(prefix="storagebench-docs-")
    got = rj.run_report(spark, d, output_path=out + "/docs").collect()
    assert len(got) == len(stats)
    for row in got:
        key = (row["execution_id"], row["format"])
        s = stats[key]
        g = row["gcs_metrics"]
        assert (g["total_size_bytes"], g["num_files"]) == (s[2], s[3])
        assert norm(g["avg_file_size_bytes"]) == norm(s[4])
        assert (g["earliest_creation_time"], g["latest_update_time"]) == (_iso(s[5]), _iso(s[6]))
        want = [j for _, j in sorted(jobs.get(key, []))]
        have = [tuple(j) for j in row["dataproc_metrics"]]
        assert norm(have) == norm(want)
        assert row["collection_time"] == "2025-01-01T00:00:00+00:00"
    assert any(name.endswith(".json") for name in os.listdir(out + "/docs"))
