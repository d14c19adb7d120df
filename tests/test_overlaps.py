"""Job overlaps against reference SQL and a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from storagebench.operators.overlaps import job_overlaps
from storagebench.plans import batches as jobs
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    d = data_dir(folder)
    found = spark_rows(jobs.job_overlaps(spark, d))
    assert_same_rows(found, duck_rows(duck(d), jobs.JOB_OVERLAPS_SQL))
    assert sum(row[2] for row in found) % 2 == 0
    assert all(0 <= row[3] <= row[1] and (row[3] == 0) == (row[2] == 0) for row in found)


@pytest.mark.parametrize("ranges", [True, False])
def test_equals_comparison_of_all_pairs(spark, ranges):
    """Crowded and idle stretches, equal times, jobs that touch, and jobs without a start or an end."""
    rng = random.Random(3)
    day = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    at = lambda us: None if us is None else day + dt.timedelta(microseconds=us)
    times = [(s := rng.randrange(0, 4000), s + rng.choice([0, 1, 5, 40, 900])) for _ in range(150)]
    times += [(9000, 9500), (9500, 9600), (9700, 9700), (9800, 9700), (100, None), (None, 50)] + [(20_000, 20_010)] * 60
    batches = spark.createDataFrame([(f"b{i}", at(s), at(e)) for i, (s, e) in enumerate(times)], "batch_id string, start_time timestamp, end_time timestamp")
    last = 30_000
    ran = {f"b{i}": (s, last if e is None else e) for i, (s, e) in enumerate(times) if s is not None and (last if e is None else e) > s}
    wanted = set()
    for job, (s, e) in ran.items():
        others = [(max(s, a), min(e, b)) for other, (a, b) in ran.items() if other != job and a < e and s < b]
        covered = len({us for a, b in others for us in range(a, b)})
        wanted.add((job, (e - s) / 1e6, len(others), covered / 1e6))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", not ranges)
    try:
        found = {tuple(r) for r in job_overlaps(batches, "2024-05-01T00:00:00.030Z").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == wanted
