"""Job usage, triggers and distinct-value summaries against reference SQL and plain searches."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from storagebench.operators.triggers import match_triggers_to_jobs
from storagebench.plans import batches as jobs
from storagebench.plans.report import run_report
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

DAY = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
CASES = [
    (jobs.job_usage_by_phase, jobs.JOB_USAGE_BY_PHASE_SQL),
    (jobs.job_core_seconds, jobs.JOB_CORE_SECONDS_SQL),
    (jobs.match_triggers_to_jobs, jobs.MATCH_TRIGGERS_TO_JOBS_SQL),
]


@pytest.fixture(params=["one range", "many ranges"])
def ranges(spark, request):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", request.param == "one range")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(duck(d), sql))


def test_phases_add_up_to_the_whole(spark):
    d = data_dir("sf0.01")
    sums = ["total_executor_vcore_seconds", "total_task_vcore_seconds"]
    phases = jobs.job_usage_by_phase(spark, d).groupBy("batch_id").agg(*(F.sum(c).alias(c) for c in sums))
    whole = jobs.job_resource_usage(spark, d).where("avg_cpu_usage_cores IS NOT NULL")
    found = {r.batch_id: r for r in phases.collect()}
    for r in whole.collect():
        for c in sums:
            assert (found[r.batch_id][c] if r.batch_id in found else 0) == pytest.approx(r[c])


def test_triggers_equal_a_search_of_all(spark, ranges):
    """Made-up messages and jobs with equal times, long waits, and formats without either."""
    rng = random.Random(6)
    messages = [(f"m{i}", rng.choice(["orc", "csv", "avro"]), rng.randrange(0, 5000, 10)) for i in range(150)]
    created = [(f"process-data-{rng.choice(['orc', 'CSV', 'parquet'])}-e{i}", rng.randrange(0, 6000, 10)) for i in range(200)]
    at = lambda sec: DAY + dt.timedelta(seconds=sec)
    decoded = spark.createDataFrame([(i, f, at(s), True, "write") for i, f, s in messages], "message_id string, format string, publish_time timestamp, valid boolean, action string")
    others = [("process-data-orc-late", None), ("read-data-orc-e1", at(100)), ("process-data-x", at(100))]
    batches = spark.createDataFrame([(b, at(s)) for b, s in created] + others, "batch_id string, create_time timestamp")
    wanted, used = set(), set()
    for batch, sec in created:
        fmt = batch.split("-")[2].lower()
        last = max(((s, i) for i, f, s in messages if f == fmt and s <= sec), default=(-99999, None))
        found = sec - last[0] <= 50
        used |= {last[1]} if found else set()
        wanted.add((batch, last[1] if found else None, float(sec - last[0]) if found else None))
    wanted |= {(None, i, None) for i, _, _ in messages if i not in used}
    rows = match_triggers_to_jobs(decoded, batches, 50).collect()
    assert len(rows) == len(wanted) and {(r.batch_id, r.message_id, r.wait_sec) for r in rows} == wanted
