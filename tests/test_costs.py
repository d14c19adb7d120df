"""Full costs, bills against use and lifetime costs: reference SQL and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storagebench.operators.costs import full_cost_per_execution
from storagebench.plans import costs as jobs
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    (jobs.full_cost_per_execution, jobs.FULL_COST_PER_EXECUTION_SQL),
    (jobs.bill_against_usage, jobs.BILL_AGAINST_USAGE_SQL),
    (jobs.format_lifetime_cost, jobs.FORMAT_LIFETIME_COST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(duck(d), sql))


def test_all_costs_are_charged_once(spark):
    """Made-up lines: shared costs of a day with two executions, of one with one, and of one with none."""
    day = lambda n: dt.datetime(2024, 1, n, 12, tzinfo=dt.timezone.utc)
    own = lambda *ids: [("execution_id", i) for i in ids]
    lines = [("Dataproc", own("a"), 5.0, day(1)), ("DATAPROC", own("b", "b"), 1.0, day(1)), ("Storage", own("a"), 4.0, day(1)), ("Dataproc", None, 2.0, day(1)),
             ("dataproc", own("a"), -1.0, day(2)), ("dataproc", [("Execution_ID", "b")], 3.0, day(2)), ("dataproc", own(None), 7.0, day(3))]
    shape = "service struct<description string>, labels array<struct<key string, value string>>, cost double, usage_start_time timestamp"
    billing = spark.createDataFrame([((s,), *rest) for s, *rest in lines], shape).withColumn("currency", F.lit("BRL"))
    found = {r.execution_id: (r.direct_cost, r.shared_cost, r.full_cost) for r in full_cost_per_execution(billing).collect()}
    assert found == {"a": (4.0, 6.0, 10.0), "b": (2.0, 3.0, 5.0), None: (0.0, 7.0, 7.0)}


def test_most_bills_follow_use(spark):
    ratios = jobs.bill_against_usage(spark, data_dir("sf0.1")).select(F.percentile("billed_ratio", F.array(F.lit(0.1), F.lit(0.5))).alias("p"), F.max("billed_ratio").alias("top")).first()
    assert 0.6 < ratios.p[1] < 1.3 and ratios.top > 1.5 and jobs.format_lifetime_cost(spark, data_dir("sf0.01"), region="nowhere").count() == 0
