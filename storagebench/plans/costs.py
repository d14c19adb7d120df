"""Jobs on full costs: shared costs, bills against use, and a table's lifetime."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storagebench.operators import costs
from storagebench.plans.batches import FLATTEN_METRIC_POINTS_SQL
from storagebench.plans.metrics import MEASURES_SQL
from storagebench.session import use_utc
from storagebench.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, name) for name in names]


def full_cost_per_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each execution's own cost plus its share of costs that belong to no execution."""
    return costs.full_cost_per_execution(*_tables(spark, data_dir, "billing_export"))


def bill_against_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's metered bill next to what its resource use explains."""
    return costs.bill_against_usage(*_tables(spark, data_dir, "metered_billing", "batches", "metric_series"))


def format_lifetime_cost(spark: SparkSession, data_dir: str, region: str = "south-1", months: int = 12, reads: int = 100) -> DataFrame:
    """Formats and codecs ranked by the cost of writing, storing and reading a million records."""
    tables = _tables(spark, data_dir, "process_data_metrics", "read_data_metrics", "metered_billing", "storage_prices")
    return costs.format_lifetime_cost(*tables, region, months, reads)


# Reference SQL (DuckDB) -----------------------------------------------------------

FULL_COST_PER_EXECUTION_SQL = """
WITH lines AS (
  SELECT row_number() OVER () AS n, CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS day, currency, cost,
    CASE WHEN upper(service.description) = 'DATAPROC' THEN list_filter(labels, lambda l: l.key = 'execution_id' AND l.value IS NOT NULL) END AS ids
  FROM billing_export
), direct AS (
  SELECT day, currency, cost, unnest(ids).value AS execution_id FROM lines WHERE len(ids) > 0
), payers AS (
  SELECT DISTINCT day, currency, execution_id FROM direct
), shared AS (
  SELECT day, currency, sum(cost) AS cost FROM lines WHERE coalesce(len(ids), 0) = 0 GROUP BY day, currency
), shares AS (
  SELECT execution_id, currency, 0 AS direct, s.cost / count(*) OVER (PARTITION BY day, currency) AS share
  FROM shared s LEFT JOIN payers USING (day, currency)
), parts AS (
  SELECT * FROM shares UNION ALL SELECT execution_id, currency, cost, 0 FROM direct
)
SELECT execution_id, currency, sum(direct) AS direct_cost, sum(share) AS shared_cost, sum(direct) + sum(share) AS full_cost
FROM parts GROUP BY execution_id, currency
"""

_METERED_PAIRS_SQL = """
pairs AS (
  SELECT label.value AS execution_id, currency, cost, labels FROM (SELECT *, unnest(labels) AS label FROM metered_billing)
  WHERE upper(service.description) = 'DATAPROC' AND label.key = 'execution_id'
)"""

BILL_AGAINST_USAGE_SQL = f"""
WITH {_METERED_PAIRS_SQL}, billed AS (
  SELECT execution_id, currency, sum(cost) AS c FROM pairs GROUP BY execution_id, currency
), used AS (
  SELECT batch_id, sum(value) AS v FROM ({FLATTEN_METRIC_POINTS_SQL}) JOIN batches ON job_id = batch_id
  WHERE metric_type = 'spark.batch/job/executor/total_vcore_seconds' AND ts >= create_time AND ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  GROUP BY batch_id
), runs AS (
  SELECT regexp_extract(batch_id, '([^-]*)$', 1) AS execution_id, sum((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS r, sum(v) AS v
  FROM batches LEFT JOIN used USING (batch_id) WHERE regexp_matches(batch_id, '^(process-data|read-data)-(.*)-([^-]*)$')
  GROUP BY 1 HAVING bool_and(start_time IS NOT NULL AND end_time IS NOT NULL AND v IS NOT NULL)
), rows AS (
  SELECT * FROM billed JOIN runs USING (execution_id)
), fit AS (
  SELECT currency, sum(v * v) AS vv, sum(r * r) AS rr, sum(v * r) AS vr, sum(v * c) AS vc, sum(r * c) AS rc FROM rows GROUP BY currency
), prices AS (
  SELECT currency, (vc * rr - rc * vr) / d AS a, (rc * vv - vc * vr) / d AS b
  FROM (SELECT *, CASE WHEN vv * rr - vr * vr > vv * rr * 1e-12 THEN vv * rr - vr * vr END AS d FROM fit)
)
SELECT execution_id, currency, c AS billed_cost, r AS run_sec, v AS vcore_seconds, v * a + r * b AS expected_cost, c / nullif(v * a + r * b, 0) AS billed_ratio
FROM rows JOIN prices USING (currency)
"""

FORMAT_LIFETIME_COST_SQL = f"""
WITH {MEASURES_SQL}, {_METERED_PAIRS_SQL}, price AS (
  SELECT DISTINCT price_per_gb_month AS p, currency FROM storage_prices WHERE storage_class = 'STANDARD' AND region = 'south-1'
), costs AS (
  SELECT execution_id,
    sum(cost) FILTER (WHERE len(list_filter(labels, lambda l: l.key = 'batch-id' AND starts_with(l.value, 'process-data-'))) > 0) AS w,
    sum(cost) FILTER (WHERE len(list_filter(labels, lambda l: l.key = 'batch-id' AND starts_with(l.value, 'read-data-'))) > 0) AS r
  FROM pairs JOIN price USING (currency) GROUP BY execution_id
), grouped AS (
  SELECT format, compression, count(*) AS executions, sum(w) / (sum(rc) / 1e6) AS w, sum(r) / (sum(rc) / 1e6) AS r, sum(sz / 1e9 * p) / (sum(rc) / 1e6) AS s
  FROM m JOIN ra USING (execution_id) JOIN costs USING (execution_id), price
  WHERE sz IS NOT NULL AND rc > 0 AND w IS NOT NULL AND r IS NOT NULL GROUP BY format, compression
)
SELECT format, compression, executions, w AS write_cost, r AS read_cost, s AS monthly_storage_cost, w + 100 * r + 12 * s AS lifetime_cost,
  rank() OVER (ORDER BY w + 100 * r + 12 * s) AS cost_rank
FROM grouped
"""
