"""Jobs over the billing export: attribution of batch-service cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storagebench.operators import billing as bill
from storagebench.schemas import BATCH_SERVICE, EXECUTION_LABEL
from storagebench.session import use_utc
from storagebench.sources.tables import read_table


def _billing(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "billing_export")


def billing_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per billing label, for label-based attribution."""
    return bill.billing_label_rows(_billing(spark, data_dir))


def cost_per_execution(
    spark: SparkSession, data_dir: str, service: str = BATCH_SERVICE, key: str = EXECUTION_LABEL
) -> DataFrame:
    """Batch-service cost per execution label value."""
    return bill.cost_per_execution(_billing(spark, data_dir), service, key)


def daily_service_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per day, service and currency."""
    return bill.daily_service_cost(_billing(spark, data_dir))


def unattributed_cost(
    spark: SparkSession, data_dir: str, service: str = BATCH_SERVICE, key: str = EXECUTION_LABEL
) -> DataFrame:
    """Batch-service cost that no execution label claims."""
    return bill.unattributed_cost(_billing(spark, data_dir), service, key)


def billing_export_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: mean and maximum export delay of billing lines, and lines over a day late."""
    return bill.billing_export_delay(_billing(spark, data_dir))


def format_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed executions and their cost per format and currency."""
    writes = read_table(spark, data_dir, "process_data_metrics")
    return bill.format_cost_summary(writes, _billing(spark, data_dir))


def run_cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions costing over three times their format's median."""
    writes = read_table(spark, data_dir, "process_data_metrics")
    return bill.run_cost_anomalies(writes, _billing(spark, data_dir))


# Reference SQL (DuckDB) -----------------------------------------------------------

_PAIRS_SQL = """
pairs AS (
  SELECT l.value AS execution_id, cost, currency, usage_start_time
  FROM (SELECT unnest(labels) AS l, cost, currency, usage_start_time, service FROM billing_export)
  WHERE upper(service.description) = 'DATAPROC' AND l.key = 'execution_id'
)"""

_RUNS_SQL = """
runs AS (
  SELECT DISTINCT execution_id, lower(format) AS format FROM process_data_metrics
  WHERE execution_id IS NOT NULL AND format IS NOT NULL
)"""

BILLING_LABEL_ROWS_SQL = """
SELECT billing_account_id, service.description AS service_description, sku.description AS sku_description,
  usage_start_time, cost, currency, l.key AS label_key, l.value AS label_value
FROM (SELECT *, unnest(labels) AS l FROM billing_export)
"""

COST_PER_EXECUTION_SQL = f"""
WITH {_PAIRS_SQL}
SELECT execution_id, sum(cost) AS total_cost, count(*) AS lines, min(currency) AS currency
FROM pairs GROUP BY execution_id
"""

DAILY_SERVICE_COST_SQL = """
SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS day, upper(trim(service.description)) AS service,
  currency, count(*) AS lines, sum(cost) AS total_cost
FROM billing_export GROUP BY ALL
"""

UNATTRIBUTED_COST_SQL = """
SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS day, currency, count(*) AS lines, sum(cost) AS total_cost
FROM billing_export
WHERE upper(service.description) = 'DATAPROC'
  AND NOT coalesce(list_bool_or(list_transform(coalesce(labels, []), lambda x: coalesce(x.key = 'execution_id', false))), false)
GROUP BY ALL
"""

FORMAT_COST_SUMMARY_SQL = f"""
WITH {_PAIRS_SQL}, {_RUNS_SQL}
SELECT r.format, p.currency, count(DISTINCT p.execution_id) AS executions, sum(p.cost) AS total_cost,
  sum(p.cost) / count(DISTINCT p.execution_id) AS avg_cost_per_execution
FROM pairs p JOIN runs r USING (execution_id)
GROUP BY r.format, p.currency
"""

RUN_COST_ANOMALIES_SQL = f"""
WITH {_PAIRS_SQL}, {_RUNS_SQL},
costs AS (SELECT execution_id, sum(cost) AS total_cost FROM pairs GROUP BY execution_id),
j AS (SELECT c.execution_id, r.format, c.total_cost FROM costs c JOIN runs r USING (execution_id)),
m AS (SELECT format, median(total_cost) AS format_median_cost FROM j GROUP BY format)
SELECT j.execution_id, j.format, j.total_cost, m.format_median_cost, j.total_cost / m.format_median_cost AS ratio
FROM j JOIN m USING (format)
WHERE m.format_median_cost > 0 AND j.total_cost > 3 * m.format_median_cost
"""

BILLING_EXPORT_DELAY_SQL = """
WITH d AS (
  SELECT upper(trim(service.description)) AS service,
    (epoch_us(export_time) - epoch_us(usage_end_time)) / 3.6e9 AS delay
  FROM billing_export
)
SELECT service, count(*) AS lines, avg(delay) AS avg_delay_hours, max(delay) AS max_delay_hours,
  count(*) FILTER (WHERE delay > 24) AS late_lines
FROM d GROUP BY service
"""
