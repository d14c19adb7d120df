"""The comparison report and the per-run documents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from storagebench.operators import report as rp
from storagebench.plans.batches import JOB_RESOURCE_USAGE_SQL, RUN_BATCHES_SQL, iso_sql
from storagebench.plans.storage import OBJECT_STATS_SQL
from storagebench.schemas import (
    BATCH_SERVICE,
    CPU_METRIC,
    DEFAULT_COLLECTED_AT,
    EXECUTION_LABEL,
    EXECUTOR_VCORE_METRIC,
    READ_METRICS_SCHEMA,
    TASK_VCORE_METRIC,
    WRITE_METRICS_SCHEMA,
)
from storagebench.plans.extract import warehouse_dir
from storagebench.session import new_run_dir, use_utc
from storagebench.sources.catalog import replace_table
from storagebench.sources.tables import read_table

log = logging.getLogger(__name__)

REPORT_VIEW = "complete_metrics"


def complete_metrics(
    spark: SparkSession,
    data_dir: str,
    view: str = REPORT_VIEW,
    service: str = BATCH_SERVICE,
    key: str = EXECUTION_LABEL,
    table: str | None = None,
) -> DataFrame:
    """The 40-column report, also published as a temporary view named ``view``.

    With ``table`` (for example ``"reports.complete_metrics"``) the report is
    also stored as a catalog table in the shared warehouse folder, replacing
    the previous version, and the stored rows are returned.
    """
    use_utc(spark)
    report = rp.complete_metrics(
        read_table(spark, data_dir, "process_data_metrics"),
        read_table(spark, data_dir, "read_data_metrics"),
        read_table(spark, data_dir, "billing_export"),
        service,
        key,
    )
    if table:
        report = replace_table(report, table, warehouse_dir(spark))
    report.createOrReplaceTempView(view)
    return report


def run_report(
    spark: SparkSession,
    data_dir: str,
    collected_at: str = DEFAULT_COLLECTED_AT,
    output_path: str | None = None,
    cpu_metric: str = CPU_METRIC,
    executor_metric: str = EXECUTOR_VCORE_METRIC,
    task_metric: str = TASK_VCORE_METRIC,
    since: str = "create",
) -> DataFrame:
    """One nested document per run; the documents are also written as JSON lines.

    Usage counts from each job's creation, or with ``since="start"`` from its start.
    """
    use_utc(spark)
    docs = rp.run_report(
        read_table(spark, data_dir, "process_data_metrics"),
        read_table(spark, data_dir, "storage_objects"),
        read_table(spark, data_dir, "batches"),
        read_table(spark, data_dir, "metric_series"),
        collected_at,
        cpu_metric,
        executor_metric,
        task_metric,
        since,
    )
    output_path = output_path or new_run_dir(spark, "run-reports")
    docs.write.mode("overwrite").json(output_path, ignoreNullFields=False)
    log.info("run documents written to %s", output_path)
    return spark.read.schema(docs.schema).json(output_path)


# Reference SQL (DuckDB) -----------------------------------------------------------

_W = ", ".join(f"w.{f.name} AS process_data_{f.name}" for f in WRITE_METRICS_SCHEMA.fields)
_R = ", ".join(f"r.{f.name} AS read_data_{f.name}" for f in READ_METRICS_SCHEMA.fields)

COMPLETE_METRICS_SQL = f"""
WITH pairs AS (
  SELECT l.value AS execution_id, cost, currency
  FROM (SELECT unnest(labels) AS l, cost, currency, service FROM billing_export)
  WHERE upper(service.description) = 'DATAPROC' AND l.key = 'execution_id'
), c AS (SELECT execution_id, sum(cost) AS cost, min(currency) AS currency FROM pairs GROUP BY execution_id)
SELECT {_W}, {_R}, c.cost AS billing_cost, c.currency AS billing_currency
FROM process_data_metrics w JOIN read_data_metrics r ON w.execution_id = r.execution_id
LEFT JOIN c ON w.execution_id = c.execution_id
"""

RUN_REPORT_SQL = f"""
WITH stats AS ({OBJECT_STATS_SQL}),
usage AS ({JOB_RESOURCE_USAGE_SQL}),
rb AS ({RUN_BATCHES_SQL}),
jobs AS (
  SELECT rb.execution_id, rb.format,
    list({{'batch_id': rb.batch_id, 'state': rb.state,
           'create_time': {iso_sql('rb.create_time')}, 'start_time': {iso_sql('rb.start_time')},
           'end_time': {iso_sql('rb.end_time')},
           'avg_cpu_usage_cores': u.avg_cpu_usage_cores,
           'total_executor_vcore_seconds': u.total_executor_vcore_seconds,
           'total_task_vcore_seconds': u.total_task_vcore_seconds}}
         ORDER BY rb.stage <> 'read-data', rb.batch_id) AS dataproc_metrics
  FROM rb JOIN usage u ON u.batch_id = rb.batch_id
  GROUP BY rb.execution_id, rb.format
)
SELECT s.execution_id, s.format,
  {{'total_size_bytes': s.total_size_bytes, 'num_files': s.num_files,
    'avg_file_size_bytes': s.avg_file_size_bytes,
    'earliest_creation_time': {iso_sql('s.earliest_creation_time')},
    'latest_update_time': {iso_sql('s.latest_update_time')}}} AS gcs_metrics,
  CASE WHEN j.dataproc_metrics IS NULL THEN [] ELSE j.dataproc_metrics END AS dataproc_metrics,
  '2025-01-01T00:00:00+00:00' AS collection_time
FROM stats s LEFT JOIN jobs j ON j.execution_id = s.execution_id AND j.format = s.format
"""
