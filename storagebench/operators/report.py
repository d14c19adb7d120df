"""The two run reports: the 40-column comparison table and the nested run document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storagebench.functions import iso_utc
from storagebench.operators.batches import lookup_batches
from storagebench.operators.billing import cost_per_execution
from storagebench.operators.storage import object_stats
from storagebench.operators.telemetry import USAGE, with_usage
from storagebench.schemas import (
    BATCH_SERVICE,
    CPU_METRIC,
    DEFAULT_COLLECTED_AT,
    EXECUTION_LABEL,
    EXECUTOR_VCORE_METRIC,
    READ_METRICS_SCHEMA,
    READ_STAGE,
    TASK_VCORE_METRIC,
    WRITE_METRICS_SCHEMA,
)
from storagebench.sources.metric_store import conform


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([F.col(c).alias(prefix + c) for c in df.columns])


def join_run_metrics(write_records: DataFrame, read_records: DataFrame) -> DataFrame:
    """Every write record with every read record of the same execution (inner)."""
    w = prefix_columns(conform(write_records, WRITE_METRICS_SCHEMA), "process_data_")
    r = prefix_columns(conform(read_records, READ_METRICS_SCHEMA), "read_data_")
    return w.join(r, w["process_data_execution_id"] == r["read_data_execution_id"], "inner")


def attach_cost(runs: DataFrame, costs: DataFrame) -> DataFrame:
    """Left join of per-execution cost; an unbilled run gets NULL, not 0."""
    c = costs.select(
        F.col("execution_id").alias("_cost_execution_id"),
        F.col("total_cost").alias("billing_cost"),
        F.col("currency").alias("billing_currency"),
    )
    return runs.join(c, runs["process_data_execution_id"] == c["_cost_execution_id"], "left").drop(
        "_cost_execution_id"
    )


def complete_metrics(
    write_records: DataFrame,
    read_records: DataFrame,
    billing: DataFrame,
    service: str = BATCH_SERVICE,
    key: str = EXECUTION_LABEL,
) -> DataFrame:
    """Prefixed write columns, prefixed read columns, billing cost and currency.

    Cost is totalled per execution before the join, so cost lines never
    multiply run rows.
    """
    return attach_cost(join_run_metrics(write_records, read_records), cost_per_execution(billing, service, key))


def run_report(
    write_records: DataFrame,
    objects: DataFrame,
    batches: DataFrame,
    series: DataFrame,
    collected_at: str = DEFAULT_COLLECTED_AT,
    cpu_metric: str = CPU_METRIC,
    executor_metric: str = EXECUTOR_VCORE_METRIC,
    task_metric: str = TASK_VCORE_METRIC,
    since: str = "create",
) -> DataFrame:
    """One nested document per run: storage statistics and its batch jobs with usage ``since`` their creation or start.

    The job list holds at most two entries (read job first), so collecting it
    per run is bounded.
    """
    stats = object_stats(write_records, objects)
    used = with_usage(batches, series, collected_at, cpu_metric, executor_metric, task_metric, since)
    jobs = lookup_batches(write_records, used, *USAGE)
    job = F.struct(
        (F.col("stage") != READ_STAGE).alias("_order"),
        F.col("batch_id").alias("batch_id"),
        F.col("state").alias("state"),
        iso_utc("create_time").alias("create_time"),
        iso_utc("start_time").alias("start_time"),
        iso_utc("end_time").alias("end_time"),
        *USAGE,
    )
    per_run = jobs.groupBy("execution_id", "format").agg(F.array_sort(F.collect_list(job)).alias("_jobs"))
    job_fields = [
        "batch_id",
        "state",
        "create_time",
        "start_time",
        "end_time",
        *USAGE,
    ]
    job_list = F.transform(
        F.coalesce(F.col("_jobs"), F.array().cast(per_run.schema["_jobs"].dataType)),
        lambda j: F.struct(*[j[f].alias(f) for f in job_fields]),
    )
    storage_stats = F.struct(
        F.col("total_size_bytes").alias("total_size_bytes"),
        F.col("num_files").alias("num_files"),
        F.col("avg_file_size_bytes").alias("avg_file_size_bytes"),
        iso_utc("earliest_creation_time").alias("earliest_creation_time"),
        iso_utc("latest_update_time").alias("latest_update_time"),
    )
    return stats.join(per_run, ["execution_id", "format"], "left").select(
        "execution_id",
        "format",
        storage_stats.alias("gcs_metrics"),
        job_list.alias("dataproc_metrics"),
        iso_utc(F.to_timestamp(F.lit(collected_at))).alias("collection_time"),
    )
