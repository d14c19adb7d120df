"""Billing lines: label flattening and cost attribution to executions.

A cost line belongs to an execution through a label whose key is exactly
``execution_id``. The service filter is applied before the labels are
exploded so it prunes lines early; costs are summed per execution before
they meet any run table, so a busy execution never skews a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storagebench.functions import micros
from storagebench.operators.aggregates import exact_median
from storagebench.operators.joins import salted_join
from storagebench.session import cut_lineage

from storagebench.schemas import BATCH_SERVICE, EXECUTION_LABEL


def explode_labels(billing: DataFrame) -> DataFrame:
    """One row per label; lines with NULL or empty label arrays drop out."""
    return billing.select("*", F.explode("labels").alias("label"))


def billing_label_rows(billing: DataFrame) -> DataFrame:
    """Flat label rows with the line's service, SKU, time and cost."""
    return explode_labels(billing).select(
        "billing_account_id",
        F.col("service.description").alias("service_description"),
        F.col("sku.description").alias("sku_description"),
        "usage_start_time",
        "cost",
        "currency",
        F.col("label.key").alias("label_key"),
        F.col("label.value").alias("label_value"),
    )


def filter_service(billing: DataFrame, service: str = BATCH_SERVICE) -> DataFrame:
    """Lines of ``service``, matched without regard to case."""
    return billing.where(F.upper(F.col("service.description")) == F.lit(service.upper()))


def filter_billing(labelled: DataFrame, service: str = BATCH_SERVICE, key: str = EXECUTION_LABEL) -> DataFrame:
    """Label rows of ``service`` (any case) whose label key equals ``key`` exactly.

    Catalyst moves the service test below the explode, so lines of other
    services are dropped before their labels are expanded.
    """
    return labelled.where(
        (F.col("label.key") == F.lit(key)) & (F.upper(F.col("service.description")) == F.lit(service.upper()))
    )


def cost_pairs(billing: DataFrame, service: str = BATCH_SERVICE, key: str = EXECUTION_LABEL) -> DataFrame:
    """(line, label) pairs of the service whose label key equals ``key`` exactly.

    A line carrying the label twice yields two pairs. Columns: execution_id
    (the label value), cost, currency, usage_start_time.
    """
    lines = billing.select("service", "labels", "cost", "currency", "usage_start_time")
    return (
        filter_billing(explode_labels(lines), service, key)
        .select(
            F.col("label.value").alias("execution_id"),
            "cost",
            "currency",
            "usage_start_time",
        )
    )


def cost_per_execution(
    billing: DataFrame,
    service: str = BATCH_SERVICE,
    key: str = EXECUTION_LABEL,
    two_phase: bool = True,
) -> DataFrame:
    """Total cost, pair count and a currency per execution label value.

    Lines are first reduced per (execution, currency) with a hash aggregate;
    choosing one currency, a string pick, then runs over those few rows.
    ``two_phase=False`` does it in one aggregation, as a streaming query
    with a single stateful operator needs.
    """
    if not two_phase:
        return cost_pairs(billing, service, key).groupBy("execution_id").agg(
            F.sum("cost").alias("total_cost"),
            F.count("*").alias("lines"),
            F.min("currency").alias("currency"),
        )
    per_currency = cost_pairs(billing, service, key).groupBy("execution_id", "currency").agg(
        F.sum("cost").alias("cost"), F.count("*").alias("lines")
    )
    return per_currency.groupBy("execution_id").agg(
        F.sum("cost").alias("total_cost"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.min("currency").alias("currency"),
    )


def daily_service_cost(billing: DataFrame) -> DataFrame:
    """Cost per UTC day, normalised service name and currency; labels ignored."""
    return billing.groupBy(
        F.to_date("usage_start_time").alias("day"),
        F.upper(F.trim(F.col("service.description"))).alias("service"),
        "currency",
    ).agg(F.count("*").alias("lines"), F.sum("cost").alias("total_cost"))


def unattributed_cost(billing: DataFrame, service: str = BATCH_SERVICE, key: str = EXECUTION_LABEL) -> DataFrame:
    """Service cost per day and currency on lines without an exact execution label."""
    has_label = F.exists(
        F.coalesce(F.col("labels"), F.array()),
        lambda label: F.coalesce(label["key"] == F.lit(key), F.lit(False)),
    )
    return (
        filter_service(billing, service)
        .where(~has_label)
        .groupBy(F.to_date("usage_start_time").alias("day"), "currency")
        .agg(F.count("*").alias("lines"), F.sum("cost").alias("total_cost"))
    )


def execution_formats(write_records: DataFrame) -> DataFrame:
    """Distinct (execution_id, lower-case format) of write records, both non-NULL."""
    return (
        write_records.select("execution_id", F.lower("format").alias("format"))
        .where(F.col("execution_id").isNotNull() & F.col("format").isNotNull())
        .distinct()
    )


def format_cost_summary(write_records: DataFrame, billing: DataFrame) -> DataFrame:
    """Per format and currency: billed executions, total and mean cost."""
    per_exec = cost_pairs(billing).groupBy("execution_id", "currency").agg(F.sum("cost").alias("cost"))
    joined = per_exec.join(execution_formats(write_records), "execution_id")
    return (
        joined.groupBy("format", "currency")
        .agg(F.count("*").alias("executions"), F.sum("cost").alias("total_cost"))
        .withColumn("avg_cost_per_execution", F.col("total_cost") / F.col("executions"))
    )


def run_cost_anomalies(write_records: DataFrame, billing: DataFrame, factor: float = 3.0) -> DataFrame:
    """Executions costing more than ``factor`` times their format's median.

    The median is exact (the mean of the two middle values when their number
    is even) and comes from ``exact_median``, which never gathers a whole
    format's costs in one task; it is joined back per format. The table of
    execution costs (one row per execution) is checkpointed once because
    the median passes and the final join all read it.
    """
    costs = cost_per_execution(billing).select("execution_id", "total_cost")
    runs = cut_lineage(costs.join(execution_formats(write_records), "execution_id"))
    medians = exact_median(runs, ["format"], "total_cost", out_col="format_median_cost")
    medians = medians.withColumnRenamed("format", "_format")
    return (
        salted_join(runs, medians, "format", "_format", salt_from=["execution_id"])
        .where(
            (F.col("format_median_cost") > 0)
            & (F.col("total_cost") > F.lit(factor) * F.col("format_median_cost"))
        )
        .select(
            "execution_id",
            "format",
            "total_cost",
            "format_median_cost",
            (F.col("total_cost") / F.col("format_median_cost")).alias("ratio"),
        )
    )


def billing_export_delay(billing: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per service: how long after its usage window each line was exported.

    delay = export_time - usage_end_time in hours. Output: lines, mean and
    maximum delay, and lines exported more than ``late_hours`` late. It sizes
    how long a streaming cost report must keep accepting late lines.
    """
    delay = (micros("export_time") - micros("usage_end_time")) / F.lit(3.6e9)
    return (
        billing.select(F.upper(F.trim(F.col("service.description"))).alias("service"), delay.alias("_delay"))
        .groupBy("service")
        .agg(
            F.count("*").alias("lines"),
            F.avg("_delay").alias("avg_delay_hours"),
            F.max("_delay").alias("max_delay_hours"),
            F.count_if(F.col("_delay") > F.lit(late_hours)).alias("late_lines"),
        )
    )
