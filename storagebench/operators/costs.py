"""What executions and formats cost in full: shared costs, use against bills, and a table's lifetime."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storagebench.functions import seconds_between
from storagebench.operators.batches import with_batch_parts
from storagebench.operators.billing import cost_pairs, explode_labels, filter_billing
from storagebench.operators.metrics import execution_measures
from storagebench.operators.telemetry import points_in_interval
from storagebench.schemas import BATCH_SERVICE, DEFAULT_COLLECTED_AT, EXECUTION_LABEL, EXECUTOR_VCORE_METRIC, READ_STAGE, WRITE_STAGE
from storagebench.session import cut_lineage


def full_cost_per_execution(billing: DataFrame) -> DataFrame:
    """Each execution's own cost and its equal share of what belongs to no execution, per currency.

    A day's shared costs are split over the executions with costs of their own that day; a
    day without any leaves its costs to ``execution_id`` NULL. The lines are read once and
    reduced to one row per day, currency and execution.
    """
    named = F.filter("labels", lambda label: (label["key"] == EXECUTION_LABEL) & label["value"].isNotNull())
    own = (F.upper("service.description") == BATCH_SERVICE.upper()) & (F.size(named) > 0)
    ids = F.when(own, F.transform(named, lambda label: label["value"])).otherwise(F.array(F.lit(None).cast("string")))
    lines = billing.select(F.to_date("usage_start_time").alias("day"), "currency", "cost", F.explode(ids).alias("execution_id"))
    daily = cut_lineage(lines.groupBy("day", "currency", "execution_id").agg(F.sum("cost").alias("cost")))
    direct, shared = daily.where("execution_id IS NOT NULL"), daily.where("execution_id IS NULL")
    payers = direct.groupBy("day", "currency").agg(F.count("*").alias("payers"))
    shares = shared.select("day", "currency", F.col("cost").alias("shared")).join(payers, ["day", "currency"], "left")
    each = shares.where("payers IS NOT NULL").select("day", "currency", (F.col("shared") / F.col("payers")).alias("share"))
    charged = direct.join(each, ["day", "currency"], "left").select("execution_id", "currency", "cost", F.coalesce("share", F.lit(0.0)).alias("share"))
    left = shares.where("payers IS NULL").select(F.lit(None).cast("string").alias("execution_id"), "currency", F.lit(0.0).alias("cost"), F.col("shared").alias("share"))
    sums = charged.unionByName(left).groupBy("execution_id", "currency").agg(F.sum("cost").alias("direct_cost"), F.sum("share").alias("shared_cost"))
    return sums.withColumn("full_cost", F.col("direct_cost") + F.col("shared_cost"))


def bill_against_usage(billing: DataFrame, batches: DataFrame, series: DataFrame, collected_at: str = DEFAULT_COLLECTED_AT) -> DataFrame:
    """Each run's bill next to what its vcore-seconds and running time explain.

    The two prices are fitted per currency by least squares, from sums that one aggregation
    gives. Runs take part if all their jobs have times and executor telemetry.
    """
    billed = cost_pairs(billing).groupBy("execution_id", "currency").agg(F.sum("cost").alias("billed_cost"))
    used = points_in_interval(series, batches, collected_at, types=[EXECUTOR_VCORE_METRIC]).groupBy("batch_id").agg(F.sum("value").alias("used"))
    jobs = with_batch_parts(batches).where("execution_id IS NOT NULL").join(used, "batch_id", "left")
    run_sec = seconds_between("end_time", "start_time")
    runs = jobs.groupBy("execution_id").agg(
        F.bool_and(run_sec.isNotNull() & F.col("used").isNotNull()).alias("whole"), F.sum(run_sec).alias("run_sec"), F.sum("used").alias("vcore_seconds")
    )
    rows = cut_lineage(billed.join(runs.where("whole"), "execution_id").drop("whole"))
    v, r, cost = F.col("vcore_seconds"), F.col("run_sec"), F.col("billed_cost")
    sums = rows.groupBy("currency").agg(*(F.sum(x * y).alias(name) for name, x, y in (("vv", v, v), ("rr", r, r), ("vr", v, r), ("vc", v, cost), ("rc", r, cost))))
    size = F.expr("vv * rr - vr * vr")
    known = F.when(size > F.expr("vv * rr") * 1e-12, size)  # else the two prices cannot be told apart
    prices = sums.select("currency", (F.expr("vc * rr - rc * vr") / known).alias("a"), (F.expr("rc * vv - vc * vr") / known).alias("b"))
    priced = rows.join(prices, "currency").withColumn("expected_cost", v * F.col("a") + r * F.col("b"))
    ratio = F.try_divide("billed_cost", "expected_cost")
    return priced.select("execution_id", "currency", "billed_cost", "run_sec", "vcore_seconds", "expected_cost", ratio.alias("billed_ratio"))


def _stage_costs(billing: DataFrame, currency: str) -> DataFrame:
    """Per execution, the cost of its write and of its read jobs; the job is in the line's ``batch-id`` label."""

    def of(stage: str) -> Column:
        is_job = F.exists("labels", lambda label: (label["key"] == "batch-id") & label["value"].startswith(f"{stage}-"))
        return F.sum(F.when(is_job, F.col("cost")))

    pairs = filter_billing(explode_labels(billing.where(F.col("currency") == currency)))
    return pairs.groupBy(F.col("label.value").alias("execution_id")).agg(of(WRITE_STAGE).alias("write"), of(READ_STAGE).alias("read"))


def format_lifetime_cost(
    write_records: DataFrame, read_records: DataFrame, billing: DataFrame, prices: DataFrame, region: str = "south-1", months: int = 12, reads: int = 100
) -> DataFrame:
    """Formats and codecs ranked by what a million records cost: written once, stored for ``months``, read ``reads`` times."""
    shape = """format string, compression string, executions bigint, write_cost double, read_cost double, monthly_storage_cost double,
        lifetime_cost double, cost_rank bigint"""
    price = prices.where((F.col("storage_class") == "STANDARD") & (F.col("region") == region)).first()
    if price is None:
        return prices.sparkSession.createDataFrame([], shape)
    measures = execution_measures(write_records, read_records).where("size_in_bytes IS NOT NULL AND record_count > 0")
    runs = measures.join(_stage_costs(billing, price["currency"]).where("write IS NOT NULL AND read IS NOT NULL"), "execution_id")
    stored = F.col("size_in_bytes") / 1e9 * price["price_per_gb_month"]
    per_million = lambda c: F.sum(c) / (F.sum("record_count") / 1e6)
    costs = runs.groupBy("format", "compression").agg(
        F.count("*").alias("executions"),
        per_million(F.col("write")).alias("write_cost"),
        per_million(F.col("read")).alias("read_cost"),
        per_million(stored).alias("monthly_storage_cost"),
    )
    whole = costs.withColumn("lifetime_cost", F.col("write_cost") + reads * F.col("read_cost") + months * F.col("monthly_storage_cost"))
    return whole.withColumn("cost_rank", F.rank().over(Window.orderBy("lifetime_cost")).cast("bigint"))  # one row per format and codec
