"""Which trigger message started which write job.

A write job does not name its message; it is the latest one of its format published before
the job was created. Messages and jobs are sorted together once, and each job takes the
last message above it. The sort is cut into ranges, with a small table that hands each
format's last message on to the ranges that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storagebench.functions import seconds_between
from storagebench.operators.aggregates import range_parts
from storagebench.operators.batches import with_batch_parts
from storagebench.schemas import WRITE_STAGE


def match_triggers_to_jobs(decoded_messages: DataFrame, batches: DataFrame, max_wait: float = 600) -> DataFrame:
    """One row per write job with its trigger, if one came at most ``max_wait`` seconds earlier, and one per trigger without a job.

    Of several messages published at the same time, the one with the greatest ID counts.
    """
    triggers = decoded_messages.where("valid AND action = 'write'").select("format", "message_id", "publish_time")
    jobs = with_batch_parts(batches).where((F.col("stage") == WRITE_STAGE) & F.col("format").isNotNull() & F.col("create_time").isNotNull())
    messages = triggers.where("publish_time IS NOT NULL").select("format", F.col("publish_time").alias("at"), F.lit(False).alias("is_job"), F.col("message_id").alias("id"))
    created = jobs.select(F.lower("format").alias("format"), F.col("create_time").alias("at"), F.lit(True).alias("is_job"), F.col("batch_id").alias("id"))
    events = range_parts(messages.unionByName(created), "format", "at", "is_job", "id")

    message = F.when(~F.col("is_job"), F.struct("at", "id"))
    tails = events.groupBy("format", "_part").agg(F.max(message).alias("_tail"))  # a few rows per range
    earlier = Window.partitionBy("format").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select("format", "_part", F.max("_tail").over(earlier).alias("_carried"))
    above = Window.partitionBy("format", "_part").orderBy("at", "is_job", "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = events.join(carried, ["format", "_part"]).withColumn("_last", F.coalesce(F.last(message, ignorenulls=True).over(above), "_carried"))

    wait = seconds_between("at", "_last.at")
    found = F.when(wait <= max_wait, F.col("_last"))
    matched = placed.where("is_job").select(
        F.col("id").alias("batch_id"), "format", found["id"].alias("message_id"), found["at"].alias("publish_time"), F.when(wait <= max_wait, wait).alias("wait_sec")
    )
    idle = triggers.join(matched.select("message_id"), "message_id", "left_anti")
    return matched.unionByName(idle, allowMissingColumns=True)
