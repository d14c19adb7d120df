"""Which batch jobs ran at the same time, by a sweep over their start and end times.

Instead of comparing jobs in pairs, all start and end times are sorted once. Running
totals of jobs started and ended, and of the time during which two or more jobs ran,
tell everything about a job from the totals at its own two times. The times are swept
range by range; a table with one row per range carries the totals from one to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storagebench.functions import micros
from storagebench.operators.aggregates import range_parts
from storagebench.schemas import DEFAULT_COLLECTED_AT
from storagebench.session import cut_lineage


def running_jobs(batches: DataFrame, collected_at: str = DEFAULT_COLLECTED_AT) -> DataFrame:
    """``batch_id``, ``begin`` and ``end`` (microseconds) of jobs that ran; a job without an end runs until ``collected_at``."""
    end = F.coalesce(F.col("end_time").cast("timestamp"), F.to_timestamp(F.lit(collected_at)))
    return batches.select("batch_id", micros("start_time").alias("begin"), micros(end).alias("end")).where("end > begin")


def activity_totals(jobs: DataFrame) -> DataFrame:
    """One row per time ``at`` at which jobs begin or end, with the totals up to that time.

    ``begun_before`` counts jobs that began earlier, ``ended`` those that ended then or
    earlier, and ``shared`` the microseconds before it in which at least two jobs ran.
    """
    begin = F.struct(F.col("begin").alias("at"), F.lit(1).alias("begins"), F.lit(0).alias("ends"))
    end = F.struct(F.col("end").alias("at"), F.lit(0).alias("begins"), F.lit(1).alias("ends"))
    changes = jobs.select(F.inline(F.array(begin, end))).groupBy("at").agg(F.sum("begins").alias("begins"), F.sum("ends").alias("ends"))
    times = range_parts(changes, "at")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    ranges = times.groupBy("_part").agg(F.sum("begins").alias("b"), F.sum("ends").alias("e"), F.min("at").alias("first"))
    carried = ranges.select(
        "_part",
        F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("_begun"),
        F.coalesce(F.sum("e").over(earlier), F.lit(0)).alias("_ended"),
        F.lead("first").over(Window.orderBy("_part")).alias("_next"),
    )
    swept = Window.partitionBy("_part").orderBy("at")
    begun, ended = F.col("_begun") + F.sum("begins").over(swept), F.col("_ended") + F.sum("ends").over(swept)
    gap = F.coalesce(F.lead("at").over(swept), F.col("_next"), F.col("at")) - F.col("at")
    counted = cut_lineage(
        times.join(carried, "_part").select(
            "_part", "at", (begun - F.col("begins")).alias("begun_before"), ended.alias("ended"), F.when(begun - ended >= 2, gap).otherwise(0).alias("_shared")
        )
    )
    sums = counted.groupBy("_part").agg(F.sum("_shared").alias("s"))
    offsets = sums.select("_part", F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("_offset"))
    shared = F.col("_offset") + F.sum("_shared").over(swept) - F.col("_shared")
    return counted.join(offsets, "_part").select("at", "begun_before", "ended", shared.alias("shared"))


def job_overlaps(batches: DataFrame, collected_at: str = DEFAULT_COLLECTED_AT) -> DataFrame:
    """Per job that ran: its running time, how many other jobs ran meanwhile, and for how long at least one did.

    Jobs overlap if each begins before the other ends. Every job that ended by this job's
    begin also began before this job's end, so the two totals differ by the jobs that
    overlap it and the job itself.
    """
    jobs = running_jobs(batches, collected_at)
    totals = cut_lineage(activity_totals(jobs))
    at_begin = totals.select(F.col("at").alias("begin"), F.col("ended").alias("_ended"), F.col("shared").alias("_shared_before"))
    at_end = totals.select(F.col("at").alias("end"), "begun_before", "shared")
    return (
        jobs.join(at_begin, "begin")
        .join(at_end, "end")
        .select(
            "batch_id",
            ((F.col("end") - F.col("begin")) / F.lit(1e6)).alias("run_sec"),
            (F.col("begun_before") - F.col("_ended") - 1).cast("bigint").alias("overlapping_jobs"),
            ((F.col("shared") - F.col("_shared_before")) / F.lit(1e6)).alias("overlap_sec"),
        )
    )
