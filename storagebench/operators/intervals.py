"""Whether formats differ in write and read time, or the gap could be chance.

Each format's executions are redrawn many times: in every redraw an execution counts a
random number of times, once on average. The weights come from hashes, so all redraws are
made in one pass, wherever the rows lie, and give the same result each time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storagebench.operators.metrics import execution_measures

#: Fewest executions for which an interval is given.
MIN_EXECUTIONS = 10


def _redraw_weight(redraw: Column, *row: str) -> Column:
    """How often a row counts in a redraw: a Poisson number with mean 1."""
    place = F.shiftrightunsigned(F.xxhash64(redraw, *row), 11) * F.lit(2.0**-53)
    reached, weight = 0.0, F.lit(0)
    for n in range(12):
        reached += math.exp(-1) / math.factorial(n)
        weight = weight + (place >= reached).cast("int")
    return weight


def time_per_record(write_records: DataFrame, read_records: DataFrame) -> DataFrame:
    """``measure`` (write or read), ``format``, ``execution_id`` and the logarithm of the seconds per record."""
    runs = execution_measures(write_records, read_records)
    each = [F.struct(F.lit(name).alias("measure"), F.try_divide(c, F.col("record_count")).alias("sec")) for name, c in
            (("write", F.col("write_duration_sec")), ("read", F.col("read_total_duration_sec")))]
    values = runs.select("format", "execution_id", F.inline(F.array(*each))).distinct()
    return values.where("sec > 0").select("measure", "format", "execution_id", F.log("sec").alias("log_sec"))


def format_gap_intervals(write_records: DataFrame, read_records: DataFrame, redraws: int = 2000, level: float = 0.95) -> DataFrame:
    """Per measure and pair of formats: the ratio of their mean times per record and its interval.

    Means are geometric. An interval needs ten executions of both formats; ``differs`` says
    whether it leaves out 1.
    """
    values = time_per_record(write_records, read_records)
    drawn = values.select("*", F.explode(F.sequence(F.lit(1), F.lit(redraws))).alias("redraw"))
    weight = _redraw_weight(F.col("redraw"), "measure", "format", "execution_id")
    sums = drawn.select("measure", "format", "redraw", "log_sec", weight.alias("w")).groupBy("measure", "format", "redraw").agg(
        F.count("*").alias("n"), F.avg("log_sec").alias("mean"), F.try_divide(F.sum(F.col("w") * F.col("log_sec")), F.sum("w")).alias("drawn")
    )
    a = sums.select("measure", "redraw", *(F.col(c).alias(f"{c}_a") for c in ("format", "n", "mean", "drawn")))
    b = sums.select("measure", "redraw", *(F.col(c).alias(f"{c}_b") for c in ("format", "n", "mean", "drawn")))
    gaps = a.join(b, ["measure", "redraw"]).where("format_a < format_b")  # redraws x pairs of formats
    tail = (1 - level) / 2
    ends = gaps.groupBy("measure", "format_a", "format_b").agg(
        F.max("n_a").alias("executions_a"),
        F.max("n_b").alias("executions_b"),
        F.exp(F.max(F.col("mean_a") - F.col("mean_b"))).alias("time_ratio"),
        F.percentile(F.col("drawn_a") - F.col("drawn_b"), F.array(F.lit(tail), F.lit(1 - tail))).alias("_ends"),
    )
    enough = F.least("executions_a", "executions_b") >= MIN_EXECUTIONS
    low, high = (F.when(enough, F.exp(F.col("_ends")[i])) for i in (0, 1))
    with_ends = ends.select("measure", "format_a", "format_b", "executions_a", "executions_b", "time_ratio", low.alias("ratio_low"), high.alias("ratio_high"))
    return with_ends.withColumn("differs", (F.col("ratio_low") > 1) | (F.col("ratio_high") < 1))
