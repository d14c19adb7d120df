"""Stored distinct-value sketches: distinct counts of a growing table without rescanning it.

A sketch is a few kilobytes, whatever the number of values, and sketches can be merged. One
is kept per month and column, so a new month costs one scan of that month, and counts over
any range of months come from the stored sketches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storagebench.operators.transactions import MONTH

SKETCHED_COLUMNS = ("block_hash", "input_value", "output_value", "fee")
#: Base-2 logarithm of a sketch's size; 14 gives a standard error below 1%.
LOG_SIZE = 14


def month_sketches(df: DataFrame, columns: tuple[str, ...] = SKETCHED_COLUMNS) -> DataFrame:
    """Per month and column: the rows and a sketch of the distinct non-NULL values, from one scan."""
    values = [F.when(F.col(c).isNotNull(), F.xxhash64(c)) for c in columns]  # of all types alike, and '' counts
    sketches = [F.hll_sketch_agg(value, LOG_SIZE).alias(c) for value, c in zip(values, columns)]
    wide = df.groupBy(MONTH).agg(F.count("*").alias("row_count"), *sketches)
    named = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("sketch")) for c in columns))
    return wide.select(MONTH, "row_count", F.inline(named))


def store_months(df: DataFrame, path: str, months: list[str] | None = None) -> None:
    """Add the sketches of ``months`` (first days, by default all in ``df``) to the store, replacing their earlier ones.

    Only rows of these months are read; the filter reaches the scan.
    """
    if months is not None:
        df = df.where(F.col(MONTH).isin([F.lit(m).cast("date") for m in months]))
    writer = month_sketches(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(MONTH).parquet(path)


def distinct_counts(spark: SparkSession, path: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Per stored month and column: rows, distinct values in the month, and in all months from ``first`` up to it."""
    shape = f"{MONTH} date, row_count bigint, column_name string, sketch binary"
    stored = spark.read.schema(shape).parquet(path)
    if first is not None:
        stored = stored.where(F.col(MONTH) >= F.lit(first).cast("date"))
    if last is not None:
        stored = stored.where(F.col(MONTH) <= F.lit(last).cast("date"))
    to_date = Window.partitionBy("column_name").orderBy(MONTH)  # one row per month
    merged = stored.withColumn("_to_date", F.hll_union_agg("sketch").over(to_date))
    return merged.select(
        MONTH,
        "column_name",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("distinct_in_month"),
        F.hll_sketch_estimate("_to_date").alias("distinct_to_date"),
    )
