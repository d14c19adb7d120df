"""Order statistics and neighbours without holding a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storagebench.session import cut_lineage


def range_parts(df: DataFrame, *order: str) -> DataFrame:
    """``df`` checkpointed in ranges of ``order`` of about equal size, numbered in ``_part``.

    Work that needs sorted neighbours can then go part by part, however the values
    are spread, with a small table of part edges to join the parts up.
    """
    return cut_lineage(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))


def with_next(df: DataFrame, keys: list[str], order: str, out_col: str) -> DataFrame:
    """Add the next higher ``order`` value among the rows with equal ``keys``, NULL for the last.

    Rows are ranged by keys and order, so a key with very many rows is spread over several
    ranges; the first row of the next range continues it. (keys, order) must be unique.
    """
    parts = range_parts(df, *keys, order)
    firsts = parts.groupBy("_part").agg(F.min(F.struct(*keys, order)).alias("_first"))
    after = firsts.select("_part", F.lead("_first").over(Window.orderBy("_part")).alias("_after"))  # one row per range
    goes_on = F.lit(True)
    for key in keys:
        goes_on = goes_on & F.col(key).eqNullSafe(F.col(f"_after.{key}"))
    following = F.lead(order).over(Window.partitionBy("_part", *keys).orderBy(order))
    found = F.coalesce(following, F.when(goes_on, F.col(f"_after.{order}")))
    return parts.join(after, "_part").select(*df.columns, found.alias(out_col))


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the two middle values when even).

    Equal values are counted, not listed. The distinct values are put into ranges;
    totals per range tell which one holds a middle rank, and only that range is
    ranked. NULL values are ignored; a group without values has no row.
    """
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counted = range_parts(values.groupBy(*group_cols, "_v").agg(F.count("*").alias("_n")), *group_cols, "_v")
    parts = counted.groupBy(*group_cols, "_part").agg(F.sum("_n").alias("_in_part"))
    group, before = Window.partitionBy(*group_cols), F.sum("_in_part").over(
        Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = parts.select("*", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_in_part").over(group).alias("_all"))
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = ranked.where((F.col("_before") < high) & (F.col("_before") + F.col("_in_part") >= low))
    inside = counted.join(middle, [*group_cols, "_part"])
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*group_cols, "_part").orderBy("_v"))
    chosen = inside.withColumn("_upto", upto).where((F.col("_upto") >= low) & (F.col("_upto") - F.col("_n") < high))
    return chosen.groupBy(*group_cols).agg(((F.min("_v") + F.max("_v")) / 2.0).alias(out_col))
