"""Storage listings: per-run file statistics and leftover folders.

Objects are assigned to a run by parsing ``data/{format}/{execution_id}/``
from their name, then equi-joined with runs on both parts. Objects are
aggregated per folder before the join, so a folder with a huge number of
files reaches the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storagebench.functions import last_segment, object_folder
from storagebench.operators.billing import execution_formats

MARKER = "_SUCCESS"


def with_folder(objects: DataFrame) -> DataFrame:
    """Add the run folder (format, execution_id) and the name's last segment."""
    folder = object_folder("name")
    return (
        objects.withColumn("folder_format", folder["format"])
        .withColumn("folder_execution_id", folder["execution_id"])
        .withColumn("segment", last_segment("name"))
    )


def _is_data_file() -> F.Column:
    return (F.col("segment") != "") & ~F.col("segment").startswith(MARKER)


def _folder_totals(objects: DataFrame, data_files_only: bool) -> DataFrame:
    parsed = with_folder(objects).where(F.col("folder_format").isNotNull())
    if data_files_only:
        parsed = parsed.where(_is_data_file())
    return parsed.groupBy(
        F.col("folder_format").alias("format"), F.col("folder_execution_id").alias("execution_id")
    ).agg(
        F.sum("size").alias("_bytes"),
        F.count("*").alias("_files"),
        F.min("time_created").alias("_first"),
        F.max("updated").alias("_last"),
    )


def data_file_stats(write_records: DataFrame, objects: DataFrame) -> DataFrame:
    """Per run: bytes, count and mean size of data files (no folders, no markers)."""
    totals = _folder_totals(objects, data_files_only=True)
    runs = execution_formats(write_records)
    files = F.coalesce("_files", F.lit(0)).cast("bigint")
    size = F.coalesce("_bytes", F.lit(0)).cast("bigint")
    return runs.join(totals, ["execution_id", "format"], "left").select(
        "execution_id",
        "format",
        size.alias("size_in_bytes"),
        files.alias("num_files"),
        F.when(files > 0, size / files).alias("avg_file_size_bytes"),
    )


def object_stats(write_records: DataFrame, objects: DataFrame) -> DataFrame:
    """Per run, over every object of its folder: size, count, mean, first and last time."""
    totals = _folder_totals(objects, data_files_only=False)
    runs = execution_formats(write_records)
    files = F.coalesce("_files", F.lit(0)).cast("bigint")
    size = F.coalesce("_bytes", F.lit(0)).cast("bigint")
    return runs.join(totals, ["execution_id", "format"], "left").select(
        "execution_id",
        "format",
        size.alias("total_size_bytes"),
        files.alias("num_files"),
        F.when(files > 0, size / files).otherwise(F.lit(0.0)).alias("avg_file_size_bytes"),
        F.col("_first").alias("earliest_creation_time"),
        F.col("_last").alias("latest_update_time"),
    )


def small_file_report(write_records: DataFrame, objects: DataFrame, threshold: int = 134217728) -> DataFrame:
    """Runs with more than one data file whose mean file size is below ``threshold``."""
    return (
        data_file_stats(write_records, objects)
        .where((F.col("num_files") > 1) & (F.col("avg_file_size_bytes") < threshold))
        .select("execution_id", "format", "num_files", "size_in_bytes", "avg_file_size_bytes")
    )


def orphan_objects(objects: DataFrame, write_records: DataFrame) -> DataFrame:
    """Run folders whose execution has no write record."""
    parsed = with_folder(objects).where(F.col("folder_format").isNotNull())
    folders = parsed.groupBy(
        F.col("folder_format").alias("format"), F.col("folder_execution_id").alias("execution_id")
    ).agg(
        F.count("*").alias("objects"),
        F.sum("size").alias("total_bytes"),
        F.max(F.col("segment").startswith(MARKER)).alias("has_success_marker"),
    )
    known = write_records.select("execution_id").where(F.col("execution_id").isNotNull()).distinct()
    return folders.join(known, "execution_id", "left_anti").select(
        "format", "execution_id", "objects", "total_bytes", "has_success_marker"
    )


def storage_footprint_by_format(objects: DataFrame) -> DataFrame:
    """Per format folder: runs, data files, markers and bytes left in storage."""
    parsed = with_folder(objects).where(F.col("folder_format").isNotNull())
    per_run = parsed.groupBy("folder_format", "folder_execution_id").agg(
        F.count_if(_is_data_file()).alias("_data"),
        F.count_if(F.col("segment").startswith(MARKER)).alias("_markers"),
        F.sum("size").alias("_bytes"),
    )
    return per_run.groupBy(F.col("folder_format").alias("format")).agg(
        F.count("*").alias("runs"),
        F.sum("_data").cast("bigint").alias("data_files"),
        F.sum("_markers").cast("bigint").alias("markers"),
        F.sum("_bytes").cast("bigint").alias("total_bytes"),
    )


def storage_cost_by_format(
    objects: DataFrame, write_records: DataFrame, prices: DataFrame, region: str = "south-1"
) -> DataFrame:
    """Monthly cost of the copies left in storage, per format, codec and currency.

    The codec is that of the copy's latest write record. Objects whose storage class
    has no price in ``region`` are counted in rows without currency and cost.
    """
    sizes = (
        with_folder(objects)
        .where(F.col("folder_format").isNotNull())
        .groupBy(F.col("folder_format").alias("format"), F.col("folder_execution_id").alias("execution_id"), "storage_class")
        .agg(F.sum("size").alias("_bytes"))
    )
    codecs = write_records.groupBy("execution_id", F.lower("format").alias("format")).agg(
        F.max(F.struct("job_end_time", "compression"))["compression"].alias("compression")
    )
    offered = prices.where(F.col("region") == region).select("storage_class", "price_per_gb_month", "currency").distinct()
    priced = sizes.join(codecs, ["execution_id", "format"], "left").join(offered, "storage_class", "left")
    per_copy = priced.groupBy("format", "compression", "currency", "execution_id").agg(
        F.sum("_bytes").alias("_bytes"), F.sum(F.col("_bytes") / F.lit(1e9) * F.col("price_per_gb_month")).alias("_cost")
    )
    return per_copy.groupBy("format", "compression", "currency").agg(
        F.count("*").alias("copies"), F.sum("_bytes").alias("total_bytes"), F.sum("_cost").alias("monthly_cost")
    )
