"""File layouts of the extracted slice: what sorting or partitioning saves a filter.

A reader skips what cannot match: whole folders of a partitioned copy, and the parts of a
sorted copy's files whose smallest and largest values lie outside the filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storagebench.operators import transactions as tx
from storagebench.plans.benchmark import timed
from storagebench.schemas import AVRO_SOURCE
from storagebench.session import new_run_dir, use_utc
from storagebench.sources.formats import normalize_codec, normalize_format
from storagebench.sources.listing import file_totals, list_files
from storagebench.sources.tables import read_table

LAYOUTS = ("plain", "sorted", "by_month")
LAYOUT_SCHEMA = """layout string, record_count bigint, filtered_count bigint, num_files bigint, size_in_bytes bigint,
    write_duration_sec double, filter_duration_sec double"""


def write_layout(df: DataFrame, path: str, layout: str, fmt: str = "parquet", compression: str = "snappy") -> None:
    """Write ``df`` as it comes, sorted by block time over all files, or with a subfolder per month."""
    fmt = normalize_format(fmt)
    codec = normalize_codec(fmt, compression)
    if layout == "sorted":
        df = df.orderBy("block_timestamp")
    elif layout == "by_month":
        df = df.hint("rebalance", tx.MONTH)  # few files per month, and several tasks for a large one
    elif layout != "plain":
        raise ValueError(f"unknown layout {layout!r}; expected one of {', '.join(LAYOUTS)}")
    writer = df.write.format(AVRO_SOURCE if fmt == "avro" else fmt).option("compression", codec or "none").option("header", "true")
    (writer.partitionBy(tx.MONTH) if layout == "by_month" else writer).save(path)


def read_layout(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a copy of any layout with the columns and types of ``like``."""
    fmt = normalize_format(fmt)
    reader = spark.read.format(AVRO_SOURCE if fmt == "avro" else fmt).schema(like.schema).option("header", "true")
    return reader.load(path).select(*like.columns)


def compare_layouts(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", compression: str = "snappy", root: str | None = None
) -> DataFrame:
    """Write the extracted slice in each layout, one at a time, and time the benchmark's date filter on the copy."""
    use_utc(spark)
    root = root or new_run_dir(spark, "layouts")
    slice_ = tx.extract_transactions(read_table(spark, data_dir, "transactions"))
    rows = []
    for layout in LAYOUTS:
        path = f"{root}/{layout}"
        _, write_sec = timed(lambda: write_layout(slice_, path, layout, fmt, compression))
        copy = read_layout(spark, path, slice_, fmt)
        filtered, filter_sec = timed(lambda: tx.filter_month_range(copy).count())
        files = file_totals(list_files(spark, path)).first()
        rows.append((layout, copy.count(), filtered, files["num_files"], files["size_in_bytes"], write_sec, filter_sec))
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)
