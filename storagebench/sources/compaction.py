"""Rewriting run folders that hold many small data files into fewer, larger ones.

The scan does the packing: told a task size near the target, Spark puts small files
together and splits large ones, and each task writes one file. No row is shuffled, so
rows that lay together stay together and compress as before.

The new files are written beside the folder and read back. Only if they hold the same
rows do the folders swap names. A rewrite that fails before that leaves the folder as it
was; one that is interrupted between the two renames is put right by the next call. The
old files stay in ``_{name}.replaced-…`` beside the folder, for the caller to delete.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storagebench.functions import row_hash
from storagebench.session import move_folder, path_exists
from storagebench.sources.formats import normalize_codec, normalize_format, scan_copy, write_copy
from storagebench.sources.listing import file_totals, list_files

log = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20
COMPACTION_SCHEMA = """format string, compression string, record_count bigint, files_before bigint, files_after bigint,
    bytes_before bigint, bytes_after bigint"""


def row_digest(df: DataFrame) -> tuple:
    """Row count and two hash sums, equal for tables with the same rows in any order, repeats included."""
    sums = [F.sum(row_hash(df.columns, seed).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count("*"), *sums).first())


def _sizes(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Number of data files, their bytes, and the largest one's."""
    files = list_files(spark, path)
    totals = file_totals(files).first()
    largest = files.agg(F.max("length")).first()[0]
    return totals["num_files"], totals["size_in_bytes"], largest or 0


def is_fragmented(files: int, size: int, target_bytes: int) -> bool:
    """Whether a folder has several data files that are on average below half of the target."""
    return files > 1 and size / files < target_bytes / 2


def _scan_packed(spark: SparkSession, path: str, fmt: str, task_bytes: int) -> DataFrame:
    """The copy in tasks of about ``task_bytes`` of input, whatever the number of cores."""
    packed = spark.newSession()  # with settings of its own
    packed.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    packed.conf.set("spark.sql.files.maxPartitionBytes", str(task_bytes))
    packed.conf.set("spark.sql.files.openCostInBytes", "0")
    packed.conf.set("spark.sql.files.minPartitionNum", "1")
    return scan_copy(packed, path, fmt)


def _rewrite(spark: SparkSession, path: str, staging: str, fmt: str, codec: str, target_bytes: int, size: int) -> str:
    """Write the copy anew below ``staging``; returns the folder.

    Files can grow or shrink when they are encoded anew. If that leaves them off the
    target, the rows are written once more with the ratio just seen.
    """
    task_bytes = target_bytes
    for attempt in range(3):
        folder = f"{staging}/{attempt}"
        write_copy(_scan_packed(spark, path, fmt, task_bytes), folder, fmt, codec)
        files, new_size, largest = _sizes(spark, folder)
        if not is_fragmented(files, new_size, target_bytes) and largest <= 2 * target_bytes:
            break
        task_bytes = max(1, int(target_bytes * size / max(new_size, 1)))
    return folder


def restore_interrupted(spark: SparkSession, path: str) -> None:
    """If an earlier rewrite stopped while the folders swapped names, put the old one back, or aside if the new one is there."""
    parent, _, name = path.rstrip("/").rpartition("/")
    marker = f"{parent}/_{name}.swapping"
    if path_exists(spark, marker):
        move_folder(spark, marker, f"{parent}/_{name}.replaced-{uuid.uuid4().hex}" if path_exists(spark, path) else path)


def compact_folder(spark: SparkSession, path: str, fmt: str, compression: str | None, target_bytes: int = TARGET_BYTES) -> dict:
    """Rewrite one run folder in its own format and codec if its files are too small on average.

    Returns its row count and its data files and bytes before and after.
    """
    path = path.rstrip("/")
    fmt, codec = normalize_format(fmt), normalize_codec(fmt, compression)
    restore_interrupted(spark, path)
    files, size, _ = _sizes(spark, path)
    report = {"format": fmt, "compression": codec, "files_before": files, "bytes_before": size}
    if not is_fragmented(files, size, target_bytes):
        return report | {"record_count": scan_copy(spark, path, fmt).count() if files else 0, "files_after": files, "bytes_after": size}
    parent, _, name = path.rpartition("/")
    run = uuid.uuid4().hex
    folder = _rewrite(spark, path, f"{parent}/_{name}.compacted-{run}", fmt, codec, target_bytes, size)
    old, new = row_digest(scan_copy(spark, path, fmt)), row_digest(scan_copy(spark, folder, fmt))
    if old != new:
        raise ValueError(f"the rewritten rows of {path} differ from the old ones, which stay in place")
    files_after, size_after, _ = _sizes(spark, folder)
    if files_after < files:
        marker = f"{parent}/_{name}.swapping"
        move_folder(spark, path, marker)
        move_folder(spark, folder, path)
        move_folder(spark, marker, f"{parent}/_{name}.replaced-{run}")
        log.info("%s: %d files became %d; the old ones are in _%s.replaced-%s", path, files, files_after, name, run)
    else:
        files_after, size_after = files, size
    return report | {"record_count": old[0], "files_after": files_after, "bytes_after": size_after}


def compact_run_folders(spark: SparkSession, write_records: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact the folder of every write record, one at a time; one report row per folder.

    Records without a folder (it was deleted after reading) have no row.
    """
    runs = write_records.select("output_path", "format", "compression").distinct().orderBy("output_path")
    rows = []
    for run in runs.toLocalIterator():
        restore_interrupted(spark, run["output_path"])
        if path_exists(spark, run["output_path"]):
            rows.append(compact_folder(spark, run["output_path"], run["format"], run["compression"], target_bytes))
    return spark.createDataFrame(rows, COMPACTION_SCHEMA)
