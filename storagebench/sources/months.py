"""A catalog table stored by month, and its refresh.

Every month is a partition with a folder of its own. A refresh writes the months whose rows
changed to new folders and then defines the table anew, with the old folders for all other
months. The new definition takes the table's name last, so a refresh that fails leaves the
old table as it was. Folders that are no longer used stay in place, since readers may still
have them open.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storagebench.operators.differences import groups_compared, rows_changed
from storagebench.session import glob_paths
from storagebench.sources.catalog import create_namespace, table_folder, take_name

NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # the folder name that Spark gives to NULL


def _partition(column: str, month: str) -> str:
    return f"PARTITION (`{column}` = {'NULL' if month == NO_MONTH else repr(month)})"


def month_folders(spark: SparkSession, table: str, column: str) -> dict[str, str]:
    """The folder of each month; none if the table is not stored by ``column``."""
    if column not in [c.name for c in spark.catalog.listColumns(table) if c.isPartition]:
        return {}
    months = [row["partition"].partition("=")[2] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    found = {}
    for month in months:
        about = spark.sql(f"DESCRIBE EXTENDED {table} {_partition(column, month)}").where("col_name = 'Location'")
        found[month] = about.first()["data_type"]
    return found


def _write_months(df: DataFrame, folder: str, column: str) -> dict[str, str]:
    """Write ``df`` with a subfolder per month; returns those."""
    df.hint("rebalance", column).write.partitionBy(column).parquet(folder)  # few files per month, several tasks for a large one
    return {path.rpartition("=")[2]: path for path in glob_paths(df.sparkSession, f"{folder}/{column}=*")}


def _define(like: DataFrame, table: str, location: str, column: str, folders: dict[str, str]) -> None:
    """Let ``table`` consist of these folders."""
    spark = like.sparkSession
    create_namespace(spark, table, location)
    run = uuid.uuid4().hex
    staged = f"{table}_new_{run}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    spark.sql(f"CREATE TABLE {staged} ({columns}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{table_folder(table, location)}/{run}'")
    if folders:
        parts = " ".join(f"{_partition(column, month)} LOCATION '{path}'" for month, path in sorted(folders.items()))
        spark.sql(f"ALTER TABLE {staged} ADD {parts}")
    take_name(spark, staged, table)


def store_by_month(df: DataFrame, table: str, location: str, column: str) -> None:
    """Replace ``table`` with ``df``, stored by the date ``column`` below the shared folder ``location``."""
    _define(df, table, location, column, _write_months(df, f"{table_folder(table, location)}/{uuid.uuid4().hex}", column))


def refresh_months(df: DataFrame, table: str, location: str, column: str) -> DataFrame:
    """Bring ``table`` up to the rows of ``df``, writing only the months whose rows differ.

    Returns, per month in either state, its rows before and after, those added and removed
    (repeats counted), and whether it was replaced. A missing table counts as empty. One that
    is not yet stored by month is written as a whole, once; one with other columns is refused.
    """
    spark = df.sparkSession
    old = spark.table(table) if spark.catalog.tableExists(table) else df.limit(0)
    if sorted(old.dtypes) != sorted(df.dtypes):
        raise ValueError(f"{table} has other columns than the rows it should hold; extract it anew")
    compared = groups_compared(old, df, column).collect()  # one row per month
    folders = month_folders(spark, table, column) if spark.catalog.tableExists(table) else {}
    name = lambda month: NO_MONTH if month is None else str(month)
    stale = [r[column] for r in compared if not r["same"] or name(r[column]) not in folders]
    report = [(r[column], r["rows_before"], r["rows_after"], 0, 0) for r in compared if r[column] not in stale]
    if stale:
        chosen = F.col(column).isin([m for m in stale if m is not None])
        chosen = F.coalesce(chosen, F.lit(None in stale))
        folder = f"{table_folder(table, location)}/{uuid.uuid4().hex}"
        written = _write_months(df.where(chosen), folder, column)
        stored = spark.read.schema(df.schema).parquet(folder)
        report += [tuple(r) for r in rows_changed(old.where(chosen), stored, column).collect()]
        kept = {month: path for month, path in folders.items() if month not in {name(m) for m in stale}}
        _define(df, table, location, column, kept | written)
    shape = f"`{column}` {df.schema[column].dataType.simpleString()}, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint"
    return spark.createDataFrame(report, shape).withColumn("replaced", F.expr("rows_added > 0 or rows_removed > 0"))
