"""Round trips of the transaction table through each file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storagebench.session import new_run_dir, use_utc
from storagebench.sources import formats
from storagebench.sources.tables import read_table


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "transactions")


def parquet_round_trip(
    spark: SparkSession, data_dir: str, path: str | None = None, compression: str = "snappy"
) -> DataFrame:
    """Overwrite ``path`` with the table as Parquet and read it back."""
    df = _transactions(spark, data_dir)
    path = path or new_run_dir(spark, "round-trip-parquet")
    formats.write_parquet(df, path, compression)
    return formats.scan_parquet(spark, path)


def orc_round_trip(
    spark: SparkSession, data_dir: str, path: str | None = None, compression: str = "snappy"
) -> DataFrame:
    """Overwrite ``path`` with the table as ORC and read it back."""
    df = _transactions(spark, data_dir)
    path = path or new_run_dir(spark, "round-trip-orc")
    formats.write_orc(df, path, compression)
    return formats.scan_orc(spark, path)


def avro_round_trip(
    spark: SparkSession, data_dir: str, path: str | None = None, compression: str = "snappy"
) -> DataFrame:
    """Overwrite ``path`` with the table as Avro and read it back."""
    df = _transactions(spark, data_dir)
    path = path or new_run_dir(spark, "round-trip-avro")
    formats.write_avro(df, path, compression)
    return formats.scan_avro(spark, path)


def csv_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Overwrite ``path`` with lossless headed CSV and read it back with the table's schema."""
    df = _transactions(spark, data_dir)
    path = path or new_run_dir(spark, "round-trip-csv")
    formats.write_csv(df, path, lossless=True)
    return formats.scan_csv(spark, path, schema=df.schema, lossless=True)


def csv_untyped_read(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write default headed CSV and read it as the benchmark does: all strings."""
    df = _transactions(spark, data_dir)
    path = path or new_run_dir(spark, "untyped-csv")
    formats.write_csv(df, path)
    return formats.scan_csv(spark, path)
