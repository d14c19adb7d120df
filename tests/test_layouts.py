"""Layouts of the slice: all rows in each, and readers that skip what cannot match."""

from __future__ import annotations

import pytest

from storagebench.operators import transactions as tx
from storagebench.plans.layouts import compare_layouts, read_layout, write_layout
from tests.conftest import data_dir, spark_rows


@pytest.mark.parametrize("fmt", ["parquet", "csv", "avro"])
def test_every_layout_holds_the_slice(spark, tmp_path, fmt):
    slice_ = tx.extract_transactions(spark.read.parquet(f"{data_dir('odd')}/transactions.parquet"))
    rows = compare_layouts(spark, data_dir("odd"), fmt, "snappy", str(tmp_path / "all")).collect()
    assert [r.layout for r in rows] == ["plain", "sorted", "by_month"]
    assert {(r.record_count, r.filtered_count) for r in rows} == {(slice_.count(), tx.filter_month_range(slice_).count())}
    assert all(r.num_files > 0 and r.size_in_bytes > 0 and r.write_duration_sec >= 0 and r.filter_duration_sec >= 0 for r in rows)
    wanted = spark_rows(slice_)
    for r in rows:
        copy = read_layout(spark, str(tmp_path / "all" / r.layout), slice_, fmt)
        assert copy.dtypes == slice_.dtypes and spark_rows(copy) == wanted


def test_readers_skip_files(spark, tmp_path):
    slice_ = tx.extract_transactions(spark.read.parquet(f"{data_dir('sf0.01')}/transactions.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        write_layout(slice_, str(tmp_path / "sorted"), "sorted")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    by_file = spark.read.parquet(str(tmp_path / "sorted")).selectExpr("*", "_metadata.file_path AS f").groupBy("f")
    spans = sorted((r.a, r.b) for r in by_file.agg({"*": "count"}).join(by_file.agg(tx.F.min("block_timestamp").alias("a"), tx.F.max("block_timestamp").alias("b")), "f").collect())
    assert len(spans) > 3 and all(end <= start for (_, end), (start, _) in zip(spans, spans[1:]))

    write_layout(slice_, str(tmp_path / "month"), "by_month")
    filtered = tx.filter_month_range(read_layout(spark, str(tmp_path / "month"), slice_))
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(block_timestamp_month" in plan
    assert {f.split("block_timestamp_month=")[1][:10] for f in filtered.inputFiles()} >= {"2023-01-01", "2023-02-01"}
    read = {r.f.split("block_timestamp_month=")[1][:10] for r in filtered.selectExpr("input_file_name() AS f").distinct().collect()}
    assert read == {"2023-01-01", "2023-02-01"}
    with pytest.raises(ValueError):
        write_layout(slice_, str(tmp_path / "other"), "shuffled")
