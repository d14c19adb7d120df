"""Small hand-built inputs for boundary behaviour of the operators.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from storagebench.operators import billing as bill
from storagebench.operators import metrics as mt
from storagebench.operators import report as rp
from storagebench.operators import storage as st
from storagebench.operators import transactions as tx
from storagebench.schemas import READ_METRICS_SCHEMA, TRANSACTION_SCHEMA, WRITE_METRICS_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 5, 12, 0, 0, tzinfo=UTC)


def _tx(spark, rows: list[dict]):
    base = {f.name: None for f in TRANSACTION_SCHEMA.fields}
    filled = []
    for i, r in enumerate(rows):
        row = dict(base)
        row.update(hash=f"h{i}", size=100, virtual_size=50, version=1, lock_time=0, block_number=i,
                   block_timestamp=T0, block_timestamp_month=dt.date(2024, 1, 1), input_count=1,
                   output_count=1, output_value=decimal.Decimal(1))
        row.update(r)
        filled.append(row)
    return spark.createDataFrame(filled, TRANSACTION_SCHEMA)


def test_extract_window_is_exclusive_on_both_ends(spark):
    months = [dt.date(2022, 12, 1), dt.date(2023, 1, 1), dt.date(2024, 9, 1), dt.date(2024, 10, 1), None]
    df = _tx(spark, [{"block_timestamp_month": m} for m in months])
    kept = sorted(r["block_timestamp_month"] for r in tx.extract_transactions(df).collect())
    assert kept == [dt.date(2023, 1, 1), dt.date(2024, 9, 1)]


def test_month_range_is_half_open(spark):
    months = [dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1), None]
    df = _tx(spark, [{"block_timestamp_month": m} for m in months])
    kept = sorted(r["block_timestamp_month"] for r in tx.filter_month_range(df).collect())
    assert kept == [dt.date(2023, 1, 1), dt.date(2023, 2, 1)]


def test_even_filter_keeps_negative_even_and_zero(spark):
    df = _tx(spark, [{"block_number": n} for n in (-3, -2, 0, 1, None)])
    assert sorted(r["block_number"] for r in tx.filter_even(df).collect()) == [-2, 0]


def test_concat_key_skips_nulls(spark):
    rows = [("a", None, "b"), ("a", "b", None), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    keyed = tx.with_concat_key(df, ["x", "y", "z"])
    assert sorted(r["concat_values"] for r in keyed.collect()) == ["", "a_b", "a_b"]
    assert keyed.select("concat_values").distinct().count() == 2


def test_block_key_renders_fraction_without_trailing_zeros(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = _tx(spark, [
        {"block_hash": "bh", "block_number": 7, "block_timestamp": dt.datetime(2024, 1, 1, 0, 9, 58, 778500, tzinfo=UTC)},
        {"block_hash": None, "block_number": 8, "block_timestamp": T0},
    ])
    keys = sorted(r["concat_values"] for r in tx.block_concat_keys(df).collect())
    assert keys == ["8_2024-01-05 12:00:00", "bh_7_2024-01-01 00:09:58.7785"]


def test_all_null_fees_sum_to_null_but_rows_count(spark):
    df = _tx(spark, [{"fee": None, "is_coinbase": True}, {"fee": None, "is_coinbase": True}])
    row = tx.monthly_summary(df).first()
    assert row["soma_fee"] is None and row["quantidade_de_linhas"] == 2


def test_empty_table(spark):
    df = spark.createDataFrame([], TRANSACTION_SCHEMA)
    assert tx.record_count(df).first()[0] == 0
    assert tx.distinct_row_count(df).first().asDict() == {"rows": 0, "distinct_rows": 0}
    assert tx.monthly_group_count(df).first()[0] == 0
    assert tx.monthly_summary(df).count() == 0
    assert tx.latest_rows(df).count() == 0
    assert tx.distinct_key_count(df).first()[0] == 0


def test_distinct_rows_treat_nulls_as_equal(spark):
    df = _tx(spark, [{"hash": "same", "fee": None}, {"hash": "same", "fee": None}, {"hash": "other"}])
    df = df.withColumn("block_number", F.lit(1).cast("bigint"))
    assert tx.distinct_row_count(df).first().asDict() == {"rows": 3, "distinct_rows": 2}


def test_latest_rows_put_null_times_last_and_break_ties_by_hash(spark):
    df = _tx(spark, [{"hash": "b"}, {"hash": "a"}, {"hash": "c", "block_timestamp": None}])
    got = [(r["rank"], r["hash"]) for r in tx.latest_rows(df, 3).collect()]
    assert sorted(got) == [(1, "a"), (2, "b"), (3, "c")]


def test_block_intervals_cross_ranges_and_allow_negative_gaps(spark):
    times = {1: T0, 2: T0 - dt.timedelta(seconds=30), 5000: T0 + dt.timedelta(seconds=90), 9000: T0}
    df = _tx(spark, [{"block_number": n, "block_timestamp": t} for n, t in times.items()])
    got = {r["block_number"]: (r["prev_block_number"], r["gap_blocks"], r["interval_sec"])
           for r in tx.block_interval_stats(df).collect()}
    assert got == {2: (1, 1, -30), 5000: (2, 4998, 120), 9000: (5000, 4000, -90)}


def test_block_intervals_with_sparse_numbers(spark):
    numbers = [-7, 1, 10**15, 2 * 10**15, 2 * 10**15 + 1]
    df = _tx(spark, [{"block_number": n, "block_timestamp": T0 + dt.timedelta(seconds=i)} for i, n in enumerate(numbers)])
    got = sorted((r["block_number"], r["prev_block_number"], r["interval_sec"])
                 for r in tx.block_interval_stats(df).collect())
    assert got == [(1, -7, 1), (10**15, 1, 1), (2 * 10**15, 10**15, 1), (2 * 10**15 + 1, 2 * 10**15, 1)]


def _write_record(spark, execution_id, fmt="parquet"):
    row = {f.name: None for f in WRITE_METRICS_SCHEMA.fields}
    row.update(execution_id=execution_id, format=fmt, size_in_bytes=10)
    return row


def _read_record(execution_id, record_count):
    row = {f.name: None for f in READ_METRICS_SCHEMA.fields}
    row.update(execution_id=execution_id, format="parquet", record_count=record_count)
    return row


BILLING_SCHEMA = T.StructType([
    T.StructField("billing_account_id", T.StringType()),
    T.StructField("service", T.StructType([T.StructField("id", T.StringType()), T.StructField("description", T.StringType())])),
    T.StructField("sku", T.StructType([T.StructField("id", T.StringType()), T.StructField("description", T.StringType())])),
    T.StructField("usage_start_time", T.TimestampType()),
    T.StructField("usage_end_time", T.TimestampType()),
    T.StructField("labels", T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("cost", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("export_time", T.TimestampType()),
])


def _line(service, labels, cost, currency="USD"):
    return ("acct", ("s", service), ("k", "sku"), T0, T0, labels, cost, currency, T0)


def test_cost_attribution_counts_repeated_labels_and_ignores_key_case(spark):
    lines = [
        _line("dataproc", [("execution_id", "e1"), ("execution_id", "e1")], 2.0),
        _line("DATAPROC", [("Execution_ID", "e1")], 100.0),
        _line("Storage", [("execution_id", "e1")], 50.0),
        _line("Dataproc", [("execution_id", "e2")], -1.5),
        _line("Dataproc", None, 7.0),
        _line("Dataproc", [], 8.0),
    ]
    billing = spark.createDataFrame(lines, BILLING_SCHEMA)
    got = {r["execution_id"]: (r["total_cost"], r["lines"]) for r in bill.cost_per_execution(billing).collect()}
    assert got == {"e1": (4.0, 2), "e2": (-1.5, 1)}
    unattributed = bill.unattributed_cost(billing).first()
    assert (unattributed["lines"], unattributed["total_cost"]) == (3, 115.0)


def test_report_multiplies_repeated_read_records_and_keeps_unbilled_null(spark):
    writes = spark.createDataFrame([_write_record(spark, "e1"), _write_record(spark, "e3")], WRITE_METRICS_SCHEMA)
    reads = spark.createDataFrame([_read_record("e1", 1), _read_record("e1", 2), _read_record("e3", 3)], READ_METRICS_SCHEMA)
    billing = spark.createDataFrame([_line("dataproc", [("execution_id", "e1")], 2.0)], BILLING_SCHEMA)
    rows = rp.complete_metrics(writes, reads, billing).collect()
    assert len(rows) == 3
    assert len(rows[0]) == 40
    by = sorted((r["process_data_execution_id"], r["read_data_record_count"], r["billing_cost"]) for r in rows)
    assert by == [("e1", 1, 2.0), ("e1", 2, 2.0), ("e3", 3, None)]


OBJECT_SCHEMA = "name string, bucket string, size bigint, time_created timestamp, updated timestamp, storage_class string"


def test_timing_spread_needs_two_runs_and_a_nonzero_mean(spark):
    def timed_write(execution_id, fmt, seconds):
        row = _write_record(spark, execution_id, fmt)
        row.update(compression="snappy", write_duration_sec=seconds)
        return row

    def timed_read(execution_id, seconds):
        row = _read_record(execution_id, 10)
        row.update(total_duration_sec=seconds)
        return row

    writes = spark.createDataFrame(
        [
            timed_write("e1", "PARQUET", 1.0),
            timed_write("e2", "parquet", 3.0),
            timed_write("e2", "parquet", 3.0),
            timed_write("e3", "orc", 0.0),
            timed_write("e4", "orc", 0.0),
            timed_write("e5", "avro", 2.0),
        ],
        WRITE_METRICS_SCHEMA,
    )
    reads = spark.createDataFrame(
        [timed_read("e1", 4.0), timed_read("e2", 4.0), timed_read("e3", 0.0), timed_read("e4", 0.0), timed_read("e5", 5.0)],
        READ_METRICS_SCHEMA,
    )
    got = {r["format"]: r for r in mt.format_timing_spread(writes, reads).collect()}
    assert got["parquet"]["executions"] == 2
    assert got["parquet"]["avg_write_duration_sec"] == 2.0
    assert abs(got["parquet"]["stddev_write_duration_sec"] - 2 ** 0.5) < 1e-12
    assert abs(got["parquet"]["write_cv"] - 2 ** 0.5 / 2) < 1e-12
    assert got["parquet"]["stddev_read_total_duration_sec"] == 0.0
    assert got["parquet"]["read_cv"] == 0.0
    assert got["orc"]["stddev_write_duration_sec"] == 0.0
    assert got["orc"]["write_cv"] is None and got["orc"]["read_cv"] is None
    assert got["avro"]["executions"] == 1
    assert got["avro"]["stddev_write_duration_sec"] is None and got["avro"]["write_cv"] is None


def test_codec_tradeoff_baseline_ignores_case_and_zero_times(spark):
    def timed_write(execution_id, fmt, codec, seconds, size):
        row = _write_record(spark, execution_id, fmt)
        row.update(compression=codec, write_duration_sec=seconds, size_in_bytes=size)
        return row

    def timed_read(execution_id, seconds):
        row = _read_record(execution_id, 10)
        row.update(total_duration_sec=seconds)
        return row

    writes = spark.createDataFrame(
        [
            timed_write("e1", "parquet", "SNAPPY", 0.0, 100),
            timed_write("e2", "parquet", "zstd", 3.0, 50),
            timed_write("e3", "csv", "", 1.0, 400),
        ],
        WRITE_METRICS_SCHEMA,
    )
    reads = spark.createDataFrame([timed_read("e1", 2.0), timed_read("e2", 1.0), timed_read("e3", 4.0)], READ_METRICS_SCHEMA)
    got = {(r["format"], r["compression"]): r for r in mt.codec_tradeoff(writes, reads).collect()}
    zstd = got[("parquet", "zstd")]
    assert zstd["size_ratio"] == 0.5 and zstd["read_time_ratio"] == 0.5
    assert zstd["write_time_ratio"] is None
    assert got[("parquet", "SNAPPY")]["size_ratio"] == 1.0
    csv = got[("csv", "")]
    assert csv["executions"] == 1
    assert csv["size_ratio"] is None and csv["write_time_ratio"] is None and csv["read_time_ratio"] is None


def test_marker_only_folder(spark):
    writes = spark.createDataFrame([_write_record(spark, "e1"), _write_record(spark, "e2")], WRITE_METRICS_SCHEMA)
    objects = spark.createDataFrame(
        [("data/parquet/e1/_SUCCESS", "b", 0, T0, T0, "STANDARD")], OBJECT_SCHEMA
    )
    files = {r["execution_id"]: (r["size_in_bytes"], r["num_files"], r["avg_file_size_bytes"])
             for r in st.data_file_stats(writes, objects).collect()}
    assert files == {"e1": (0, 0, None), "e2": (0, 0, None)}
    objs = {r["execution_id"]: (r["total_size_bytes"], r["num_files"], r["avg_file_size_bytes"], r["earliest_creation_time"])
            for r in st.object_stats(writes, objects).collect()}
    assert objs["e1"][:3] == (0, 1, 0.0) and objs["e1"][3] is not None
    assert objs["e2"] == (0, 0, 0.0, None)


def test_outlying_block_number_leaves_the_work_spread(spark):
    from storagebench.operators.aggregates import range_parts

    numbers = spark.range(200_000).selectExpr("id AS block_number").union(spark.createDataFrame([(10**15,)], "block_number long"))
    conf = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "false")
    try:
        sizes = [r["count"] for r in range_parts(numbers, "block_number").groupBy("_part").count().collect()]
    finally:
        spark.conf.set(conf, before)
    assert len(sizes) >= 4 and max(sizes) < 100_000


def test_execution_id_with_a_line_break_is_invalid(spark):
    from storagebench.operators import metrics as mt
    from storagebench.schemas import READ_METRICS_SCHEMA

    rows = [_write_record(spark, "a" * 32), _write_record(spark, "b" * 32 + "\n")]
    found = mt.invalid_metric_records(spark.createDataFrame(rows, WRITE_METRICS_SCHEMA), spark.createDataFrame([], READ_METRICS_SCHEMA))
    assert [r["execution_id"][0] for r in found.where("rule = 'bad_execution_id'").collect()] == ["b"]
