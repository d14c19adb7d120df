"""Streaming jobs: incremental arrival, restart from checkpoint, and equality with batch."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from storagebench.plans import billing as bl
from storagebench.streaming import jobs as sj
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows


def _split(spark, table: str, parts: int, order: str) -> tuple[str, list]:
    """Write ``table`` of the dirty copy as ``parts`` files, in ``order`` (latest rows first)."""
    src = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet")
    folder = tempfile.mkdtemp(prefix="storagebench-stream-")
    rows = src.orderBy(F.expr(order)).collect()
    chunks = [rows[i::parts] for i in range(parts)]
    return folder, [(src.schema, chunk) for chunk in chunks]


def _add_file(spark, folder: str, table: str, index: int, schema, rows) -> None:
    """Write ``rows`` as one Parquet file named ``{table}-{index}.parquet`` in ``folder``."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_part{index}")
    import glob
    import shutil

    produced = glob.glob(f"{folder}/_part{index}/part-*.parquet")[0]
    shutil.copy(produced, f"{folder}/{table}-{index:03d}.parquet")


def test_minute_usage_matches_reference_sql(spark):
    d = data_dir("odd")
    got = sj.stream_minute_usage(spark, d, workdir=tempfile.mkdtemp(prefix="storagebench-work-"))
    assert_same_rows(spark_rows(got), duck_rows(duck(d), sj.MINUTE_USAGE_SQL))


def test_late_redelivery_appends_nothing(spark):
    # Made-up messages for the test: one message, delivered again later.
    import base64
    import datetime as dt
    import json

    folder = tempfile.mkdtemp(prefix="storagebench-stream-")
    workdir = tempfile.mkdtemp(prefix="storagebench-work-")
    schema = "message_id string, topic string, publish_time timestamp, data string, attributes array<struct<key:string,value:string>>, delivery_attempt bigint"
    payload = base64.b64encode(json.dumps({"format": "orc", "compression": "snappy"}).encode()).decode()
    t = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    first = [("m1", "process-data-topic", t, payload, [], 1)]
    again = [("m1", "process-data-topic", t, payload, [], 2), ("m2", "extract-topic", t, "bm90IGpzb24=", [], 1)]
    _add_file(spark, folder, "trigger_messages", 0, schema, first)
    sj.stream_trigger_messages(spark, folder, workdir=workdir, landing=folder)
    _add_file(spark, folder, "trigger_messages", 1, schema, again)
    out = sj.stream_trigger_messages(spark, folder, workdir=workdir, landing=folder)
    assert sorted(r["message_id"] for r in out.collect()) == ["m1", "m2"]
    appended = spark.read.parquet(f"{workdir}/store")
    assert appended.where("message_id = 'm1'").count() == 1
    quarantined = spark.read.parquet(f"{workdir}/store-quarantine")
    assert [r["message_id"] for r in quarantined.collect()] == ["m2"]


def test_message_that_becomes_valid_leaves_quarantine(spark):
    # Made-up messages for the test: a broken second attempt arrives before the sound first one.
    folder, workdir = tempfile.mkdtemp(prefix="storagebench-stream-"), tempfile.mkdtemp(prefix="storagebench-work-")
    schema = "message_id string, topic string, publish_time timestamp, data string, delivery_attempt bigint"
    sound = "eyJmb3JtYXQiOiAib3JjIn0="  # {"format": "orc"}
    _add_file(spark, folder, "m", 0, schema, [("m1", "process-data-topic", None, "?", 2), ("m2", "process-data-topic", None, "?", 1)])
    sj.stream_trigger_messages(spark, folder, workdir=workdir, landing=folder)
    assert {r.message_id for r in sj.quarantined_messages(spark, workdir).collect()} == {"m1", "m2"}
    _add_file(spark, folder, "m", 1, schema, [("m1", "process-data-topic", None, sound, 1), ("m3", "process-data-topic", None, sound, 1)])
    sj.stream_trigger_messages(spark, folder, workdir=workdir, landing=folder)
    assert {r.message_id for r in sj.quarantined_messages(spark, workdir).collect()} == {"m2"}


def test_readers_take_the_newest_complete_version(spark, tmp_path):
    from storagebench.streaming.stores import newest_version, write_version

    path = str(tmp_path / "table")
    write = write_version(path)
    with pytest.raises(FileNotFoundError):
        newest_version(spark, path)
    for epoch in range(11):
        write(spark.createDataFrame([(epoch,)], "v long"), epoch)
    (tmp_path / "table" / "epoch=10" / "_SUCCESS").unlink()  # as if its files were still arriving
    assert newest_version(spark, path).collect() == [(9,)]
    write(spark.createDataFrame([(99,)], "v long"), 9)  # replayed: the complete version stays
    assert newest_version(spark, path).collect() == [(9,)]
    write(spark.createDataFrame([(10,)], "v long"), 10)
    assert newest_version(spark, path).collect() == [(10,)]


@pytest.mark.parametrize("order", ["job_end_time DESC", "job_end_time", "execution_id"])
def test_run_pairs_equal_the_batch_join_after_a_restart(spark, order):
    writes, write_chunks = _split(spark, "process_data_metrics", 3, order)
    reads, read_chunks = _split(spark, "read_data_metrics", 3, order)
    workdir = tempfile.mkdtemp(prefix="storagebench-work-")
    run = lambda: sj.stream_run_pairs(spark, data_dir("odd"), workdir, writes, reads, max_files=1)
    _add_file(spark, writes, "process_data_metrics", 0, *write_chunks[0])
    _add_file(spark, writes, "process_data_metrics", 1, *write_chunks[1])
    _add_file(spark, reads, "read_data_metrics", 0, *read_chunks[2])
    run()
    _add_file(spark, writes, "process_data_metrics", 2, *write_chunks[2])
    _add_file(spark, reads, "read_data_metrics", 1, *read_chunks[0])
    _add_file(spark, reads, "read_data_metrics", 2, *read_chunks[1])
    found = spark_rows(run())
    assert found and found == duck_rows(duck(data_dir("odd")), sj.RUN_PAIRS_SQL)
    assert_same_rows(spark_rows(run()), found)  # nothing new, nothing twice
    source = spark.read.parquet(f"{data_dir('odd')}/read_data_metrics.parquet")
    unusable = source.where("execution_id IS NULL OR job_end_time IS NULL").count()
    assert spark.read.schema(source.schema).json(f"{workdir}/rejected-reads").count() == unusable


def test_run_pairs_state_is_bounded(spark, tmp_path):
    """Made-up records: the state forgets those that can no longer find a partner."""
    import datetime as dt

    from pyspark.sql import types as T

    from storagebench.schemas import READ_METRICS_SCHEMA, WRITE_METRICS_SCHEMA

    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    writes, reads = str(tmp_path / "w"), str(tmp_path / "r")

    def add(folder, schema, n, ids, days):
        nullable = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
        rows = [{"execution_id": i, "job_end_time": day + dt.timedelta(days=days)} for i in ids]
        _add_file(spark, folder, "records", n, nullable, rows)

    left = []
    for n, days in enumerate((0, 50, 100, 150)):
        add(writes, WRITE_METRICS_SCHEMA, n, [f"{n}-{i}" for i in range(10)], days)
        add(reads, READ_METRICS_SCHEMA, n, [f"{n}-{i}" for i in range(5)], days + 1)
        queries = sj.start_run_pairs(spark, writes, reads, str(tmp_path / "work"), max_delay="10 days")
        for query in queries:
            query.awaitTermination()
        left.append(queries[0].lastProgress["stateOperators"][0]["numRowsTotal"])
    assert spark.read.parquet(str(tmp_path / "work" / "store")).count() == 20
    assert max(left) <= 45 and left[-1] < 60 - 15


def test_continuous_trigger_picks_up_new_files(spark):
    import time

    folder, chunks = _split(spark, "billing_export", 2, "export_time")
    workdir = tempfile.mkdtemp(prefix="storagebench-work-")
    schema, rows = chunks[0]
    _add_file(spark, folder, "billing_export", 0, schema, rows)
    query = sj.start_execution_cost(spark, folder, workdir, trigger="1 second")
    try:
        query.processAllAvailable()
        schema, rows = chunks[1]
        _add_file(spark, folder, "billing_export", 1, schema, rows)
        time.sleep(2)
        query.processAllAvailable()
    finally:
        query.stop()
    from storagebench.streaming.stores import KeyedLog

    got = KeyedLog(f"{workdir}/store", ["execution_id"]).read(spark, sj.COST_COLUMNS)
    assert_same_rows(spark_rows(got), spark_rows(bl.cost_per_execution(spark, data_dir("odd"))))


def test_compacted_log_reads_the_same_and_skips_old_epochs(spark):
    from storagebench.streaming.stores import KeyedLog

    path = tempfile.mkdtemp(prefix="storagebench-log-") + "/log"
    log = KeyedLog(path, ["k"])
    schema = "k string, v bigint"
    log.write_batch(spark.createDataFrame([("a", 1), ("b", 1), (None, 5)], schema), 0)
    log.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    before = sorted((tuple(r) for r in log.read(spark, ["k", "v"]).collect()), key=repr)
    assert log.compact(spark, ["k", "v"]) == 1
    log.write_batch(spark.createDataFrame([("b", 3)], schema), 2)
    after = sorted((tuple(r) for r in log.read(spark, ["k", "v"]).collect()), key=repr)
    assert before == sorted([("a", 2), ("b", 1), (None, 5)], key=repr)
    assert after == sorted([("a", 2), ("b", 3), (None, 5)], key=repr)


def test_minute_usage_restart_matches_reference_sql(spark):
    folder, chunks = _split(spark, "metric_series", 3, "job_id DESC")
    workdir = tempfile.mkdtemp(prefix="storagebench-work-")
    for i, (schema, rows) in enumerate(chunks[:2]):
        _add_file(spark, folder, "metric_series", i, schema, rows)
    sj.stream_minute_usage(spark, folder, workdir=workdir, landing=folder)
    schema, rows = chunks[2]
    _add_file(spark, folder, "metric_series", 2, schema, rows)
    got = sj.stream_minute_usage(spark, folder, workdir=workdir, landing=folder)
    assert_same_rows(spark_rows(got), duck_rows(duck(data_dir("odd")), sj.MINUTE_USAGE_SQL))


def test_log_compacts_itself_every_few_epochs(spark):
    import os

    from storagebench.streaming.stores import KeyedLog

    path = tempfile.mkdtemp(prefix="storagebench-log-") + "/log"
    log = KeyedLog(path, ["k"], compact_every=2)
    schema = "k string, v bigint"
    for epoch in range(5):
        log.write_batch(spark.createDataFrame([("a", epoch), (f"k{epoch}", epoch)], schema), epoch)
    assert sorted(os.listdir(path + "-snapshots")) == ["upto=2", "upto=4"]
    got = sorted(tuple(r) for r in log.read(spark, ["k", "v"]).collect())
    assert got == sorted([("a", 4)] + [(f"k{e}", e) for e in range(5)])


def test_minute_usage_of_a_table_folder(spark, tmp_path):
    rows = spark.read.parquet(f"{data_dir('odd')}/metric_series.parquet")
    rows.repartition(3).write.parquet(f"{tmp_path}/metric_series.parquet")
    got = sj.stream_minute_usage(spark, str(tmp_path))
    assert_same_rows(spark_rows(got), duck_rows(duck(data_dir("odd")), sj.MINUTE_USAGE_SQL))
