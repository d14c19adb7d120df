"""Streaming jobs: the reports kept current while their input arrives.

Each report reads its table, or a landing folder that fills up over time, as
a file stream, keeps its state in the checkpoint folder, and writes to a sink that a replayed
micro-batch cannot double-count. No watermark drops late input: every report
must reflect late rows.

``start_*`` functions start the query on the path they are given and return it: with ``trigger=None``
it processes what is available and stops, with an interval such as
``"1 minute"`` it keeps running; ``max_files`` sets how many new files one
micro-batch takes. ``stream_*`` functions run a query to the
end of the available input and return the sink as a DataFrame. They read the
table in ``data_dir`` unless ``landing`` names another folder; calling one
again with the same ``workdir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storagebench.operators import billing as bill
from storagebench.operators import messages as msg
from storagebench.operators import telemetry as tm
from storagebench.operators import transactions as tx
from storagebench.operators.metrics import latest_per_execution, latest_record_key
from storagebench.schemas import READ_METRICS_SCHEMA, WRITE_METRICS_SCHEMA, WRITE_STAGE
from storagebench.session import is_folder, new_run_dir, use_utc
from storagebench.sources.metric_store import (
    TIMESTAMP_FORMAT,
    conform,
    scan_metric_records,
    write_many_metrics_json,
)
from storagebench.sources.tables import table_path
from storagebench.streaming.stores import KeyedLog, newest_version, write_version


def read_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Stream a Parquet table, a file or a folder of part files, or a landing folder that fills up.

    ``max_files`` bounds the new files of one micro-batch; by default it takes all there are.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, source):
        return reader.parquet(source)
    folder, _, name = source.rpartition("/")  # a stream reads folders only
    return reader.option("pathGlobFilter", name).parquet(folder)


def _start(writer, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _finish(*queries: StreamingQuery) -> None:
    for query in queries:
        query.awaitTermination()


def _workdir(spark: SparkSession, name: str, workdir: str | None) -> str:
    return (workdir or new_run_dir(spark, name)).rstrip("/")


# Monthly summary ----------------------------------------------------------------------


def start_monthly_summary(
    spark: SparkSession,
    source: str,
    workdir: str,
    trigger: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep the month/coinbase summary current in ``{workdir}/store``, whole after each batch.

    The state holds one row per (month, flag) group, a bounded set, so the
    complete output mode writes a small table.
    """
    use_utc(spark)
    summary = tx.monthly_summary(read_stream(spark, source, max_files))
    writer = summary.writeStream.outputMode("complete").foreachBatch(write_version(f"{workdir}/store"))
    return _start(writer, f"{workdir}/checkpoint", trigger)


def stream_monthly_summary(
    spark: SparkSession, data_dir: str, workdir: str | None = None, landing: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Run the monthly summary stream over the available input; return the published table."""
    workdir = _workdir(spark, "stream-monthly-summary", workdir)
    _finish(start_monthly_summary(spark, landing or table_path(data_dir, "transactions"), workdir, max_files=max_files))
    return newest_version(spark, f"{workdir}/store")


# Minute usage -------------------------------------------------------------------------

MINUTE_USAGE_KEYS = ["job_id", "metric_type", "window_start"]
MINUTE_USAGE_COLUMNS = [*MINUTE_USAGE_KEYS, "points", "sum_value", "avg_value"]


def start_minute_usage(
    spark: SparkSession,
    source: str,
    workdir: str,
    trigger: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Per job, metric type and minute: count, sum and mean of points, as series arrive.

    Update mode emits only the windows a batch touched; late points update
    their window in place.
    """
    use_utc(spark)
    log = KeyedLog(f"{workdir}/store", MINUTE_USAGE_KEYS)
    usage = tm.minute_usage(tm.explode_points(read_stream(spark, source, max_files)))
    writer = usage.writeStream.outputMode("update").foreachBatch(log.write_batch)
    return _start(writer, f"{workdir}/checkpoint", trigger)


def stream_minute_usage(
    spark: SparkSession, data_dir: str, workdir: str | None = None, landing: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Run the minute-usage stream over the available input; return the current windows."""
    workdir = _workdir(spark, "stream-minute-usage", workdir)
    _finish(start_minute_usage(spark, landing or table_path(data_dir, "metric_series"), workdir, max_files=max_files))
    return KeyedLog(f"{workdir}/store", MINUTE_USAGE_KEYS).read(spark, MINUTE_USAGE_COLUMNS)


# Execution cost -------------------------------------------------------------------------

COST_COLUMNS = ["execution_id", "total_cost", "lines", "currency"]


def start_execution_cost(
    spark: SparkSession,
    source: str,
    workdir: str,
    trigger: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Per execution label: batch-service cost kept current as billing lines are exported."""
    use_utc(spark)
    log = KeyedLog(f"{workdir}/store", ["execution_id"])
    costs = bill.cost_per_execution(read_stream(spark, source, max_files), two_phase=False)
    writer = costs.writeStream.outputMode("update").foreachBatch(log.write_batch)
    return _start(writer, f"{workdir}/checkpoint", trigger)


def stream_execution_cost(
    spark: SparkSession, data_dir: str, workdir: str | None = None, landing: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Run the execution-cost stream over the available input; return current totals."""
    workdir = _workdir(spark, "stream-execution-cost", workdir)
    _finish(start_execution_cost(spark, landing or table_path(data_dir, "billing_export"), workdir, max_files=max_files))
    return KeyedLog(f"{workdir}/store", ["execution_id"]).read(spark, COST_COLUMNS)


# Metric records -------------------------------------------------------------------------


def start_metric_records(
    spark: SparkSession,
    source: str,
    workdir: str,
    trigger: str | None = None,
    max_files: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep the write-record store under ``{workdir}/store`` upserted, latest record winning.

    The state keeps the best record seen per execution; each batch rewrites
    only the folders of the executions it touched. A second query sets
    records without an execution ID aside under ``{workdir}/rejected``.
    """
    use_utc(spark)
    root = f"{workdir}/store"
    records = conform(read_stream(spark, source, max_files), WRITE_METRICS_SCHEMA)
    fields = [f.name for f in WRITE_METRICS_SCHEMA.fields]
    best = (
        records.where(F.col("execution_id").isNotNull())
        .groupBy("execution_id")
        .agg(F.max(latest_record_key()).alias("_best"))
        .select(*[F.col(f"_best.{c}").alias(c) for c in fields])
    )

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        write_many_metrics_json(batch, root, WRITE_STAGE)

    upserts = _start(best.writeStream.outputMode("update").foreachBatch(upsert), f"{workdir}/checkpoint", trigger)
    rejected = (
        records.where(F.col("execution_id").isNull())
        .writeStream.format("json")
        .option("path", f"{workdir}/rejected")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .outputMode("append")
    )
    return upserts, _start(rejected, f"{workdir}/checkpoint-rejected", trigger)


def stream_metric_records(
    spark: SparkSession, data_dir: str, workdir: str | None = None, landing: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Run the metric-record upsert stream over the available input; return the store."""
    workdir = _workdir(spark, "stream-metric-records", workdir)
    _finish(*start_metric_records(spark, landing or table_path(data_dir, "process_data_metrics"), workdir, max_files=max_files))
    return latest_per_execution(scan_metric_records(spark, f"{workdir}/store", WRITE_STAGE, WRITE_METRICS_SCHEMA))


# Trigger messages -----------------------------------------------------------------------

MESSAGE_COLUMNS = [
    "message_id",
    "topic",
    "publish_time",
    "action",
    "format",
    "compression",
    "execution_id",
    "query",
    "valid",
    "error",
]


def start_trigger_messages(
    spark: SparkSession,
    source: str,
    workdir: str,
    trigger: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Decode and validate messages as they arrive; one sink row per message version.

    The state keeps each message's earliest delivery, so a redelivery changes
    nothing and an earlier attempt arriving late replaces a later one. The
    sink appends a message only when it is new or its decoded row changed.
    Invalid messages also go, with their reason, to ``{workdir}/store-quarantine``; one
    that an earlier attempt makes valid later is released from there.
    """
    use_utc(spark)
    log = KeyedLog(f"{workdir}/store", ["message_id"])
    quarantine = KeyedLog(f"{workdir}/store-quarantine", ["message_id"])
    decoded = msg.decode_messages(read_stream(spark, source, max_files))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        log.write_changes(batch, epoch_id)
        quarantine.write_changes(batch, epoch_id, enters=~F.col("valid"))

    return _start(decoded.writeStream.outputMode("update").foreachBatch(sink), f"{workdir}/checkpoint", trigger)


def quarantined_messages(spark: SparkSession, workdir: str) -> DataFrame:
    """The messages that are invalid now."""
    return KeyedLog(f"{workdir}/store-quarantine", ["message_id"]).read(spark, MESSAGE_COLUMNS).where(~F.col("valid"))


def stream_trigger_messages(
    spark: SparkSession, data_dir: str, workdir: str | None = None, landing: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Run the message stream over the available input; return one row per message_id."""
    workdir = _workdir(spark, "stream-trigger-messages", workdir)
    _finish(start_trigger_messages(spark, landing or table_path(data_dir, "trigger_messages"), workdir, max_files=max_files))
    return KeyedLog(f"{workdir}/store", ["message_id"]).read(spark, MESSAGE_COLUMNS)


# Pairs of write and read records -----------------------------------------------------------

RUN_PAIR_SCHEMA = """execution_id string, format string, compression string, write_end timestamp, read_end timestamp,
    size_in_bytes bigint, write_duration_sec double, record_count bigint, read_total_duration_sec double"""


def pair_records(writes: DataFrame, reads: DataFrame, within: str = "30 days") -> DataFrame:
    """Each write record with the read records of its execution that ended up to ``within`` later.

    On streams with watermarks on ``write_end`` and ``read_end``, the time range tells Spark
    when a record can find no further partner, and its state is dropped.
    """
    same = F.col("w.execution_id") == F.col("r.execution_id")
    later = F.expr(f"r.read_end >= w.write_end AND r.read_end <= w.write_end + INTERVAL {within}")
    joined = writes.alias("w").join(reads.alias("r"), same & later)
    return joined.select(
        "w.execution_id", "format", "compression", "write_end", "read_end", "size_in_bytes", "write_duration_sec", "record_count", "read_total_duration_sec"
    )


def start_run_pairs(
    spark: SparkSession,
    writes: str,
    reads: str,
    workdir: str,
    trigger: str | None = None,
    max_files: int | None = None,
    max_delay: str = "730 days",
) -> tuple[StreamingQuery, ...]:
    """Join write and read records as both arrive and append the pairs to ``{workdir}/store``.

    Records may arrive in any order. One that ended more than ``max_delay`` before the
    latest received may be too late for its partner; this bounds what the state keeps.
    Records without an execution ID or an end time go to ``{workdir}/rejected-writes`` and
    ``{workdir}/rejected-reads``.
    """
    use_utc(spark)
    written = conform(read_stream(spark, writes, max_files), WRITE_METRICS_SCHEMA)
    read = conform(read_stream(spark, reads, max_files), READ_METRICS_SCHEMA)
    usable = F.col("execution_id").isNotNull() & F.col("job_end_time").isNotNull()
    left = written.where(usable).select(
        "execution_id", "format", "compression", F.col("job_end_time").alias("write_end"), "size_in_bytes", "write_duration_sec"
    )
    right = read.where(usable).select(
        "execution_id", F.col("job_end_time").alias("read_end"), "record_count", F.col("total_duration_sec").alias("read_total_duration_sec")
    )
    pairs = pair_records(left.withWatermark("write_end", max_delay), right.withWatermark("read_end", max_delay))
    queries = [_start(pairs.writeStream.format("parquet").option("path", f"{workdir}/store"), f"{workdir}/checkpoint", trigger)]
    for name, records in (("writes", written), ("reads", read)):
        rejected = records.where(~usable).writeStream.format("json").option("timestampFormat", TIMESTAMP_FORMAT)
        queries.append(_start(rejected.option("path", f"{workdir}/rejected-{name}"), f"{workdir}/checkpoint-rejected-{name}", trigger))
    return tuple(queries)


def stream_run_pairs(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    writes: str | None = None,
    reads: str | None = None,
    max_files: int | None = None,
    max_delay: str = "730 days",
) -> DataFrame:
    """Run the record join over the available input; return all pairs found so far."""
    workdir = _workdir(spark, "stream-run-pairs", workdir)
    writes = writes or table_path(data_dir, "process_data_metrics")
    reads = reads or table_path(data_dir, "read_data_metrics")
    _finish(*start_run_pairs(spark, writes, reads, workdir, max_files=max_files, max_delay=max_delay))
    return spark.read.schema(RUN_PAIR_SCHEMA).parquet(f"{workdir}/store")


# Reference SQL (DuckDB) -----------------------------------------------------------

MINUTE_USAGE_SQL = """
WITH pts AS (
  SELECT metric_type, job_id, p.ts AS ts, p.value AS value
  FROM (SELECT metric_type, job_id, unnest(points) AS p FROM metric_series)
)
SELECT job_id, metric_type, date_trunc('minute', ts) AS window_start, count(*) AS points,
  sum(value) AS sum_value, sum(value) / count(*) AS avg_value
FROM pts GROUP BY job_id, metric_type, date_trunc('minute', ts)
"""

RUN_PAIRS_SQL = """
SELECT w.execution_id, w.format, w.compression, w.job_end_time AS write_end, r.job_end_time AS read_end, w.size_in_bytes,
  w.write_duration_sec, r.record_count, r.total_duration_sec AS read_total_duration_sec
FROM process_data_metrics w JOIN read_data_metrics r
  ON w.execution_id = r.execution_id AND r.job_end_time >= w.job_end_time AND r.job_end_time <= w.job_end_time + INTERVAL 30 DAYS
"""
