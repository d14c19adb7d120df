"""Jobs over the batch-job history, the telemetry series and trigger messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storagebench.operators import batches as bt
from storagebench.operators import messages as msg
from storagebench.operators import overlaps as ov
from storagebench.operators import telemetry as tm
from storagebench.operators.joins import DEFAULT_SALTS
from storagebench.operators.triggers import match_triggers_to_jobs as match_triggers
from storagebench.schemas import CPU_METRIC, DEFAULT_COLLECTED_AT, USAGE_METRICS
from storagebench.session import new_run_dir, use_utc
from storagebench.sources.tables import read_table


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def batch_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queueing and running seconds per batch, times as ISO-8601 text."""
    return bt.batch_durations(_table(spark, data_dir, "batches"))


def failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsuccessful batches per stage, format and state."""
    return bt.failed_batches(_table(spark, data_dir, "batches"))


def batch_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate queueing-time percentiles per stage and format."""
    return bt.batch_wait_percentiles(_table(spark, data_dir, "batches"))


def run_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The read and process batch jobs of every written run."""
    return bt.lookup_batches(_table(spark, data_dir, "process_data_metrics"), _table(spark, data_dir, "batches"))


def execution_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write job, hand-off message and read job times per execution."""
    decoded = msg.decode_messages(_table(spark, data_dir, "trigger_messages"))
    return bt.execution_timeline(_table(spark, data_dir, "batches"), decoded)


def flatten_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every telemetry point as its own row."""
    return tm.explode_points(_table(spark, data_dir, "metric_series"))


def job_interval_points(
    spark: SparkSession,
    data_dir: str,
    collected_at: str = DEFAULT_COLLECTED_AT,
    since: str = "create",
    types=USAGE_METRICS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Usage points inside each batch job's interval; ``salts`` tasks share a job that holds many."""
    return tm.points_in_interval(
        _table(spark, data_dir, "metric_series"), _table(spark, data_dir, "batches"), collected_at, since, types, salts
    )


def job_resource_usage(
    spark: SparkSession,
    data_dir: str,
    collected_at: str = DEFAULT_COLLECTED_AT,
    since: str = "create",
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Mean CPU and vcore-second totals per batch job, from its creation or (``since="start"``) its start."""
    series, batches = _table(spark, data_dir, "metric_series"), _table(spark, data_dir, "batches")
    return tm.job_resource_usage(series, batches, collected_at=collected_at, since=since, salts=salts)


def cpu_usage_timeline(spark: SparkSession, data_dir: str, metric: str = CPU_METRIC) -> DataFrame:
    """Mean CPU cores per job and minute."""
    return tm.cpu_usage_timeline(_table(spark, data_dir, "metric_series"), metric)


def vcore_seconds_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vcore-seconds and mean CPU per stage and format."""
    return tm.vcore_seconds_by_format(job_resource_usage(spark, data_dir))


def telemetry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each batch job's running minutes that have CPU telemetry."""
    return tm.telemetry_coverage(_table(spark, data_dir, "metric_series"), _table(spark, data_dir, "batches"))


def job_overlaps(spark: SparkSession, data_dir: str, collected_at: str = DEFAULT_COLLECTED_AT) -> DataFrame:
    """How many other jobs ran at the same time as each batch job, and for how long."""
    return ov.job_overlaps(_table(spark, data_dir, "batches"), collected_at)


def job_usage_by_phase(spark: SparkSession, data_dir: str, collected_at: str = DEFAULT_COLLECTED_AT) -> DataFrame:
    """Usage of each batch job before its start, while running and after its end."""
    return tm.job_usage_by_phase(_table(spark, data_dir, "metric_series"), _table(spark, data_dir, "batches"), collected_at)


def job_core_seconds(spark: SparkSession, data_dir: str, collected_at: str = DEFAULT_COLLECTED_AT) -> DataFrame:
    """Core-seconds and time-weighted mean cores of each batch job."""
    return tm.job_core_seconds(_table(spark, data_dir, "metric_series"), _table(spark, data_dir, "batches"), collected_at)


def match_triggers_to_jobs(spark: SparkSession, data_dir: str, max_wait: float = 600) -> DataFrame:
    """The message that started each write job, and messages that started none."""
    decoded = msg.decode_messages(_table(spark, data_dir, "trigger_messages"))
    return match_triggers(decoded, _table(spark, data_dir, "batches"), max_wait)


def decode_trigger_messages(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Decoded and validated trigger messages, one per message_id.

    Invalid messages, with their reason, are also written to a quarantine
    folder as JSON.
    """
    decoded = msg.decode_messages(_table(spark, data_dir, "trigger_messages"))
    quarantine_path = quarantine_path or new_run_dir(spark, "quarantine/trigger-messages")
    decoded.where(~F.col("valid")).write.mode("overwrite").json(quarantine_path, ignoreNullFields=False)
    return decoded


def plan_format_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct, validated (format, codec) pairs of the matrix."""
    return msg.plan_format_runs(_table(spark, data_dir, "format_matrix"))


# Reference SQL (DuckDB) -----------------------------------------------------------


def iso_sql(c: str) -> str:
    """DuckDB expression rendering timestamp ``c`` as ISO-8601 UTC text like the library does."""
    return (
        f"(strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || "
        f"CASE WHEN epoch_us({c}) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us({c}) % 1000000 AS VARCHAR), 6, '0') "
        f"ELSE '' END || '+00:00')"
    )


_PARTS_SQL = """
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(batch_id, '^(process-data|read-data)-')
      THEN regexp_extract(batch_id, '^(process-data|read-data)-', 1) END AS stage,
    CASE WHEN regexp_matches(batch_id, '^(process-data|read-data)-(.*)-([^-]*)$')
      THEN regexp_extract(batch_id, '^(process-data|read-data)-(.*)-([^-]*)$', 2) END AS format,
    CASE WHEN regexp_matches(batch_id, '^(process-data|read-data)-(.*)-([^-]*)$')
      THEN regexp_extract(batch_id, '^(process-data|read-data)-(.*)-([^-]*)$', 3) END AS execution_id
  FROM batches
)"""

BATCH_DURATIONS_SQL = f"""
SELECT batch_id,
  (epoch_us(start_time) - epoch_us(create_time)) / 1000000.0 AS queue_sec,
  (epoch_us(end_time) - epoch_us(start_time)) / 1000000.0 AS run_sec,
  {iso_sql('create_time')} AS create_iso, {iso_sql('start_time')} AS start_iso, {iso_sql('end_time')} AS end_iso
FROM batches
"""

FAILED_BATCHES_SQL = f"""
WITH {_PARTS_SQL}
SELECT stage, format, state, count(*) AS batches, max(create_time) AS latest_create_time
FROM parsed WHERE state IS DISTINCT FROM 'SUCCEEDED' GROUP BY stage, format, state
"""

RUN_BATCHES_SQL = """
WITH runs AS (
  SELECT DISTINCT execution_id, lower(format) AS format FROM process_data_metrics
  WHERE execution_id IS NOT NULL AND format IS NOT NULL
), wanted AS (
  SELECT execution_id, format, stage, stage || '-' || format || '-' || execution_id AS batch_id
  FROM runs, (VALUES ('read-data'), ('process-data')) s(stage)
)
SELECT w.execution_id, w.format, w.stage, b.batch_id, b.state, b.create_time, b.start_time, b.end_time
FROM wanted w JOIN batches b USING (batch_id)
"""

FLATTEN_METRIC_POINTS_SQL = """
SELECT metric_type, job_id, resource_id, p.ts AS ts, p.value AS value
FROM (SELECT metric_type, job_id, resource_id, unnest(points) AS p FROM metric_series)
"""

JOB_INTERVAL_POINTS_SQL = f"""
WITH pts AS ({FLATTEN_METRIC_POINTS_SQL})
SELECT b.batch_id, p.metric_type, p.resource_id, p.ts, p.value
FROM pts p JOIN batches b ON p.job_id = b.batch_id
WHERE p.metric_type IN ('spark.batch/job/yarn_cpu_usage', 'spark.batch/job/executor/total_vcore_seconds',
                        'spark.batch/job/task/total_vcore_seconds')
  AND b.create_time IS NOT NULL AND p.ts >= b.create_time AND p.ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

JOB_RESOURCE_USAGE_SQL = f"""
WITH ip AS ({JOB_INTERVAL_POINTS_SQL}),
u AS (
  SELECT batch_id,
    avg(value) FILTER (WHERE metric_type = 'spark.batch/job/yarn_cpu_usage') AS cpu,
    sum(value) FILTER (WHERE metric_type = 'spark.batch/job/executor/total_vcore_seconds') AS ex,
    sum(value) FILTER (WHERE metric_type = 'spark.batch/job/task/total_vcore_seconds') AS tk
  FROM ip GROUP BY batch_id
)
SELECT b.batch_id, b.state,
  CASE WHEN b.create_time IS NOT NULL THEN coalesce(u.cpu, 0.0) END AS avg_cpu_usage_cores,
  CASE WHEN b.create_time IS NOT NULL THEN coalesce(u.ex, 0.0) END AS total_executor_vcore_seconds,
  CASE WHEN b.create_time IS NOT NULL THEN coalesce(u.tk, 0.0) END AS total_task_vcore_seconds
FROM batches b LEFT JOIN u USING (batch_id)
"""

CPU_USAGE_TIMELINE_SQL = f"""
WITH pts AS ({FLATTEN_METRIC_POINTS_SQL})
SELECT job_id, date_trunc('minute', ts) AS minute, count(*) AS points, avg(value) AS avg_cores
FROM pts WHERE metric_type = 'spark.batch/job/yarn_cpu_usage' GROUP BY ALL
"""

VCORE_SECONDS_BY_FORMAT_SQL = f"""
WITH usage AS ({JOB_RESOURCE_USAGE_SQL}),
batches_of_usage AS (SELECT * FROM usage),
{_PARTS_SQL.replace('FROM batches', 'FROM batches_of_usage')}
SELECT stage, format, count(*) AS batches, sum(total_executor_vcore_seconds) AS executor_vcore_seconds,
  sum(total_task_vcore_seconds) AS task_vcore_seconds, avg(avg_cpu_usage_cores) AS avg_cpu_usage_cores
FROM parsed WHERE avg_cpu_usage_cores IS NOT NULL GROUP BY stage, format
"""

PLAN_FORMAT_RUNS_SQL = """
WITH n AS (
  SELECT lower(trim(format)) AS format,
    CASE WHEN lower(trim(format)) = 'csv' THEN '' ELSE lower(trim(compression)) END AS compression
  FROM format_matrix WHERE format IS NOT NULL
)
SELECT format, compression, count(*) AS matrix_rows,
  coalesce(CASE format
    WHEN 'parquet' THEN compression IN ('snappy', 'gzip', 'zstd', 'lz4', 'none')
    WHEN 'orc' THEN compression IN ('snappy', 'zlib', 'zstd', 'lz4', 'none')
    WHEN 'avro' THEN compression IN ('snappy', 'deflate', 'zstandard', 'bzip2', 'xz', 'uncompressed')
    WHEN 'csv' THEN compression = ''
    ELSE false END, false) AS valid
FROM n GROUP BY format, compression
"""

EXECUTION_TIMELINE_SQL = f"""
WITH {_PARTS_SQL},
firsts AS (
  SELECT * FROM trigger_messages
  QUALIFY row_number() OVER (PARTITION BY message_id
    ORDER BY delivery_attempt IS NOT NULL, delivery_attempt, publish_time, topic, data) = 1
),
decoded AS (
  SELECT message_id, topic, publish_time, try(decode(from_base64(data))) AS txt FROM firsts
),
handoff AS (
  SELECT try(json_extract_string(txt, '$.execution_id')) AS execution_id, min(publish_time) AS handoff_time
  FROM decoded
  WHERE topic = 'read-data-topic' AND try(json_type(txt)) = 'OBJECT'
    AND try(json_extract_string(txt, '$.execution_id')) IS NOT NULL
  GROUP BY 1
),
p AS (SELECT execution_id, format, create_time, end_time FROM parsed WHERE stage = 'process-data' AND execution_id IS NOT NULL),
r AS (SELECT execution_id, format, create_time, end_time FROM parsed WHERE stage = 'read-data' AND execution_id IS NOT NULL)
SELECT p.execution_id, p.format, p.create_time AS process_create, p.end_time AS process_end, h.handoff_time,
  r.create_time AS read_create, r.end_time AS read_end,
  (epoch_us(r.end_time) - epoch_us(p.create_time)) / 1000000.0 AS end_to_end_sec
FROM p LEFT JOIN handoff h USING (execution_id) LEFT JOIN r USING (execution_id, format)
"""

TELEMETRY_COVERAGE_SQL = f"""
WITH pts AS ({FLATTEN_METRIC_POINTS_SQL}),
ran AS (
  SELECT batch_id, start_time, end_time,
    date_trunc('minute', start_time) AS m0, date_trunc('minute', end_time) AS m1
  FROM batches WHERE start_time IS NOT NULL AND end_time IS NOT NULL
),
cov AS (
  SELECT r.batch_id, count(DISTINCT date_trunc('minute', p.ts)) AS covered
  FROM ran r JOIN pts p ON p.job_id = r.batch_id
  WHERE p.metric_type = 'spark.batch/job/yarn_cpu_usage' AND p.ts >= r.start_time AND p.ts <= r.end_time
  GROUP BY r.batch_id
)
SELECT r.batch_id, CASE WHEN end_time >= start_time THEN CAST((epoch(m1) - epoch(m0)) / 60 AS BIGINT) + 1 END AS running_minutes,
  coalesce(c.covered, 0) AS covered_minutes,
  CASE WHEN end_time >= start_time THEN coalesce(c.covered, 0) / (CAST((epoch(m1) - epoch(m0)) / 60 AS BIGINT) + 1) END AS coverage
FROM ran r LEFT JOIN cov c USING (batch_id)
"""

DECODE_TRIGGER_MESSAGES_SQL = """
WITH firsts AS (
  SELECT * FROM trigger_messages
  QUALIFY row_number() OVER (PARTITION BY message_id
    ORDER BY delivery_attempt IS NOT NULL, delivery_attempt, publish_time, topic, data) = 1
), decoded AS (
  SELECT message_id, topic, publish_time,
    CASE topic WHEN 'process-data-topic' THEN 'write' WHEN 'read-data-topic' THEN 'read'
      WHEN 'extract-topic' THEN 'extract' WHEN 'collect-metrics-topic' THEN 'collect' END AS action,
    try(decode(from_base64(data))) AS txt
  FROM firsts
), payload AS (
  SELECT *, CASE WHEN starts_with(trim(txt), '{') AND try(json_type(txt)) = 'OBJECT' THEN txt END AS obj
  FROM decoded
), fields AS (
  SELECT message_id, topic, publish_time, action, obj,
    lower(trim(json_extract_string(obj, '$.format'))) AS format,
    json_extract_string(obj, '$.compression') AS compression,
    json_extract_string(obj, '$.execution_id') AS execution_id,
    json_extract_string(obj, '$.query') AS query
  FROM payload
), checked AS (
  SELECT *,
    CASE WHEN format IS NULL THEN 'missing format'
      WHEN format NOT IN ('parquet', 'avro', 'orc', 'csv') THEN 'unsupported format: ' || format END AS format_error,
    CASE WHEN execution_id IS NULL OR length(execution_id) = 0 THEN 'missing execution_id' END AS id_error
  FROM fields
), errors AS (
  SELECT *,
    CASE WHEN action IS NULL THEN 'unknown topic: ' || coalesce(topic, 'NULL')
      WHEN obj IS NULL THEN 'payload is not a base64 JSON object'
      WHEN action = 'write' THEN format_error
      WHEN action IN ('read', 'collect') THEN coalesce(id_error, format_error)
      WHEN action = 'extract' THEN CASE WHEN coalesce(length(trim(query)), 0) = 0 THEN 'missing or empty query' END
    END AS error
  FROM checked
)
SELECT message_id, topic, publish_time, action, format, compression, execution_id, query,
  error IS NULL AS valid, error
FROM errors
"""

JOB_OVERLAPS_SQL = """
WITH timed AS (
  SELECT row_number() OVER () AS n, batch_id, start_time AS s, coalesce(end_time, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS e FROM batches
), jobs AS (
  SELECT * FROM timed WHERE e > s
), common AS (
  SELECT a.n, greatest(a.s, b.s) AS lo, least(a.e, b.e) AS hi FROM jobs a JOIN jobs b ON a.n <> b.n AND a.s < b.e AND b.s < a.e
), added AS (
  SELECT n, greatest(0, epoch_us(hi) - greatest(epoch_us(lo), coalesce(max(epoch_us(hi)) OVER (
    PARTITION BY n ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS us
  FROM common
), totals AS (
  SELECT n, count(*) AS others, sum(us) AS us FROM added GROUP BY n
)
SELECT batch_id, (epoch_us(e) - epoch_us(s)) / 1e6 AS run_sec, coalesce(others, 0) AS overlapping_jobs, coalesce(us, 0) / 1e6 AS overlap_sec
FROM jobs LEFT JOIN totals USING (n)
"""

JOB_USAGE_BY_PHASE_SQL = f"""
WITH pts AS ({FLATTEN_METRIC_POINTS_SQL}),
jobs AS (
  SELECT batch_id, coalesce(create_time, start_time) AS lo, coalesce(start_time, create_time) AS b, end_time AS e FROM batches
), placed AS (
  SELECT batch_id, metric_type, value,
    CASE WHEN ts < b THEN 'before_start' WHEN e IS NULL OR ts <= e THEN 'running' ELSE 'after_end' END AS phase
  FROM pts JOIN jobs ON job_id = batch_id
  WHERE ts >= lo AND ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND metric_type IN ('spark.batch/job/yarn_cpu_usage',
    'spark.batch/job/executor/total_vcore_seconds', 'spark.batch/job/task/total_vcore_seconds')
)
SELECT batch_id, phase, coalesce(avg(value) FILTER (WHERE metric_type = 'spark.batch/job/yarn_cpu_usage'), 0) AS avg_cpu_usage_cores,
  coalesce(sum(value) FILTER (WHERE metric_type = 'spark.batch/job/executor/total_vcore_seconds'), 0) AS total_executor_vcore_seconds,
  coalesce(sum(value) FILTER (WHERE metric_type = 'spark.batch/job/task/total_vcore_seconds'), 0) AS total_task_vcore_seconds
FROM placed GROUP BY batch_id, phase
"""

JOB_CORE_SECONDS_SQL = f"""
WITH pts AS ({FLATTEN_METRIC_POINTS_SQL}),
jobs AS (
  SELECT row_number() OVER () AS n, batch_id, start_time AS b, coalesce(end_time, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS e FROM batches
), held AS (
  SELECT job_id, ts, max(value) AS v, lead(ts) OVER (PARTITION BY job_id, resource_id ORDER BY ts) AS nxt
  FROM pts WHERE metric_type = 'spark.batch/job/yarn_cpu_usage' GROUP BY job_id, resource_id, ts
), used AS (
  SELECT n, sum(v * greatest(0, epoch_us(least(coalesce(nxt, e), e)) - epoch_us(greatest(ts, b))) / 1e6) AS cs
  FROM jobs JOIN held ON job_id = batch_id GROUP BY n
)
SELECT batch_id, (epoch_us(e) - epoch_us(b)) / 1e6 AS run_sec, coalesce(cs, 0) AS core_seconds,
  coalesce(cs, 0) / ((epoch_us(e) - epoch_us(b)) / 1e6) AS avg_cores
FROM jobs LEFT JOIN used USING (n) WHERE e > b
"""

MATCH_TRIGGERS_TO_JOBS_SQL = f"""
WITH triggers AS (
  SELECT format, message_id, publish_time FROM ({DECODE_TRIGGER_MESSAGES_SQL}) WHERE valid AND action = 'write'
), jobs AS (
  SELECT row_number() OVER () AS n, batch_id, lower(regexp_extract(batch_id, '^process-data-(.*)-[^-]*$', 1)) AS format, create_time
  FROM batches WHERE regexp_matches(batch_id, '^process-data-(.*)-[^-]*$') AND create_time IS NOT NULL
), matched AS (
  SELECT n, j.batch_id, j.format, t.message_id, t.publish_time, (epoch_us(create_time) - epoch_us(publish_time)) / 1e6 AS wait_sec
  FROM jobs j LEFT JOIN triggers t ON j.format = t.format AND publish_time <= create_time AND publish_time >= create_time - INTERVAL 600 SECONDS
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY publish_time DESC NULLS LAST, message_id DESC) = 1
)
SELECT * EXCLUDE (n) FROM matched
UNION ALL
SELECT NULL, format, message_id, publish_time, NULL FROM triggers
WHERE message_id NOT IN (SELECT message_id FROM matched WHERE message_id IS NOT NULL)
"""
