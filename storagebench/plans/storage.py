"""Jobs over the storage listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storagebench.operators import storage as st
from storagebench.session import use_utc
from storagebench.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, data_dir, "process_data_metrics"), read_table(spark, data_dir, "storage_objects")


def data_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: data-file bytes, count and mean size."""
    writes, objects = _inputs(spark, data_dir)
    return st.data_file_stats(writes, objects)


def object_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: statistics over every stored object of its folder."""
    writes, objects = _inputs(spark, data_dir)
    return st.object_stats(writes, objects)


def small_file_report(spark: SparkSession, data_dir: str, threshold: int = 134217728) -> DataFrame:
    """Runs whose data files are small on average."""
    writes, objects = _inputs(spark, data_dir)
    return st.small_file_report(writes, objects, threshold)


def orphan_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data folders of executions without a write record."""
    writes, objects = _inputs(spark, data_dir)
    return st.orphan_objects(objects, writes)


def storage_footprint_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, files, markers and bytes left under the data folder, per format."""
    use_utc(spark)
    return st.storage_footprint_by_format(read_table(spark, data_dir, "storage_objects"))


def storage_cost_by_format(spark: SparkSession, data_dir: str, region: str = "south-1") -> DataFrame:
    """Monthly storage cost of the encoded copies left, per format and codec."""
    writes, objects = _inputs(spark, data_dir)
    return st.storage_cost_by_format(objects, writes, read_table(spark, data_dir, "storage_prices"), region)


# Reference SQL (DuckDB) -----------------------------------------------------------

_RUNS_SQL = """
runs AS (
  SELECT DISTINCT execution_id, lower(format) AS format FROM process_data_metrics
  WHERE execution_id IS NOT NULL AND format IS NOT NULL
)"""

_SEGMENT = "regexp_extract(o.name, '([^/]*)$', 1)"

DATA_FILE_STATS_SQL = f"""
WITH {_RUNS_SQL},
f AS (
  SELECT r.execution_id, r.format, o.size FROM runs r JOIN storage_objects o
    ON starts_with(o.name, 'data/' || r.format || '/' || r.execution_id || '/')
  WHERE {_SEGMENT} <> '' AND NOT starts_with({_SEGMENT}, '_SUCCESS')
)
SELECT r.execution_id, r.format, CAST(coalesce(sum(f.size), 0) AS BIGINT) AS size_in_bytes,
  count(f.size) AS num_files, sum(f.size) / nullif(count(f.size), 0) AS avg_file_size_bytes
FROM runs r LEFT JOIN f USING (execution_id, format)
GROUP BY r.execution_id, r.format
"""

OBJECT_STATS_SQL = f"""
WITH {_RUNS_SQL},
f AS (
  SELECT r.execution_id, r.format, o.size, o.time_created, o.updated FROM runs r JOIN storage_objects o
    ON starts_with(o.name, 'data/' || r.format || '/' || r.execution_id || '/')
)
SELECT r.execution_id, r.format, CAST(coalesce(sum(f.size), 0) AS BIGINT) AS total_size_bytes,
  count(f.size) AS num_files, coalesce(sum(f.size) / nullif(count(f.size), 0), 0.0) AS avg_file_size_bytes,
  min(f.time_created) AS earliest_creation_time, max(f.updated) AS latest_update_time
FROM runs r LEFT JOIN f USING (execution_id, format)
GROUP BY r.execution_id, r.format
"""

SMALL_FILE_REPORT_SQL = f"""
WITH d AS ({DATA_FILE_STATS_SQL})
SELECT execution_id, format, num_files, size_in_bytes, avg_file_size_bytes FROM d
WHERE num_files > 1 AND avg_file_size_bytes < 134217728
"""

_FOLDERS_SQL = """
folders AS (
  SELECT regexp_extract(name, '^data/([^/]+)/([^/]+)/', 1) AS format,
    regexp_extract(name, '^data/([^/]+)/([^/]+)/', 2) AS execution_id,
    regexp_extract(name, '([^/]*)$', 1) AS seg, size
  FROM storage_objects WHERE regexp_matches(name, '^data/([^/]+)/([^/]+)/')
)"""

ORPHAN_OBJECTS_SQL = f"""
WITH {_FOLDERS_SQL}
SELECT format, execution_id, count(*) AS objects, sum(size) AS total_bytes,
  bool_or(starts_with(seg, '_SUCCESS')) AS has_success_marker
FROM folders
WHERE execution_id NOT IN (SELECT execution_id FROM process_data_metrics WHERE execution_id IS NOT NULL)
GROUP BY format, execution_id
"""

STORAGE_FOOTPRINT_BY_FORMAT_SQL = f"""
WITH {_FOLDERS_SQL}
SELECT format, count(DISTINCT execution_id) AS runs,
  count(*) FILTER (WHERE seg <> '' AND NOT starts_with(seg, '_SUCCESS')) AS data_files,
  count(*) FILTER (WHERE starts_with(seg, '_SUCCESS')) AS markers,
  CAST(sum(size) AS BIGINT) AS total_bytes
FROM folders GROUP BY format
"""

STORAGE_COST_BY_FORMAT_SQL = """
WITH files AS (
  SELECT split_part(name, '/', 2) AS format, split_part(name, '/', 3) AS execution_id, size, storage_class
  FROM storage_objects WHERE regexp_matches(name, '^data/[^/]+/[^/]+/')
), codecs AS (
  SELECT execution_id, lower(format) AS format, compression FROM process_data_metrics
  QUALIFY row_number() OVER (PARTITION BY execution_id, lower(format)
    ORDER BY job_end_time DESC NULLS LAST, compression DESC NULLS LAST) = 1
), offered AS (
  SELECT DISTINCT storage_class, price_per_gb_month, currency FROM storage_prices WHERE region = 'south-1'
)
SELECT f.format, c.compression, p.currency, count(DISTINCT f.execution_id) AS copies,
  CAST(sum(f.size) AS BIGINT) AS total_bytes, sum(f.size / 1e9 * p.price_per_gb_month) AS monthly_cost
FROM files f LEFT JOIN codecs c USING (execution_id, format) LEFT JOIN offered p USING (storage_class)
GROUP BY f.format, c.compression, p.currency
"""
