"""Schemas, column lists and fixed vocabularies of the benchmark."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 columns of the extracted transaction slice, in table order.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("hash", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("virtual_size", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("lock_time", T.LongType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.TimestampType()),
        T.StructField("block_timestamp_month", T.DateType()),
        T.StructField("input_count", T.LongType()),
        T.StructField("output_count", T.LongType()),
        T.StructField("input_value", T.DecimalType(38, 9)),
        T.StructField("output_value", T.DecimalType(38, 9)),
        T.StructField("is_coinbase", T.BooleanType()),
        T.StructField("fee", T.DecimalType(38, 9)),
    ]
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# Columns joined into the block key of the concatenate-and-distinct action.
BLOCK_KEY_COLUMNS = ["block_hash", "block_number", "block_timestamp"]

# The write-run record, in stored field order. "colletor" is the stored spelling.
WRITE_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("spark_version", T.StringType()),
        T.StructField("python_version", T.StringType()),
        T.StructField("execution_id", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("compression", T.StringType()),
        T.StructField("output_path", T.StringType()),
        T.StructField("read_duration_sec", T.DoubleType()),
        T.StructField("write_duration_sec", T.DoubleType()),
        T.StructField("job_start_time", T.TimestampType()),
        T.StructField("job_end_time", T.TimestampType()),
        T.StructField("total_duration_sec", T.DoubleType()),
        T.StructField("size_in_bytes", T.LongType()),
        T.StructField("num_files", T.LongType()),
        T.StructField("avg_file_size_bytes", T.DoubleType()),
        T.StructField("metric_colletor_start_time", T.TimestampType()),
        T.StructField("metric_colletor_end_time", T.TimestampType()),
        T.StructField("metric_colletor_duration_sec", T.DoubleType()),
    ]
)
WRITE_REQUIRED = [
    "spark_version",
    "python_version",
    "execution_id",
    "format",
    "output_path",
    "job_start_time",
    "job_end_time",
    "metric_colletor_start_time",
    "metric_colletor_end_time",
]

# The read-run record, in stored field order.
READ_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("spark_version", T.StringType()),
        T.StructField("python_version", T.StringType()),
        T.StructField("execution_id", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("input_path", T.StringType()),
        T.StructField("read_duration_sec", T.DoubleType()),
        T.StructField("count_duration_sec", T.DoubleType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("distinct_count", T.LongType()),
        T.StructField("aggregation_duration_sec", T.DoubleType()),
        T.StructField("filtered_count", T.LongType()),
        T.StructField("filter_duration_sec", T.DoubleType()),
        T.StructField("sort_duration_sec", T.DoubleType()),
        T.StructField("select_columns_concat_duration_sec", T.DoubleType()),
        T.StructField("time_range_filter_duration_sec", T.DoubleType()),
        T.StructField("numeric_filter_duration_sec", T.DoubleType()),
        T.StructField("job_start_time", T.TimestampType()),
        T.StructField("job_end_time", T.TimestampType()),
        T.StructField("total_duration_sec", T.DoubleType()),
    ]
)
READ_REQUIRED = [
    "spark_version",
    "python_version",
    "execution_id",
    "format",
    "input_path",
    "job_start_time",
    "job_end_time",
]

# Stage names used in batch IDs and metric store folders.
WRITE_STAGE = "process-data"
READ_STAGE = "read-data"

# Formats the benchmark knows, and the codecs each one accepts.
FORMATS = ("parquet", "avro", "orc", "csv")
CODECS = {
    "parquet": ("snappy", "gzip", "zstd", "lz4", "none"),
    "orc": ("snappy", "zlib", "zstd", "lz4", "none"),
    "avro": ("snappy", "deflate", "zstandard", "bzip2", "xz", "uncompressed"),
    "csv": ("",),
}

# Avro ships inside Spark but its short name needs the external module; the
# file-format class name reads and writes without it.
AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"

# Telemetry series names of the batch service.
CPU_METRIC = "spark.batch/job/yarn_cpu_usage"
EXECUTOR_VCORE_METRIC = "spark.batch/job/executor/total_vcore_seconds"
TASK_VCORE_METRIC = "spark.batch/job/task/total_vcore_seconds"
USAGE_METRICS = (CPU_METRIC, EXECUTOR_VCORE_METRIC, TASK_VCORE_METRIC)

# Billing attribution defaults: the batch service and the label carrying the run.
BATCH_SERVICE = "DATAPROC"
EXECUTION_LABEL = "execution_id"

# Default moment at which telemetry is collected.
DEFAULT_COLLECTED_AT = "2025-01-01T00:00:00Z"

# Default storage root written into run records.
DEFAULT_ROOT = "gs://fmtbench-lake-0a7c"

# Topic names of the trigger messages and the action each one starts.
TOPIC_ACTIONS = {
    "process-data-topic": "write",
    "read-data-topic": "read",
    "extract-topic": "extract",
    "collect-metrics-topic": "collect",
}
