"""Write and read metric records: validation, de-duplication and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storagebench.operators.batches import with_batch_parts
from storagebench.operators.billing import cost_pairs, cost_per_execution
from storagebench.schemas import (
    DEFAULT_ROOT,
    FORMATS,
    READ_METRICS_SCHEMA,
    READ_REQUIRED,
    READ_STAGE,
    WRITE_METRICS_SCHEMA,
    WRITE_REQUIRED,
    WRITE_STAGE,
)
from storagebench.sources.metric_store import conform


# Run labels -------------------------------------------------------------------------


# The description texts that metric records carry, in the records' own language:
# "Escrita em {FORMAT} com compressão {codec}" / "Escrita em CSV sem compressão" for
# writes and "Leitura de dados no formato {FORMAT}" for reads.


def write_description(fmt: Column, compression: Column) -> Column:
    """Description stored in a write record; CSV has its own wording."""
    return F.when(fmt == "csv", F.lit("Escrita em CSV sem compressão")).otherwise(
        F.concat(F.lit("Escrita em "), F.upper(fmt), F.lit(" com compressão "), compression)
    )


def read_description(fmt: Column) -> Column:
    """Description stored in a read record."""
    return F.concat(F.lit("Leitura de dados no formato "), F.upper(fmt))


def output_path(root: str | Column, fmt: Column, execution_id: Column) -> Column:
    root_col = F.lit(root) if isinstance(root, str) else root
    return F.concat(root_col, F.lit("/data/"), fmt, F.lit("/"), execution_id)


def with_run_labels(runs: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Add the labels a run's metric records carry, derived from format and codec.

    ``format_lc``; the write and read ``description``s; ``output_path`` (the
    copy's folder) and ``input_path`` (the same folder with a trailing slash).
    """
    fmt = F.lower("format")
    return (
        runs.withColumn("format_lc", fmt)
        .withColumn("write_description", write_description(fmt, F.col("compression")))
        .withColumn("read_description", read_description(fmt))
        .withColumn("output_path", output_path(root, fmt, F.col("execution_id")))
        .withColumn("input_path", F.concat(output_path(root, fmt, F.col("execution_id")), F.lit("/")))
    )


def check_run_labels(write_records: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Recompute each record's format, description and path and compare them."""
    fmt = F.lower("format")
    expected_description = write_description(fmt, F.col("compression"))
    expected_path = output_path(root, fmt, F.col("execution_id"))
    return write_records.select(
        "execution_id",
        fmt.alias("format_lc"),
        expected_description.alias("expected_description"),
        expected_path.alias("expected_output_path"),
        (F.col("description") == expected_description).alias("description_ok"),
        (F.col("output_path") == expected_path).alias("output_path_ok"),
    )


# Rule checks ------------------------------------------------------------------------


def _rule_violations(records: DataFrame, stage: str, required: list[str]) -> DataFrame:
    durations = [c for c in records.columns if c.endswith("_duration_sec")]
    rules = [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in required]
    rules.append(
        F.when(
            F.col("execution_id").isNotNull() & ~F.col("execution_id").rlike(r"^[0-9a-f]{32}\z"),
            F.lit("bad_execution_id"),
        )
    )
    rules.append(
        F.when(F.col("format").isNotNull() & ~F.col("format").isin(list(FORMATS)), F.lit("bad_format"))
    )
    negative = F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in durations])
    rules.append(F.when(negative, F.lit("negative_duration")))
    rules.append(F.when(F.col("job_end_time") < F.col("job_start_time"), F.lit("end_before_start")))
    broken = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return records.select(
        F.lit(stage).alias("stage"),
        "execution_id",
        "job_start_time",
        "job_end_time",
        F.explode(broken).alias("rule"),
    )


def invalid_metric_records(write_records: DataFrame, read_records: DataFrame) -> DataFrame:
    """One row per (record, broken schema rule) over write and read records."""
    return _rule_violations(conform(write_records, WRITE_METRICS_SCHEMA), WRITE_STAGE, WRITE_REQUIRED).unionByName(
        _rule_violations(conform(read_records, READ_METRICS_SCHEMA), READ_STAGE, READ_REQUIRED)
    )


def _copies(records: DataFrame, stage: str) -> DataFrame:
    keyed = records.where(F.col("execution_id").isNotNull())
    per_record = keyed.groupBy(*keyed.columns).agg(F.count("*").alias("_n"))
    return (
        per_record.groupBy("execution_id")
        .agg(F.sum("_n").cast("bigint").alias("records"), F.count("*").alias("distinct_records"))
        .where(F.col("records") > 1)
        .select(
            F.lit(stage).alias("stage"),
            "execution_id",
            "records",
            "distinct_records",
            (F.col("distinct_records") == 1).alias("identical"),
        )
    )


def duplicate_metric_records(write_records: DataFrame, read_records: DataFrame) -> DataFrame:
    """Executions with more than one record of a stage, and whether the copies match."""
    return _copies(write_records, WRITE_STAGE).unionByName(_copies(read_records, READ_STAGE))


# Store upsert -------------------------------------------------------------------------


def latest_record_key(schema=WRITE_METRICS_SCHEMA) -> Column:
    """Ordering struct of a write record: latest job end, then latest collector end.

    NULL times order as oldest; the remaining fields break ties so the pick
    is the same whatever the arrival order.
    """
    fields = [f.name for f in schema.fields]
    return F.struct(
        F.col("job_end_time").isNotNull().alias("_has_end"),
        F.col("job_end_time").alias("_end"),
        F.col("metric_colletor_end_time").isNotNull().alias("_has_collect"),
        F.col("metric_colletor_end_time").alias("_collect"),
        *[F.col(c).alias(c) for c in fields],
    )


def latest_per_execution(records: DataFrame, schema=WRITE_METRICS_SCHEMA) -> DataFrame:
    """One record per non-NULL execution_id: the latest one by ``latest_record_key``.

    A grouped maximum, so a rerun-heavy execution is reduced map-side.
    """
    fields = [f.name for f in schema.fields]
    keyed = conform(records, schema).where(F.col("execution_id").isNotNull())
    best = keyed.groupBy("execution_id").agg(F.max(latest_record_key(schema)).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in fields])


# Format comparisons -------------------------------------------------------------------


def _clean(records: DataFrame) -> DataFrame:
    return (
        records.where(F.col("execution_id").isNotNull() & F.col("format").isNotNull())
        .withColumn("format", F.lower("format"))
        .distinct()
    )


def execution_measures(write_records: DataFrame, read_records: DataFrame) -> DataFrame:
    """Per execution with both records: write format and codec, and averaged measures.

    Each measure is averaged over the execution's distinct records of its
    table; an execution with several write formats or codecs appears once per
    pair. Each record table is read and aggregated once; the execution's
    (format, codec) pairs are collected in the same aggregation.
    """
    writes = _clean(write_records)
    reads = _clean(read_records)
    w = writes.groupBy("execution_id").agg(
        F.avg("write_duration_sec").alias("write_duration_sec"),
        F.avg("size_in_bytes").alias("size_in_bytes"),
        F.collect_set(F.struct("format", "compression")).alias("_pairs"),
    )
    r = reads.groupBy("execution_id").agg(
        F.avg("total_duration_sec").alias("read_total_duration_sec"),
        F.avg("record_count").alias("record_count"),
    )
    return (
        w.join(r, "execution_id")
        .select("*", F.explode("_pairs").alias("_pair"))
        .select(
            "execution_id",
            F.col("_pair.format").alias("format"),
            F.col("_pair.compression").alias("compression"),
            "write_duration_sec",
            "size_in_bytes",
            "read_total_duration_sec",
            "record_count",
        )
        .withColumn("bytes_per_record", F.try_divide("size_in_bytes", F.nullif("record_count", F.lit(0.0))))
    )


def format_summary(write_records: DataFrame, read_records: DataFrame) -> DataFrame:
    """Per format and codec: mean write time, read time, size and bytes per record."""
    return (
        execution_measures(write_records, read_records)
        .groupBy("format", "compression")
        .agg(
            F.count("*").alias("executions"),
            F.avg("write_duration_sec").alias("avg_write_duration_sec"),
            F.avg("read_total_duration_sec").alias("avg_read_total_duration_sec"),
            F.avg("size_in_bytes").alias("avg_size_in_bytes"),
            F.avg("bytes_per_record").alias("avg_bytes_per_record"),
        )
    )


def format_timing_spread(write_records: DataFrame, read_records: DataFrame) -> DataFrame:
    """Per format and codec: how much write and read times vary between executions.

    Every comparison run is a single timed repetition without warm-up, so a
    gap between two formats only means something next to the spread of each
    format's own runs. Reports the number of executions and, for both times,
    the mean, the sample standard deviation and the coefficient of variation
    (deviation over mean). The deviation is NULL below two executions.
    """
    def spread(c: str, cv_name: str) -> list[Column]:
        mean = F.avg(c)
        sd = F.stddev_samp(c)
        return [
            mean.alias(f"avg_{c}"),
            sd.alias(f"stddev_{c}"),
            F.try_divide(sd, F.nullif(mean, F.lit(0.0))).alias(cv_name),
        ]

    return (
        execution_measures(write_records, read_records)
        .groupBy("format", "compression")
        .agg(
            F.count("*").alias("executions"),
            *spread("write_duration_sec", "write_cv"),
            *spread("read_total_duration_sec", "read_cv"),
        )
    )


def codec_tradeoff(write_records: DataFrame, read_records: DataFrame, baseline: str = "snappy") -> DataFrame:
    """Per format and codec: size, write and read time relative to the baseline codec.

    The baseline is snappy, the benchmark's default codec. Shows what a
    heavier codec buys in bytes and costs in time within one format. The per-codec means form a table of a handful of rows per format;
    the baseline is spread over each format's rows with a window over that
    small table. Ratios are NULL for formats with no baseline runs (CSV).
    """
    means = (
        execution_measures(write_records, read_records)
        .groupBy("format", "compression")
        .agg(
            F.count("*").alias("executions"),
            F.avg("size_in_bytes").alias("s"),
            F.avg("write_duration_sec").alias("w"),
            F.avg("read_total_duration_sec").alias("r"),
        )
    )
    per_format = Window.partitionBy("format")

    def ratio(c: str) -> Column:
        base = F.max(F.when(F.lower("compression") == baseline.lower(), F.col(c))).over(per_format)
        return F.try_divide(F.col(c), F.nullif(base, F.lit(0.0)))

    return means.select(
        "format",
        "compression",
        "executions",
        ratio("s").alias("size_ratio"),
        ratio("w").alias("write_time_ratio"),
        ratio("r").alias("read_time_ratio"),
    )


def format_speedup_vs_csv(write_records: DataFrame, read_records: DataFrame, baseline: str = "csv") -> DataFrame:
    """Per format: write time, read time and bytes per record relative to CSV.

    The per-format means form a table of a handful of rows; the baseline's
    means are spread to every row with a window over that small table.
    """
    per_exec = execution_measures(write_records, read_records).select(
        "execution_id", "format", "write_duration_sec", "read_total_duration_sec", "bytes_per_record"
    ).distinct()
    means = per_exec.groupBy("format").agg(
        F.avg("write_duration_sec").alias("w"),
        F.avg("read_total_duration_sec").alias("r"),
        F.avg("bytes_per_record").alias("b"),
    )
    everything = Window.partitionBy()

    def ratio(c: str) -> Column:
        base = F.max(F.when(F.col("format") == baseline, F.col(c))).over(everything)
        return F.try_divide(F.col(c), F.nullif(base, F.lit(0.0)))

    return means.select(
        "format",
        ratio("w").alias("write_time_ratio"),
        ratio("r").alias("read_time_ratio"),
        ratio("b").alias("size_ratio"),
    )


def write_time_model(write_records: DataFrame) -> DataFrame:
    """Per format, least-squares line of write seconds against gigabytes written.

    Uses the closed form from population covariance and variance, which
    Spark merges across partitions in one aggregation.
    """
    obs = (
        write_records.where(
            F.col("execution_id").isNotNull()
            & F.col("format").isNotNull()
            & F.col("write_duration_sec").isNotNull()
            & F.col("size_in_bytes").isNotNull()
        )
        .distinct()
        .select(
            F.lower("format").alias("format"),
            (F.col("size_in_bytes") / F.lit(1e9)).alias("x"),
            F.col("write_duration_sec").alias("y"),
        )
    )
    fitted = obs.groupBy("format").agg(
        F.count("*").alias("observations"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    ok = (F.col("observations") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    return fitted.select(
        "format",
        "observations",
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept_sec"),
        slope.alias("sec_per_gb"),
        F.when(ok & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


# Completeness -------------------------------------------------------------------------


def incomplete_runs(
    write_records: DataFrame, read_records: DataFrame, batches: DataFrame, billing: DataFrame
) -> DataFrame:
    """Execution IDs seen anywhere that lack a record, a batch or a cost."""
    parts = ["has_write_record", "has_read_record", "has_process_batch", "has_read_batch", "has_cost"]

    def flag(ids: DataFrame, part: str) -> DataFrame:
        return ids.where(F.col("execution_id").isNotNull()).select(
            "execution_id", *[F.lit(p == part).alias(p) for p in parts]
        )

    batch_flags = with_batch_parts(batches).where(F.col("execution_id").isNotNull()).select(
        "execution_id",
        F.lit(False).alias("has_write_record"),
        F.lit(False).alias("has_read_record"),
        (F.col("stage") == WRITE_STAGE).alias("has_process_batch"),
        (F.col("stage") == READ_STAGE).alias("has_read_batch"),
        F.lit(False).alias("has_cost"),
    )
    sightings = (
        flag(write_records.select("execution_id"), "has_write_record")
        .unionByName(flag(read_records.select("execution_id"), "has_read_record"))
        .unionByName(batch_flags)
        .unionByName(flag(cost_pairs(billing).select("execution_id"), "has_cost"))
    )
    merged = sightings.groupBy("execution_id").agg(*[F.max(p).alias(p) for p in parts])
    complete = F.col(parts[0])
    for p in parts[1:]:
        complete = complete & F.col(p)
    return merged.where(~complete)


# Read-action profile ------------------------------------------------------------------

READ_ACTIONS = {
    "read": "read_duration_sec",
    "count": "count_duration_sec",
    "aggregation": "aggregation_duration_sec",
    "filter": "filter_duration_sec",
    "sort": "sort_duration_sec",
    "select_columns_concat": "select_columns_concat_duration_sec",
    "time_range_filter": "time_range_filter_duration_sec",
    "numeric_filter": "numeric_filter_duration_sec",
}


def format_action_profile(read_records: DataFrame) -> DataFrame:
    """Per format: mean duration of each timed read action and the slowest one.

    Read records with an execution ID and a format count once each (exact
    repeats collapse); format is lower-cased.
    """
    reads = _clean(read_records)
    means = reads.groupBy("format").agg(
        F.countDistinct("execution_id").alias("executions"),
        *[F.avg(c).alias(f"avg_{c}") for c in READ_ACTIONS.values()],
    )
    ranked = F.array(
        *[F.struct(F.col(f"avg_{c}").alias("sec"), F.lit(name).alias("action")) for name, c in READ_ACTIONS.items()]
    )
    slowest = F.array_max(F.filter(ranked, lambda x: x["sec"].isNotNull()))
    return means.withColumn("slowest_action", slowest["action"])


def format_cost_efficiency(write_records: DataFrame, read_records: DataFrame, billing: DataFrame) -> DataFrame:
    """Per format, codec and currency: billed cost per million records read and per GB written.

    Executions need both metric records and a batch-service cost; their
    measures are averaged per execution as in ``format_summary``. The rates
    are ratios of sums over the group's executions (so large runs weigh by
    their size), NULL when the group read no records or wrote no bytes.
    """
    costs = cost_per_execution(billing).select("execution_id", "total_cost", "currency")
    runs = execution_measures(write_records, read_records).join(costs, "execution_id")
    grouped = runs.groupBy("format", "compression", "currency").agg(
        F.count("*").alias("executions"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("record_count").alias("_records"),
        F.sum("size_in_bytes").alias("_bytes"),
    )
    return grouped.select(
        "format",
        "compression",
        "currency",
        "executions",
        "total_cost",
        F.try_divide(F.col("total_cost"), F.nullif(F.col("_records") / F.lit(1e6), F.lit(0.0))).alias(
            "cost_per_million_records"
        ),
        F.try_divide(F.col("total_cost"), F.nullif(F.col("_bytes") / F.lit(1e9), F.lit(0.0))).alias(
            "cost_per_gb_written"
        ),
    )
