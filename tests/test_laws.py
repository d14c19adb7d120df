"""Laws the reports promise, checked on generated inputs (all made up for the tests)."""

from __future__ import annotations

import base64
import datetime as dt
import json
import math
import statistics
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from storagebench.operators import metrics as mt
from storagebench.plans import batches as bj
from storagebench.plans import billing as bl
from storagebench.plans import transactions as tj
from storagebench.schemas import READ_METRICS_SCHEMA, WRITE_METRICS_SCHEMA
from tests.conftest import data_dir

FORMAT_NAMES = ["parquet", "avro", "orc", "csv", "json"]
CODEC_NAMES = ["snappy", "gzip", "zstd", "zlib", "deflate", "none", "", None]

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _disguise(text: str | None, upper: list[bool], pad: tuple[int, int]) -> str | None:
    if text is None:
        return None
    cased = "".join(c.upper() if (upper[i % len(upper)] if upper else False) else c for i, c in enumerate(text))
    return " " * pad[0] + cased + " " * pad[1]


matrix_rows = st.lists(
    st.tuples(st.sampled_from(FORMAT_NAMES), st.sampled_from(CODEC_NAMES)), min_size=1, max_size=12
)



@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_rows_add_up_to_the_table(spark, folder):
    d = data_dir(folder)
    total = spark.read.parquet(f"{d}/transactions.parquet").count()
    assert tj.monthly_summary(spark, d).agg(F.sum("quantidade_de_linhas")).first()[0] == total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flattening_keeps_every_label_and_point(spark, folder):
    d = data_dir(folder)
    labels = spark.read.parquet(f"{d}/billing_export.parquet").agg(F.sum(F.size(F.coalesce("labels", F.array())))).first()[0]
    assert bl.billing_label_rows(spark, d).count() == labels
    points = spark.read.parquet(f"{d}/metric_series.parquet").agg(F.sum(F.size("points"))).first()[0]
    assert bj.flatten_metric_points(spark, d).count() == points


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_service_cost_keeps_the_total(spark, folder):
    d = data_dir(folder)
    table_total = spark.read.parquet(f"{d}/billing_export.parquet").agg(F.sum("cost")).first()[0]
    report_total = bl.daily_service_cost(spark, d).agg(F.sum("total_cost")).first()[0]
    assert math.isclose(table_total, report_total, rel_tol=1e-9)


@SETTINGS
@given(a=st.dates(min_value=dt.date(2022, 9, 1), max_value=dt.date(2025, 1, 1)),
       b=st.dates(min_value=dt.date(2022, 9, 1), max_value=dt.date(2025, 1, 1)),
       shrink=st.integers(0, 200))
def test_extract_window_counts_and_narrowing(spark, a, b, shrink):
    from storagebench.operators import transactions as tx

    after, before = min(a, b), max(a, b)
    df = spark.read.parquet(f"{data_dir('odd')}/transactions.parquet")
    months = [r[0] for r in df.select("block_timestamp_month").collect()]
    want = sum(1 for m in months if m is not None and after < m < before)
    got = tx.extract_transactions(df, after.isoformat(), before.isoformat()).count()
    assert got == want
    narrower = tx.extract_transactions(
        df, (after + dt.timedelta(days=shrink)).isoformat(), before.isoformat()
    ).count()
    assert narrower <= got


@SETTINGS
@given(parts=st.lists(st.tuples(st.one_of(st.none(), st.text("ab_ ", max_size=3)),
                                 st.one_of(st.none(), st.integers(-5, 5)),
                                 st.one_of(st.none(), st.text("xy", max_size=2))), min_size=1, max_size=10))
def test_concat_key_matches_plain_join(spark, parts):
    from storagebench.functions import concat_key

    df = spark.createDataFrame(parts, "a string, b bigint, c string")
    got = [r[0] for r in df.select(concat_key("a", "b", "c").alias("k")).collect()]
    want = ["_".join(str(x) for x in row if x is not None) for row in parts]
    assert got == want


runs = st.lists(
    st.tuples(
        st.sampled_from(["parquet", "orc"]),
        st.sampled_from(["snappy", "zstd"]),
        st.sampled_from([0.0, 0.5, 1.0, 2.5, 40.0]),
        st.sampled_from([0.0, 1.5, 3.0, 9.0]),
        st.booleans(),
    ),
    min_size=1,
    max_size=25,
)


@SETTINGS
@given(runs=runs)
def test_timing_spread_matches_plain_statistics(spark, runs):
    writes, reads, groups = [], [], {}
    for i, (fmt, codec, write_sec, read_sec, repeated) in enumerate(runs):
        w = {f.name: None for f in WRITE_METRICS_SCHEMA.fields}
        w.update(execution_id=f"e{i}", format=fmt, compression=codec, write_duration_sec=write_sec)
        r = {f.name: None for f in READ_METRICS_SCHEMA.fields}
        r.update(execution_id=f"e{i}", format=fmt, total_duration_sec=read_sec)
        writes += [w, w] if repeated else [w]
        reads.append(r)
        groups.setdefault((fmt, codec), []).append((write_sec, read_sec))

    got = {
        (row["format"], row["compression"]): row
        for row in mt.format_timing_spread(
            spark.createDataFrame(writes, WRITE_METRICS_SCHEMA), spark.createDataFrame(reads, READ_METRICS_SCHEMA)
        ).collect()
    }
    assert set(got) == set(groups)
    for key, values in groups.items():
        row = got[key]
        assert row["executions"] == len(values)
        for i, name, cv in ((0, "write_duration_sec", "write_cv"), (1, "read_total_duration_sec", "read_cv")):
            xs = [v[i] for v in values]
            mean = statistics.fmean(xs)
            sd = statistics.stdev(xs) if len(xs) > 1 else None
            assert math.isclose(row[f"avg_{name}"], mean, abs_tol=1e-9)
            if sd is None:
                assert row[f"stddev_{name}"] is None and row[cv] is None
            else:
                assert math.isclose(row[f"stddev_{name}"], sd, rel_tol=1e-9, abs_tol=1e-9)
                if mean == 0:
                    assert row[cv] is None
                else:
                    assert math.isclose(row[cv], sd / mean, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(runs=runs)
def test_codec_tradeoff_matches_plain_ratios(spark, runs):
    writes, reads, groups = [], [], {}
    for i, (fmt, codec, write_sec, read_sec, repeated) in enumerate(runs):
        w = {f.name: None for f in WRITE_METRICS_SCHEMA.fields}
        w.update(execution_id=f"e{i}", format=fmt, compression=codec, write_duration_sec=write_sec,
                 size_in_bytes=100 + 10 * i)
        r = {f.name: None for f in READ_METRICS_SCHEMA.fields}
        r.update(execution_id=f"e{i}", format=fmt, total_duration_sec=read_sec)
        writes += [w, w] if repeated else [w]
        reads.append(r)
        groups.setdefault((fmt, codec), []).append((100 + 10 * i, write_sec, read_sec))

    means = {k: [statistics.fmean(v[j] for v in vals) for j in range(3)] for k, vals in groups.items()}
    got = {
        (row["format"], row["compression"]): row
        for row in mt.codec_tradeoff(
            spark.createDataFrame(writes, WRITE_METRICS_SCHEMA), spark.createDataFrame(reads, READ_METRICS_SCHEMA)
        ).collect()
    }
    assert set(got) == set(groups)
    for (fmt, codec), m in means.items():
        base = means.get((fmt, "snappy"))
        for j, name in enumerate(("size_ratio", "write_time_ratio", "read_time_ratio")):
            value = got[(fmt, codec)][name]
            if base is None or base[j] == 0:
                assert value is None
            else:
                assert math.isclose(value, m[j] / base[j], rel_tol=1e-9, abs_tol=1e-9)
