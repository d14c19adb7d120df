"""Approximate reports against exact brute-force answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from storagebench.plans import batches as bj
from storagebench.plans import transactions as tj
from tests.conftest import data_dir, duck


def _within_rank(value, sorted_values, q) -> bool:
    n = len(sorted_values)
    lo = q * n - 0.01 * n - 1
    hi = q * n + 0.01 * n + 1
    ranks = [i + 1 for i, v in enumerate(sorted_values) if math.isclose(v, value, rel_tol=1e-9, abs_tol=1e-12)]
    return any(lo <= r <= hi for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_hashes_within_five_percent(spark, folder):
    d = data_dir(folder)
    exact = dict(
        duck(d)
        .execute("SELECT block_timestamp_month, count(DISTINCT hash) FROM transactions GROUP BY 1")
        .fetchall()
    )
    rows = tj.approx_distinct_transactions(spark, d).collect()
    assert len(rows) == len(exact)
    for r in rows:
        want = exact[r["block_timestamp_month"]]
        assert abs(r["approx_distinct_hashes"] - want) <= 0.05 * want + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_block_keys_within_five_percent(spark, folder):
    d = data_dir(folder)
    exact = tj.block_concat_keys(spark, d).count()
    got = tj.approx_block_key_count(spark, d).first()["approx_keys"]
    assert abs(got - exact) <= 0.05 * exact + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fee_rate_percentiles_have_allowed_ranks(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    rates: dict = {}
    for month, rate in con.execute(
        "SELECT block_timestamp_month, CAST(fee AS DOUBLE) / virtual_size FROM (SELECT DISTINCT * FROM transactions) "
        "WHERE is_coinbase = false AND fee IS NOT NULL AND virtual_size > 0"
    ).fetchall():
        rates.setdefault(month, []).append(rate)
    rows = tj.fee_rate_percentiles(spark, d).collect()
    assert len(rows) == len(rates)
    for r in rows:
        values = sorted(rates[r["block_timestamp_month"]])
        assert r["transactions"] == len(values)
        for q, col in [(0.5, "p50_rate"), (0.9, "p90_rate"), (0.99, "p99_rate")]:
            assert _within_rank(r[col], values, q), (r["block_timestamp_month"], col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_wait_percentiles_have_allowed_ranks(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    waits: dict = {}
    for stage, fmt, w in con.execute(
        "SELECT CASE WHEN regexp_matches(batch_id, '^(process-data|read-data)-') THEN regexp_extract(batch_id, '^(process-data|read-data)-', 1) END,"
        " CASE WHEN regexp_matches(batch_id, '^(process-data|read-data)-(.*)-([^-]*)$') THEN regexp_extract(batch_id, '^(process-data|read-data)-(.*)-([^-]*)$', 2) END,"
        " (epoch_us(start_time) - epoch_us(create_time)) / 1e6 FROM batches WHERE create_time IS NOT NULL AND start_time IS NOT NULL"
    ).fetchall():
        waits.setdefault((stage, fmt), []).append(w)
    rows = bj.batch_wait_percentiles(spark, d).collect()
    assert len(rows) == len(waits)
    for r in rows:
        values = sorted(waits[(r["stage"], r["format"])])
        assert r["batches"] == len(values)
        for q, col in [(0.5, "p50_wait_sec"), (0.9, "p90_wait_sec"), (0.99, "p99_wait_sec")]:
            assert _within_rank(r[col], values, q)


def test_latest_transactions_ranks_and_ties(spark):
    d = data_dir("sf0.01")
    got = tj.latest_transactions(spark, d, n=5).collect()
    want = duck(d).execute(
        "SELECT hash FROM transactions ORDER BY block_timestamp DESC NULLS LAST, hash LIMIT 5"
    ).fetchall()
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
    assert [r["hash"] for r in sorted(got, key=lambda r: r["rank"])] == [w[0] for w in want]


def test_execution_timeline_has_one_row_per_process_batch(spark):
    d = data_dir("odd")
    rows = bj.execution_timeline(spark, d).collect()
    keys = [(r["execution_id"], r["format"]) for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        if r["read_end"] is not None and r["process_create"] is not None:
            delta = (r["read_end"] - r["process_create"]) / dt.timedelta(seconds=1)
            assert math.isclose(r["end_to_end_sec"], delta, abs_tol=1e-6)
        else:
            assert r["end_to_end_sec"] is None
