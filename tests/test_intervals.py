"""Intervals of time ratios against a plain bootstrap. The run records are made up for the tests."""

from __future__ import annotations

import numpy as np

from storagebench.operators.intervals import format_gap_intervals
from tests.conftest import data_dir

WRITES = "execution_id string, format string, compression string, write_duration_sec double, size_in_bytes long"
READS = "execution_id string, format string, total_duration_sec double, record_count long"


def records(spark, samples):
    writes, reads = [], []
    for fmt, seconds in samples.items():
        for i, sec in enumerate(seconds):
            writes.append((f"{fmt}{i}", fmt.upper() if i % 2 else fmt, "snappy", float(sec), 1))
            reads.append((f"{fmt}{i}", fmt, float(2 * sec), 10))
    return spark.createDataFrame(writes, WRITES), spark.createDataFrame(reads, READS)


def test_ends_are_close_to_a_plain_bootstrap(spark):
    rng = np.random.default_rng(2)
    samples = {"avro": rng.lognormal(1, 0.5, 12), "csv": rng.lognormal(1.5, 0.4, 300), "orc": rng.lognormal(1, 0.5, 80), "parquet": rng.lognormal(1, 1, 5)}
    found = {(r.measure, r.format_a, r.format_b): r for r in format_gap_intervals(*records(spark, samples)).collect()}
    assert len(found) == 12
    for (measure, a, b), r in found.items():
        x, y = np.log(samples[a]), np.log(samples[b])
        assert (r.executions_a, r.executions_b) == (len(x), len(y)) and np.isclose(r.time_ratio, np.exp(x.mean() - y.mean()))
        if "parquet" in (a, b):
            assert r.ratio_low is None and r.ratio_high is None and r.differs is None
            continue
        drawn = [rng.choice(x, len(x)).mean() - rng.choice(y, len(y)).mean() for _ in range(20_000)]
        low, high = np.exp(np.percentile(drawn, [2.5, 97.5]))
        assert max(abs(r.ratio_low - low), abs(r.ratio_high - high)) <= 0.2 * (high - low)
        assert r.differs == (not r.ratio_low <= 1 <= r.ratio_high)


def test_intervals_cover_the_true_ratio(spark):
    """Forty formats of equal speed: about one pair in twenty may look different."""
    rng = np.random.default_rng(4)
    rows = format_gap_intervals(*records(spark, {f"f{i}": rng.lognormal(0, 0.6, 30) for i in range(40)}), redraws=600)
    pairs = rows.where("measure = 'write' AND int(substr(format_a, 2)) DIV 2 = int(substr(format_b, 2)) DIV 2").collect()
    assert len(pairs) == 20 and sum(r.differs for r in pairs) <= 4
