"""Compaction of run folders: same rows, fewer files, and nothing lost when it is interrupted."""

from __future__ import annotations

import pytest

from storagebench.operators.transactions import extract_transactions
from storagebench.sources import compaction
from tests.conftest import data_dir


@pytest.fixture
def slice_(spark):
    return extract_transactions(spark.read.parquet(f"{data_dir('odd')}/transactions.parquet"))


def test_digest_tells_tables_apart(spark):
    digest = lambda rows: compaction.row_digest(spark.createDataFrame(rows, "a string, b string"))
    assert digest([("x", None), ("y", "z")]) == digest([("y", "z"), ("x", None)])
    assert len({digest(r) for r in ([("x", None)], [(None, "x")], [("x", "")], [("x", None)] * 2, [("x", None)] * 3, [])}) == 6
