"""Unit tests of the smaller building blocks on rows the tests build (all made up)."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from storagebench.operators import metrics as mt
from storagebench.operators import report as rp
from tests.conftest import data_dir

UTC = dt.timezone.utc


def test_run_labels(spark):
    runs = spark.createDataFrame(
        [("e1", "ORC", "snappy"), ("e2", "csv", ""), ("e3", None, "zstd")], "execution_id string, format string, compression string"
    )
    got = {r["execution_id"]: r for r in mt.with_run_labels(runs, "root").collect()}
    assert got["e1"]["write_description"] == "Escrita em ORC com compressão snappy"
    assert got["e1"]["read_description"] == "Leitura de dados no formato ORC"
    assert got["e1"]["output_path"] == "root/data/orc/e1"
    assert got["e1"]["input_path"] == "root/data/orc/e1/"
    assert got["e2"]["write_description"] == "Escrita em CSV sem compressão"
    assert got["e3"]["output_path"] is None and got["e3"]["format_lc"] is None


def test_prefix_columns(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    assert rp.prefix_columns(df, "read_data_").columns == ["read_data_x", "read_data_y"]


def test_complete_metrics_can_be_stored_as_a_table(spark):
    from storagebench.plans import report as rj

    d = data_dir("sf0.001")
    stored = rj.complete_metrics(spark, d, table="reports_ns.complete_metrics")
    assert len(stored.columns) == 40
    assert spark.table("reports_ns.complete_metrics").count() == stored.count()
    assert spark.table("complete_metrics").count() == stored.count()
