"""Refreshing a table by month: the right rows, untouched folders, and no loss when it fails."""

from __future__ import annotations

import datetime as dt

import pytest

from storagebench.operators import transactions as tx
from storagebench.sources import months
from tests.conftest import data_dir, spark_rows

TABLE = "refresh_test.rows"
JAN, FEB, MAR, APR = (dt.date(2023, m, 1) for m in (1, 2, 3, 4))


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "month date, a string, b double")


def _report(df):
    return {r.month: tuple(r)[1:] for r in df.collect()}


@pytest.fixture
def stored(spark, tmp_path):
    old = _rows(spark, (JAN, "x", None), (JAN, "y", 1.0), (FEB, "x", 1.0), (FEB, "x", 1.0), (MAR, None, 2.0), (None, "x", 0.5))
    months.store_by_month(old, TABLE, str(tmp_path), "month")
    return old


def test_only_changed_months_are_written(spark, tmp_path, stored):
    assert spark_rows(spark.table(TABLE).select("month", "a", "b")) == spark_rows(stored)
    before = months.month_folders(spark, TABLE, "month")
    new = _rows(spark, (JAN, "y", 1.0), (JAN, "x", None), (FEB, "x", 1.0), (FEB, "z", None), (APR, "x", 3.0), (None, "x", 0.5))
    found = _report(months.refresh_months(new, TABLE, str(tmp_path), "month"))
    assert found == {
        JAN: (2, 2, 0, 0, False), FEB: (2, 2, 1, 1, True), MAR: (1, 0, 0, 1, True), APR: (0, 1, 1, 0, True), None: (1, 1, 0, 0, False)
    }
    assert spark_rows(spark.table(TABLE).select("month", "a", "b")) == spark_rows(new)
    after = months.month_folders(spark, TABLE, "month")
    assert {m for m in after if after[m] == before.get(m)} == {"2023-01-01", months.NO_MONTH}
    again = months.refresh_months(new, TABLE, str(tmp_path), "month")
    assert not any(r.replaced for r in again.collect()) and months.month_folders(spark, TABLE, "month") == after


@pytest.mark.parametrize("step", ["_write_months", "rows_changed", "_define", "take_name"])
def test_a_failed_refresh_leaves_the_table(spark, tmp_path, monkeypatch, stored, step):
    def fail(*_):
        raise OSError("stopped")

    monkeypatch.setattr(months, step, fail)
    with pytest.raises(OSError):
        months.refresh_months(_rows(spark, (JAN, "new", 1.0)), TABLE, str(tmp_path), "month")
    assert spark_rows(spark.table(TABLE).select("month", "a", "b")) == spark_rows(stored)


def test_transactions_by_month(spark, tmp_path):
    slice_ = tx.extract_transactions(spark.read.parquet(f"{data_dir('odd')}/transactions.parquet"))
    months.store_by_month(slice_.where("block_number % 3 = 0"), TABLE, str(tmp_path), tx.MONTH)
    report = months.refresh_months(slice_, TABLE, str(tmp_path), tx.MONTH).collect()
    assert all(r.rows_after == r.rows_before + r.rows_added and r.rows_removed == 0 for r in report)
    assert spark_rows(spark.table(TABLE).select(slice_.columns)) == spark_rows(slice_)
