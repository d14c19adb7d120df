"""Transaction jobs against reference SQL, at sf0.01 and on the dirty copy."""

from __future__ import annotations

from decimal import Decimal

import pytest

from storagebench.operators.transactions import column_profile
from storagebench.plans import transactions as jobs
from tests.conftest import data_dir


def test_column_profile_of_an_empty_slice_and_equal_numbers(spark):
    shape = "text string, number decimal(10,2), flag boolean"
    empty = column_profile(spark.createDataFrame([], shape)).collect()
    assert sorted(tuple(r) for r in empty) == [("flag", 0, 0, 0, 0), ("number", 0, 0, 0, 0), ("text", 0, 0, 0, 0)]
    rows = [("a", Decimal("1.5"), None), ("a ", Decimal("1.50"), None), ("A", None, None), (None, Decimal("0"), None), ("a", Decimal("1.5"), None)]
    found = column_profile(spark.createDataFrame(rows, shape)).collect()
    assert sorted(tuple(r) for r in found) == [("flag", 5, 5, 0, 0), ("number", 5, 1, 2, 3), ("text", 5, 1, 3, 2)]
