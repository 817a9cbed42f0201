"""Phrases, keywords, recommendations, clean students and large counts: SQL, plain Python and the odd cases."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tabula.operators import matrix
from tabula.operators import text as T


def test_a_lift_of_exactly_ten_counts(spark):
    lines = ["a b"] * 5 + ["x y"] * 45
    got = T.phrases(spark.createDataFrame([(line,) for line in lines], "line string")).collect()
    assert [tuple(r) for r in got] == [("a", "b", 5, 10.0)]
    assert T.phrases(spark.createDataFrame([("a b",)] * 5 + [("x y",)] * 44 + [(None,), ("a",)], "line string")).collect() == []
    assert T.phrases(spark.createDataFrame([], "line string")).collect() == []


def test_keyword_ties_and_common_words(spark):
    rows = [("f", "b a b a all"), ("g", "all c"), ("h", "all all"), ("i", "")]
    got = T.keywords(spark.createDataFrame(rows, "file_path string, line string"), top=2).collect()
    assert sorted(tuple(r)[:5] for r in got) == [("f", 1, "a", 2, 1), ("f", 2, "b", 2, 1), ("g", 1, "c", 1, 1)]
    assert {r.score for r in got} == {2.197225, 1.098612}


def test_sums_of_large_products_are_exact(spark):
    top, low = 2**63 - 1, -(2**63)

    def cells(values, across):
        rows = [("r", f"k{i}", v) if across else (f"k{i}", "c", v) for i, v in enumerate(values)]
        return spark.createDataFrame(rows, "row_id string, col_id string, value long")

    for a, b in (([top, top, top, -top, -top, -top, 7], [top] * 6 + [3]), ([low, 1], [1, 0]), ([2**31, -5], [2**31, 3])):
        assert matrix.multiply(cells(a, True), cells(b, False)).first().value == sum(x * y for x, y in zip(a, b))
    with pytest.raises(Exception, match="64-bit range"):
        matrix.multiply(cells([low], True), cells([-1], False)).collect()
