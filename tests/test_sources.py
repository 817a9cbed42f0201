"""Sources and sinks: text folders, SequenceFiles, per-group key-value files and JDBC options."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabula.operators import text as T
from tabula.sources.tables import jdbc_range_options


def test_jdbc_ranges_keep_nulls_and_bounds(spark):
    opts = jdbc_range_options("jdbc:example://host/db", "students", "id", 5, 5, 8, user="u", password="p")
    assert opts["lowerBound"] == "5" and opts["upperBound"] == "6" and opts["numPartitions"] == "8"
    assert opts["user"] == "u" and "driver" not in opts


def test_word_count_plan_aggregates_partially(spark, sf001):
    from tabula.plans import corpus

    plan = corpus.word_count(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert "Python" not in plan
    scan = corpus.word_count(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in scan


def test_jdbc_errors_propagate(spark):
    from tabula.sources.tables import read_jdbc

    # A made-up URL for which no driver exists: the read must fail, not return nothing.
    with pytest.raises(Exception):
        read_jdbc(spark, "jdbc:nosuchdb://nowhere/none", "students", partition_column="id").collect()
