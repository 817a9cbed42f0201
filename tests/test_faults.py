"""Cases that once failed: sums that leave the 64-bit range on the way, empty corpora, replayed batches."""

from __future__ import annotations

import itertools

import pytest

from tabula.operators import matrix, text
from tabula.sources.tables import bounds_query
from tabula.streaming import sinks


def test_partial_sums_may_leave_the_range(spark):
    big = 2**62
    right = spark.createDataFrame([("r", k, 1) for k in "abc"], "row_id string, col_id string, value long")
    for values in set(itertools.permutations([big, big, -big])):
        left = spark.createDataFrame([("l", k, v) for k, v in zip("abc", values)], "row_id string, col_id string, value long")
        assert [r.value for r in matrix.multiply_transposed(left, right).collect()] == [big]
    left = spark.createDataFrame([("l", k, big) for k in "abc"], "row_id string, col_id string, value long")
    with pytest.raises(Exception, match="64-bit"):
        matrix.multiply_transposed(left, right).collect()


@pytest.mark.parametrize("lines", [[], [("",), (" \t",)]])
def test_no_heavy_hitters_without_words(spark, lines):
    assert text.approx_top_words(spark.createDataFrame(lines, "line string"), "line").collect() == []


def test_bounds_of_tables_and_subqueries(spark):
    spark.range(3, 9).createOrReplaceTempView("bounds_test_rows")
    for source in ("bounds_test_rows", "(SELECT id FROM bounds_test_rows WHERE id > 2) picked"):
        assert tuple(spark.sql(f"SELECT * FROM {bounds_query(source, 'id')}").first()) == (3, 8)


def test_a_replayed_batch_is_read_again_and_counts_once(spark, tmp_path):
    read = []
    write = sinks.batch_writer(str(tmp_path / "sink"), lambda batch: read.append(1) or batch)
    for batch_id in (0, 0, 1):
        write(spark.range(3), batch_id)
    assert len(read) == 3 and sinks.read_batches(spark, str(tmp_path / "sink")).count() == 6
