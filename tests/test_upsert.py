"""The stored count table: merges are upserts, and a batch is applied once."""

from __future__ import annotations

from tabula.operators.text import word_count
from tabula.plans import upsert
from tabula.session import fresh_dir
from tests.conftest import assert_same, duck


def test_upsert_equals_whole_count(spark, sf001):
    assert_same(upsert.word_count_upsert(spark, sf001), duck(sf001, upsert.WORD_COUNT_UPSERT_SQL))


def test_batch_applied_once(spark):
    store = fresh_dir(spark, "store-test")
    first = spark.createDataFrame([(2, "a"), (1, "b")], "cnt long, word string")
    second = spark.createDataFrame([(3, "a"), (5, "c")], "cnt long, word string")
    upsert.upsert_counts(spark, store, first, "one")
    upsert.upsert_counts(spark, store, second, "two")
    again = upsert.upsert_counts(spark, store, second, "two")
    assert sorted(tuple(r) for r in again.collect()) == [("a", 5), ("b", 1), ("c", 5)]
    assert upsert.current_version(spark, store) == 1


def test_counts_of_two_parts_add_up(spark, sf001):
    early = word_count(upsert.lines_landed(spark, sf001, True))
    late = word_count(upsert.lines_landed(spark, sf001, False))
    store = fresh_dir(spark, "store-parts")
    upsert.upsert_counts(spark, store, late, "late")
    merged = upsert.upsert_counts(spark, store, early, "early")
    assert_same(merged, duck(sf001, upsert.WORD_COUNT_UPSERT_SQL))
