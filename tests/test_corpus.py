"""Corpus queries against their DuckDB statements, plus the tokenizer's edge cases."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabula.operators import text as T
from tabula.plans import corpus
from tests.conftest import assert_same, duck

EXACT = [
    ("tokenize", corpus.TOKENIZE_SQL),
    ("word_count", corpus.WORD_COUNT_SQL),
    ("word_count_by_file", corpus.WORD_COUNT_BY_FILE_SQL),
    ("word_count_by_source", corpus.WORD_COUNT_BY_SOURCE_SQL),
    ("word_count_by_hour", corpus.WORD_COUNT_BY_HOUR_SQL),
    ("merge_counts", corpus.MERGE_COUNTS_SQL),
    ("corpus_totals", corpus.CORPUS_TOTALS_SQL),
    ("file_token_stats", corpus.FILE_TOKEN_STATS_SQL),
    ("top_words", corpus.TOP_WORDS_SQL),
    ("top_words_by_source", corpus.TOP_WORDS_BY_SOURCE_SQL),
    ("approx_top_words", corpus.APPROX_TOP_WORDS_SQL),
    ("sort_by_key", corpus.SORT_BY_KEY_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(corpus, name)(spark, d), duck(d, sql))


def test_tokenizer_edges(spark):
    # Made-up lines exercising every separator and the characters that must not split.
    rows = [(1, "  a\tb\fc\r\nA a, "), (2, "x\x0by p\xa0q"), (3, ""), (4, None), (5, "c++ java hello")]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = sorted(tuple(r) for r in T.tokenize(df).collect())
    assert got == sorted(
        [(1, 0, "a"), (1, 1, "b"), (1, 2, "c"), (1, 3, "A"), (1, 4, "a,"),
         (2, 0, "x\x0by"), (2, 1, "p\xa0q"), (5, 0, "c++"), (5, 1, "java"), (5, 2, "hello")]
    )


def test_word_count_sample_corpus(spark):
    lines = spark.createDataFrame([("c++ java hello",), ("world java hello",), ("you me too",)], "line string")
    got = sorted(tuple(r) for r in T.word_count(lines).collect())
    assert got == sorted([(1, "c++"), (2, "hello"), (2, "java"), (1, "me"), (1, "too"), (1, "world"), (1, "you")])


def test_merge_is_order_free(spark, sf001):
    lines = corpus._lines(spark, sf001)
    a, b = lines.filter(F.col("line_id") % 2 == 0), lines.filter(F.col("line_id") % 2 == 1)
    ca, cb = T.word_count(a), T.word_count(b)
    m1 = sorted(tuple(r) for r in T.merge_counts(ca, cb).collect())
    m2 = sorted(tuple(r) for r in T.merge_counts(cb, ca).collect())
    whole = sorted((r.word, r.cnt) for r in T.word_count(lines).collect())
    assert m1 == m2 == whole


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.source: r.approx_words for r in corpus.approx_distinct_words(spark, sf001).collect()}
    exact = dict(duck(sf001, corpus.WORD_COUNT_BY_SOURCE_SQL.replace(
        "SELECT f.source, tok.word, COUNT(*) AS cnt", "SELECT f.source, COUNT(DISTINCT tok.word) AS n"
    ).replace("GROUP BY f.source, tok.word", "GROUP BY f.source")).rows)
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.05 * n


def test_no_task_counts_the_words_of_a_whole_table(spark, monkeypatch):
    monkeypatch.setattr(T, "TASK_LINES", 100)
    monkeypatch.setattr(T, "SHARE_LINES", 20)
    rows = [("hot" if i % 2 else f"f{i // 50}", f"w{i} w{i % 7} all") for i in range(4000)] + [("hot", None), ("empty", " ")]
    lines = spark.createDataFrame(rows, "file_path string, line string").coalesce(1)
    dealt, tasks = T.in_shares(lines, ["file_path"])
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert tasks == 41 and sum(sizes) == len(rows) and max(sizes) < 400
    expected = Counter((file_path, word) for file_path, line in rows for word in (line or "").split())
    got = {(r.file_path, r.word): r.cnt for r in T.word_count_by(lines, ["file_path"]).collect()}
    assert got == expected
    stats = T.file_token_stats(lines, lines.select("file_path").distinct()).collect()
    distinct = sum(file_path == "hot" for file_path, _ in expected)
    assert {tuple(r) for r in stats} >= {("hot", 2001, 6000, distinct), ("empty", 1, 0, 0)}


def test_tasks_of_a_large_table_count_a_bounded_number_of_lines(spark):
    dealt, _ = T.in_shares(spark.range(3_000_000), [])
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3_000_000 and max(sizes) < 200_000
