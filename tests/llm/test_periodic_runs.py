"""Runs against a plain search of every start and period."""

from __future__ import annotations

import random

import pytest

from tabula.llm import periodic_runs as P


def plain(words, min_length):
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_length, 2 * period) and (start, length) not in found:
                found[start, length] = period
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 12])
@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_of_random_words(letters, min_length):
    rng = random.Random(letters)
    for _ in range(150):
        words = [b"%d" % rng.randrange(letters) for _ in range(rng.randrange(70))]
        for _ in range(rng.randrange(3)):
            at, size = rng.randrange(len(words) + 1), rng.randrange(1, 12)
            words[at:at] = (words[at : at + size] * 5)[: rng.randrange(2, 40)]
        assert P.runs_of(words, min_length) == plain(words, min_length), words


def test_long_texts_of_one_phrase():
    phrase = [b"%d" % (n % 7) for n in range(9)]
    assert P.runs_of(phrase * 10000) == [(0, 90000, 9)]
    assert P.runs_of([b"no"] * 100000) == [(0, 100000, 1)]


def test_documents(odd_docs, odd_rows):
    got = P.periodic_runs(odd_docs).collect()
    assert len(got) == len(odd_rows)
    expected = {}
    for doc_id, text, *_ in odd_rows:
        words = (text or "").encode().split()
        runs = plain(words, 12) if len(words) < 1000 else []
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        expected[doc_id] = len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    assert {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.text) for r in got} == expected
    assert sum(len(runs) for _, runs, _ in expected.values()) >= 3


def test_summaries(spark, no_docs):
    assert P.run_summaries(no_docs).collect() == []
    rows = [(1, "a b " * 6 + "x " + "c d e " * 4), (2, None), (None, "one")]
    got = {r.doc_id: r for r in P.run_summaries(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1][1:6] == (2, 0, 12, 2, 6000)
    assert got[2][1:6] == (0, None, None, None, None) == got[None][1:6]
    assert got[2].collapsed_sha256 == got[2].runs_sha256 != got[None].collapsed_sha256
