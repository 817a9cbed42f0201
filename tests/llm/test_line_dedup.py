"""Deleted line runs against a plain comparison of all runs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tabula.llm import line_dedup, repeats


def plain(rows, min_chars, min_docs=line_dedup.MIN_DOCS):
    """Delete lines of every run, of any length, that is long enough or a common line, and starts earlier."""
    seen, out = set(), {}
    texts = sorted({row[:2] for row in rows if row[1] is not None})
    n_docs = Counter(line for _, text in texts for line in {line.strip() for line in text.split("\n")})
    for doc_id, text in texts:
        lines = text.split("\n")
        filled = [n for n, line in enumerate(lines) if line.strip()]
        gone, own = set(), []
        for i in range(len(filled)):
            for j in range(i + 1, len(filled) + 1):
                run = tuple(lines[n].strip() for n in filled[i:j])
                if sum(map(len, run)) >= min_chars or len(run) == 1 and n_docs[run[0]] >= min_docs and line_dedup.is_sentence(run[0]):
                    if run in seen:
                        gone.update(filled[i:j])
                    seen.add(run)
        out[doc_id] = "\n".join(line for n, line in enumerate(lines) if n not in gone)
    return out


@pytest.mark.parametrize(("min_chars", "bucket"), [(50, 1 << 23), (12, 700), (1, 700)])
def test_runs_that_occur_earlier_are_deleted(spark, odd_docs, odd_rows, monkeypatch, min_chars, bucket):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket)
    rng = random.Random(min_chars)
    lines = ["", "  ", "ab", "a line", " a line ", "A sentence.", "}", "some longer line of text", "x" * 60, "é 日本"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 14)))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs, min_chars).collect()} == plain(rows, min_chars)


def test_odd_rows(spark, odd_docs, odd_rows, no_docs):
    out = line_dedup.without_repeated_lines(odd_docs)
    assert out.columns == [*odd_docs.columns, "deleted"]
    got = out.collect()
    assert len(got) == len(odd_rows)
    expected = plain(odd_rows, 50)
    for r in got:
        assert r.text == expected.get(r.doc_id) and r.digest in (7, None)
        lines = dict(row[:2] for row in odd_rows)[r.doc_id]
        gone = {n for s in r.deleted for n in range(s.start, s.stop)}
        assert lines is None or r.text == "\n".join(t for n, t in enumerate(lines.split("\n")) if n not in gone)
    assert line_dedup.without_repeated_lines(no_docs).collect() == []
    same = spark.createDataFrame([(None, "y" * 80)] * 2, "doc_id long, text string")
    assert [r.text for r in line_dedup.without_repeated_lines(same).collect()] == ["y" * 80] * 2


def test_long_runs_of_very_short_lines(spark):
    rng = random.Random(5)
    rows = [(i, "\n".join(rng.choices("ab", k=rng.randint(20, 60)))) for i in range(40)]
    rows += [(i + 40, text) for i, (_, text) in enumerate(rows[:5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs, 9).collect()}
    assert got == plain(rows, 9)


def test_lines_of_code_stay(spark):
    body = "def f{0}(x):\n    if x > {0}:\n        pass\n    else:\n        return {0}\n}}"
    rows = [(i, body.format(i)) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()} == dict(rows)


def test_short_lines_go_where_several_documents_have_them(spark):
    texts = ["All rights reserved.\nfirst\nrare", "second\n All rights reserved.\nrare", "third\nAll rights reserved.\nown\nown"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "second\nrare", 2: "third\nown\nown"}
