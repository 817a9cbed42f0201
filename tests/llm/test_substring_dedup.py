"""Removed passages against a plain scan of all windows."""

from __future__ import annotations

import pytest

from tabula.llm import repeats, substring_dedup


def plain(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted({(i, t or "") for i, t in rows}):
        words = text.encode().split()
        gone = set()
        for start in range(len(words) - window + 1):
            key = tuple(words[start : start + window])
            if key in seen:
                gone.update(range(start, start + window))
            seen.add(key)
        out[doc_id] = len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return out


@pytest.mark.parametrize(("window", "first", "bucket"), [(20, 10, 1 << 23), (20, 5, 5000), (8, 8, 5000), (12, 3, 5000)])
def test_every_repeated_window_is_cut(odd_docs, odd_rows, monkeypatch, window, first, bucket):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket)
    got = substring_dedup.without_repeats(odd_docs, window, first).collect()
    expected = plain([row[:2] for row in odd_rows], window)
    assert len(got) == len(odd_rows)
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    assert sum(n for _, n, _ in expected.values()) > 300


def test_rows_without_id_and_empty_tables(spark, no_docs):
    assert substring_dedup.without_repeats(no_docs).collect() == []
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(None, text), (None, text), (1, text), (-2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in substring_dedup.without_repeats(rows).collect()) == [
        (-2, 0), (0, 0), (0, 0), (1, 30),
    ]
    with pytest.raises(ValueError):
        substring_dedup.without_repeats(rows, 20, 7)
