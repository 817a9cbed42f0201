"""Codes against plain k-means in whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabula.llm import vector_codes as V

SCHEMA = "vec_id long, embedding array<float>, label int, id string, codes int"


def plain(vectors, parts, entries, rounds):
    """Codes and codebooks of ``vectors``, which are in the order of their keys."""
    numbers = np.array([[math.floor(256 * x) for x in v] for v in vectors])
    codes, books = [], []
    for part in np.split(numbers, parts, axis=1):
        book = part[:entries].copy()
        nearest = lambda: ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(rounds):
            own = nearest()
            for entry in np.unique(own):
                book[entry] = part[own == entry].sum(axis=0) // (own == entry).sum()
        codes.append(nearest())
        books.append(book)
    return np.array(codes).T, books


@pytest.mark.parametrize(("length", "parts", "entries", "block"), [(8, 4, 16, 4096), (6, 2, 5, 50), (4, 4, 64, 4096)])
def test_codes(spark, monkeypatch, length, parts, entries, block):
    monkeypatch.setattr(V, "BLOCK", block)
    rng = np.random.default_rng(length)
    centres = rng.normal(0, 0.2, (12, length))
    vectors = (centres[rng.integers(0, 12, 700)] + rng.normal(0, 0.03, (700, length))).astype(np.float32)
    vectors[100:220] = vectors[100]
    rows = [(i, v.tolist(), i % 3, "x", 1) for i, v in enumerate(vectors)]
    odd = [(5, None, 1, "x", 1), (6, [None] * length, 1, "x", 1), (7, [math.inf] * length, 1, "x", 1), (8, [math.nan] * length, None, "x", 1)]
    found, books = V.compress(spark.createDataFrame(rows[::-1] + odd, SCHEMA), parts=parts, entries=entries)
    codes, expected = plain(vectors, parts, entries, 2)
    assert all((a == b).all() for a, b in zip(books, expected))
    got = {r.vec_id: r for r in found.collect()}
    assert len(got) == found.count() == 700
    for i, own in enumerate(codes.tolist()):
        assert got[i].codes == own
        numbers = [math.floor(256 * float(x)) for x in vectors[i]]
        assert got[i].error == sum((a - b) ** 2 for a, b in zip(numbers, np.concatenate([b[c] for b, c in zip(expected, own)])))


def test_whole_balls_are_owned():
    rng = np.random.default_rng(3)
    centres = rng.integers(-1000, 1000, (10, 3))
    points = np.repeat(centres, 300, axis=0) + rng.integers(-9, 9, (3000, 3))
    tree = V.metric_tree(points)
    looked_at = sum(len(found) for found, _, whole in V.descended(tree, centres) if not whole)
    assert looked_at < 300


def test_odd_tables(spark):
    found, books = V.compress(spark.createDataFrame([], SCHEMA))
    assert found.collect() == [] == books
    rows = [(None, [0.5] * 16, None, None, None), (1, [0.25] * 16, None, None, None), (1, [0.25] * 16, None, None, None)]
    found, books = V.compress(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.vec_id or 0, r.codes[0], r.error) for r in found.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    with pytest.raises(ValueError):
        V.compress(spark.createDataFrame([(1, [0.5] * 5, 1, None, None)], SCHEMA))


def test_labels(spark, tmp_path):
    rows = [(i, [i * 0.11 % 1 - (i % 7) / 5] * 16, None if i % 4 == 0 else i % 4, None, None) for i in range(200)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = V.embedding_codes(spark, str(tmp_path)).collect()
    sums = {k: sum(r.error for r in got if r.vec_id % 4 == k) for k in range(4)}
    assert len(got) == 200 and sum(sums.values()) > 0
    assert all(r.label_error == sums[r.vec_id % 4] and len(r.code) == 32 for r in got)
