"""Seeded property checks against brute-force Python and NumPy versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tabula.operators import matrix as M
from tabula.operators import text as T

# Made-up characters: separators, characters that must not split, accents, CJK and an emoji.
ALPHABET = list("ab AB,.-+") + ["\t", "\n", "\r", "\f", "\x0b", "\xa0", "é", "é", "字", "\U0001F600", "  "]
SEPARATORS = re.compile("[ \t\n\r\f]+")


def random_lines(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_tokens_match_python_split(spark):
    lines = random_lines(1, 400)
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = sorted(tuple(r) for r in T.tokenize(df).collect())
    want = sorted((i, k, w) for i, l in enumerate(lines) for k, w in enumerate(t for t in SEPARATORS.split(l) if t))
    assert got == want
    # Joining a line's tokens with single spaces equals the line with separator runs collapsed.
    by_line: dict[int, list[tuple[int, str]]] = {}
    for i, k, w in got:
        by_line.setdefault(i, []).append((k, w))
    for i, l in enumerate(lines):
        joined = " ".join(w for _, w in sorted(by_line.get(i, [])))
        assert joined == SEPARATORS.sub(" ", l).strip(" \t\n\r\f")


def test_counts_and_totals_match_python(spark):
    lines = random_lines(2, 300)
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    tokens = [t for l in lines for t in SEPARATORS.split(l) if t]
    assert {r.word: r.cnt for r in T.word_count(df).collect()} == dict(Counter(tokens))
    totals = T.corpus_totals(df).first()
    blank = sum(1 for l in lines if not [t for t in SEPARATORS.split(l) if t])
    assert tuple(totals) == (len(lines), blank, len(tokens), len(set(tokens)))


def random_matrix_lines(seed: int) -> tuple[list[str], list[tuple[str, str, int]]]:
    rng = random.Random(seed)
    labels = ["1", "01", "r00a3", "k0007", "", "2"]
    lines, cells = [], []
    for _ in range(rng.randint(1, 12)):
        row = rng.choice(labels)
        cs = [(rng.choice(labels), rng.randint(-9, 9) if rng.random() < 0.9 else rng.randint(-2**40, 2**40))
              for _ in range(rng.randint(1, 6))]
        text = ",".join(f"{c}_{v}" for c, v in cs) + ("," * rng.randint(0, 2))
        lines.append(f"{row}\t{text}" + ("\textra" if rng.random() < 0.2 else ""))
        cells += [(row, c, v) for c, v in cs]
    return lines, cells


def test_rows_round_trip_and_double_transpose(spark):
    for seed in range(5):
        lines, cells = random_matrix_lines(seed)
        df = spark.createDataFrame([(i, "m", l) for i, l in enumerate(lines)], "line_id long, matrix_id string, line string")
        parsed = M.read_matrix(df)
        assert sorted((r.row_id, r.col_id, r.value) for r in parsed.collect()) == sorted(cells)
        rows = M.matrix_to_rows(parsed, ["matrix_id"]).collect()
        again = spark.createDataFrame(
            [(i, "m", f"{r.row_id}\t{r.cells}") for i, r in enumerate(rows)], "line_id long, matrix_id string, line string"
        )
        assert sorted(tuple(r) for r in M.read_matrix(again).collect()) == sorted(tuple(r) for r in parsed.collect())
        twice = M.transpose(M.transpose(parsed))
        assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in parsed.collect())


def test_dense_products_match_numpy(spark):
    rng = np.random.default_rng(11)
    for _ in range(3):
        m, k, n = rng.integers(1, 7, 3)
        a = rng.integers(-9, 10, (m, k)) * (rng.random((m, k)) < 0.6)
        b = rng.integers(-9, 10, (k, n)) * (rng.random((k, n)) < 0.6)

        def cells(x):
            return spark.createDataFrame(
                [(str(i), str(j), int(x[i, j])) for i in range(x.shape[0]) for j in range(x.shape[1]) if x[i, j] != 0]
                + [(str(i), "0", int(x[i, 0])) for i in range(x.shape[0]) if x[i, 0] == 0],
                "row_id string, col_id string, value long",
            )

        ca, cb = cells(a), cells(b)
        got = {(r.row_id, r.col_id): r.value for r in M.multiply(ca, cb).collect()}
        want = a @ b
        cols_b = {str(j) for j in range(n) if (b[:, j] != 0).any()} | ({"0"} if n else set())
        assert got == {(str(i), j): int(want[i, int(j)]) for i in range(m) for j in cols_b}
