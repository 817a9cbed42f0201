"""Leading eigenvectors against numpy's eigenvalues of whole matrices."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tabula.operators.eigen import leading_eigenvectors
from tabula.plans import matrices

CELLS = "matrix_id string, row_id string, col_id string, value long"


def plain(rows):
    """Per matrix, whether it must or may give rows, its labels, and the expected eigenvalue and vector."""
    cells = defaultdict(list)
    for matrix_id, *cell in rows:
        cells[matrix_id].append(cell)
    out = {}
    for matrix_id, own in cells.items():
        labels = sorted({label for row, col, _ in own for label in (row, col)}, key=str.encode)
        m = np.zeros((len(labels), len(labels)))
        for row, col, value in own:
            m[labels.index(row), labels.index(col)] += value
        values, vectors = np.linalg.eig(m)
        order = np.argsort(-abs(values))
        sizes = np.append(abs(values[order]), 0)
        gap = sizes[1] / sizes[0] if sizes[0] > 1e-6 * max(1, abs(m).max()) else 1
        v = np.real(vectors[:, order[0]])
        v = np.where(abs(v) < 1e-6, 0, v) * np.sign(v[np.argmax(abs(v) >= 1e-6)])
        out[matrix_id] = gap, dict(zip(labels, v / np.linalg.norm(v))), np.real(values[order[0]])
    return out


def check(got, rows):
    found = defaultdict(dict)
    for r in got:
        found[r.matrix_id][r.label] = r.component, r.eigenvalue
    expected = plain(rows)
    for matrix_id, (gap, vector, value) in expected.items():
        if gap <= 0.99:
            assert found[matrix_id].keys() == vector.keys()
        elif gap > 1 - 1e-6:
            assert matrix_id not in found
        for label, (component, eigenvalue) in found.get(matrix_id, {}).items():
            assert component == pytest.approx(vector[label], abs=2e-6) and eigenvalue == pytest.approx(value, rel=1e-8)
    return {m for m in found if found[m]}


@pytest.mark.parametrize("side", [3, 256])
def test_equals_numpy(spark, side):
    rng = np.random.default_rng(4)
    special = {
        "identity": [[1, 0], [0, 1]],
        "opposite signs": [[0, 1], [1, 0]],
        "rotation": [[0, -1], [1, 0]],
        "cycle": [[0, 1, 0], [0, 0, 1], [1, 0, 0]],
        "defective": [[3, 1], [0, 3]],
        "nilpotent": [[1, -1], [1, -1]],
        "close": [[100, 0], [7, 99]],
        "negative": [[-9, 2], [1, 3]],
        "large": [[2**62, 5], [3, -(2**60)]],
        "zero": [[0]],
        "one": [[-4]],
    }
    special |= {f"random{n}": rng.integers(-9, 20, (n, n)).tolist() for n in (2, 5, 7, 8)}
    rows = [(name, f"{i}", f"{j}", v) for name, m in special.items() for i, line in enumerate(m) for j, v in enumerate(line)]
    rows += [("copies", "a", "a", 2), ("copies", "a", "a", 3), ("copies", "b", "a", 1), ("copies", "c", "é", 1)]
    got = check(leading_eigenvectors(spark.createDataFrame(rows, CELLS), side).collect(), rows)
    assert {"close", "negative", "large", "one", "random8", "copies"} <= got


def test_no_matrices(spark):
    assert leading_eigenvectors(spark.createDataFrame([], CELLS)).collect() == []


@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_stored_matrices(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert matrices.leading_eigenvector(spark, folder).columns == ["matrix_id", "label", "eigenvalue", "component"]
    rows = [tuple(r) for r in matrices._squared_cells(spark, folder).collect()]
    check(matrices.leading_eigenvector(spark, folder).collect(), rows)
