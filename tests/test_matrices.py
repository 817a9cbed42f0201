"""Matrix queries against their DuckDB statements, and the operators on worked examples."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabula.operators import matrix as M
from tabula.plans import matrices
from tests.conftest import assert_same, duck

EXACT = [
    ("read_matrix", matrices.READ_MATRIX_SQL),
    ("matrix_line_check", matrices.MATRIX_LINE_CHECK_SQL),
    ("matrix_profile", matrices.MATRIX_PROFILE_SQL),
    ("matrix_to_rows", matrices.MATRIX_TO_ROWS_SQL),
    ("transpose", matrices.TRANSPOSE_SQL),
    ("multiply_transposed", matrices.MULTIPLY_TRANSPOSED_SQL),
    ("multiply", matrices.MULTIPLY_SQL),
    ("multiply_sparse", matrices.MULTIPLY_SPARSE_SQL),
    ("matrix_power", matrices.MATRIX_POWER_SQL),
    ("product_requests_job", matrices.PRODUCT_REQUESTS_SQL),
    ("transpose_rows", matrices.TRANSPOSE_ROWS_SQL),
    ("product_rows", matrices.PRODUCT_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd", "sf0001"])
def test_query_matches_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(matrices, name)(spark, d), duck(d, sql))


A = ["1\t1_1,2_2,3_-2,4_0", "2\t1_3,2_3,3_4,4_-3", "3\t1_-2,2_0,3_2,4_3", "4\t1_5,2_3,3_-1,4_2", "5\t1_-4,2_2,3_0,4_2"]
B = ["1\t1_0,2_3,3_-1,4_2,5_-3", "2\t1_1,2_3,3_5,4_-2,5_-1", "3\t1_0,2_1,3_4,4_-1,5_2", "4\t1_-2,2_2,3_-1,4_1,5_2"]
AB = [[2, 7, 1, 0, -9], [9, 16, 31, -7, -10], [-6, 2, 7, -3, 16], [-1, 27, 4, 7, -16], [-2, -2, 12, -10, 14]]


def cells_of(spark, lines, mid="m"):
    df = spark.createDataFrame([(i, mid, l) for i, l in enumerate(lines)], "line_id long, matrix_id string, line string")
    return M.read_matrix(df)


def grid(rows):
    return {(r.row_id, r.col_id): r.value for r in rows}


def test_sample_product_and_transpose(spark):
    a, b = cells_of(spark, A), cells_of(spark, B)
    expected = {(str(i + 1), str(j + 1)): AB[i][j] for i in range(5) for j in range(5)}
    assert grid(M.multiply(a, b).collect()) == expected
    assert grid(M.multiply_transposed(a, M.transpose(b)).collect()) == expected
    bt = sorted((r.row_id, r.col_id, r.value) for r in M.transpose(b).collect())
    assert bt == sorted((c, r, v) for r, c, v in ((x.row_id, x.col_id, x.value) for x in b.collect()))


@pytest.mark.parametrize(
    "left,right,expected",
    [
        (["1\t1_2", "2\t2_3"], ["1\t1_5", "2\t3_7"], {("1", "1"): 10, ("1", "2"): 0, ("2", "1"): 0, ("2", "2"): 0}),
        (["1\t1_2,1_3"], ["1\t1_10"], {("1", "1"): 50}),
        (["1\t01_2"], ["1\t1_5"], {("1", "1"): 0}),
        (["1\t1_50000"], ["1\t1_50000"], {("1", "1"): 2500000000}),
        (["1\t1_2", "1\t1_3"], ["1\t1_10"], {("1", "1"): 50}),
        (["1\t1_2"], [], {}),
    ],
)
def test_product_edge_cases(spark, left, right, expected):
    l = cells_of(spark, left)
    r = cells_of(spark, right) if right else l.limit(0)
    assert grid(M.multiply_transposed(l, r).collect()) == expected


def test_overflow_is_an_error(spark):
    big = cells_of(spark, ["1\t1_4611686018427387904,2_4611686018427387904"])
    with pytest.raises(Exception, match="64-bit"):
        M.multiply_transposed(big, big).collect()


@pytest.mark.parametrize(
    "line,reason",
    [
        ("1\t1_2_9,2_3,\tjunk", None), ("", "no_tab"), ("1", "no_tab"), ("1\t", "no_cells"), ("1\t,", "no_cells"),
        ("1\t12", "bad_cell"), ("1\t1_", "bad_cell"), ("1\t1_2,,2_3", "bad_cell"), ("1\t1_x", "bad_value"),
        ("1\t1_3.5", "bad_value"), ("1\t1_ 4", "bad_value"), ("1\t1_99999999999999999999", "bad_value"),
        ("1\t1_+7,2_-0", None),
    ],
)
def test_line_rules(spark, line, reason):
    df = spark.createDataFrame([(1, "m", line)], "line_id long, matrix_id string, line string")
    assert M.check_lines(df).first().reason == reason


def test_parse_ignores_extra_fields(spark):
    got = sorted(tuple(r) for r in cells_of(spark, ["1\t1_2_9,2_3,\tjunk"]).select("row_id", "col_id", "value").collect())
    assert got == [("1", "1", 2), ("1", "2", 3)]


def test_string_values(spark):
    df = spark.createDataFrame([(1, "m", "1\t1_x")], "line_id long, matrix_id string, line string")
    got = M.line_cells(df, "line", "string").select("value").first().value
    assert got == "x"


def test_rows_round_trip(spark):
    cells = cells_of(spark, ["r\tb_2,a_1,b_-1,a_1", "s\t0012_7"])
    rows = M.matrix_to_rows(cells, ["matrix_id"])
    got = {r.row_id: r.cells for r in rows.collect()}
    assert got == {"r": "a_1,a_1,b_-1,b_2", "s": "0012_7"}
    again = [f"{r.row_id}\t{r.cells}" for r in rows.collect()]
    back = sorted(tuple(r) for r in cells_of(spark, again).select("row_id", "col_id", "value").collect())
    assert back == sorted(tuple(r) for r in cells.select("row_id", "col_id", "value").collect())


def test_products_agree_with_numpy(spark):
    rng = np.random.default_rng(7)
    a = rng.integers(-9, 10, (6, 4))
    b = rng.integers(-9, 10, (4, 5))
    a[a % 3 == 0] = 0

    def lines(m):
        return [f"{i}\t" + ",".join(f"{j}_{m[i, j]}" for j in range(m.shape[1]) if m[i, j] != 0 or j == 0)
                for i in range(m.shape[0])]

    ca, cb = cells_of(spark, lines(a)), cells_of(spark, lines(b))
    got = grid(M.multiply(ca, cb).collect())
    want = a @ b
    assert got == {(str(i), str(j)): int(want[i, j]) for i in range(6) for j in range(5)}
    # (A·B)ᵀ = Bᵀ·Aᵀ
    lhs = sorted(tuple(r) for r in M.transpose(M.multiply(ca, cb)).collect())
    rhs = sorted(tuple(r) for r in M.multiply(M.transpose(cb), M.transpose(ca)).collect())
    assert lhs == rhs


def test_power_matches_numpy(spark):
    m = np.array([[1, 2, 0], [0, 1, -1], [3, 0, 1]])
    lines = [f"{i}\t" + ",".join(f"{j}_{m[i, j]}" for j in range(3)) for i in range(3)]
    cells = cells_of(spark, lines)
    got = grid(M.power(cells, 4).collect())
    want = np.linalg.matrix_power(m, 4)
    assert got == {(str(i), str(j)): int(want[i, j]) for i in range(3) for j in range(3)}


def test_transpose_has_no_shuffle(spark, sf001):
    plan = matrices.transpose(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(row_id" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_blocked_products_equal_unblocked(spark, sf001, monkeypatch):
    monkeypatch.setattr(M, "ROWS_PER_BLOCK", 3)
    assert_same(matrices.product_requests_job(spark, sf001), duck(sf001, matrices.PRODUCT_REQUESTS_SQL))
    assert_same(matrices.multiply_sparse(spark, sf001), duck(sf001, matrices.MULTIPLY_SPARSE_SQL))


def test_blocked_power_equals_unblocked(spark, sf001, monkeypatch):
    monkeypatch.setattr(M, "ROWS_PER_BLOCK", 2)
    assert_same(matrices.matrix_power(spark, sf001), duck(sf001, matrices.MATRIX_POWER_SQL))


@pytest.mark.parametrize("keys", [[], ["pair"]])
def test_sides_follow_the_size_of_the_result(spark, monkeypatch, keys):
    monkeypatch.setattr(M, "ROWS_PER_BLOCK", 10)
    left = spark.createDataFrame([("p", "k", f"r{n}") for n in range(40)], "pair string, k string, i string")
    right = spark.createDataFrame([("p", "k", f"c{n}") for n in range(9)], "pair string, k string, j string")
    assert [r._side for r in M._sides(left, right, keys, [*keys, "k"]).collect()] == [6]
    joined = M.blocked_join(left.select(*keys, "k", "i"), right.select(*keys, "k", "j"), keys, [*keys, "k"])
    assert joined.count() == joined.distinct().count() == 360


def test_only_requested_matrices_are_parsed(spark, monkeypatch, tmp_path):
    lines = [(n, m, "1\t1_2") for n, m in enumerate("abc")]
    spark.createDataFrame(lines, "line_id long, matrix_id string, line string").write.parquet(f"{tmp_path}/matrix_lines.parquet")
    spark.createDataFrame(
        [(1, "a", "b", True)], "request_id long, left_matrix string, right_matrix string, right_transposed boolean"
    ).selectExpr("*", "timestamp'2026-03-01 00:00:00' AS requested_at").write.parquet(f"{tmp_path}/product_requests.parquet")
    kept = []
    monkeypatch.setattr(matrices, "cut_lineage", lambda df: kept.append(df) or df)
    assert [tuple(r) for r in matrices.multiply_sparse(spark, str(tmp_path)).collect()] == [(1, "1", "1", 4)]
    assert {r.matrix_id for r in kept[0].collect()} == {"a", "b"}
