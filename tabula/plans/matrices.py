"""Matrix jobs over ``matrix_lines`` and ``product_requests``.

Every job parses the stored lines once into accepted cells (matrices with a malformed line are
rejected whole) and builds its result from those cells in one plan. Products parse only matrices
that some request names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators import matrix as M
from tabula.operators.eigen import leading_eigenvectors
from tabula.plans.tables import table
from tabula.session import cut_lineage, fresh_dir


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "matrix_lines")


def _requests(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "product_requests")


def read_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(matrix_id, row_id, col_id, value)``: cells of every accepted matrix."""
    return M.read_matrix(_lines(spark, tables_dir))


def _answered(spark: SparkSession, d: str, requests: DataFrame, dense: bool = True) -> DataFrame:
    """Products for ``requests``. Their operands' cells are checkpointed, because the plan reads them for
    both operands, the label counts and the grid, and should parse and validate the lines only once."""
    cells = cut_lineage(M.read_matrix(M.requested(_lines(spark, d), requests)))
    return M.answer_requests(requests, cells, dense)


def matrix_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, matrix_id, reason)`` for every malformed line."""
    return M.malformed_lines(_lines(spark, tables_dir))


def matrix_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matrix: line and label counts, cells, and whether it is accepted."""
    return M.profile(_lines(spark, tables_dir)).select(
        "matrix_id", "lines", "malformed_lines", "row_labels", "col_labels", "cells", "accepted"
    )


def matrix_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(matrix_id, row_id, cells)``: accepted matrices back in row form."""
    return M.matrix_to_rows(read_matrix(spark, tables_dir), ["matrix_id"])


def transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(matrix_id, row_id, col_id, value)``: every accepted matrix transposed."""
    return M.transpose(read_matrix(spark, tables_dir))


def transpose_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(matrix_id, row_id, cells)``: every accepted matrix transposed, in row form."""
    return M.matrix_to_rows(M.transpose(read_matrix(spark, tables_dir)), ["matrix_id"])


def product_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(request_id, row_id, cells)``: every request's dense product in row form."""
    product = _answered(spark, tables_dir, _requests(spark, tables_dir))
    return M.matrix_to_rows(product, ["request_id"], label="col_id")


def multiply_transposed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense A·Rᵀ for every request whose right operand is stored transposed."""
    return _answered(spark, tables_dir, _requests(spark, tables_dir).filter(F.col("right_transposed")))


def multiply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense A·B for every request whose right operand is stored as is."""
    return _answered(spark, tables_dir, _requests(spark, tables_dir).filter(~F.col("right_transposed")))


def multiply_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request's product, only the cells that at least one pair contributes to."""
    return _answered(spark, tables_dir, _requests(spark, tables_dir), dense=False)


def _squared_cells(spark: SparkSession, d: str) -> DataFrame:
    """Cells of every matrix that some request multiplies by itself as A·B."""
    r = _requests(spark, d)
    squared = r.filter((F.col("left_matrix") == F.col("right_matrix")) & ~F.col("right_transposed"))
    mats = squared.select(F.col("left_matrix").alias("matrix_id")).distinct()
    return cut_lineage(M.read_matrix(_lines(spark, d).join(mats, "matrix_id", "left_semi")))


def matrix_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``M**4`` of every matrix that some request multiplies by itself as A·B."""
    return M.power(_squared_cells(spark, tables_dir), 4)


def leading_eigenvector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading eigenvalue and eigenvector of every matrix that some request multiplies by itself as A·B."""
    return leading_eigenvectors(_squared_cells(spark, tables_dir))


def operand_status(lines: DataFrame) -> DataFrame:
    """``(matrix_id, malformed)``: one row per stored matrix."""
    return (
        M.check_lines(lines)
        .groupBy("matrix_id")
        .agg(F.max(F.col("reason").isNotNull()).alias("malformed"))
    )


def unanswered_requests(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """``(request_id, operand, reason)``: operands that are ``missing`` or ``malformed``."""
    status = operand_status(lines)
    sides = requests.select(
        "request_id",
        F.explode(
            F.array(
                F.struct(F.lit("left").alias("operand"), F.col("left_matrix").alias("matrix_id")),
                F.struct(F.lit("right").alias("operand"), F.col("right_matrix").alias("matrix_id")),
            )
        ).alias("side"),
    ).select("request_id", "side.operand", "side.matrix_id")
    joined = sides.join(status, "matrix_id", "left")
    reason = F.when(F.col("malformed").isNull(), F.lit("missing")).when(F.col("malformed"), F.lit("malformed"))
    return joined.select("request_id", "operand", "matrix_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def product_requests_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every request with dense product cells; report the unanswerable ones.

    Writes ``out_dir/cells`` (request_id, row_id, col_id, value) and ``out_dir/unanswered``
    (request_id, operand, matrix_id, reason) as Parquet tables and returns the cell table.
    """
    out_dir = out_dir or fresh_dir(spark, "product-requests")
    requests = _requests(spark, tables_dir)
    lines = M.requested(_lines(spark, tables_dir), requests)
    _answered(spark, tables_dir, requests).write.mode("errorifexists").parquet(f"{out_dir}/cells")
    unanswered_requests(requests, lines).write.mode("errorifexists").parquet(f"{out_dir}/unanswered")
    return spark.read.parquet(f"{out_dir}/cells")


# DuckDB statements stating what the queries above return, over the same tables.
CELLS_SQL = r"""
WITH fields AS (
  SELECT line_id, matrix_id, line,
         strpos(line, chr(9)) > 0 AS has_tab,
         split_part(line, chr(9), 1) AS row_id,
         regexp_replace(split_part(line, chr(9), 2), ',+$', '') AS field
  FROM matrix_lines
), parsed AS (
  SELECT *, string_split(field, ',') AS cells,
    CASE
      WHEN NOT has_tab THEN 'no_tab'
      WHEN field = '' THEN 'no_cells'
      WHEN len(list_filter(string_split(field, ','),
             lambda c: c = '' OR strpos(c, '_') = 0 OR split_part(c, '_', 2) = '')) > 0 THEN 'bad_cell'
      WHEN len(list_filter(string_split(field, ','),
             lambda c: NOT regexp_full_match(split_part(c, '_', 2), '[+-]?[0-9]+')
                       OR TRY_CAST(split_part(c, '_', 2) AS BIGINT) IS NULL)) > 0 THEN 'bad_value'
    END AS reason
  FROM fields
), bad AS (
  SELECT DISTINCT matrix_id FROM parsed WHERE reason IS NOT NULL
), cells AS (
  SELECT matrix_id, row_id, split_part(c, '_', 1) AS col_id, CAST(split_part(c, '_', 2) AS BIGINT) AS value
  FROM (SELECT matrix_id, row_id, unnest(cells) AS c FROM parsed
        WHERE matrix_id NOT IN (SELECT matrix_id FROM bad))
), labels AS (
  SELECT DISTINCT matrix_id, row_id, col_id FROM cells
)
"""

READ_MATRIX_SQL = CELLS_SQL + "SELECT matrix_id, row_id, col_id, value FROM cells"

MATRIX_LINE_CHECK_SQL = CELLS_SQL + "SELECT line_id, matrix_id, reason FROM parsed WHERE reason IS NOT NULL"

MATRIX_PROFILE_SQL = CELLS_SQL + """
, ok_cells AS (
  SELECT matrix_id, split_part(c, '_', 1) AS col_id
  FROM (SELECT matrix_id, unnest(cells) AS c FROM parsed WHERE reason IS NULL)
), per_line AS (
  SELECT matrix_id, COUNT(*) AS lines,
         COUNT(*) FILTER (WHERE reason IS NOT NULL) AS malformed_lines,
         COUNT(DISTINCT row_id) FILTER (WHERE reason IS NULL) AS row_labels
  FROM parsed GROUP BY matrix_id
), per_cell AS (
  SELECT matrix_id, COUNT(DISTINCT col_id) AS col_labels, COUNT(*) AS cells FROM ok_cells GROUP BY matrix_id
)
SELECT l.matrix_id, l.lines, l.malformed_lines, l.row_labels,
       COALESCE(c.col_labels, 0) AS col_labels, COALESCE(c.cells, 0) AS cells,
       l.malformed_lines = 0 AS accepted
FROM per_line l LEFT JOIN per_cell c ON c.matrix_id = l.matrix_id
"""

MATRIX_TO_ROWS_SQL = CELLS_SQL + """
SELECT matrix_id, row_id, string_agg(col_id || '_' || CAST(value AS VARCHAR), ',' ORDER BY col_id, value) AS cells
FROM cells GROUP BY matrix_id, row_id
"""

TRANSPOSE_SQL = CELLS_SQL + "SELECT matrix_id, col_id AS row_id, row_id AS col_id, value FROM cells"

_PRODUCTS_SQL = CELLS_SQL + """
, sparse AS (
  SELECT q.request_id, a.row_id, r.row_id AS col_id, CAST(SUM(a.value * r.value) AS BIGINT) AS value
  FROM product_requests q
  JOIN cells a ON a.matrix_id = q.left_matrix
  JOIN cells r ON r.matrix_id = q.right_matrix AND r.col_id = a.col_id
  WHERE q.right_transposed
  GROUP BY q.request_id, a.row_id, r.row_id
  UNION ALL
  SELECT q.request_id, a.row_id, b.col_id, CAST(SUM(a.value * b.value) AS BIGINT) AS value
  FROM product_requests q
  JOIN cells a ON a.matrix_id = q.left_matrix
  JOIN cells b ON b.matrix_id = q.right_matrix AND b.row_id = a.col_id
  WHERE NOT q.right_transposed
  GROUP BY q.request_id, a.row_id, b.col_id
), grid AS (
  SELECT q.request_id, q.right_transposed, i.row_id, j.col_id
  FROM product_requests q
  JOIN (SELECT DISTINCT matrix_id, row_id FROM cells) i ON i.matrix_id = q.left_matrix
  JOIN (SELECT DISTINCT matrix_id, CASE WHEN t THEN row_id ELSE col_id END AS col_id, t
        FROM cells, (SELECT true AS t UNION ALL SELECT false)) j
    ON j.matrix_id = q.right_matrix AND j.t = q.right_transposed
), dense AS (
  SELECT g.request_id, g.right_transposed, g.row_id, g.col_id, COALESCE(s.value, 0) AS value
  FROM grid g LEFT JOIN sparse s
    ON s.request_id = g.request_id AND s.row_id = g.row_id AND s.col_id = g.col_id
)
"""

TRANSPOSE_ROWS_SQL = CELLS_SQL + """
SELECT matrix_id, col_id AS row_id,
       string_agg(row_id || '_' || CAST(value AS VARCHAR), ',' ORDER BY row_id, value) AS cells
FROM cells GROUP BY matrix_id, col_id
"""

PRODUCT_ROWS_SQL = _PRODUCTS_SQL + """
SELECT request_id, row_id,
       string_agg(col_id || '_' || CAST(value AS VARCHAR), ',' ORDER BY col_id, value) AS cells
FROM dense GROUP BY request_id, row_id
"""

MULTIPLY_TRANSPOSED_SQL = _PRODUCTS_SQL + "SELECT request_id, row_id, col_id, value FROM dense WHERE right_transposed"

MULTIPLY_SQL = _PRODUCTS_SQL + "SELECT request_id, row_id, col_id, value FROM dense WHERE NOT right_transposed"

MULTIPLY_SPARSE_SQL = _PRODUCTS_SQL + "SELECT request_id, row_id, col_id, value FROM sparse"

PRODUCT_REQUESTS_SQL = _PRODUCTS_SQL + "SELECT request_id, row_id, col_id, value FROM dense"

MATRIX_POWER_SQL = CELLS_SQL + """
, m AS (
  SELECT c.* FROM cells c
  WHERE c.matrix_id IN (SELECT left_matrix FROM product_requests
                        WHERE left_matrix = right_matrix AND NOT right_transposed)
), p2 AS (
  SELECT p.matrix_id, p.row_id, b.col_id, CAST(SUM(p.value * b.value) AS BIGINT) AS value
  FROM m p JOIN m b ON b.matrix_id = p.matrix_id AND b.row_id = p.col_id GROUP BY ALL
), p3 AS (
  SELECT p.matrix_id, p.row_id, b.col_id, CAST(SUM(p.value * b.value) AS BIGINT) AS value
  FROM p2 p JOIN m b ON b.matrix_id = p.matrix_id AND b.row_id = p.col_id GROUP BY ALL
), p4 AS (
  SELECT p.matrix_id, p.row_id, b.col_id, CAST(SUM(p.value * b.value) AS BIGINT) AS value
  FROM p3 p JOIN m b ON b.matrix_id = p.matrix_id AND b.row_id = p.col_id GROUP BY ALL
), grid AS (
  SELECT r.matrix_id, r.row_id, c.col_id
  FROM (SELECT DISTINCT matrix_id, row_id FROM m) r JOIN (SELECT DISTINCT matrix_id, col_id FROM m) c
    ON c.matrix_id = r.matrix_id
)
SELECT g.matrix_id, g.row_id, g.col_id, COALESCE(p4.value, 0) AS value
FROM grid g LEFT JOIN p4 ON p4.matrix_id = g.matrix_id AND p4.row_id = g.row_id AND p4.col_id = g.col_id
"""
