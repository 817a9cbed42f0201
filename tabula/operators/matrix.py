"""Labelled matrices in cell form: validation, parsing, transpose, row assembly and products.

The working form is one row per cell: ``(matrix_id, row_id, col_id, value)``. Labels are opaque
strings (``01`` is not ``1``). A matrix holding any malformed line is rejected whole.

Products are computed for many matrix pairs at once. Each distinct pair of operands is
multiplied once: the left cells meet the right cells in an equi-join on ``(pair, inner label)``,
products are summed per ``(pair, row, col)`` with map-side partial aggregation, and the dense
result is the grid of the left row labels and right result labels of the pair, left-joined with
those sums. Requests are joined back afterwards, so repeated requests cost one multiplication.
Overflow beyond 64 bits raises an error whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.functions.matrix_text import (
    cell_label,
    cell_texts,
    cell_value_text,
    format_cell,
    malformed_reason,
    row_label,
)
from tabula.session import cut_lineage

PAIR = ["left_matrix", "right_matrix", "right_transposed"]
# Rows of a product join or a dense grid that one task is meant to make.
ROWS_PER_BLOCK = 20_000_000
# Two values below this have a product of 64 bits.
SMALL = 1 << 31
UNIT = 10**19


def check_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``lines`` with ``reason``: the first rule each line breaks, NULL when well formed."""
    return lines.withColumn("reason", malformed_reason(line_col))


def malformed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(line_id, matrix_id, reason)`` for every malformed line."""
    return check_lines(lines, line_col).filter(F.col("reason").isNotNull()).select(
        "line_id", "matrix_id", "reason"
    )


def rejected_matrices(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``matrix_id`` of every matrix with at least one malformed line."""
    return (
        lines.filter(malformed_reason(line_col).isNotNull()).select("matrix_id").distinct()
    )


def line_cells(lines: DataFrame, line_col: str = "line", value_type: str = "bigint") -> DataFrame:
    """Cells of the given lines, which must be well formed; ``value_type`` ``string`` keeps text."""
    exploded = lines.select(
        "matrix_id",
        row_label(line_col).alias("row_id"),
        F.explode(cell_texts(line_col)).alias("cell"),
    )
    value = cell_value_text(F.col("cell"))
    if value_type != "string":
        value = value.try_cast(value_type)
    return exploded.select(
        "matrix_id", "row_id", cell_label(F.col("cell")).alias("col_id"), value.alias("value")
    )


def read_matrix(lines: DataFrame, line_col: str = "line", value_type: str = "bigint") -> DataFrame:
    """Cells of every accepted matrix: ``(matrix_id, row_id, col_id, value)``.

    Zeros, repeated cells, repeated row labels and copies of lines are kept one row each. The
    rejected-matrix list is small next to the lines (one row per matrix) and is applied with a
    left anti join.
    """
    bad = rejected_matrices(lines, line_col)
    good_lines = lines.join(bad, "matrix_id", "left_anti")
    return line_cells(good_lines, line_col, value_type)


def profile(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per matrix: ``lines``, ``malformed_lines``, ``row_labels``, ``col_labels``, ``cells``, ``accepted``.

    Label and cell counts cover well-formed lines only.
    """
    checked = check_lines(lines, line_col).select(
        "matrix_id",
        F.col("reason"),
        row_label(line_col).alias("row_id"),
        F.when(F.col("reason").isNull(), cell_texts(line_col)).alias("cells"),
    )
    t = checked.select(
        "matrix_id", "reason", "row_id", F.posexplode_outer("cells").alias("pos", "cell")
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    ok = F.col("reason").isNull()
    stats = t.groupBy("matrix_id").agg(
        F.count_if(first).alias("lines"),
        F.count_if(first & ~ok).alias("malformed_lines"),
        F.count_distinct(F.when(ok, F.col("row_id"))).alias("row_labels"),
        F.count_distinct(F.when(ok, cell_label(F.col("cell")))).alias("col_labels"),
        F.count("cell").alias("cells"),
    )
    return stats.withColumn("accepted", F.col("malformed_lines") == 0)


def transpose(cells: DataFrame) -> DataFrame:
    """Swap row and column labels of every cell; a projection, no shuffle."""
    others = [c for c in cells.columns if c not in ("row_id", "col_id", "value")]
    return cells.select(
        *others, F.col("col_id").alias("row_id"), F.col("row_id").alias("col_id"), "value"
    )


def matrix_to_rows(cells: DataFrame, keys: list[str] | None = None, label: str = "col_id") -> DataFrame:
    """Row form: per ``(keys, row_id)``, ``cells`` = ``label_value`` joined by commas.

    Cells are ordered by label (UTF-8 bytes), then value; repeats are kept. One output string is
    built per row, so memory per group is bounded by the width of one row.
    """
    keys = list(keys if keys is not None else ["matrix_id"])
    ordered = F.array_sort(F.collect_list(F.struct(F.col(label).alias("l"), F.col("value").alias("v"))))
    return cells.groupBy(*keys, "row_id").agg(
        F.array_join(F.transform(ordered, lambda x: format_cell(x["l"], x["v"])), ",").alias("cells")
    )


def _checked(value: Column, what: str) -> Column:
    return F.when(value.isNull(), F.raise_error(F.lit(f"{what} is beyond 64-bit range"))).otherwise(value)


def _sides(left: DataFrame, right: DataFrame, keys: list[str], on: list[str]) -> DataFrame:
    """Per key group, ``_side``: into how many parts each operand of a :func:`blocked_join` is split.

    The join's rows are counted exactly, from the number of rows that each side has for a join key.
    """
    n_left = left.groupBy(*on).agg(F.count(F.lit(1)).cast("double").alias("n_left"))
    n_right = right.groupBy(*on).agg(F.count(F.lit(1)).cast("double").alias("n_right"))
    met = n_left.join(n_right, on) if on else n_left.crossJoin(n_right)
    made = met.groupBy(*keys).agg(F.sum(F.col("n_left") * F.col("n_right")).alias("made"))
    side = F.ceil(F.sqrt(F.coalesce("made", F.lit(0.0)) / ROWS_PER_BLOCK)).cast("int")
    return made.select(*keys, F.greatest(side, F.lit(1)).alias("_side"))


def blocked_join(left: DataFrame, right: DataFrame, keys: list[str], on: list[str]) -> DataFrame:
    """Inner join on ``on``, which includes ``keys``, by as many tasks as the size of the result asks for.

    A few labels on either side can make a result that no planner expects from such small inputs. So
    the result of a key group is split into square blocks, by hashes of ``i`` on the left and ``j`` on
    the right. A row is copied along one side of the square, never to every block. Without ``keys``,
    all rows are one group.
    """
    sides = _sides(left, right, keys, on)

    def placed(rows: DataFrame, label: str, own: str, other: str) -> DataFrame:
        rows = rows.join(sides, keys) if keys else rows.crossJoin(sides)
        every = F.explode(F.sequence(F.lit(0), F.col("_side") - 1))
        rows = rows.withColumn(own, F.pmod(F.xxhash64(label), F.col("_side")).cast("int"))
        return rows.withColumn(other, every).drop("_side")

    blocks = placed(left, "i", "_x", "_y").join(placed(right, "j", "_y", "_x"), [*on, "_x", "_y"])
    return blocks.drop("_x", "_y")


def _exact_sum_of_products() -> Column:
    """Sum of ``a * b`` as a 64-bit number, or NULL beyond that range, whatever the partial sums are.

    Products of large values are summed in two parts, the quotient and the remainder by :data:`UNIT`, as 38
    digits hold a single such product but not the sum of a few. Other products fit 64 bits.
    """
    wide = F.col("a").cast("decimal(19,0)") * F.col("b").cast("decimal(19,0)")
    unit = F.lit(str(UNIT)).cast("decimal(20,0)")
    rest = wide % unit
    parts = {"few": F.when(F.col("small"), F.col("a") * F.col("b")), "high": F.when(~F.col("small"), (wide - rest) / unit), "low": F.when(~F.col("small"), rest)}
    few, high, low = (F.coalesce(F.sum(part.cast("decimal(20,0)")), F.lit(0)) for part in parts.values())
    large = F.try_add(F.try_multiply(high.cast("decimal(38,0)"), unit), low.cast("decimal(38,0)"))
    return F.try_add(large, few.cast("decimal(38,0)")).try_cast("bigint")


def sparse_product(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of ``left.value * right.value`` per ``(keys, left.row_id, right.row_id)``.

    Pairs are cells sharing ``keys`` and inner label: ``left.col_id == right.col_id``, i.e. the
    right operand is laid out transposed (one row per result column). Only result cells with at
    least one pair appear.
    """
    l = left.select(*keys, F.col("row_id").alias("i"), F.col("col_id").alias("k"), F.col("value").alias("a"))
    r = right.select(*keys, F.col("row_id").alias("j"), F.col("col_id").alias("k"), F.col("value").alias("b"))
    small = (F.col("a") > -SMALL) & (F.col("a") < SMALL) & (F.col("b") > -SMALL) & (F.col("b") < SMALL)
    pairs = blocked_join(l, r, keys, [*keys, "k"]).select(*keys, "i", "j", "a", "b", small.alias("small"))
    summed = pairs.groupBy(*keys, "i", "j").agg(_exact_sum_of_products().alias("value"))
    return summed.select(
        *keys,
        F.col("i").alias("row_id"),
        F.col("j").alias("col_id"),
        _checked(F.col("value"), "a sum of products").alias("value"),
    )


def grid(rows: DataFrame, cols: DataFrame, keys: list[str]) -> DataFrame:
    """Every ``(row_id, col_id)`` of each key group: the cells of a dense result."""
    r = rows.select(*keys, F.col("row_id").alias("i"))
    c = cols.select(*keys, F.col("col_id").alias("j"))
    return blocked_join(r, c, keys, keys).select(*keys, F.col("i").alias("row_id"), F.col("j").alias("col_id"))


def dense_product(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`sparse_product` filled to the full grid of left row labels by right row labels.

    Grid cells without any pair get 0.
    """
    sparse = sparse_product(left, right, keys)
    rows_l = left.select(*keys, "row_id").distinct()
    rows_r = right.select(*keys, F.col("row_id").alias("col_id")).distinct()
    cells = grid(rows_l, rows_r, keys)
    return cells.join(sparse, [*keys, "row_id", "col_id"], "left").select(
        *keys, "row_id", "col_id", F.coalesce("value", F.lit(0).cast("bigint")).alias("value")
    )


def multiply_transposed(a: DataFrame, r: DataFrame, dense: bool = True) -> DataFrame:
    """A·Rᵀ of two cell tables ``(row_id, col_id, value)``: dot products of rows of A and rows of R."""
    return (dense_product if dense else sparse_product)(a, r, [])


def multiply(a: DataFrame, b: DataFrame, dense: bool = True) -> DataFrame:
    """A·B of two cell tables: B is transposed (a projection) and multiplied as A·(Bᵀ)ᵀ."""
    return multiply_transposed(a, transpose(b.select("row_id", "col_id", "value")), dense)


def requested(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows of ``stored``, lines or cells, whose matrix is an operand of some request."""
    operands = requests.select(F.explode(F.array("left_matrix", "right_matrix")).alias("matrix_id")).distinct()
    return stored.join(operands, "matrix_id", "left_semi")


def request_operands(requests: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Left cells and right cells (laid out one row per result column) for each distinct pair."""
    pairs = requests.select(*PAIR).distinct()
    left = pairs.join(cells, pairs["left_matrix"] == cells["matrix_id"], "inner").select(
        *PAIR, "row_id", "col_id", "value"
    )
    joined = pairs.join(cells, pairs["right_matrix"] == cells["matrix_id"], "inner")
    t = F.col("right_transposed")
    right = joined.select(
        *PAIR,
        F.when(t, F.col("row_id")).otherwise(F.col("col_id")).alias("row_id"),
        F.when(t, F.col("col_id")).otherwise(F.col("row_id")).alias("col_id"),
        "value",
    )
    return left, right


def answer_requests(requests: DataFrame, cells: DataFrame, dense: bool = True) -> DataFrame:
    """``(request_id, row_id, col_id, value)`` for every request over accepted ``cells``.

    ``right_transposed`` true multiplies A·Rᵀ, false A·B. A request whose operand has no cells
    gives no rows; repeated requests each get the rows of one shared multiplication.
    """
    left, right = request_operands(requests, cells)
    product = (dense_product if dense else sparse_product)(left, right, PAIR)
    return requests.select("request_id", *PAIR).join(product, PAIR, "inner").select(
        "request_id", "row_id", "col_id", "value"
    )


def power(cells: DataFrame, exponent: int) -> DataFrame:
    """``M**exponent`` per matrix by repeated dense multiplication, P(t+1) = P(t)·M.

    Zero cells of P(t) add nothing to P(t+1), so the iteration runs on the sparse products and
    the grid of M's row labels by M's column labels is filled once at the end. Every intermediate
    power is checkpointed, since the next step reads it more than once.
    """
    keys = ["matrix_id"]
    m = cells.select(*keys, "row_id", "col_id", "value")
    m_t = transpose(m)
    p = m
    for _ in range(exponent - 1):
        p = cut_lineage(sparse_product(p, m_t, keys))
    rows = m.select(*keys, "row_id").distinct()
    cols = m.select(*keys, "col_id").distinct()
    if exponent == 1:
        p = p.groupBy(*keys, "row_id", "col_id").agg(_checked(F.try_sum("value"), "a sum").alias("value"))
    return grid(rows, cols, keys).join(p, [*keys, "row_id", "col_id"], "left").select(
        *keys, "row_id", "col_id", F.coalesce("value", F.lit(0).cast("bigint")).alias("value")
    )
