"""Leading eigenvalue and eigenvector of many square matrices at once, by repeated squaring.

The powers M, M², M⁴ ... of a matrix turn into multiples of one projector, of rank one, if one eigenvalue
exceeds all others in absolute value. Its columns are then multiples of the eigenvector. Squaring gets
there in a dozen rounds, where plain power iteration takes thousands of steps if the second eigenvalue is
close. Where the largest absolute value is shared, no power has rank one, and the matrix gives no rows.

Matrices are cut into square blocks. A task makes one block of a square from a strip of blocks on either
side, so a large matrix is spread over many tasks. Matrices that are finished drop out of later rounds.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabula.session import cut_lineage

#: Labels to the side of a block; smaller matrices are one block of their own size.
BLOCK = 256
#: Squarings: the last power tested is 4096, at which 99% has become 1e-18.
ROUNDS = 13
#: Squared distance from rank one, relative to the size of the power, at which a matrix is finished. Its square, which
#: gives the vector, is closer by as much again.
CLOSE = 1e-12
#: Components below this are written as 0.
SMALLEST = 1e-6
BLOCKS = "matrix_id string, i int, j int, across int, block binary"
SQUARED = BLOCKS + ", peak double, trace double, own double, both double, square double"


def numbered_labels(cells: DataFrame) -> DataFrame:
    """``(matrix_id, label, n)``: row and column labels of each matrix together, numbered from 0."""
    labels = cells.select("matrix_id", F.explode(F.array("row_id", "col_id")).alias("label")).distinct()
    return labels.withColumn("n", F.row_number().over(Window.partitionBy("matrix_id").orderBy("label")) - 1)


def _square(block: bytes) -> np.ndarray:
    values = np.frombuffer(block, np.float64)
    return values.reshape(math.isqrt(len(values)), -1)


def to_blocks(entries: DataFrame) -> DataFrame:
    """Blocks of matrices given as ``(matrix_id, r, c, side, across, value)``, ``across`` being the blocks in a row."""

    def fill(table: pa.Table) -> pa.Table:
        side = table["side"][0].as_py()
        block = np.zeros((side, side))
        block[table["r"].to_numpy() % side, table["c"].to_numpy() % side] = table["value"].to_numpy()
        return table.select(["matrix_id", "i", "j", "across"]).slice(0, 1).append_column("block", pa.array([block.tobytes()], pa.binary()))

    placed = entries.withColumn("i", F.floor(F.col("r") / F.col("side")).cast("int")).withColumn("j", F.floor(F.col("c") / F.col("side")).cast("int"))
    return placed.groupBy("matrix_id", "i", "j").applyInArrow(fill, BLOCKS)


def squared(blocks: DataFrame) -> DataFrame:
    """Blocks of each matrix's square, with what it takes to compare the square with the matrix itself."""

    def product(left: pa.Table, right: pa.Table) -> pa.Table:
        first = left if left.num_rows else right
        i, j = first["i"][0].as_py(), first["j"][0].as_py()
        rows = dict(zip(left["k"].to_pylist(), left["block"].to_pylist()))
        made = np.zeros_like(_square(first["block"][0].as_py()))
        own = np.zeros_like(made)
        for k, block in zip(right["k"].to_pylist(), right["block"].to_pylist()):
            if k in rows:
                made += _square(rows[k]) @ _square(block)
        if j in rows:
            own = _square(rows[j])
        sums = [np.abs(made).max(), np.trace(own) if i == j else 0.0, (own * own).sum(), (own * made).sum(), (made * made).sum()]
        out = first.select(["matrix_id", "i", "j", "across"]).slice(0, 1).append_column("block", pa.array([made.tobytes()], pa.binary()))
        for name, value in zip(("peak", "trace", "own", "both", "square"), sums):
            out = out.append_column(name, pa.array([value], pa.float64()))
        return out

    every = F.explode(F.sequence(F.lit(0), F.col("across") - 1))
    left = blocks.select("matrix_id", "i", every.alias("j"), "across", F.col("j").alias("k"), "block")
    same = [F.col(name).alias(name) for name in ("matrix_id", "j", "across", "block")]
    right = blocks.select(*same, every.alias("i"), F.col("i").alias("k"))
    keys = ["matrix_id", "i", "j"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(product, SQUARED)


def scaled(blocks: DataFrame) -> DataFrame:
    """``blocks`` divided by a power of two near ``top``, which rounds nothing and keeps later powers in range."""

    def divide(batches):
        for batch in batches:
            _, exponents = np.frexp(batch["top"].to_numpy())
            parts = [np.ldexp(_square(b.as_py()), -int(e)).tobytes() for b, e in zip(batch["block"], exponents)]
            columns = [*(batch[name] for name in ("matrix_id", "i", "j", "across")), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["matrix_id", "i", "j", "across", "block"])

    return blocks.select("matrix_id", "i", "j", "across", "block", "top").mapInArrow(divide, BLOCKS)


def longest_columns(blocks: DataFrame) -> DataFrame:
    """``(matrix_id, n, value)``: the column of greatest length of each matrix."""

    def lengths(batches):
        for batch in batches:
            sizes = [(_square(b.as_py()) ** 2).sum(axis=0).tolist() for b in batch["block"]]
            yield pa.RecordBatch.from_arrays([batch["matrix_id"], batch["j"], pa.array(sizes, pa.list_(pa.float64()))], ["matrix_id", "j", "sizes"])

    def column(batches):
        for batch in batches:
            values = [_square(b.as_py())[:, c].tolist() for b, c in zip(batch["block"], batch["c"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["matrix_id"], batch["i"], pa.array(values, pa.list_(pa.float64()))], ["matrix_id", "i", "values"])

    sizes = blocks.select("matrix_id", "j", "block").mapInArrow(lengths, "matrix_id string, j int, sizes array<double>")
    sizes = sizes.select("matrix_id", "j", F.posexplode("sizes").alias("c", "size")).groupBy("matrix_id", "j", "c").agg(F.sum("size").alias("size"))
    best = sizes.groupBy("matrix_id").agg(F.max_by(F.struct("j", "c"), F.struct("size", "j", "c")).alias("best"))
    chosen = blocks.join(best, "matrix_id").filter(F.col("j") == F.col("best.j")).select("matrix_id", "i", F.col("best.c").alias("c"), "block")
    values = chosen.mapInArrow(column, "matrix_id string, i int, values array<double>")
    placed = values.select("matrix_id", "i", F.size("values").alias("side"), F.posexplode("values").alias("at", "value"))
    return placed.select("matrix_id", (F.col("i") * F.col("side") + F.col("at")).alias("n"), "value")


def leading_eigenvectors(cells: DataFrame, side: int = BLOCK) -> DataFrame:
    """``(matrix_id, label, eigenvalue, component)`` of every matrix that has one largest eigenvalue.

    ``cells`` are ``(matrix_id, row_id, col_id, value)``; copies of a cell add up, and absent cells are 0. A matrix has
    its row and column labels together on both sides. Vectors have length 1, and their first component that isn't 0,
    by label, is positive. Matrices whose largest absolute eigenvalue is 0 or is shared give no rows, nor may those
    whose second one is above 99% of it.
    """
    labels = cut_lineage(numbered_labels(cells))
    summed = cells.groupBy("matrix_id", "row_id", "col_id").agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("double").alias("value"))
    shapes = labels.groupBy("matrix_id").agg(F.least(F.count("*"), F.lit(side)).cast("int").alias("side"), F.count("*").alias("n"))
    shapes = shapes.select("matrix_id", "side", F.ceil(F.col("n") / F.col("side")).cast("int").alias("across"))
    rows = labels.select("matrix_id", F.col("label").alias("row_id"), F.col("n").alias("r"))
    cols = labels.select("matrix_id", F.col("label").alias("col_id"), F.col("n").alias("c"))
    entries = summed.join(rows, ["matrix_id", "row_id"]).join(cols, ["matrix_id", "col_id"]).join(shapes, "matrix_id")
    entries = cut_lineage(entries.filter("value <> 0").select("matrix_id", "r", "c", "side", "across", "value"))

    tops = entries.groupBy("matrix_id").agg(F.max(F.abs("value")).alias("top"))
    blocks = scaled(to_blocks(entries).join(tops, "matrix_id"))
    finished = []
    for _ in range(ROUNDS):
        squares = cut_lineage(squared(blocks))
        sums = squares.groupBy("matrix_id").agg(F.max("peak").alias("top"), *[F.sum(c).alias(c) for c in ("trace", "own", "both", "square")])
        # The squared length of X² - trace(X) X, which is 0 if X has rank one.
        apart = F.col("square") - 2 * F.col("trace") * F.col("both") + F.col("trace") * F.col("trace") * F.col("own")
        state = sums.filter("top > 0").select("matrix_id", "top", (apart <= CLOSE * F.col("square")).alias("done"))
        known = squares.select("matrix_id", "i", "j", "across", "block").join(state, "matrix_id")
        finished.append(scaled(known.filter("done")))
        left = known.filter(~F.col("done"))
        if left.isEmpty():
            break
        blocks = scaled(left)

    vectors = cut_lineage(longest_columns(cut_lineage(reduce(DataFrame.unionByName, finished))).join(labels, ["matrix_id", "n"]))
    lengths = vectors.groupBy("matrix_id").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"))
    v = vectors.join(lengths, "matrix_id").select("matrix_id", "n", "label", (F.col("value") / F.col("length")).alias("v"))
    at_row = v.select("matrix_id", F.col("n").alias("r"), F.col("v").alias("v_r"))
    at_col = v.select("matrix_id", F.col("n").alias("c"), F.col("v").alias("v_c"))
    met = entries.join(at_row, ["matrix_id", "r"]).join(at_col, ["matrix_id", "c"])
    values = met.groupBy("matrix_id").agg(F.sum(F.col("v_r") * F.col("value") * F.col("v_c")).alias("eigenvalue"))
    seen = F.abs("v") >= SMALLEST
    signs = v.filter(seen).groupBy("matrix_id").agg(F.signum(F.min_by("v", "label")).alias("sign"))
    return v.join(values, "matrix_id").join(signs, "matrix_id").select(
        "matrix_id", "label", "eigenvalue", F.when(seen, F.col("v") * F.col("sign")).otherwise(0.0).alias("component")
    )
