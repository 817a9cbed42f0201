"""Compression of vectors to one code for each of their parts, by k-means over metric trees.

Every part of the vectors has a codebook of its own. Blocks of vectors keep, for each part, a tree of balls
built from the middle: anchors take the points nearest to them, are merged upwards to one root, and are
divided further downwards. A ball knows the number and the sum of its points. Going down from the root with
all entries of the codebook, a ball hands on only those that can be nearest to one of its points. Once a
single entry is left, it owns the whole ball, whose sum is added without looking at a point.

Trees are built and stored once and serve every round. Only codebooks travel between rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.common import attach_groups, read_table, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Vectors whose trees are kept together, and points of a ball that isn't divided.
BLOCK = 8192
LEAF = 32
#: What keeps rounding from ruling out an entry that is as near as another.
SLACK = 1e-9
TREE = "struct<points:binary,order:binary,balls:binary,radii:binary,sums:binary>"


@dataclass
class Tree:
    """``balls`` has for each ball its first and last point in ``order``, and its two children or -1; the last is the root."""

    points: np.ndarray
    order: np.ndarray
    balls: np.ndarray
    radii: np.ndarray
    sums: np.ndarray

    def stored(self) -> dict[str, bytes]:
        types = {"points": np.int32, "order": np.int32, "balls": np.int32, "radii": np.float64, "sums": np.int64}
        return {name: getattr(self, name).astype(kind).tobytes() for name, kind in types.items()}

    @staticmethod
    def read(row: dict[str, bytes], n: int) -> Tree:
        points = np.frombuffer(row["points"], np.int32).reshape(n, -1).astype(np.int64)
        return Tree(
            points,
            np.frombuffer(row["order"], np.int32),
            np.frombuffer(row["balls"], np.int32).reshape(-1, 4),
            np.frombuffer(row["radii"], np.float64),
            np.frombuffer(row["sums"], np.int64).reshape(-1, points.shape[1]),
        )


def anchored(points: np.ndarray) -> np.ndarray:
    """The number of the anchor that each point belongs to; every new anchor is the point farthest from its own."""
    anchors = [points[0]]
    owners = np.zeros(len(points), np.int64)
    distances = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    for number in range(1, int(len(points) ** 0.5) + 1):
        farthest = int(distances.argmax())
        if distances[farthest] == 0:
            break
        apart = np.sqrt(((np.array(anchors) - points[farthest]) ** 2).sum(axis=1))
        near = np.flatnonzero(2 * distances >= apart[owners] * (1 - SLACK))
        to_new = np.sqrt(((points[near] - points[farthest]) ** 2).sum(axis=1))
        moved = to_new < distances[near]
        owners[near[moved]] = number
        distances[near[moved]] = to_new[moved]
        anchors.append(points[farthest])
    return owners


def metric_tree(points: np.ndarray) -> Tree:
    """A tree of balls over whole-number ``points``."""
    exact = points.astype(np.float64)
    members: list[np.ndarray] = []
    children: list[tuple[int, int]] = []

    def ball(own: np.ndarray, left: int = -1, right: int = -1) -> int:
        members.append(own)
        children.append((left, right))
        return len(members) - 1

    def grown(own: np.ndarray) -> int:
        owners = anchored(exact[own]) if len(own) > LEAF else np.zeros(len(own), np.int64)
        if not owners.any():
            return ball(own)
        return joined([grown(own[owners == number]) for number in np.unique(owners)])

    def joined(roots: list[int]) -> int:
        """Merge the two balls that fit into the smallest one until a single ball is left."""
        centres = np.array([exact[members[r]].mean(axis=0) for r in roots])
        radii = np.array([np.sqrt(((exact[members[r]] - c) ** 2).sum(axis=1).max()) for r, c in zip(roots, centres)])
        wide = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2)) + radii[:, None] + radii
        np.fill_diagonal(wide, np.inf)
        for _ in range(len(roots) - 1):
            a, b = divmod(int(wide.argmin()), len(roots))
            own = np.concatenate((members[roots[a]], members[roots[b]]))
            roots[a] = ball(own, roots[a], roots[b])
            centres[a] = exact[own].mean(axis=0)
            radii[a] = np.sqrt(((exact[own] - centres[a]) ** 2).sum(axis=1).max())
            wide[b], wide[:, b] = np.inf, np.inf
            left = np.isfinite(wide[a])
            wide[a, left] = wide[left, a] = np.sqrt(((centres[left] - centres[a]) ** 2).sum(axis=1)) + radii[left] + radii[a]
        return roots[a]

    root = grown(np.arange(len(points)))
    starts = np.zeros(len(members), np.int64)
    for number in range(root, -1, -1):
        left, right = children[number]
        if left >= 0:
            starts[left], starts[right] = starts[number], starts[number] + len(members[left])
    sizes = np.array([len(own) for own in members])
    sums = np.array([points[own].sum(axis=0) for own in members])
    centres = sums / sizes[:, None]
    radii = np.array([np.sqrt(((exact[own] - c) ** 2).sum(axis=1).max()) for own, c in zip(members, centres)])
    return Tree(points, members[root], np.column_stack((starts, starts + sizes, np.array(children))), radii, sums)


def descended(tree: Tree, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Balls that one entry owns, with that entry, and then points that have to be looked at, with their nearest entry."""
    due, open_entries = np.array([len(tree.balls) - 1]), np.ones((1, len(entries)), bool)
    while len(due):
        first, last, left, right = tree.balls[due].T
        centres = tree.sums[due] / (last - first)[:, None]
        away = np.sqrt(((centres[:, None] - entries) ** 2).sum(axis=2))
        radii = tree.radii[due][:, None]
        reach = np.where(open_entries, away + radii, np.inf).min(axis=1, keepdims=True)
        open_entries = open_entries & (away - radii <= reach + SLACK * (1 + reach))
        owned = open_entries.sum(axis=1) == 1
        yield due[owned], open_entries[owned].argmax(axis=1), True
        leaf = ~owned & (left < 0)
        if leaf.any():
            sizes = (last - first)[leaf]
            offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            places = tree.order[np.repeat(first[leaf], sizes) + offsets]
            kept = np.repeat(np.flatnonzero(leaf), sizes)
            number = open_entries.sum(axis=1)
            lists = np.argsort(~open_entries, axis=1, kind="stable")[:, : number[leaf].max()][kept]
            squares = ((tree.points[places][:, None] - entries[lists]) ** 2).sum(axis=2)
            squares[np.arange(lists.shape[1]) >= number[kept][:, None]] = np.iinfo(np.int64).max
            yield places, lists[np.arange(len(kept)), squares.argmin(axis=1)], False
        inner = ~owned & (left >= 0)
        due = np.concatenate((left[inner], right[inner]))
        open_entries = np.concatenate((open_entries[inner], open_entries[inner]))


def entry_sums(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of the points that are nearest to each entry, of equally near ones the first."""
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    for found, nearest, whole in descended(tree, entries):
        sizes = tree.balls[found, 1] - tree.balls[found, 0] if whole else np.ones(len(found), np.int64)
        np.add.at(counts, nearest, sizes)
        np.add.at(sums, nearest, tree.sums[found] if whole else tree.points[found])
    return counts, sums


def nearest_entries(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """For every point its nearest entry, of equally near ones the first."""
    out = np.empty(len(tree.points), np.int64)
    for found, nearest, whole in descended(tree, entries):
        if whole:
            for ball, entry in zip(found.tolist(), nearest.tolist()):
                out[tree.order[tree.balls[ball, 0] : tree.balls[ball, 1]]] = entry
        else:
            out[found] = nearest
    return out


def whole_numbers(vectors: np.ndarray, parts: int) -> np.ndarray:
    """``floor(256 * x)`` of every component."""
    numbers = np.floor(vectors.astype(np.float64) * 256)
    if vectors.shape[1] % parts or not vectors.shape[1]:
        raise ValueError(f"vectors of {vectors.shape[1]} components don't divide into {parts} parts")
    if numbers.size and 4 * np.abs(numbers).max() ** 2 * vectors.shape[1] >= 2**62:
        raise ValueError("components are too large for squared distances of 64 bits")
    return numbers.astype(np.int64)


def finite_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and has neither null nor infinite nor NaN components."""
    return vectors.filter(
        F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    )


def tree_blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows of up to :data:`BLOCK` vectors (``id``, ``label``, ``vector``): their ids, labels and a tree for each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                lengths = np.array(block["vector"].value_lengths())
                if (lengths != lengths[0]).any():
                    raise ValueError("vectors differ in length")
                numbers = whole_numbers(block["vector"].flatten().to_numpy().reshape(len(lengths), -1), parts)
                trees = [metric_tree(np.ascontiguousarray(part)).stored() for part in np.split(numbers, parts, axis=1)]
                kind = pa.list_(pa.struct([(name, pa.binary()) for name in trees[0]]))
                columns = [pa.array([block[c].to_pylist()], pa.list_(t)) for c, t in (("id", pa.int64()), ("label", pa.string()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([trees], kind)], ["ids", "labels", "trees"])

    return vectors.mapInArrow(run, f"ids array<long>, labels array<string>, trees array<{TREE}>")


def next_codebooks(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(book), np.int64) for book in codebooks]
        sums = [np.zeros(book.shape, np.int64) for book in codebooks]
        for batch in batches:
            for ids, trees in zip(batch["ids"], batch["trees"]):
                for part, tree in enumerate(trees.as_py()):
                    own_counts, own_sums = entry_sums(Tree.read(tree, len(ids)), codebooks[part])
                    counts[part] += own_counts
                    sums[part] += own_sums
        for part, (n, total) in enumerate(zip(counts, sums)):
            entry, place = np.indices(total.shape).reshape(2, -1)
            columns = {"part": np.full(len(entry), part), "entry": entry, "place": place, "n": np.repeat(n, total.shape[1]), "total": total.ravel()}
            yield pa.RecordBatch.from_pydict(columns)

    found = blocks.select("ids", "trees").mapInArrow(run, "part long, entry long, place long, n long, total long")
    sums = found.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).filter("n > 0")
    new = [book.copy() for book in codebooks]
    for row in sums.collect():
        new[row.part][row.entry, row.place] = row.total // row.n
    return new


def compress(
    vectors: DataFrame,
    vector: str = "embedding",
    key: str = "vec_id",
    label: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each part.

    Components are taken as ``floor(256 * x)``. Codebooks start with the vectors of the smallest keys, null
    keys last and of equal keys the smaller vector first. Rows without a vector, or with a component that is
    null, infinite or NaN, are left out; every other row, repeated ones included, gives one row: ``key``,
    ``label`` as text, ``codes`` (an entry's number for each part) and ``error``, the squared distance from the
    vector to its entries. Vectors that differ in length or don't divide into ``parts`` are an error. An empty
    table has no codes and no codebooks. Other columns are ignored.
    """
    good = finite_vectors(vectors, vector).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector")
    )
    first = good.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    schema = f"{key} long, label string, codes array<int>, error long"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), []
    codebooks = np.split(whole_numbers(np.array([row.vector for row in first]), parts), parts, axis=1)
    blocks = stored(tree_blocks(good, parts), "vector-trees")
    for _ in range(rounds):
        codebooks = next_codebooks(blocks, codebooks)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, trees in zip(batch["ids"], batch["labels"], batch["trees"]):
                found, errors = np.empty((len(ids), parts), np.int32), np.zeros(len(ids), np.int64)
                for part, row in enumerate(trees.as_py()):
                    tree = Tree.read(row, len(ids))
                    found[:, part] = nearest_entries(tree, codebooks[part])
                    errors += ((tree.points - codebooks[part][found[:, part]]) ** 2).sum(axis=1)
                lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, parts, dtype=np.int32), found.ravel())
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, lists, pa.array(errors)], [key, "label", "codes", "error"])

    return blocks.mapInArrow(codes, schema), codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and place, with commas between."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all stored embeddings, with their error and that of all embeddings of the same label."""
    found, codebooks = compress(read_table(spark, tables_dir, "embeddings"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    group = F.coalesce(F.concat(F.lit("="), F.col("label")), F.lit(""))
    rows = stored(found.select("vec_id", code.alias("code"), "error", group.alias("label_group")), "vector-codes")
    groups = stored(rows.groupBy("label_group").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "label-errors")
    return attach_groups(rows, groups, "label_group", "n").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
