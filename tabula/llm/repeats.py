"""Finding repeated keys among very many positions of documents.

Positions travel as packed arrays in buckets: first by key, to see which keys repeat, then back by
document, to join their documents' texts. A key that repeats within a batch of documents is settled
there, and the batch passes on one position for it, so no key is too frequent for its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes to a bucket; the number of buckets follows the size of the input.
BUCKET_BYTES = 8 << 20
PACKED = "bucket long, keys binary, docs binary, places binary"
MARKS = "bucket long, docs binary, places binary"
#: Keys of two 64-bit columns, of which the second may be 0 where a false match does no harm; documents; places.
Positions = tuple[np.ndarray, np.ndarray, np.ndarray]


def bucket_count(docs: DataFrame, text: str = "text") -> int:
    """An odd number of buckets of about :data:`BUCKET_BYTES`."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return int(size // BUCKET_BYTES) | 1


def bucketed(docs: DataFrame, buckets: int) -> DataFrame:
    """``docs`` with the ``bucket`` of its ``doc_id``; rows without an id are dealt by their text."""
    mixed = F.col("doc_id").bitwiseXOR(F.shiftrightunsigned("doc_id", 16))
    return docs.withColumn("bucket", F.pmod(F.coalesce(mixed, F.xxhash64("text")), F.lit(buckets).cast("long")))


def _doc_buckets(docs: np.ndarray, buckets: int) -> np.ndarray:
    return (docs ^ (docs.view(np.uint64) >> np.uint64(16)).view(np.int64)) % buckets


def _slices(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    values, starts = np.unique(bucket[order], return_index=True)
    for value, part in zip(values.tolist(), np.split(order, starts[1:])):
        yield value, part


def _groups(positions: Positions) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key, document and place; where each key starts in it; and each key's size."""
    keys, docs, places = positions
    order = np.lexsort((places, docs, keys[:, 1], keys[:, 0]))
    own = keys[order]
    new = np.ones(len(order), bool)
    new[1:] = (own[1:] != own[:-1]).any(axis=1)
    starts = np.flatnonzero(new)
    return order, starts, np.diff(np.append(starts, len(order)))


def repeated(positions: Positions, later: bool) -> np.ndarray:
    """Indices of positions whose key occurs again; with ``later``, of those after the key's first position."""
    order, starts, sizes = _groups(positions)
    if not later:
        return order[np.repeat(sizes > 1, sizes)]
    _, docs, places = positions
    first = np.repeat(order[starts], sizes)
    return order[(docs[order] != docs[first]) | (places[order] != places[first])]


def _marks(positions: Positions, chosen: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    chosen = np.sort(chosen)
    docs, places = positions[1][chosen], positions[2][chosen]
    for bucket, part in _slices(_doc_buckets(docs, buckets)):
        yield bucket, docs[part].tobytes(), places[part].tobytes()


def packed(positions: Positions, later: bool, buckets: int) -> pa.Table:
    """A batch's positions as :data:`PACKED` rows, one position per key.

    What the batch settles by itself goes in rows without keys, whose negative buckets only spread them.
    """
    rows = []
    if len(positions[0]):
        order, starts, _ = _groups(positions)
        send = np.sort(order[starts])
        keys, docs, places = (column[send] for column in positions)
        for bucket, part in _slices((keys[:, 0] % np.uint64(buckets)).astype(np.int64)):
            rows.append((bucket, keys[part].T.tobytes(), docs[part].tobytes(), places[part].tobytes()))
        for bucket, docs, places in _marks(positions, repeated(positions, later), buckets):
            rows.append((-1 - bucket, b"", docs, places))
    columns = list(zip(*rows)) or [[], [], [], []]
    types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "keys", "docs", "places"])


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def marked_positions(found: DataFrame, later: bool, buckets: int) -> DataFrame:
    """Turn :data:`PACKED` rows of all batches into :data:`MARKS` rows of the repeated positions, by document."""

    def settle(table: pa.Table) -> pa.Table:
        docs, places = _joined(table["docs"], np.int64), _joined(table["places"], np.int32)
        if table["bucket"][0].as_py() < 0:
            positions, chosen = (docs, docs, places), np.arange(len(docs))
        else:
            keys = [np.frombuffer(part, np.uint64).reshape(2, -1).T for part in table["keys"].to_pylist()]
            positions = np.concatenate(keys), docs, places
            chosen = repeated(positions, later)
        columns = list(zip(*_marks(positions, chosen, buckets))) or [[], [], []]
        types = (pa.int64(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "docs", "places"])

    return found.groupBy("bucket").applyInArrow(settle, MARKS)


def _different_docs(positions: Positions) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A position for each key and document, by key and document; its number within the key; and the key's documents."""
    order, starts, sizes = _groups(positions)
    docs = positions[1][order]
    new = np.ones(len(order), bool)
    new[1:] = docs[1:] != docs[:-1]
    new[starts] = True
    group = np.repeat(np.arange(len(starts)), sizes)[new]
    n_docs = np.bincount(group, minlength=len(starts))
    return order[new], np.arange(len(group)) - (np.cumsum(n_docs) - n_docs)[group], n_docs[group]


def common_place(mark: int) -> tuple[int, bool]:
    """The place in a mark of :func:`common_marks`, and whether the document has the key's first position of all."""
    return (-1 - mark) // 2, bool((-1 - mark) % 2)


def common_positions(positions: Positions, min_docs: int, buckets: int) -> pa.Table:
    """A batch's positions as :data:`PACKED` rows, of the first ``min_docs`` documents for each key.

    They suffice to tell whether a key is common, and further documents of the batch are marked at once.
    """
    rows = []
    if len(positions[0]):
        chosen, number, _ = _different_docs(positions)
        keys, docs, places = (column[chosen[number < min_docs]] for column in positions)
        for bucket, part in _slices((keys[:, 0] % np.uint64(buckets)).astype(np.int64)):
            rows.append((bucket, keys[part].T.tobytes(), docs[part].tobytes(), places[part].tobytes()))
        settled = positions[0], positions[1], -1 - 2 * positions[2]
        for bucket, docs, places in _marks(settled, chosen[number >= min_docs], buckets):
            rows.append((-1 - bucket, b"", docs, places))
    columns = list(zip(*rows)) or [[], [], [], []]
    types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "keys", "docs", "places"])


def common_marks(found: DataFrame, min_docs: int, buckets: int) -> DataFrame:
    """Turn rows of :func:`common_positions` into :data:`MARKS` rows of the keys that ``min_docs`` documents have.

    Marks are negative, which tells them from those of :func:`marked_positions`; see :func:`common_place`.
    """

    def settle(table: pa.Table) -> pa.Table:
        docs, places = _joined(table["docs"], np.int64), _joined(table["places"], np.int32)
        if table["bucket"][0].as_py() < 0:
            positions, chosen = (docs, docs, places), np.arange(len(docs))
        else:
            keys = np.concatenate([np.frombuffer(part, np.uint64).reshape(2, -1).T for part in table["keys"].to_pylist()])
            order, number, n_docs = _different_docs((keys, docs, places))
            marks = np.zeros(len(docs), np.int32)
            marks[order] = -1 - 2 * places[order] - (number == 0)
            positions, chosen = (keys, docs, marks), order[n_docs >= min_docs]
        columns = list(zip(*_marks(positions, chosen, buckets))) or [[], [], []]
        types = (pa.int64(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "docs", "places"])

    return found.groupBy("bucket").applyInArrow(settle, MARKS)


def with_marks(
    docs: DataFrame, marks: DataFrame, rows: Callable[[pa.Table, Callable[[int | None], np.ndarray]], pa.Table], schema: str
) -> DataFrame:
    """Apply ``rows`` to each bucket of ``docs`` and a function that gives the marked places of a document."""

    def run(table: pa.Table, marked: pa.Table) -> pa.Table:
        owners, places = _joined(marked["docs"], np.int64), _joined(marked["places"], np.int32)
        order = np.lexsort((places, owners))
        owners, places = owners[order], places[order]

        def places_of(doc_id: int | None) -> np.ndarray:
            if doc_id is None:
                return places[:0]
            low, high = np.searchsorted(owners, doc_id), np.searchsorted(owners, doc_id, side="right")
            return places[low:high]

        return rows(table, places_of)

    return docs.groupBy("bucket").cogroup(marks.groupBy("bucket")).applyInArrow(run, schema)
