"""Removal of repeated runs of lines, by the ranks of a suffix array over line ids.

Every document is a sequence of line ids. Prefix doubling ranks all suffixes of the corpus by their first
1, 2, 4, 8 ... lines: the rank for twice the length follows from the pair of ranks at a line and at the
line where its first half ends. A round of doubling is a shuffle. Each task asks once for the rank of every
pair that it holds, however often it has it, so that no line is too frequent; and only runs that are still
tied with others are carried on.

Suffixes of equal rank form an interval of the suffix array, whose common prefix has at least the ranked
length. Two overlapping ranks tell the interval for any length between. The first run of an interval stays and
the others are deleted, where runs have enough characters. The shortest such runs cover all longer ones, up to
the longest repeated run, so doubling ends at the length of the shortest ones.

A single line that is shorter than such a run may recur by chance, or because code and lists are made of such
lines. So it has to be a sentence, and to be in several documents, to be deleted; its first copy stays too.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.common import read_table, stored
from tabula.llm.repeats import (
    PACKED,
    bucket_count,
    bucketed,
    common_marks,
    common_place,
    common_positions,
    marked_positions,
    packed,
    with_marks,
)

#: Characters that a run must have, without the white space around its lines.
MIN_CHARS = 50
#: Documents that must have a shorter line before its later copies are deleted.
MIN_DOCS = 3
#: Words that a shorter line must have, and how it must end, to count as a sentence.
MIN_WORDS = 2
SENTENCE_ENDS = (".", "!", "?", "\u2026")
#: Odd numbers that spread pairs of ranks over the buckets in which equal pairs meet.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
#: Runs of one batch of documents that are still tied: keys for the ranks of their lines, and where runs start and stop
#: among these; then the runs that this round has settled.
ROUND = "home long, keys binary, starts binary, stops binary, docs binary, places binary, done_keys binary, done_docs binary, done_places binary"
ASKED = "bucket long, home long, keys binary, several binary"
RANKED = "home long, bucket long, ranks binary"


def filled_lines(text: str | None) -> tuple[list[str], np.ndarray]:
    """All lines of a text, and the numbers of those that aren't blank."""
    lines = (text or "").split("\n")
    return lines, np.array([n for n, line in enumerate(lines) if line and not line.isspace()], np.int64)


def shortest_runs(lines: list[str], min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, stops and numbers of the runs with ``min_chars`` that are the shortest from their first or to their last line.

    They cover every longer run. Numbers are even for the first kind and odd for the others.
    """
    total = np.concatenate(([0], np.cumsum([len(line) for line in lines]))).astype(np.int64)
    stops = np.searchsorted(total, total[:-1] + min_chars)
    stops = stops[stops <= len(lines)]
    starts = np.arange(len(stops))
    last = np.flatnonzero(total >= min_chars)
    first = np.searchsorted(total, total[last] - min_chars, side="right") - 1
    other = stops[first] != last
    last, first = last[other], first[other]
    return np.concatenate((starts, first)), np.concatenate((stops, last)), np.concatenate((2 * starts, 2 * last + 1))


class Runs:
    """Runs of lines: where they start and stop among a batch's lines, their documents and their numbers there."""

    def __init__(self, starts: np.ndarray, stops: np.ndarray, docs: np.ndarray, places: np.ndarray):
        self.starts, self.stops, self.docs, self.places = starts, stops, docs, places

    def __getitem__(self, chosen: np.ndarray) -> Runs:
        return Runs(self.starts[chosen], self.stops[chosen], self.docs[chosen], self.places[chosen])


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A key for each pair of numbers; different pairs have different keys."""
    return np.stack((first * SPREAD[0] + second * SPREAD[1], second), axis=1)


def _round_row(home: int, keys: np.ndarray, length: int, tied: Runs, done_keys: np.ndarray, done: Runs) -> pa.Table:
    """A :data:`ROUND` row with the keys that tied runs need: those of all runs of ``length`` lines inside them."""
    edges = np.zeros(len(keys) + 1, np.int64)
    np.add.at(edges, tied.starts, 1)
    np.add.at(edges, tied.stops - length + 1, -1)
    needed = np.cumsum(edges)[:-1] > 0
    moved = np.cumsum(needed) - 1
    starts = moved[tied.starts]
    parts = (keys[needed], starts, starts + tied.stops - tied.starts, tied.docs, tied.places, done_keys, done.docs, done.places)
    names = [field.split()[0] for field in ROUND.split(", ")]
    columns = [pa.array([part.tobytes()], pa.binary()) for part in parts]
    return pa.table([pa.array([home], pa.int64()), *columns], names)


def first_round(home: int, doc_ids: list[int | None], texts: pa.Array, min_chars: int) -> pa.Table:
    """The runs of a batch of documents. Those of one line are settled, as equal lines have equal ids."""
    ids, parts, n = [], [], 0
    for doc_id, text in zip(doc_ids, texts):
        lines, filled = filled_lines(text.as_py())
        lines = [lines[k].strip() for k in filled]
        starts, stops, numbers = shortest_runs(lines, min_chars)
        if doc_id is not None and len(starts):
            parts.append((starts + n, stops + n, np.full(len(starts), doc_id, np.int64), numbers.astype(np.int32)))
            ids.extend(map(xxhash.xxh3_128_digest, lines))
            n += len(lines)
    parts.append((np.empty(0, np.int64),) * 3 + (np.empty(0, np.int32),))
    runs = Runs(*map(np.concatenate, zip(*parts)))
    keys = np.frombuffer(b"".join(ids), np.uint64).reshape(-1, 2)
    single = runs.stops - runs.starts == 1
    return _round_row(home, keys, 1, runs[~single], keys[runs[single].starts], runs[single])


def _read(row: dict, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(row[name], kind)


def _asked(row: dict, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different keys of a round's row by bucket, their buckets, whether they repeat, and each line's place in them."""
    keys = _read(row, "keys", np.uint64).reshape(-1, 2)
    bucket = (keys[:, 0] % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((keys[:, 1], keys[:, 0], bucket))
    new = np.ones(len(order), bool)
    new[1:] = (keys[order[1:]] != keys[order[:-1]]).any(axis=1)
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return keys[order[new]], bucket[order[new]], np.bincount(place, minlength=new.sum()) > 1, place


def ranks_asked(rounds: DataFrame, buckets: int) -> DataFrame:
    """Ask for the rank of every different key of each row."""

    def ask(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                keys, bucket, several, _ = _asked(row, buckets)
                values, cuts = np.unique(bucket, return_index=True)
                for value, part in zip(values.tolist(), np.split(np.arange(len(bucket)), cuts[1:])):
                    rows.append((value, row["home"], keys[part].tobytes(), several[part].tobytes()))
            columns = list(zip(*rows)) or [[]] * 4
            types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "home", "keys", "several"])

    return rounds.select("home", "keys").mapInArrow(ask, ASKED)


def ranks_given(asked: DataFrame, buckets: int) -> DataFrame:
    """Number the keys that occur more than once; others get rank 0."""

    def give(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(part, np.uint64).reshape(-1, 2) for part in table["keys"].to_pylist()]
        keys = np.concatenate(parts)
        several = np.frombuffer(b"".join(table["several"].to_pylist()), bool)
        order = np.lexsort((keys[:, 1], keys[:, 0]))
        new = np.ones(len(order), bool)
        new[1:] = (keys[order[1:]] != keys[order[:-1]]).any(axis=1)
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        tied = np.bincount(place, weights=1 + several) > 1
        bucket = table["bucket"][0].as_py()
        ranks = np.where(tied[place], bucket + buckets * (place + 1), 0)
        cuts = np.cumsum([len(part) for part in parts])[:-1]
        answers = pa.array([part.tobytes() for part in np.split(ranks, cuts)], pa.binary())
        return pa.table([table["home"], table["bucket"], answers], ["home", "bucket", "ranks"])

    return asked.groupBy("bucket").applyInArrow(give, RANKED)


def next_round(row: dict, ranks: np.ndarray, length: int) -> pa.Table:
    """Settle the runs of less than twice ``length`` lines, and pair up ranks for the others.

    ``ranks`` has the rank of the ``length`` lines that start at each line. A run with a part that occurs nowhere else
    is left out, as it can't occur elsewhere either.
    """
    ranks = ranks.view(np.uint64)
    runs = Runs(*(_read(row, name, np.int64) for name in ("starts", "stops", "docs")), _read(row, "places", np.int32))
    alone = np.concatenate(([0], np.cumsum(ranks == 0)))
    runs = runs[alone[runs.stops - length + 1] == alone[runs.starts]]
    lines = runs.stops - runs.starts
    settled = lines < 2 * length
    done, size = runs[settled], lines[settled].astype(np.uint64)
    done_keys = _pair_keys(ranks[done.starts], ranks[done.stops - length] + size * SPREAD[0])
    pairs = _pair_keys(ranks[: max(0, len(ranks) - length)], ranks[length:])
    return _round_row(row["home"], pairs, 2 * length, runs[~settled], done_keys, done)


def doubled(rounds: DataFrame, length: int, buckets: int) -> DataFrame:
    """One round of prefix doubling: from ranks of ``length`` lines to keys for those of twice as many."""

    def take(rows: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = rows.to_pylist()
        _, _, _, place = _asked(row, buckets)
        given = answers.sort_by("bucket")["ranks"].to_pylist()
        return next_round(row, np.frombuffer(b"".join(given), np.int64)[place], length)

    answers = ranks_given(ranks_asked(rounds, buckets), buckets)
    return rounds.groupBy("home").cogroup(answers.groupBy("home")).applyInArrow(take, ROUND)


def settled_runs(texts: DataFrame, min_chars: int, buckets: int) -> DataFrame:
    """Keys of the shortest runs with ``min_chars``, equal for equal runs, as packed positions; lone runs may be missing."""

    def start(batches):
        for n, batch in enumerate(batches):
            home = (TaskContext.get().partitionId() << 32) + n
            yield from first_round(home, batch["doc_id"].to_pylist(), batch["text"], min_chars).to_batches()

    def pack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys = _read(row, "done_keys", np.uint64).reshape(-1, 2)
                positions = keys, _read(row, "done_docs", np.int64), _read(row, "done_places", np.int32)
                yield from packed(positions, True, buckets).to_batches()

    rounds = stored(texts.mapInArrow(start, ROUND), "line-ranks")
    found, length = rounds, 1
    while not (tied := rounds.filter(F.octet_length("starts") > 0)).isEmpty():
        rounds = stored(doubled(tied, length, buckets), "line-ranks")
        found, length = found.unionByName(rounds), 2 * length
    return found.select("done_keys", "done_docs", "done_places").mapInArrow(pack, PACKED)


def is_sentence(line: str) -> bool:
    """Whether a line without white space around it has several words and ends like a sentence."""
    return line.endswith(SENTENCE_ENDS) and len(line.split()) >= MIN_WORDS


def short_lines(lines: list[str], min_chars: int) -> dict[str, int]:
    """The different sentences below ``min_chars``, with the place of their first copy."""
    found: dict[str, int] = {}
    for n, line in enumerate(lines):
        if len(line) < min_chars and is_sentence(line):
            found.setdefault(line, n)
    return found


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Delete runs of lines that occur earlier, where a run has at least ``min_chars`` characters.

    Shorter lines that occur earlier are deleted where they are sentences that ``min_docs`` documents have.

    ``docs`` needs ``doc_id`` and ``text``. Earlier means a smaller ``doc_id``, or an earlier line of
    the same document. Lines are compared without the white space around them; blank lines are passed
    over and stay. Returns every input row with its columns, ``text`` without the deleted lines, and
    ``deleted``, an array of (start, stop) line numbers. Texts from which nothing is deleted stay as
    they are, null ones too. Repeated rows count as one document; rows without an id are left alone.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    rest = F.struct(*others, F.lit(0).alias("row"))
    kind = docs.select(rest.alias("rest")).schema["rest"].dataType.simpleString()
    buckets = bucket_count(docs)
    rows = bucketed(docs.select("doc_id", "text", rest.cast(kind).alias("rest")), buckets)

    def short_names(batches):
        for batch in batches:
            texts, owners, places = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if doc_id is not None:
                    lines, filled = filled_lines(text.as_py())
                    short = short_lines([lines[n].strip() for n in filled], min_chars)
                    texts.extend(short)
                    places.extend(short.values())
                    owners.extend([doc_id] * len(short))
            keys = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, texts)), np.uint64).reshape(-1, 2)
            positions = keys, np.array(owners, np.int64), np.array(places, np.int32)
            yield from common_positions(positions, min_docs, buckets).to_batches()

    texts_only = rows.select("doc_id", "text")
    marks = marked_positions(settled_runs(texts_only, min_chars, buckets), True, buckets).unionByName(
        common_marks(texts_only.mapInArrow(short_names, PACKED), min_docs, buckets)
    )

    def delete(table: pa.Table, repeats: Callable[[int | None], np.ndarray]) -> pa.Table:
        texts, deleted = [], []
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist()):
            later, runs = repeats(doc_id), []
            if len(later):
                lines, filled = filled_lines(text)
                stripped = [lines[n].strip() for n in filled]
                starts, stops, numbers = shortest_runs(stripped, min_chars)
                gone = np.zeros(len(lines) + 1, bool)
                marked = map(common_place, later[later < 0].tolist())
                common = {stripped[place]: first for place, first in marked if place < len(stripped)}
                for n, line in zip(filled, stripped):
                    if line in common:
                        gone[n] = not common[line]
                        common[line] = False
                for run in np.flatnonzero(np.isin(numbers, later)):
                    gone[filled[starts[run] : stops[run]]] = True
                text = "\n".join(line for line, out in zip(lines, gone) if not out)
                edges = np.flatnonzero(np.diff(np.concatenate(([False], gone))))
                runs = [{"start": int(a), "stop": int(b)} for a, b in edges.reshape(-1, 2)]
            texts.append(text)
            deleted.append(runs)
        spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        columns = [table["doc_id"], pa.array(texts, pa.string()), table["rest"], pa.array(deleted, spans)]
        return pa.table(columns, ["doc_id", "text", "rest", "deleted"])

    schema = f"doc_id long, text string, rest {kind}, deleted array<struct<start:int,stop:int>>"
    out = with_marks(rows, marks, delete, schema)
    kept = [F.col(name) if name in ("doc_id", "text") else F.col(f"rest.`{name}`") for name in docs.columns]
    return out.select(*kept, F.col("deleted"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that earlier ones have, and which lines were deleted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "deleted", "text")
