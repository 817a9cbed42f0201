"""Packing of tokenized documents into sequences of a fixed length.

The plan depends only on how many pieces there are of each length, so it is made from that histogram,
which has no more entries than a sequence has tokens. First, small sets of pieces that no alternative
can beat are fixed for good (Martello and Toth's dominance): a piece that fits with no other, a pair
that fills a sequence exactly, and the largest partner of a piece that can have one partner only.
Best fit places what remains. Each piece then finds its place by its rank among pieces of its length.
"""

from __future__ import annotations

import bisect
import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.llm.common import map_batches, read_table
from tabula.session import cut_lineage

CAPACITY = 1024
END_ID = 2
#: The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space characters in a row that the fast encoder is not given.
LONG_SPACE = 100_000
LONG_SPACES = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")
RANKED_TOGETHER = 20_000
PIECES = "doc_id long, piece int, start long, length long"


class Vocabulary(NamedTuple):
    """A byte-level BPE file: the ids of its byte strings, those of added tokens, and the file's text."""

    ranks: dict[bytes, int]
    added: dict[str, int]
    definition: str

    def id_type(self, end_id: int) -> np.dtype:
        """The narrowest type that holds every id; ids travel in it, as they are most of the data."""
        return np.dtype("<u2" if max(end_id, *self.ranks.values(), *self.added.values()) < 1 << 16 else "<u4")


def vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    stored = json.loads(definition)
    added = {token["content"]: token["id"] for token in stored["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in s): i for s, i in stored["model"]["vocab"].items() if s not in added}
    return Vocabulary(ranks, added, definition)


def encoder(words: Vocabulary) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids.

    The fast encoder knows no added tokens and fails on very long runs of white space, so texts with
    either go through the vocabulary's own library.
    """
    import tiktoken

    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=words.ranks, special_tokens={})
    complete = []

    def encode(text: str) -> np.ndarray:
        if any(token in text for token in words.added) or len(text) >= LONG_SPACE and LONG_SPACES.search(text):
            if not complete:
                from tokenizers import Tokenizer

                complete.append(Tokenizer.from_str(words.definition))
            return np.array(complete[0].encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text, disallowed_special=())

    return encode


def piece_rows(ids: np.ndarray, capacity: int) -> list[tuple[int, int, int, bytes]]:
    """(number, start, length, ids) of the pieces of one document; only the first may be short."""
    bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    return [(n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def tokenized_pieces(docs: DataFrame, words: Vocabulary, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: its tokens and ``end_id``, cut where they exceed ``capacity``."""
    kind = words.id_type(end_id)
    shared = docs.sparkSession.sparkContext.broadcast(words)
    encoders = []

    def encode(batch: pa.RecordBatch) -> dict:
        if not encoders:
            encoders.append(encoder(shared.value))
        columns: list[list] = [[], [], [], [], []]
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = encoders[0](text.as_py() or "")
            for row in piece_rows(np.append(ids, end_id).astype(kind), capacity):
                for column, value in zip(columns, (doc_id, *row)):
                    column.append(value)
        return dict(zip(("doc_id", "piece", "start", "length", "ids"), columns))

    return map_batches(docs.select("doc_id", "text"), f"{PIECES}, ids binary", encode)


class _Lengths:
    """Counts of pieces by length, with the lengths that are left in order."""

    def __init__(self, counts: dict[int, int]):
        self.counts = Counter({k: v for k, v in counts.items() if v})
        self.order = sorted(self.counts)

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            del self.counts[length]
            self.order.remove(length)

    def largest(self, room: int) -> int:
        at = bisect.bisect_right(self.order, room)
        return self.order[at - 1] if at else 0

    def two_smallest(self) -> int:
        first = self.order[0]
        return 2 * first if self.counts[first] > 1 else first + self.order[1] if len(self.order) > 1 else 1 << 60


def fix_dominant(left: _Lengths, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Take sets off ``left`` that some best packing holds; returns (lengths, how many such sequences)."""
    fixed = []
    reduced = True
    while reduced:
        reduced = False
        for length in reversed(list(left.order)):
            while n := left.counts.get(length, 0):
                left.take(length, 1)
                partner = left.largest(capacity - length) if left.order else 0
                one_partner = not left.order or left.two_smallest() > capacity - length
                left.counts[length] += 1
                if left.counts[length] == 1:
                    bisect.insort(left.order, length)
                if not partner:
                    fixed.append(((length,), n))
                    left.take(length, n)
                elif length + partner == capacity or one_partner:
                    times = n // 2 if partner == length else min(n, left.counts[partner])
                    fixed.append(((length, partner), times))
                    left.take(length, times)
                    left.take(partner, times)
                else:
                    break
                reduced = True
    return fixed


def best_fit(left: _Lengths, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``left``, longest first, each piece where it leaves the least room; equal sequences go together."""
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(content: tuple[int, ...], room: int, times: int) -> None:
        if times:
            if room not in open_bins:
                open_bins[room] = []
                bisect.insort(rooms, room)
            open_bins[room].append((content, times))

    for length in reversed(left.order):
        n = left.counts[length]
        while n:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                content, times = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room]
                    rooms.pop(at)
            else:
                room, content, times = capacity, (), n
            each = room // length
            filled = min(times, n // each)
            put(content + (length,) * each, room - each * length, filled)
            n -= filled * each
            if filled < times and n:
                put(content + (length,) * n, room - n * length, 1)
                n, filled = 0, filled + 1
            if content:
                put(content, room, times - filled)
    return [group for groups in open_bins.values() for group in groups]


def sequence_slots(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), ordered, that place every piece.

    The piece of rank r takes the last row of its length whose first rank is not above r, and goes
    to that row's sequence plus the ranks between them.
    """
    left = _Lengths(counts)
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for content, times in [*fix_dominant(left, capacity), *best_fit(left, capacity)]:
        offset = 0
        for length in content:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 in ``rank``, without bringing a length's pieces together."""
    groups = pieces.count() // RANKED_TOGETHER + 1
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("length", "deal").agg(F.count("*").alias("n")).select(
            "length", "deal", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
        )
    )
    within = Window.partitionBy("length", "deal").orderBy("doc_id", "piece", "start", "ids")
    return (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["length", "deal"])
        .withColumn("rank", F.col("first") + F.col("place"))
        .drop("deal", "first", "place")
    )


def pack(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Place all tokens of ``docs`` in as few sequences of ``capacity`` tokens as the method finds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text is empty and gives
    one piece with the end token alone. Repeated rows are packed each. Returns a row per piece:
    ``doc_id``, ``piece``, ``start`` (tokens of its document before it), ``length``, ``ids`` (its tokens),
    ``sequence_id`` and ``offset``, its place in the sequence.
    """
    words = vocabulary(vocabulary_path)
    kind = words.id_type(END_ID)
    pieces = cut_lineage(tokenized_pieces(docs, words, capacity))
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = docs.sparkSession.sparkContext.broadcast(sequence_slots(counts, capacity))

    def place(batch: pa.RecordBatch) -> dict:
        length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
        table = slots.value
        row = np.empty(len(length), np.int64)
        for value in np.unique(length):
            own = length == value
            low, high = np.searchsorted(table[:, 0], (value, value + 1))
            row[own] = low + np.searchsorted(table[low:high, 1], rank[own], side="right") - 1
        columns = {name: batch[name] for name in ("doc_id", "piece", "start", "length")}
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), kind).astype(np.int32)
        ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
        columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))
        return columns | {"sequence_id": table[row, 2] + rank - table[row, 1], "offset": table[row, 3]}

    return map_batches(ranked(pieces), f"{PIECES}, ids array<int>, sequence_id long, offset long", place)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where all documents lie in sequences of 1024 tokens, with a checksum of each piece's ids in place of them.

    The vocabulary is the one in the folder TOKENIZER_DIR.
    """
    columns = ("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

    def checksums(batch: pa.RecordBatch) -> dict:
        sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in batch["ids"]]
        return {name: sums if name == "ids_crc32" else batch[name] for name in columns}

    packed = pack(read_table(spark, tables_dir, "documents"), default_vocabulary())
    return map_batches(packed, f"{PIECES}, ids_crc32 long, sequence_id long, offset long", checksums)
