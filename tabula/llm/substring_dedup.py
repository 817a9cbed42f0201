"""Removal of word passages that occur earlier in the corpus, found by doubling window lengths.

A long window can only repeat if the short windows inside it do. So one short window of every long
one, chosen by its hash and therefore the same wherever the long one occurs, is looked up in the whole
corpus first. Windows that repeat at that length alone are extended to twice the length and looked up
again, until the full length is reached or nothing is left.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.common import read_table
from tabula.llm.repeats import PACKED, bucket_count, bucketed, marked_positions, packed, with_marks

WINDOW = 20
FIRST_WINDOW = 10
BASES = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)


def window_hashes(words: list[bytes], lengths: list[int]) -> dict[int, np.ndarray]:
    """Two 64-bit hashes of every window of each length; each length is twice the one before."""
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    own = np.stack((own, own ^ (own >> np.uint64(29))), axis=1) * BASES
    out = {}
    with np.errstate(over="ignore"):
        length, hashes, power = 1, own, BASES.copy()
        for wanted in lengths:
            if length == 1:
                single, hashes = hashes, hashes[: max(0, len(own) - wanted + 1)]
                for k in range(1, wanted):
                    hashes = hashes * BASES + single[k : k + len(hashes)]
                for _ in range(1, wanted):
                    power = power * BASES
            else:
                hashes = hashes[: max(0, len(hashes) - length)] * power + hashes[length:]
                power = power * power
            length = wanted
            out[length] = hashes
    return out


def chosen_windows(hashes: np.ndarray, length: int, window: int) -> np.ndarray:
    """For every start of a full window, where its chosen window of ``length`` words starts."""
    inside = window - length + 1
    mixed = (hashes[:, 0] ^ (hashes[:, 0] >> np.uint64(31))) * np.uint64(0xFF51AFD7ED558CCD)
    views = np.lib.stride_tricks.sliding_window_view(mixed, inside)
    return views.argmin(axis=1) + np.arange(len(views))


def candidates(
    table: pa.Table | pa.RecordBatch, lengths: list[int], level: int, alive: Callable[[int | None], np.ndarray] | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions to look up at ``lengths[level]``, in full windows whose last chosen window is ``alive``."""
    window, keys, docs, places = lengths[-1], [], [], []
    for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"]):
        before = alive(doc_id) if alive else None
        if doc_id is None or before is not None and not len(before):
            continue
        words = (text.as_py() or "").encode().split()
        if len(words) < window:
            continue
        hashes = window_hashes(words, lengths[: level + 1])
        starts = chosen_windows(hashes[lengths[level]], lengths[level], window)
        if before is not None:
            last = lengths[level - 1]
            repeated = np.zeros(len(words), bool)
            repeated[before] = True
            starts = starts[repeated[chosen_windows(hashes[last], last, window)]]
        starts = np.unique(starts)
        keys.append(hashes[lengths[level]][starts])
        docs.append(np.full(len(starts), doc_id, np.int64))
        places.append(starts.astype(np.int32))
    if not keys:
        return np.empty((0, 2), np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
    found = np.concatenate(keys)
    if lengths[level] < window:
        found[:, 1] = 0
    return found, np.concatenate(docs), np.concatenate(places)


def without_repeats(docs: DataFrame, window: int = WINDOW, first_window: int = FIRST_WINDOW) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words which starts earlier in the corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Earlier means a smaller
    ``doc_id``, or an earlier start in the same document. Words are runs of characters other than
    ASCII white space, compared as they are. Returns a row per input row: ``doc_id``, ``n_words``,
    ``n_removed``, and ``text``, the words left, joined by single spaces. A null text has no words.
    Repeated rows count as one document and keep the same words; rows without an id are neither
    compared nor cut. ``first_window`` halves ``window`` a whole number of times.
    """
    lengths = [first_window]
    while lengths[-1] < window:
        lengths.append(2 * lengths[-1])
    if lengths[-1] != window:
        raise ValueError(f"{first_window} words don't double to {window}")
    buckets = bucket_count(docs)
    texts = bucketed(docs.select("doc_id", "text"), buckets)

    def first_level(batches):
        for batch in batches:
            yield from packed(candidates(batch, lengths, 0, None), len(lengths) == 1, buckets).to_batches()

    found = texts.select("doc_id", "text").mapInArrow(first_level, PACKED)
    for level in range(1, len(lengths)):

        def extend(table, alive, level=level):
            return packed(candidates(table, lengths, level, alive), level == len(lengths) - 1, buckets)

        found = with_marks(texts, marked_positions(found, False, buckets), extend, PACKED)
    marks = marked_positions(found, True, buckets)

    def cut(table: pa.Table, repeats: Callable[[int | None], np.ndarray]) -> pa.Table:
        n_words, n_removed, kept = [], [], []
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"]):
            words = (text.as_py() or "").encode().split()
            edges = np.zeros(len(words) + 1, np.int64)
            starts = np.unique(repeats(doc_id))
            edges[starts] += 1
            edges[starts + window] -= 1
            stays = (np.cumsum(edges[:-1]) == 0).tolist() if len(starts) else None
            left = [w for w, stay in zip(words, stays) if stay] if stays else words
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        return pa.table({"doc_id": table["doc_id"], "n_words": n_words, "n_removed": n_removed, "text": kept}).cast(
            pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])
        )

    return with_marks(texts, marks, cut, "doc_id long, n_words long, n_removed long, text string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents once repeated passages of 20 words are removed."""
    left = without_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
