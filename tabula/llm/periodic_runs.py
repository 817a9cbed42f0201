"""Stretches of a text that repeat themselves, such as a phrase said over and over.

A suffix automaton of the words knows, for every ending position, where each passage that ends there
ended before. Appending a word accesses the path from its state to the root of the link tree and gives
it a new colour, the word's position. Each stretch of one old colour on that path is a passage that
ended there last: when it is at least as long as the distance between both ends, the two copies touch
or overlap and form a square, and all squares of one start and distance make a run.

The link tree is complete before the first access, so colours are kept as stacks of intervals along its
heavy paths. An access passes few of them, and every interval is removed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.common import map_batches, read_table

#: Words of the shortest run.
MIN_LENGTH = 12
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: A stretch is narrowed down so often before it is searched; more would find the same runs.
NARROWINGS = 4


def link_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links and lengths by state, and the state of each prefix."""
    steps: list[dict[int, int]] = [{}]
    links, lengths, prefixes = [-1], [0], []
    last = 0
    for word in words:
        new = len(links)
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        state = last
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = links[state]
        if state >= 0:
            target = steps[state][word]
            if lengths[target] == lengths[state] + 1:
                links[new] = target
            else:
                copy = len(links)
                steps.append(steps[target].copy())
                lengths.append(lengths[state] + 1)
                links.append(links[target])
                links[target] = links[new] = copy
                while state >= 0 and steps[state].get(word) == target:
                    steps[state][word] = copy
                    state = links[state]
        prefixes.append(new)
        last = new
    return links, lengths, prefixes


def heavy_paths(links: list[int], lengths: list[int]) -> list[int]:
    """For every state the top of its heavy path: each state's path goes on to its largest subtree."""
    order = np.argsort(np.array(lengths), kind="stable").tolist()
    sizes, heavy = [1] * len(links), [0] * len(links)
    for state in reversed(order[1:]):
        link = links[state]
        sizes[link] += sizes[state]
        if not heavy[link] or sizes[state] > sizes[heavy[link]]:
            heavy[link] = state
    tops = list(range(len(links)))
    for state in order[1:]:
        if heavy[links[state]] == state:
            tops[state] = tops[links[state]]
    return tops


def squares(words: list[int]) -> dict[tuple[int, int], int]:
    """The last word of every run, by its first word and smallest period; runs have two periods or more."""
    links, lengths, prefixes = link_tree(words)
    tops = heavy_paths(links, lengths)
    colours: dict[int, list[tuple[int, int]]] = {}
    found: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        seen = -1
        while state > 0:
            length, top = lengths[state], tops[state]
            path = colours.setdefault(top, [])
            passed = []
            while path and path[-1][0] <= length:
                passed.append(path.pop())
            if path and (not passed or passed[-1][0] < length):
                passed.append((length, path[-1][1]))
            for common, before in reversed(passed):
                if before != seen and end - before <= common:
                    found[before - common + 1, end - before] = end
                seen = before
            path.append((length, end))
            state = links[top]
    return found


def covered(ids: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Stretches whose windows recur within half of the length of ``ids``; no run reaches beyond them."""
    hashes = ids[: max(0, len(ids) - window + 1)]
    with np.errstate(over="ignore"):
        for k in range(1, window):
            hashes = hashes * MULTIPLIER + ids[k : k + len(hashes)]
    ordered = np.sort(hashes)
    if not (ordered[1:] == ordered[:-1]).any():
        return []
    order = np.argsort(hashes, kind="stable")
    near = (hashes[order[1:]] == hashes[order[:-1]]) & (np.diff(order) <= len(ids) // 2)
    edges = np.zeros(len(ids) + 1, np.int64)
    starts = np.union1d(order[1:][near], order[:-1][near])
    edges[starts] += 1
    edges[starts + window] -= 1
    inside = np.concatenate(([0], np.cumsum(edges) > 0)).astype(np.int8)
    bounds = np.flatnonzero(np.diff(inside)).reshape(-1, 2)
    return [(a, b) for a, b in bounds.tolist()]


def candidates(ids: np.ndarray, min_length: int) -> Iterator[tuple[int, int]]:
    """Stretches that together hold every run.

    The part of a run before its last period is found again one period later. It has at least half of
    the run's words, so every window of that size in it recurs, and these windows cover the run.
    """
    due = [(0, len(ids), 0)]
    while due:
        start, stop, times = due.pop()
        parts = covered(ids[start:stop], (min_length + 1) // 2)
        for a, b in parts:
            if b - a >= min_length:
                if times == NARROWINGS or b - a == stop - start:
                    yield start + a, start + b
                else:
                    due.append((start + a, start + b, times + 1))


def runs_of(words: list[bytes], min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and then period."""
    if len(words) < min_length:
        return []
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.uint64, len(words))
    found = []
    for start, stop in candidates(ids, min_length):
        for (first, period), end in squares(ids[start:stop].tolist()).items():
            if end - first + 1 >= min_length:
                found.append((start + first, end - first + 1, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those of any run that follow its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [word for word, runs_here in zip(words, np.cumsum(edges).tolist()) if not runs_here]


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """All runs of every document, and its text with one period left of each.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of characters other
    than ASCII white space, compared as they are and numbered from 0. A run has at least ``min_length``
    words and two periods, and no neighbouring word continues it. Every input row, repeated ones and those
    without an id included, gives one row: ``doc_id``, ``n_words``, ``runs``, an array of (start, length,
    period) by start and then period, and ``text``, the words left, joined by single spaces. A null text
    has no words.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        n_words, runs, left = [], [], []
        for text in batch["text"]:
            words = (text.as_py() or "").encode().split()
            found = runs_of(words, min_length)
            n_words.append(len(words))
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            left.append(b" ".join(collapsed(words, found)).decode())
        return {"doc_id": batch["doc_id"], "n_words": n_words, "runs": runs, "text": left}

    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
    return map_batches(docs.select("doc_id", "text"), schema, rows)


def run_summaries(docs: DataFrame) -> DataFrame:
    """Per document the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smaller period. Without a run, its columns are null.
    """
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("smaller")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.smaller")).alias("period"),
        F.expr("1000 * longest.length DIV -longest.smaller").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def document_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs in all stored documents."""
    return run_summaries(read_table(spark, tables_dir, "documents"))
