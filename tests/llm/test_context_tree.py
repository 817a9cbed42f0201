"""Scores against a context tree that is weighted by its definition, node by node."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabula.llm import context_tree as T


def log_kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)


class Tree:
    """One context tree for each decision of a byte."""

    def __init__(self, texts, depth):
        self.depth, self.counts, self.below = depth, defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, decision, bit in self.steps(text):
                for size in range(depth + 1):
                    near = context[depth - size :]
                    self.counts[near, decision][bit] += 1
                    if size:
                        self.below[near[1:], decision].add(near)
        self.known = {}

    def steps(self, text):
        padded = T.END * self.depth + text
        for i in range(self.depth, len(padded)):
            for k in range(8):
                yield padded[i - self.depth : i], (1 << k) + (padded[i] >> (8 - k)), padded[i] >> (7 - k) & 1

    def weigh(self, near, decision):
        if (near, decision) not in self.known:
            own = log_kt(*self.counts[near, decision]) if (near, decision) in self.counts else 0.0
            if len(near) < self.depth:
                longer = sum(self.weigh(n, decision)[0] for n in self.below.get((near, decision), ()))
                mixed = np.logaddexp(own, longer) - math.log(2)
                self.known[near, decision] = mixed, math.exp(own - math.log(2) - mixed)
            else:
                self.known[near, decision] = own, 1.0
        return self.known[near, decision]

    def score(self, text):
        total = 0.0
        for context, decision, bit in self.steps(text):
            chance = 0.5
            for size in range(self.depth, -1, -1):
                near = context[self.depth - size :]
                counts = self.counts.get((near, decision), [0, 0])
                share = self.weigh(near, decision)[1]
                chance = share * (counts[bit] + 0.5) / (sum(counts) + 1) + (1 - share) * chance
            total += math.log10(chance)
        return total


@pytest.mark.parametrize(("depth", "chunk", "block", "merged"), [(5, 1 << 25, 1 << 22, 64), (2, 500, 300, 2)])
def test_scores(odd_docs, odd_rows, monkeypatch, depth, chunk, block, merged):
    for name, value in (("CHUNK_BYTES", chunk), ("BLOCK", block), ("MERGED", merged)):
        monkeypatch.setattr(T, name, value)
    short = [(doc_id, text) for doc_id, text, *_ in odd_rows if len(text or "") < 400]
    docs = odd_docs.filter("text IS NULL OR length(text) < 400")
    got = T.score_texts(docs, F.col("doc_id") % 3 != 1, depth).collect()
    assert len(got) == len(short)
    taught = [T.normalised(text) for doc_id, text in short if doc_id % 3 != 1]
    tree = Tree(taught, depth)
    tokens = lambda text: [*T.normalised(text).split(), "end"]
    times = Counter(w for doc_id, text in short if doc_id % 3 != 1 for w in tokens(text))
    size = sum(times.values())
    rows = {r.doc_id: r for r in got}
    for doc_id, text in short:
        row, own = rows[doc_id], tokens(text)
        base = sum(math.log10((times[w] + 1) / (size + len(times) + 1)) for w in own)
        assert (row.learns, row.n_tokens, row.train_tokens) == (doc_id % 3 != 1, len(own), size)
        assert row.n_known == sum(times[w] > 0 for w in own)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(tree.score(T.normalised(text)), rel=1e-9)


def test_nothing_to_learn_from(spark, no_docs):
    assert T.score_texts(no_docs, F.lit(True)).collect() == []
    rows = spark.createDataFrame([(None, "a b"), (1, None), (1, None)], "doc_id long, text string")
    got = sorted((r.n_bytes, r.n_known, round(r.score / math.log10(0.5), 6)) for r in T.score_texts(rows, F.lit(None)).collect())
    assert got == [(1, 0, 8), (1, 0, 8), (4, 0, 32)]


def test_probabilities_of_all_bytes_add_up_to_one():
    rng = np.random.default_rng(1)
    seen = np.unique(rng.integers(0, 1 << 24, 300, np.uint64) % np.uint64(1 << 18))
    context = seen[7] >> np.uint64(8) << np.uint64(8)
    keys = np.union1d(seen, context + np.arange(256, dtype=np.uint64))
    counts = np.where(np.isin(keys, seen), 3, 0)
    chances, tops = T.weighted(keys, counts, 2)
    short = T.ShortContexts(*[np.concatenate(part) for part in zip(*tops)])
    chosen = keys >> np.uint64(8) == context >> np.uint64(8)
    assert (10 ** short.log10(keys, chances, 2))[chosen].sum() == pytest.approx(1)
