"""Packing against the tokenizer's own library, and against the best packing of small cases."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest

from tabula.llm import packing


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    @lru_cache(None)
    def best(left: tuple[int, ...], room: int) -> int:
        if not left:
            return 0
        options = [best(left[:i] + left[i + 1 :], room - x) for i, x in enumerate(left) if x <= room]
        return min([*options, 1 + best(left[1:], capacity - left[0])])

    return best(tuple(sorted(lengths, reverse=True)), 0)


def test_dominant_sets_never_cost_a_sequence():
    rng = random.Random(3)
    for _ in range(150):
        lengths = tuple(rng.randint(1, 20) for _ in range(rng.randint(1, 8)))
        left = packing._Lengths({x: lengths.count(x) for x in set(lengths)})
        fixed = packing.fix_dominant(left, 20)
        rest = tuple(x for x, n in left.counts.items() for _ in range(n))
        assert sum(n for _, n in fixed) + fewest(rest, 20) == fewest(lengths, 20)


@pytest.mark.parametrize("capacity", [7, 64, 1024])
def test_slots_hold_every_piece_once(capacity):
    rng = random.Random(capacity)
    counts = {x: rng.choice((1, 2, 50, 10**9)) for x in rng.sample(range(1, capacity + 1), min(capacity, 300))}
    slots = packing.sequence_slots(counts, capacity)
    ends = defaultdict(list)
    for (length, first, sequence, offset), following in zip(slots, [*slots[1:], [0, 0, 0, 0]]):
        times = (following[1] if following[0] == length else counts[length]) - first
        assert times > 0
        ends[sequence, times].append((offset, length))
    total = 0
    for (_, times), parts in ends.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
        total += times
    least = sum(k * n for k, n in counts.items()) / capacity
    assert total <= 1.1 * least + 2 or capacity == 7


def test_pack_documents(odd_docs, odd_rows, no_docs):
    from tokenizers import Tokenizer

    path = packing.default_vocabulary()
    encode = Tokenizer.from_file(path)
    ids = {i: [*encode.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in odd_rows}
    got = packing.pack(odd_docs, path, 256).collect()
    whole, sequences = defaultdict(int), defaultdict(list)
    for r in got:
        assert r.ids == ids[r.doc_id][r.start : r.start + r.length] and len(r.ids) == r.length
        assert r.length == 256 or r.piece == 0
        whole[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    times = {i: sum(row[0] == i for row in odd_rows) for i in ids}
    assert whole == {i: len(x) * times[i] for i, x in ids.items()}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    over_half = sum(r.length > 128 for r in got)
    assert len(sequences) <= max(over_half, -(-sum(whole.values()) // 256)) + 1
    assert packing.pack(no_docs, path).collect() == []
    assert os.path.basename(path) == "byte_bpe_50k.json"


def test_checksums_are_those_of_the_ids(spark, sf0001):
    path = packing.default_vocabulary()
    packed = packing.pack(spark.read.parquet(f"{sf0001}/documents.parquet"), path).collect()
    sums = {(r.doc_id, r.piece): zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in packed}
    got = packing.packed_documents(spark, sf0001).collect()
    assert {(r.doc_id, r.piece): r.ids_crc32 for r in got} == sums and len(got) == len(packed)


def test_added_tokens_and_long_white_space():
    from tokenizers import Tokenizer

    path = packing.default_vocabulary()
    ours, theirs = packing.encoder(packing.vocabulary(path)), Tokenizer.from_file(path)
    for text in ("one<|endoftext|> two", "a" + " " * 1_200_000 + "b", "\n" * 99_999 + "c", "plain text"):
        assert ours(text).tolist() == theirs.encode(text, add_special_tokens=False).ids
    assert 50256 in ours("one<|endoftext|> two")
