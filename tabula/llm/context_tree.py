"""Probabilities of texts under a byte model that weighs contexts of every length.

A byte is eight yes-or-no decisions. For each of them, and for every context of up to :data:`DEPTH`
preceding bytes, the corpus tells how often either way was taken, which gives a Krichevsky-Trofimov
estimate. Context-tree weighting mixes them: half of a context's weight goes to its own estimate and half
to the longer contexts below it, in proportion to how well each would have predicted the corpus.

Documents are gathered in chunks. A chunk sends each different piece of ``DEPTH + 1`` bytes, and each
different word, once, with its count. Counts are merged by groups of contexts, whose trees are then
weighted one group at a time; only contexts of one byte or none, a fixed number, are weighted in one place.
Each chunk gets back the probabilities of its own pieces, from which its documents are scored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.common import read_table, stored

#: Bytes of the longest context, 2 to 7.
DEPTH = 5
#: Contexts that share this many bytes, counted back from the predicted one, are weighted together.
SHARED = 2
CHUNK_BYTES = 16 << 20
#: Positions of a chunk that are looked at together.
BLOCK = 1 << 19
#: Groups of contexts; as many groups of words follow them.
SLOTS = 256
#: Chunks whose counts are merged, or answered, in one task.
MERGED = 64
END = b"\n"
FOUND = "chunk long, slot int, keys binary, counts binary, ids array<long>, learns array<boolean>, texts binary"
COUNTS = "slot int, part long, keys binary, counts binary, size long, total long"
SCORES = "doc_id long, learns boolean, n_tokens long, n_known long, n_bytes long, base_score double, score double"
LOG2 = np.log(2.0)
TABLED = 1 << 14
#: Logarithms of the gamma function of a half, or one, and what follows in steps of one.
LOG_GAMMA = {
    offset: np.cumsum(np.log(np.concatenate(([first], np.arange(TABLED - 1) + offset))))
    for offset, first in ((0.5, np.sqrt(np.pi)), (1.0, 1.0))
}


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers, bytes of equal weight together, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(data: bytes, dtype: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(dtype).ravel()


def _sorted_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_numbers(data, np.uint64), dtype=np.uint64)


def _gaps(keys: np.ndarray) -> bytes:
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def normalised(text: str | None) -> bytes:
    """The words of a text, A-Z in lower case, joined by spaces and closed by a line end."""
    return b" ".join((text or "").encode().lower().split()) + END


def blocks(texts: list[bytes], depth: int) -> Iterator[list[tuple[int, bytes]]]:
    """Texts by number, each with ``depth`` bytes before it, in blocks; a long text goes on in further parts."""
    block, size = [], 0
    for number, text in enumerate(texts):
        text = END * depth + text
        for start in range(0, len(text) - depth, BLOCK):
            block.append((number, text[start : start + BLOCK + depth]))
            size += len(block[-1][1])
            if size >= BLOCK:
                yield block
                block, size = [], 0
    if block:
        yield block


def pieces(texts: list[bytes], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of positions: each byte below its context, nearest byte first, and the number of its text."""
    for block in blocks(texts, depth):
        data = np.frombuffer(b"".join(text for _, text in block), np.uint8).astype(np.uint64)
        sizes = np.fromiter((len(text) for _, text in block), np.int64, len(block))
        keys = data[depth:].copy()
        for back in range(1, depth + 1):
            keys |= data[depth - back : -back] << np.uint64(8 * (depth + 1 - back))
        inside = np.ones(len(data), bool)
        inside[((np.cumsum(sizes) - sizes)[:, None] + np.arange(depth)).ravel()] = False
        yield keys[inside[depth:]], np.repeat(np.fromiter((number for number, _ in block), np.int64, len(block)), sizes - depth)


def words(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts: a 64-bit hash of every word and of the end, and the number of its text."""
    start, size = 0, 0
    for stop, text in enumerate(texts, 1):
        size += len(text)
        if size >= BLOCK or stop == len(texts):
            numbers = np.arange(start, stop)
            n_words = [text.count(b" ") + 1 if len(text) > 1 else 0 for text in texts[start:stop]]
            found = b"".join(texts[start:stop]).split()
            places = {word: place for place, word in enumerate(dict.fromkeys(found))}
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, places), np.uint64, len(places))
            keys = hashes[np.fromiter(map(places.__getitem__, found), np.int64, len(found))]
            ends = np.full(len(numbers), xxhash.xxh3_64_intdigest(END), np.uint64)
            yield np.concatenate((keys, ends)), np.concatenate((np.repeat(numbers, n_words), numbers))
            start, size = stop, 0


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sums of their counts."""
    everything = np.concatenate([np.empty(0, np.uint64), *keys])
    order = np.argsort(everything)
    ordered = everything[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[: len(ordered)])
    sums = np.add.reduceat(np.concatenate(counts)[order], starts) if len(starts) else np.empty(0, np.int64)
    return ordered[starts], sums


def different(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the number of times that each occurs."""
    ordered = np.sort(keys)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[: len(ordered)])
    return ordered[starts], np.diff(starts, append=len(ordered))


def counted(found: Iterator[tuple[np.ndarray, np.ndarray]], learns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys of all blocks, with their occurrences in texts to learn from."""
    keys, counts = [], []
    for block, owners in found:
        taught = learns[owners]
        for part, counts_here in ((block[taught], 1), (block[~taught], 0)):
            some, times = different(part)
            keys.append(some)
            counts.append(times * counts_here)
    return merged(keys, counts)


class Places:
    """Finds where keys stand in an array, by small tables in which most of them have a cell to themselves."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.tables: list[tuple[np.uint64, np.uint64, np.ndarray]] = []
        left, factor = np.arange(len(keys), dtype=np.int32), 0x9E3779B97F4A7C15
        with np.errstate(over="ignore"):
            while len(left):
                bits = len(left).bit_length() + 1
                multiplier, shift = np.uint64(factor), np.uint64(64 - bits)
                cells = keys[left] * multiplier >> shift
                table = np.zeros(1 << bits, np.int32)
                table[cells] = left
                self.tables.append((multiplier, shift, table))
                left, factor = left[table[cells] != left], factor * 0xD6E8FEB86659FD93 % (1 << 64)

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        """Places of ``wanted``, all of which must be among the keys."""
        out, left = np.zeros(len(wanted), np.int32), np.arange(len(wanted), dtype=np.int32)
        with np.errstate(over="ignore"):
            for multiplier, shift, table in self.tables:
                here = wanted[left]
                found = table[here * multiplier >> shift]
                out[left] = found
                left = left[self.keys[found] != here]
                if not len(left):
                    break
        return out


def slots(keys: np.ndarray, depth: int | None) -> np.ndarray:
    """The group of each key: of contexts by their nearest bytes, or of words where ``depth`` is None."""
    if depth is None:
        return SLOTS + (keys % np.uint64(SLOTS)).astype(np.int64)
    near = keys >> np.uint64(8 * (depth + 1 - SHARED))
    with np.errstate(over="ignore"):
        return ((near * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % SLOTS


def log_gamma(counts: np.ndarray, offset: float) -> np.ndarray:
    """Logarithm of the gamma function of counts plus a half or one: from a table, or by Stirling's series."""
    n = counts.astype(np.int64)
    out = LOG_GAMMA[offset][np.minimum(n, TABLED - 1)]
    if (large := n >= TABLED).any():
        x = n[large] + offset
        out[large] = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return out


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return log_gamma(zeros, 0.5) + log_gamma(ones, 0.5) - np.log(np.pi) - log_gamma(zeros + ones, 1.0)


def own_weight(estimate: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of a context's weighted probability, and the share that its own estimate has in it."""
    mixed = np.logaddexp(estimate, below) - LOG2
    return mixed, np.exp(estimate - LOG2 - mixed)


def weighted(keys: np.ndarray, counts: np.ndarray, depth: int) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Weigh the contexts of :data:`SHARED` bytes or more of one group.

    ``keys`` are different and in order, and counts of 0 are allowed. Returns the probability of each of a
    key's eight decisions, and for each decision the contexts of :data:`SHARED` bytes: the nearest byte and
    the decision as one number, their counts of zeros and ones, and their weighted probability's logarithm.
    """
    own, here, at = keys, counts.astype(np.float64), np.arange(len(keys))
    chances = np.empty((8, len(keys)))
    firsts: list[np.ndarray] = []
    mixed: list[np.ndarray] = []
    tops = []
    for level in range(depth, SHARED - 1, -1):
        if level < depth:
            shorter = (own >> np.uint64(16) << np.uint64(8)) | (own & np.uint64(255))
            own, up = np.unique(shorter, return_inverse=True)
            here, at = np.bincount(up, here, len(own)), up[at]
        for k in range(8):
            new = np.ones(len(own), bool)
            new[1:] = np.diff(own >> np.uint64(8 - k)) != 0
            node, first = np.cumsum(new) - 1, np.flatnonzero(new)
            one = (own >> np.uint64(7 - k)) & np.uint64(1) == 1
            both, ones = np.bincount(node, here, len(first)), np.bincount(node, here * one, len(first))
            zeros = both - ones
            taken = ((np.where(one, ones[node], zeros[node]) + 0.5) / (both[node] + 1))[at]
            estimate = log_estimate(zeros, ones)
            if level == depth:
                chances[k] = taken
                firsts.append(first)
                mixed.append(estimate)
            else:
                below = np.bincount(node[up[firsts[k]]], mixed[k], len(first))
                mixed[k], share = own_weight(estimate, below)
                share = share[node][at]
                chances[k] = share * taken + (1 - share) * chances[k]
                firsts[k] = first
            if level == SHARED:
                tops.append((decisions(own[first], k, SHARED), zeros, ones, mixed[k]))
    return chances, tops


def decisions(keys: np.ndarray, k: int, depth: int) -> np.ndarray:
    """The nearest byte of each context, and which decision of a byte its bits before number ``k`` lead to."""
    nearest = (keys >> np.uint64(8 * depth)).astype(np.int64)
    return nearest * 256 + (1 << k) + ((keys & np.uint64(255)) >> np.uint64(8 - k)).astype(np.int64)


class ShortContexts:
    """Contexts of one byte or none: 65,536 numbers of each kind, whatever the corpus."""

    def __init__(self, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray):
        size = 256 * 256
        self.zeros, self.ones = np.bincount(node, zeros, size), np.bincount(node, ones, size)
        mixed, self.share = own_weight(log_estimate(self.zeros, self.ones), np.bincount(node, below, size))
        self.all_zeros, self.all_ones = (part.reshape(256, 256).sum(axis=0) for part in (self.zeros, self.ones))
        _, self.all_share = own_weight(log_estimate(self.all_zeros, self.all_ones), mixed.reshape(256, 256).sum(axis=0))

    def log10(self, keys: np.ndarray, chances: np.ndarray, depth: int) -> np.ndarray:
        """Logarithm of each byte's probability, from that of its decisions in longer contexts."""
        total = np.zeros(len(keys))
        for k in range(8):
            one = (keys >> np.uint64(7 - k)) & np.uint64(1) == 1
            chance, node = chances[k], decisions(keys, k, depth)
            for zeros, ones, share, at in (
                (self.zeros, self.ones, self.share, node),
                (self.all_zeros, self.all_ones, self.all_share, node % 256),
            ):
                taken = (np.where(one, ones[at], zeros[at]) + 0.5) / (zeros[at] + ones[at] + 1)
                chance = share[at] * taken + (1 - share[at]) * chance
            total += np.log10(chance)
        return total


def chunked(docs: DataFrame, depth: int) -> DataFrame:
    """A row for each chunk with its texts, and rows with the counts of its pieces and words by slot."""

    def rows(ids: list, learns: list, texts: list[bytes]) -> pa.RecordBatch:
        chunk, data = uuid.uuid4().int >> 66, b"".join(texts)
        packed = len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)
        out = [(chunk, -1, None, None, ids, learns, packed)]
        for blocks, kind in ((pieces(texts, depth), depth), (words(texts), None)):
            keys, counts = counted(blocks, np.array(learns, bool))
            for slot, part in by_slot(keys, kind):
                out.append((chunk, slot, _gaps(keys[part]), _planes(counts[part]), None, None, None))
        types = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary())
        names = ("chunk", "slot", "keys", "counts", "ids", "learns", "texts")
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, learns, texts, size = [], [], [], 0
        for batch in batches:
            for doc_id, learn, text in zip(batch["doc_id"].to_pylist(), batch["learns"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                learns.append(learn)
                texts.append(normalised(text.as_py()))
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    yield rows(ids, learns, texts)
                    ids, learns, texts, size = [], [], [], 0
                    pa.default_memory_pool().release_unused()
        if texts:
            yield rows(ids, learns, texts)

    return docs.mapInArrow(run, FOUND)


def by_slot(keys: np.ndarray, depth: int | None) -> Iterator[tuple[int, np.ndarray]]:
    own = slots(keys, depth)
    order = np.argsort(own, kind="stable")
    found, starts = np.unique(own[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]) if len(found) else [])


def corpus_counts(found: DataFrame, parts: int) -> DataFrame:
    """Counts of the whole corpus in a row for each slot, merged from :data:`MERGED` rows at a time."""

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = merged(
            [_sorted_keys(k) for k in table["keys"].to_pylist()], [_numbers(c, np.int64) for c in table["counts"].to_pylist()]
        )
        keys, counts = keys[counts > 0], counts[counts > 0]
        row = {"slot": table["slot"][:1], "part": table["part"][:1], "keys": [_gaps(keys)], "counts": [_planes(counts)]}
        schema = pa.schema(
            [("slot", pa.int32()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()), ("size", pa.int64()), ("total", pa.int64())]
        )
        return pa.table(row | {"size": [len(keys)], "total": [int(counts.sum())]}, schema)

    counts = found.select("slot", F.col("chunk").alias("part"), "keys", "counts")
    while True:
        counts = counts.withColumn("part", F.col("part") % parts).groupBy("slot", "part").applyInArrow(merge, COUNTS)
        if parts == 1:
            return counts.drop("part")
        parts = -(-parts // MERGED)


def short_contexts(counts: DataFrame, depth: int) -> ShortContexts:
    """Weigh the shortest contexts, from what each slot says about those of :data:`SHARED` bytes."""

    def summary(table: pa.Table) -> pa.Table:
        keys, times = _sorted_keys(table["keys"][0].as_py()), _numbers(table["counts"][0].as_py(), np.int64)
        columns = [np.concatenate(part) for part in zip(*weighted(keys, times, depth)[1])]
        return pa.table(dict(zip(("node", "zeros", "ones", "below"), columns)))

    tops = counts.filter((F.col("slot") < SLOTS) & (F.col("size") > 0)).groupBy("slot")
    sums = tops.applyInArrow(summary, "node long, zeros double, ones double, below double").groupBy("node")
    table = sums.agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow()
    return ShortContexts(*[table[c].to_numpy() for c in ("node", "zeros", "ones", "below")])


def score_texts(docs: DataFrame, learns: Column, depth: int = DEPTH) -> DataFrame:
    """The probability of every text under a model of those texts for which ``learns`` is true.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored but for ``learns``, where null means
    no. A text is its words, runs of characters other than ASCII white space with A-Z in lower case, and an
    end after them, which counts as a token. A null text has no words. Every input row, repeated ones and
    those without an id included, gives one row: ``doc_id``, ``learns``, ``n_tokens``, ``n_known`` (tokens
    that texts learnt from have), ``n_bytes``, ``base_score`` and ``score``, decimal logarithms of the text's
    probability by the frequencies of its words, one added to each, and by the weighted contexts, and
    ``train_tokens``, the number of tokens learnt from. Words are told apart by 64-bit hashes.
    """
    rows = docs.select("doc_id", F.coalesce(learns, F.lit(False)).alias("learns"), "text")
    found = stored(chunked(rows, depth), "text-chunks")
    chunks, keys = found.filter("slot < 0"), found.filter("slot >= 0").select("chunk", "slot", "keys", "counts")
    parts = max(1, -(-chunks.count() // MERGED))
    counts = stored(corpus_counts(keys, parts), "text-counts")
    known = counts.filter(F.col("slot") >= SLOTS).agg(F.sum("total").alias("tokens"), F.sum("size").alias("words")).first()
    n_tokens, n_words = known.tokens or 0, known.words or 0
    short = short_contexts(counts, depth)

    def answer(asked: pa.Table, corpus: pa.Table) -> pa.Table:
        wanted = [_sorted_keys(k) for k in asked["keys"].to_pylist()]
        own = [_sorted_keys(k) for k in corpus["keys"].to_pylist()]
        times = [_numbers(c, np.int64) for c in corpus["counts"].to_pylist()]
        union, here = merged(own + wanted, times + [np.zeros(len(w), np.int64) for w in wanted])
        if len(wanted) and asked["slot"][0].as_py() < SLOTS:
            values = short.log10(union, weighted(union, here, depth)[0], depth)
        else:
            values = here.astype(np.float64)
        answers = [_planes(values[np.searchsorted(union, w)]) for w in wanted]
        return pa.table({"chunk": asked["chunk"], "slot": asked["slot"], "keys": asked["keys"], "answers": pa.array(answers, pa.binary())})

    part = F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part")
    answers = (
        keys.select("chunk", "slot", "keys", (F.col("chunk") % parts).alias("part"))
        .groupBy("slot", "part")
        .cogroup(counts.select("slot", part, "keys", "counts").groupBy("slot", "part"))
        .applyInArrow(answer, "chunk long, slot int, keys binary, answers binary")
    )

    def score(chunk: pa.Table, answered: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        packed, ids, learnt = chunk["texts"][0].as_py(), chunk["ids"][0].values, chunk["learns"][0].values
        data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
        texts = data.splitlines(keepends=True)
        out = {"doc_id": ids, "learns": learnt, "n_bytes": np.fromiter(map(len, texts), np.int64, len(texts))}
        is_word = np.array(answered["slot"]) >= SLOTS
        for found, kind in ((pieces(texts, depth), depth), (words(texts), None)):
            own_rows = answered.filter(pa.array(is_word == (kind is None)))
            places = Places(np.concatenate([_sorted_keys(k) for k in own_rows["keys"].to_pylist()]))
            values = np.concatenate([_numbers(a, np.float64) for a in own_rows["answers"].to_pylist()])
            sums = np.zeros((3, len(texts)))
            for block, owners in found:
                own = values[places(block)]
                if kind is None:
                    sums[0] += np.bincount(owners, minlength=len(texts))
                    sums[1] += np.bincount(owners, own > 0, len(texts))
                    own = np.log10((own + 1) / (n_tokens + n_words + 1))
                sums[2] += np.bincount(owners, own, len(texts))
            if kind is None:
                out |= {"n_tokens": sums[0].astype(np.int64), "n_known": sums[1].astype(np.int64), "base_score": sums[2]}
            else:
                out["score"] = sums[2]
        names = [column.split()[0] for column in SCORES.split(", ")]
        return pa.table({name: out[name] for name in names})

    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, SCORES)
    return scored.withColumn("train_tokens", F.lit(n_tokens).cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, learning from all but about a seventh, which a checksum of their id holds out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    bits = -F.col("score") * F.lit(float(np.log2(10))) / F.col("n_bytes")
    return found.select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", bits.alias("bits_per_byte")
    )
