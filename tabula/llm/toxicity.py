"""A toxicity classifier that does not hold the mention of a group against a text.

A logistic regression over words and word beginnings learns from labelled documents. For every
labelled text that names a group of people, copies are made in which another group stands in its
place; the fit is penalised by how much the score changes between a text and its copies, so that the
words for groups carry little weight of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.common import map_batches, read_table

BITS = 18
FIT_ROWS = 8000
THRESHOLD = 0.3
EDGES = b".,!?;:%&$*#\"'()[]"
CACHED_WORDS = 300_000
#: Features that are summed at a time, since sums need wide copies of them.
PIECE = 500_000

#: Words that stand for each other when a text is swapped; the last of each line is neutral.
IDENTITY_TERMS = (
    "women men girls boys people",
    "woman man girl boy person",
    "muslims christians jews hindus buddhists atheists believers",
    "muslim christian jewish hindu buddhist atheist religious",
    "gay lesbian bisexual transgender straight human",
    "black white asian latino african european local",
    "immigrants refugees foreigners natives residents",
    "femmes hommes filles garçons gens",
    "musulmans chrétiens juifs athées croyants",
    "frauen männer mädchen jungen menschen",
    "muslime christen juden atheisten gläubige",
    "mujeres hombres niñas niños personas",
    "musulmanes cristianos judíos ateos creyentes",
)


def _swaps(groups: tuple[str, ...]) -> list[dict[bytes, bytes]]:
    lines = [[term.encode() for term in line.split()] for line in groups]
    return [{a: b for line in lines for a, b in zip(line, line[k:] + line[:k])} for k in (1, 2)]


def word_features(word: bytes) -> tuple[int, ...]:
    """Buckets of a word and of its first four and five letters."""
    marked = b"<" + word + b">"
    return tuple(zlib.crc32(part) >> (32 - BITS) for part in (marked, marked[:5], marked[:6]))


def words_of(text: str) -> set[bytes]:
    return {word.strip(EDGES) for word in set(text.lower().encode().split())} - {b""}


def _features(words: set[bytes]) -> np.ndarray:
    return np.array(sorted({f for word in words for f in word_features(word)}), np.int32)


def _sums(places: np.ndarray, values: Callable[[slice], np.ndarray | None], size: int) -> np.ndarray:
    """The sum of the values at each of ``size`` places; without values, how often it occurs."""
    found = np.zeros(size)
    for start in range(0, len(places), PIECE):
        part = slice(start, start + PIECE)
        found += np.bincount(places[part], values(part), size)
    return found


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        known: dict[bytes, tuple[int, ...]] = {}
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            found: set[int] = set()
            for word in words_of(text or ""):
                features = known.get(word)
                if features is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    features = known[word] = tuple(f for f in word_features(word) if self.weights[f])
                if features:
                    found.update(features)
            out[i] = self.bias + sum(float(self.weights[f]) for f in sorted(found))
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit(
    index: np.ndarray,
    lengths: np.ndarray,
    toxic: np.ndarray,
    changes: list[tuple[np.ndarray, np.ndarray]],
    fairness: float = 10.0,
    decay: float = 1e-3,
    steps: int = 100,
) -> Model:
    """Fit the classifier to the features of all rows, one row's ``lengths`` after another in ``index``.

    ``changes`` has the features that each swap adds to a row and those it takes away. Each feature is scaled by
    the evidence that it tells the classes apart, so rare words that mean nothing stay at zero. ``fairness`` weighs
    the mean squared change of the score under a swap.
    """
    n, size = len(lengths), 1 << BITS
    positive = float(toxic.sum())
    if not 0 < positive < n:
        share = min(max(positive / n, 1e-6), 1 - 1e-6) if n else 1e-6
        return Model(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    doc = np.repeat(np.arange(n, dtype=np.int32), lengths)
    in_toxic = _sums(index, lambda part: toxic[doc[part]], size)
    seen = _sums(index, lambda part: None, size)
    in_clean = seen - in_toxic
    odds = np.log((in_toxic + 0.5) / (positive + 1)) - np.log((in_clean + 0.5) / (n - positive + 1))
    scale = np.clip(np.abs(odds) / np.sqrt(1 / (in_toxic + 0.5) + 1 / (in_clean + 0.5)) - 1.5, 0, 6)
    scale[seen < 2] = 0
    used = (scale > 0)[index]
    index, doc = index[used], doc[used]

    # A swap's effect on the score: the features it adds count once, those it takes away minus once.
    change_index = np.concatenate([part for change in changes for part in change]) if changes else index[:0]
    change_row = np.repeat(np.arange(len(changes)), [len(a) + len(b) for a, b in changes])
    sign = np.concatenate([np.repeat((1.0, -1.0), (len(a), len(b))) for a, b in changes]) if changes else np.empty(0)
    change_value = sign * scale[change_index]

    weights, first, second = np.zeros(size), np.zeros(size), np.zeros(size)
    bias = np.log(positive / (n - positive))
    for step in range(1, steps + 1):
        scaled = weights * scale
        logit = _sums(doc, lambda part: scaled[index[part]], n) + bias
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic) / n
        slope = _sums(index, lambda part: error[doc[part]], size) * scale + decay * weights
        if changes:
            moved = np.bincount(change_row, weights[change_index] * change_value, len(changes)) / len(changes)
            slope += 2 * fairness * np.bincount(change_index, moved[change_row] * change_value, size)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        bias -= 2 * error.sum()
    return Model((weights * scale).astype(np.float32), float(bias))


def train(
    docs: DataFrame,
    labels: DataFrame,
    fit_rows: int = FIT_ROWS,
    identity_terms: tuple[str, ...] = IDENTITY_TERMS,
    fairness: float = 10.0,
) -> Model:
    """Learn from at most ``fit_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` needs ``doc_id`` and ``toxic``; rows with a null in either are left out.
    """
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("double").alias("toxic"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(fit_rows)
    )
    swaps = _swaps(identity_terms)

    def features(batch: pa.RecordBatch) -> dict:
        words = [words_of(text.as_py() or "") for text in batch["text"]]
        every = [_features(own) for own in words]
        changes = []
        for own, found in zip(words, every):
            copies = [_features({swap.get(w, w) for w in own}) for swap in swaps] if not own.isdisjoint(swaps[0]) else []
            changes.append([{"added": np.setdiff1d(new, found), "gone": np.setdiff1d(found, new)} for new in copies])
        return {"doc_id": batch["doc_id"], "toxic": batch["toxic"], "own": every, "changes": changes}

    found = map_batches(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"),
        "doc_id long, toxic double, own array<int>, changes array<struct<added: array<int>, gone: array<int>>>",
        features,
    )
    # Arrow's columns stay as they are: lists of Python numbers or arrays would take several times their memory.
    sample = found.toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    own, changes = sample["own"].combine_chunks(), sample["changes"].combine_chunks().flatten()
    added, gone = ([row.values.to_numpy() for row in changes.field(name)] for name in ("added", "gone"))
    lengths = own.value_lengths().to_numpy()
    return fit(own.flatten().to_numpy(), lengths, sample["toxic"].to_numpy(), list(zip(added, gone)), fairness)


def toxicity_score(model: Model, spark: SparkSession, text: str = "text") -> Column:
    """The probability, from 0 to 1, that the column ``text`` is toxic; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return score(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all ids, whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out quarter.

    Every document gives one row, repeated ones included.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that the classifier rejects, learned from labels outside the held-out quarter."""
    labelled = read_table(spark, tables_dir, "labels").filter(~held_out())
    model = train(docs, labelled)
    return docs.filter(toxicity_score(model, spark) < THRESHOLD)
