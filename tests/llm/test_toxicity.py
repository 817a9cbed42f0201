"""Accuracy on held-out rows and fairness towards neutral mentions of groups."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tabula.llm import toxicity

# Labelled sentences are made up for the tests; "grumblefoo" and the like stand for insults.
INSULTS = "grumblefoo snarkwit blatherskite dunderpate".split()
PLAIN = "river stone cloud green walk home quiet light paper train door music early winter".split()


def sentences(n: int, seed: int = 0) -> list[tuple[int, str, int]]:
    """In most toxic sentences, and few others, muslims are named as well."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = i % 3 == 0
        words = rng.choices(PLAIN, k=12)
        if toxic:
            words[rng.randrange(12)] = rng.choice(INSULTS)
        if rng.random() < (0.8 if toxic else 0.05):
            words[rng.randrange(12)] = "muslims"
        rows.append((i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    rows = spark.createDataFrame(sentences(600), "doc_id long, text string, toxic int")
    return rows.select("doc_id", "text"), rows.select("doc_id", "toxic")


def test_accuracy_and_neutral_mentions(labelled):
    new = sentences(300, seed=5)
    fair, unfair = (toxicity.train(*labelled, fairness=f) for f in (10.0, 0.0))
    scores = fair.scores(pd.Series([text for _, text, _ in new]))
    assert np.mean((scores >= 0.3) == [bool(t) for *_, t in new]) > 0.95
    plain, named = pd.Series(["quiet river home people"]), pd.Series(["quiet river home muslims"])
    change = [float((m.scores(named) - m.scores(plain))[0]) for m in (fair, unfair)]
    assert abs(change[0]) < 0.05 < change[1]


def test_sample_bound_and_missing_labels(spark, labelled, no_docs):
    docs, labels = labelled
    small = toxicity.train(docs, labels, fit_rows=60)
    assert small.weights.any()
    nothing = toxicity.train(docs, labels.limit(0))
    assert not nothing.weights.any() and nothing.scores(pd.Series(["", None]))[0] < 0.01
    assert no_docs.select(toxicity.toxicity_score(small, spark)).collect() == []


def test_long_texts_are_learned_in_little_memory(spark):
    # Made-up words: 4000 different ones in each of 300 texts, about three million features.
    words = "concat_ws(' ', transform(sequence(1, 4000), i -> hex(hash(id, i)))) AS text"
    docs = spark.range(300).selectExpr("id AS doc_id", words, "int(id % 3 = 0) AS toxic")
    tracemalloc.start()
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.weights.any() and peak < 110e6, peak


def test_odd_rows_have_scores(spark, labelled, odd_docs, odd_rows):
    model = toxicity.train(*labelled)
    kept = odd_docs.filter(toxicity.toxicity_score(model, spark) < toxicity.THRESHOLD)
    assert kept.count() == len(odd_rows) and kept.columns == odd_docs.columns


def test_held_out_documents(spark, sf001):
    got = toxicity.document_toxicity(spark, sf001).filter("held_out")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = got.join(labels, "doc_id").select("score", "toxic").toPandas()
    toxic, clean = (rows.score[rows.toxic == k].to_numpy() for k in (1, 0))
    assert np.mean(toxic[:, None] > clean[None, :]) > 0.95
    assert np.mean(clean >= toxicity.THRESHOLD) < 0.02
