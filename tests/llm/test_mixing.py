"""Domain posteriors on held-out rows, and token totals against their targets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tabula.llm import mixing


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choice("river stone cloud green walk home quiet".split()) + rng.choice("abcdefgh") for _ in range(80))
    rows = [(i, plain().upper() + "!" * 50 if i % 3 == 0 else plain(), "low" if i % 3 == 0 else "high") for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, domain string")


@pytest.mark.parametrize(("targets", "whole"), [({"high": 0.9, "low": 0.1}, "high"), ({"low": 0.7, "high": 0.3}, None)])
def test_totals_meet_targets(labelled, targets, whole):
    labels = labelled.filter("doc_id < 300").select("doc_id", "domain")
    got = mixing.mixed(labelled, labels, targets, whole).join(labelled.drop("text"), "doc_id")
    right = F.get("posterior", F.when(F.col("domain") == list(targets)[0], 0).otherwise(1)) > 0.9
    assert got.filter("doc_id >= 300").agg(F.avg(right.cast("int"))).first()[0] > 0.97
    shares = [F.sum(F.col("rate") * F.col("tokens") * F.get("posterior", F.lit(k))) for k in (0, 1)]
    totals = got.agg(*shares, F.min("rate"), F.sum("copies"), F.sum("rate")).first()
    assert abs(totals[0] / (totals[0] + totals[1]) - targets[list(targets)[0]]) < 1e-3
    assert totals[2] >= 0 and abs(totals[3] / totals[4] - 1) < 0.1
    if whole:
        assert got.filter("domain = 'high' AND copies = 0").count() == 0


def test_domains_that_differ_only_in_words(spark):
    rng = random.Random(2)
    shared = [f"{a}{b}" for a in "bdfgk" for b in ("ona", "ilu", "era", "omi")]
    topics = {"sea": "wave sail reef tide crab".split(), "law": "writ oath jury plea deed".split(), "sky": "moon star dusk haze gale".split()}
    names = list(topics)
    rows = [(i, " ".join(rng.choices(shared + topics[names[i % 3]], k=60)), names[i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    for domains in (names[:2], names):
        own = docs.filter(F.col("domain").isin(domains))
        got = mixing.domain_posteriors(own.drop("domain"), own.filter("doc_id < 450").select("doc_id", "domain"), domains)
        held_out = got.filter("doc_id >= 450").collect()
        right = [domains[max(range(len(domains)), key=r.posterior.__getitem__)] == names[r.doc_id % 3] for r in held_out]
        assert sum(right) > 0.9 * len(right)


def test_missed_targets_are_told(labelled):
    with pytest.warns(UserWarning, match="miss their target"):
        mixing.mixed(labelled, labelled.filter("domain = 'high'").select("doc_id", "domain"), {"high": 0.5, "none": 0.5}, None).count()


def test_columns_of_any_name_stay(labelled):
    docs = labelled.limit(40).withColumn("copies", F.lit(3)).withColumn("row", F.lit("x")).withColumn("a.b", F.lit(1))
    got = mixing.resampled(docs, labelled.select("doc_id", "domain"))
    assert got.columns == docs.columns and {(r.copies, r.row) for r in got.collect()} == {(3, "x")}


def test_odd_rows(labelled, odd_docs, odd_rows, no_docs):
    labels = labelled.select("doc_id", "domain")
    assert mixing.mixed(odd_docs, labels).count() == len(odd_rows)
    nothing_known = mixing.mixed(odd_docs, labels.limit(0)).select("posterior").distinct().collect()
    assert [r.posterior for r in nothing_known] == [[0.5, 0.5]]
    assert mixing.mixed(no_docs, labels).collect() == [] == mixing.resampled(no_docs, labels).collect()
    again = mixing.resampled(odd_docs, labels, {"high": 0.2, "low": 0.8}, None)
    assert again.columns == odd_docs.columns
    wanted = mixing.mixed(odd_docs, labels, {"high": 0.2, "low": 0.8}, None).agg(F.sum("copies")).first()[0]
    assert again.count() == wanted > 0


def test_rows_without_an_id_stay(spark, labelled):
    docs = labelled.select("doc_id", "text").limit(50).unionByName(spark.createDataFrame([(None, "a"), (None, "b")], "doc_id long, text string"))
    got = mixing.resampled(docs, labelled.select("doc_id", "domain")).filter("doc_id IS NULL").collect()
    assert sorted(r.text for r in got) == ["a", "b"]
