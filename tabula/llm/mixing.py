"""Mixing documents so that every domain reaches its share of the tokens.

A naive Bayes classifier, counted from a table of labelled documents, gives each document a probability
for every domain, by the look of its text and by its words. Projected gradient descent then looks for a rate for each document, never negative,
with which the domains' expected token totals come closest to their targets. Each step is one
aggregation over the documents; a document's rate follows from its probabilities and the steps so far.
"""

from __future__ import annotations

import warnings
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.common import read_table
from tabula.session import cut_lineage

TARGETS = {"high": 0.95, "low": 0.05}
BINS = 16
MAX_STEPS = 60
TOLERANCE = 1e-4
#: A document gets a domain's probability from this many of its features at full weight; they overlap in what they say.
SOFTNESS = 0.7
#: Words are told apart by a hash of this many values.
WORD_CLASSES = 1 << 13
#: Labelled documents at most from which the words of domains are learned, chosen by a hash of their id.
FIT_ROWS = 8000
#: Documents by which a word's share in a domain is drawn towards its share in all of them.
PRIOR_DOCS = 5.0


def shape_features(text: Column) -> list[Column]:
    """Bins from 0 to ``BINS`` that describe the look of a text, finest near a share of none."""
    words = F.split(text, " ")
    size = F.greatest(F.length(text), F.lit(1))
    shares = [
        F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s.,]+", "")) / size,
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) / size,
        F.length(F.regexp_replace(text, r"[^0-9]+", "")) / size,
        F.size(F.array_distinct(words)) / F.size(words),
    ]
    bins = [F.floor(F.sqrt(share) * BINS).cast("int") for share in shares]
    return [*bins, F.least(F.floor(F.log2(size)), F.lit(BINS)).cast("int")]


def word_classes(text: Column) -> Column:
    """A number below :data:`WORD_CLASSES` for each word between white space."""
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(F.lower(w)), F.lit(WORD_CLASSES)).cast("int"))


def _teaches_words(doc_id: Column) -> Column:
    """Half of the labelled documents teach the words of domains, the others how far to trust these."""
    return F.pmod(F.xxhash64(doc_id), F.lit(2)) == 0


def word_leanings(docs: DataFrame, labels: DataFrame, domains: list[str]) -> list[list[float]]:
    """For each domain after the first, how far each class of words leans to it rather than to the first.

    Both are log ratios of the share of documents with such a word to that in all domains. Unknown words lean nowhere.
    """
    chosen = labels.filter(_teaches_words(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(FIT_ROWS)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    text = F.coalesce("text", F.lit(""))
    # The class after the last stands for the document itself.
    classes = F.array_append(F.array_distinct(word_classes(text)), F.lit(WORD_CLASSES))
    counted = known.select("domain", F.explode(classes).alias("word")).groupBy("domain", "word").count()
    counts = np.zeros((len(domains), WORD_CLASSES + 1))
    for r in counted.collect():
        counts[domains.index(r.domain), r.word] = r["count"]
    sizes, together = counts[:, -1:], counts.sum(axis=0)
    usual = np.where(together > 0, together, 1) / max(together[-1], 1)
    shares = (counts + PRIOR_DOCS * usual) / (sizes + PRIOR_DOCS)
    logs = np.where(together > 0, np.log(shares / usual), 0.0)[:, :-1]
    return (logs[1:] - logs[0]).round(4).tolist()


def word_features(classes: Column, leanings: list[list[float]]) -> list[Column]:
    """Bins from 0 to ``BINS`` of the average leaning of a text's words, finest near none."""
    bins = []
    for leaning in leanings:
        table = F.split(F.lit(",".join(map(str, leaning))), ",").cast("array<double>")
        total = F.aggregate(classes, F.lit(0.0), lambda so_far, word: so_far + F.get(table, word))
        average = total / F.greatest(F.size(classes), F.lit(1))
        bins.append(F.floor((1 + F.tanh(2 * average)) * (BINS / 2)).cast("int"))
    return bins


def _total(columns: list[Column]) -> Column:
    return reduce(Column.__add__, columns)


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """``doc_id``, ``tokens`` (words between white space) and ``posterior``, a probability per domain.

    ``labels`` needs ``doc_id`` and ``domain``. Without labels all domains are equally likely.
    """
    text = F.coalesce("text", F.lit(""))
    labels = labels.filter(F.col("domain").isin(domains)).select("doc_id", "domain")
    shapes = shape_features(text)
    features = [*shapes, *word_features(F.col("classes"), word_leanings(docs, labels, domains))]
    hashed = docs.select("doc_id", "text", word_classes(text).alias("classes"))
    looks = cut_lineage(hashed.select("doc_id", F.size("classes").cast("long").alias("tokens"), F.array(*features).alias("looks")))
    labelled = looks.join(labels, "doc_id").select("doc_id", "domain", F.posexplode("looks").alias("feature", "bin"))
    fair = (F.col("feature") < len(shapes)) | ~_teaches_words(F.col("doc_id"))
    counted = labelled.filter(fair).groupBy("domain", "feature", "bin").count()
    counts = {(r.domain, r.feature, r.bin): r["count"] for r in counted.collect()}
    seen = {(d, f): 0 for d in domains for f in range(len(features))}
    for (domain, feature, _), n in counts.items():
        seen[domain, feature] += n
    n_labelled = sum(seen[d, 0] for d in domains)

    def likelihood(domain: str) -> Column:
        prior = F.log(F.lit((seen[domain, 0] + 1.0) / (n_labelled + len(domains))))
        parts = []
        for feature in range(len(features)):
            shares = [(counts.get((domain, feature, b), 0) + 0.5) / (seen[domain, feature] + 0.5 * (BINS + 1)) for b in range(BINS + 1)]
            logs = F.array(*[F.log(F.lit(share)) for share in shares])
            parts.append(F.get(logs, F.get("looks", F.lit(feature))))
        return prior + SOFTNESS * _total(parts)

    scored = looks.select("doc_id", "tokens", F.array(*[likelihood(d) for d in domains]).alias("logs"))
    weights = F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
    scored = scored.select("doc_id", "tokens", weights.alias("weights"))
    whole = F.aggregate("weights", F.lit(0.0), lambda total, w: total + w)
    return scored.select("doc_id", "tokens", F.transform("weights", lambda w: w / whole).alias("posterior"))


def fitted_rates(rows: DataFrame, targets: list[float], max_steps: int = MAX_STEPS, tolerance: float = TOLERANCE) -> Column:
    """The rate of a row with ``tokens`` and ``posterior`` at which domain totals come closest to ``targets``.

    Starts from a rate of 1. Distances are measured by the inverse of how domains overlap in documents,
    for which a step of 1 is right: where no rate reaches 0, the first step arrives. Warns if the targets are still
    missed after ``max_steps``, as they are where a domain has no documents.
    """
    n = len(targets)
    at = [F.get("posterior", F.lit(k)) for k in range(n)]
    overlaps = rows.agg(*[F.sum(F.col("tokens") * a * b).alias(f"o{i}") for i, (a, b) in enumerate(product(at, at))]).first()
    inverse = np.linalg.pinv(np.array([value or 0.0 for value in overlaps]).reshape(n, n))

    def totals(rate: Column) -> list[float]:
        parts = [F.sum(rate * F.col("tokens") * share).alias(f"t{k}") for k, share in enumerate(at)]
        return [value or 0.0 for value in rows.agg(*parts).first()]

    steps: list[list[float]] = []
    rate = F.lit(1.0)
    while True:
        missed = np.subtract(totals(rate), targets)
        if np.abs(missed).max() <= tolerance * sum(targets):
            break
        if len(steps) == max_steps:
            warnings.warn(f"domains miss their target token totals by {missed.round(1).tolist()}", stacklevel=2)
            break
        steps.append((inverse @ missed).tolist())
        taken = F.array(*[F.array(*map(F.lit, step)) for step in steps])
        rate = F.aggregate(
            taken,
            F.lit(1.0),
            lambda r, step: F.greatest(F.lit(0.0), r - _total([F.get("posterior", F.lit(k)) * F.get(step, F.lit(k)) for k in range(n)])),
        )
    return rate


def mixed(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS, whole: str | None = "high") -> DataFrame:
    """How often each document is to be taken so that domains reach their ``targets``, which add up to 1.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The total is that of the corpus,
    or, with ``whole``, the total at which that domain is taken once; its likely documents are then
    never dropped. Returns a row per input row: ``doc_id``, ``tokens``, ``posterior`` (in the order of
    ``targets``), ``rate``, and ``copies``, the rate rounded up or down by a hash of the id, so that
    copies add up to rates. Null texts have no tokens. Repeated rows count each.
    """
    domains = list(targets)
    rows = cut_lineage(domain_posteriors(docs, labels, domains))
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    if whole is not None:
        at = F.get("posterior", F.lit(domains.index(whole)))
        total = (rows.agg(F.sum(F.col("tokens") * at)).first()[0] or 0) / targets[whole]
    rate = fitted_rates(rows, [share * total for share in targets.values()])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(F.col("rate") + chance).cast("int")
    if whole is not None:
        copies = F.when(at >= 0.5, F.greatest(copies, F.lit(1))).otherwise(copies)
    return rows.withColumn("rate", rate).withColumn("copies", copies)


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored quality labels as domains ``high`` and ``low``."""
    quality = F.col("quality").cast("int")
    return read_table(spark, tables_dir, "labels").select(
        "doc_id", F.when(quality == 1, "high").when(quality == 0, "low").alias("domain")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates at which all documents give 95% well-written text and 5% other."""
    return mixed(read_table(spark, tables_dir, "documents"), quality_labels(spark, tables_dir))


def resampled(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS, whole: str | None = "high") -> DataFrame:
    """``docs`` with each row repeated as often as :func:`mixed` says; rows without an id stay once each."""
    copies = mixed(docs, labels, targets, whole).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    repeated = rows.join(copies.filter("copies > 0").hint("shuffle_hash"), "doc_id")
    again = repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return again.select("row.*").unionByName(docs.filter(F.col("doc_id").isNull()))
