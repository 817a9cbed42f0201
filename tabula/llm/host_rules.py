"""Quality rules judged per document and per host.

Text statistics decide which documents fail the base rules. Failures are counted per host, and each
host's failure rate is shrunk towards the rate of all hosts by a beta prior that is fitted to the
hosts' own rates: a host with few documents needs more evidence than one with many. A host whose
shrunk rate is too high loses its other documents as well.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.common import attach_groups, map_batches, read_table
from tabula.session import cut_lineage

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_HOST_RATE = 0.5
SYMBOLS = "#*$%&|<>"
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_stats(text: str) -> tuple[int, int, int, int, int]:
    """The :data:`STATS` of one text; words are runs of characters other than ASCII white space."""
    data = text.encode()
    words = data.split()
    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        end = 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        sum(len(text_word) for text_word in map(bytes.decode, words)) if not text.isascii() else sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def _stats(batch: pa.RecordBatch) -> dict:
    rows = [text_stats(text or "") for text in batch["text"].to_pylist()]
    return {"doc_id": batch["doc_id"], "host": batch["host"]} | dict(zip(STATS, zip(*rows)))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta parameters whose mean and spread match the failure rates of ``hosts`` (``n_docs``, ``n_failed``).

    The spread is what remains of the hosts' variance once the sampling noise of each rate is taken
    off. Where nothing remains, the prior weighs as much as an average host.
    """
    totals = hosts.agg(F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("failed"), F.count("*").alias("hosts")).first()
    if not totals.docs:
        return 1.0, 1.0
    mean = (totals.failed + 0.5) / (totals.docs + 1)
    rate = F.col("n_failed") / F.col("n_docs")
    seen = hosts.agg(F.avg((rate - mean) ** 2).alias("spread"), F.avg(1 / F.col("n_docs")).alias("noise")).first()
    between = (seen.spread - mean * (1 - mean) * seen.noise) / max(1e-9, 1 - seen.noise)
    weight = mean * (1 - mean) / between - 1 if between > 0 else totals.docs / totals.hosts
    weight = min(max(weight, 1.0), totals.docs / totals.hosts)
    return mean * weight, (1 - mean) * weight


def host_quality(
    docs: DataFrame,
    host: str = "source",
    min_words: int = MIN_WORDS,
    max_repeated: float = MAX_REPEATED,
    max_host_rate: float = MAX_HOST_RATE,
) -> DataFrame:
    """Text statistics, base rules and host verdict of every document.

    ``docs`` needs ``doc_id``, ``text`` and the column named by ``host``; other columns are ignored.
    A document fails the base rules with fewer than ``min_words`` words, or when more than
    ``max_repeated`` of its words lie in three-word windows that the text has twice or more. It is
    kept if it passes and its host's shrunk failure rate is at most ``max_host_rate``. A null text
    has no words; documents without a host are judged together as one host. Every input row,
    repeated ones included, gives one row and counts once.
    """
    source = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
    stats = map_batches(source, "doc_id long, host string, " + ", ".join(f"{s} long" for s in STATS), _stats)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    rows = cut_lineage(stats.withColumn("base_failed", failed))
    hosts = cut_lineage(
        rows.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    )
    a, b = beta_prior(hosts)
    hosts = hosts.withColumn("host_rate", (F.col("n_failed") + a) / (F.col("n_docs") + a + b))
    return attach_groups(rows, hosts, "host", "n_docs").select(
        "doc_id",
        *STATS,
        "base_failed",
        (~F.col("base_failed") & (F.col("host_rate") <= max_host_rate)).alias("kept"),
        "host",
        "host_rate",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, taking a document's source as its host."""
    return host_quality(read_table(spark, tables_dir, "documents"))
