"""Preparation of a training corpus: from the stored documents to packed sequences.

Each stage takes the documents that the one before kept and decides on all of them:

* toxicity: documents that the classifier rejects go
* lines: runs of lines that an earlier document has are deleted; a document left with nothing goes
* near copies: one document of each group stays
* mixing: documents are dropped or repeated until 95% of the words are well written
* packing: what is left fills sequences of 1024 tokens

Documents need the columns ``doc_id``, ``text`` and ``n_chars``; others are carried along. Null and empty texts
and tables without rows pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm import line_dedup, mixing, packing, shingle_join, toxicity
from tabula.llm.common import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.without_toxic(spark, docs, sf_dir)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    left = line_dedup.without_repeated_lines(docs).filter((F.size("deleted") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return shingle_join.one_of_each_group(docs)


def mix_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.resampled(docs, mixing.quality_labels(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, packing.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_quality),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
