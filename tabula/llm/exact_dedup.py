"""Exact deduplication of documents that no group of copies, however large, can slow down.

Copies are combined three times: inside each task, among the tasks' results for one digest and
salt, and among the salts' winners. Every stage groups by the whole text next to its digest, so two
different texts never merge.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.common import attach_groups, map_batches, read_table
from tabula.session import cut_lineage

SALTS = 16


def _digests(batch: pa.RecordBatch) -> dict:
    text = pc.ascii_lower(pc.fill_null(batch["text"], ""))
    return {
        "doc_id": batch["doc_id"],
        "digest": [hashlib.sha256(t.as_buffer()).digest() for t in text],
        "text": text,
    }


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Which document stays of every group of equal texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are equal when they are
    identical after lower-casing A-Z; a null text equals an empty one. Returns one row per input
    row: ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``, ``kept``,
    ``text_sha256``. Of repeated rows with the largest id, each is marked as kept. A null id never
    wins over another; a group with null ids alone has a null ``keep_id`` and keeps its rows.
    """
    texts = map_batches(docs.select("doc_id", "text"), "doc_id long, digest binary, text string", _digests)
    rows = cut_lineage(texts.select("doc_id", "digest"))
    salted = texts.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    winners = salted.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    groups = winners.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count("*").alias("texts")
    )
    clash = F.raise_error(F.concat(F.lit("different texts share the digest "), F.hex("digest")))
    groups = cut_lineage(
        groups.select("digest", "keep_id", F.when(F.col("texts") > 1, clash.cast("long")).otherwise(F.col("group_size")).alias("group_size"))
    )
    return attach_groups(rows, groups, "digest", "group_size").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
