"""A stored word-count table kept current by merging the counts of newly landed files.

Every merge writes version N+1 into a fresh folder under ``store/versions`` from a full outer
join of version N with the new counts (existing words gain, new words are inserted, others keep
their counts) and then appends ``(batch_id, N+1, folder)`` to the batch log ``store/batches``.
Readers follow the log. A batch already in the log is not merged again; a merge that stops
before its log entry leaves a folder nothing points at, and its retry writes a new one, so no
file is ever rewritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tabula.operators.text import word_count
from tabula.plans.tables import table
from tabula.session import fresh_dir, path_exists

LOG_SCHEMA = StructType(
    [
        StructField("batch_id", StringType(), False),
        StructField("version", IntegerType(), False),
        StructField("path", StringType(), False),
    ]
)
CUTOFF = "2026-05-01 00:00:00Z"


def _log(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/batches"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def _latest(spark: SparkSession, store: str):
    return _log(spark, store).orderBy(F.col("version").desc()).first()


def current_version(spark: SparkSession, store: str) -> int | None:
    """Latest version recorded in the batch log, or None for an empty store."""
    row = _latest(spark, store)
    return None if row is None else row.version


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """``(word, cnt)`` as of the latest merged batch."""
    row = _latest(spark, store)
    if row is None:
        return spark.createDataFrame([], "word string, cnt bigint")
    return spark.read.parquet(row.path).select("word", "cnt")


def upsert_counts(spark: SparkSession, store: str, counts: DataFrame, batch_id: str) -> DataFrame:
    """Merge ``(word, cnt)`` counts into the store once per ``batch_id``; return the current table."""
    log = _log(spark, store)
    if log.filter(F.col("batch_id") == batch_id).limit(1).count():
        return current_table(spark, store)
    latest = _latest(spark, store)
    new = counts.select("word", F.col("cnt").alias("added"))
    if latest is None:
        merged, nxt = new.select("word", F.col("added").alias("cnt")), 0
    else:
        old = spark.read.parquet(latest.path).select("word", "cnt")
        merged = old.join(new, "word", "full_outer").select(
            "word", (F.coalesce("cnt", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("cnt")
        )
        nxt = latest.version + 1
    path = f"{store}/versions/{nxt:06d}-{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(batch_id, nxt, path)], LOG_SCHEMA).write.mode("append").parquet(f"{store}/batches")
    return current_table(spark, store)


def lines_landed(spark: SparkSession, tables_dir: str, before: bool) -> DataFrame:
    """Lines of files landed before (or at and after) the cutoff."""
    files = table(spark, tables_dir, "text_files")
    cut = F.col("landed_at") < F.lit(CUTOFF).cast("timestamp")
    chosen = files.filter(cut if before else ~cut).select("file_path")
    return table(spark, tables_dir, "text_lines").join(chosen, "file_path", "left_semi")


def word_count_upsert(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store counts of files landed before the cutoff, then merge those landed from it on."""
    store = store or fresh_dir(spark, "word-count-store")
    upsert_counts(spark, store, word_count(lines_landed(spark, tables_dir, True)), "landed-before-cutoff")
    return upsert_counts(spark, store, word_count(lines_landed(spark, tables_dir, False)), "landed-from-cutoff")


WORD_COUNT_UPSERT_SQL = r"""
WITH toks AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM text_lines
)
SELECT word, COUNT(*) AS cnt FROM (SELECT unnest(t) AS word FROM toks) GROUP BY word
"""
