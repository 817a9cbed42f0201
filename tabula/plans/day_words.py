"""Distinct words between any two days, from stored daily summaries that new files only add to.

A run reads the lines of files that the store hasn't taken yet, and adds a sketch of the words of each day they
were written on. It then lists its files in ``store/files``, which makes its sketches count; those of a run that
stopped before are never read, and its files are taken by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.operators.text import DISTINCT_LG_K, merge_bucket, words
from tabula.plans.tables import table
from tabula.plans.upsert import CUTOFF
from tabula.session import cut_lineage, fresh_dir, path_exists

FILES = "file_path string, run string"
DAYS = "run string, day date, sketch binary"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def take_files(spark: SparkSession, store: str, files: DataFrame, lines: DataFrame) -> None:
    """Add the words of those ``files`` (``file_path``, ``written_at``) that ``store`` lacks, by UTC day of writing."""
    taken = _stored(spark, f"{store}/files", FILES)
    new = cut_lineage(files.join(taken, "file_path", "left_anti").select("file_path", "written_at"))
    run = F.lit(uuid.uuid4().hex).alias("run")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("written_at") / 86400).cast("int")).alias("day")
    found = words(lines.join(new, "file_path"), keep=("written_at",)).select(day, "word")
    parts = found.groupBy("day", merge_bucket(found).alias("part")).agg(F.hll_sketch_agg("word", DISTINCT_LG_K).alias("sketch"))
    days = parts.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    days.select(run, "day", "sketch").write.mode("append").parquet(f"{store}/days")
    new.select("file_path", run).write.mode("append").parquet(f"{store}/files")


def distinct_between(spark: SparkSession, store: str) -> DataFrame:
    """``(first_day, last_day, approx_words)`` for every pair of days with words, from the stored sketches alone.

    The sketch of a range is that of the range one day shorter with its last day added.
    """
    runs = _stored(spark, f"{store}/files", FILES).select("run").distinct()
    kept = _stored(spark, f"{store}/days", DAYS).join(runs, "run", "left_semi")
    days = cut_lineage(kept.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch")))
    earliest = days.agg(F.min("day")).first()[0]
    firsts = F.explode(F.sequence(F.lit(earliest).cast("date"), F.col("day"))).alias("first_day")
    ranges = days.select("day", firsts, "sketch").join(days.select(F.col("day").alias("first_day")), "first_day", "left_semi")
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    union = F.hll_union_agg("sketch").over(so_far)
    return ranges.select("first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate(union).cast("double").alias("approx_words"))


def distinct_words_between_days(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Take the files that landed before a cutoff, then all others, and answer every range of days."""
    store = store or fresh_dir(spark, "day-words")
    files, lines = table(spark, tables_dir, "text_files"), table(spark, tables_dir, "text_lines")
    take_files(spark, store, files.filter(F.col("landed_at") < F.lit(CUTOFF).cast("timestamp")), lines)
    take_files(spark, store, files, lines)
    return distinct_between(spark, store)
