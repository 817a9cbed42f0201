"""Running word counts over files landing in a corpus folder.

The file source picks up new files in modification-time order, optionally a bounded number per
micro-batch, and remembers every file it has read in the checkpoint, so a restarted query reads
only files it has not seen. Counts are kept in the state store and emitted in update mode: each
batch writes the new totals of the words it touched, and the sink merges them into complete totals
at intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tabula.operators.text import words
from tabula.session import qualified
from tabula.sources.text import relative_path
from tabula.streaming.sinks import batch_writer, latest_per_key

LINE_SCHEMA = StructType([StructField("value", StringType(), True)])
# Files are never ignored for being old: arrival order, not age, decides what is read.
MAX_FILE_AGE = "36500d"


def corpus_stream(spark: SparkSession, corpus_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming ``(file_path, line)`` for files arriving anywhere below ``corpus_dir``."""
    reader = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    root = qualified(spark, corpus_dir)
    return reader.text(corpus_dir).select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("value").alias("line"),
    )


def running_counts(lines: DataFrame) -> DataFrame:
    """Streaming ``(word, cnt)`` totals over everything received."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def start_word_count(
    spark: SparkSession,
    corpus_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running count; with ``available_now`` it stops once every present file is read."""
    counts = running_counts(corpus_stream(spark, corpus_dir, files_per_batch))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_writer(sink_dir, totals=(["word"], "cnt")))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """``(word, cnt)``: the running totals as of the last completed micro-batch."""
    return latest_per_key(spark, sink_dir, ["word"], "cnt")


def start_hourly_word_count(
    spark: SparkSession,
    corpus_dir: str,
    files: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    delay: str = "1 day",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Counts per (hour of file write time, word); files older than the watermark are dropped.

    Each line takes its file's ``written_at`` from the static ``files`` table (a stream-static
    join). The watermark trails the latest write time seen by ``delay``; a file written before it
    arrives too late and adds nothing, and state for hours behind it is discarded.
    """
    lines = corpus_stream(spark, corpus_dir, files_per_batch).join(
        files.select("file_path", "written_at"), "file_path", "inner"
    )
    counts = (
        words(lines, keep=("written_at",))
        .withWatermark("written_at", delay)
        .groupBy(F.window("written_at", "1 hour").alias("hour"), "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.col("hour.start").alias("hour_start"), "word", "cnt")
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_writer(sink_dir, totals=(["hour_start", "word"], "cnt")))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_hourly_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """``(hour_start, word, cnt)`` as of the last completed micro-batch."""
    return latest_per_key(spark, sink_dir, ["hour_start", "word"], "cnt")
