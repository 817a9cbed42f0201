"""The append-only per-batch Parquet sink shared by the streaming jobs.

Layout: ``sink/data/batch_id=N/attempt=A`` holds the rows that one attempt wrote for micro-batch
N, and ``sink/commits/batch_id=N`` lists every attempt that finished writing. A replayed batch is
always run and written again, as a fresh attempt, because Spark only commits the state of batches
that were read. Readers take the first listed attempt of each batch, so rows of unfinished or
repeated attempts are never read, and nothing is ever deleted.

A sink that holds the changes of running totals also merges them from time to time: ``sink/merged``
is a sink of the same layout whose batch N holds all totals as of micro-batch N. Readers start from
the last one, so their work doesn't grow with the age of the stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.session import path_exists

BATCH = "batch_id"
ATTEMPT = "attempt"
COMMIT_SCHEMA = "batch_id BIGINT, attempt STRING"
#: Micro-batches after which running totals are merged.
MERGE_EVERY = 20


def commits(spark: SparkSession, sink_dir: str) -> DataFrame:
    """``(batch_id, attempt)`` of every finished attempt."""
    path = f"{sink_dir}/commits"
    if not path_exists(spark, path):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def batch_writer(
    sink_dir: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    totals: tuple[list[str], str] | None = None,
    merge_every: int = MERGE_EVERY,
):
    """A ``foreachBatch`` function appending each micro-batch to the sink; readers see one attempt of each.

    ``totals`` names the keys and the value of running totals, which are merged after every
    ``merge_every`` batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = "a" + uuid.uuid4().hex
        out = transform(batch) if transform is not None else batch
        out.write.mode("errorifexists").parquet(f"{sink_dir}/data/{BATCH}={batch_id}/{ATTEMPT}={attempt}")
        listed = spark.createDataFrame([(attempt,)], f"{ATTEMPT} STRING")
        listed.write.mode("append").parquet(f"{sink_dir}/commits/{BATCH}={batch_id}")
        if totals is not None and (batch_id + 1) % merge_every == 0:
            batch_writer(f"{sink_dir}/merged")(latest_per_key(spark, sink_dir, *totals), batch_id)

    return write


def read_batches(spark: SparkSession, sink_dir: str, after: int = -1) -> DataFrame:
    """Rows of every committed batch with a number above ``after``, with their ``batch_id``."""
    later = F.col(BATCH) > after
    data = spark.read.parquet(f"{sink_dir}/data").filter(later)
    first = commits(spark, sink_dir).filter(later).groupBy(BATCH).agg(F.min(ATTEMPT).alias(ATTEMPT))
    return data.join(first, [BATCH, ATTEMPT], "left_semi").drop(ATTEMPT)


def latest_per_key(spark: SparkSession, sink_dir: str, keys: list[str], value: str) -> DataFrame:
    """For update-mode sinks: the value of each key from the last batch that updated it."""
    merged = commits(spark, f"{sink_dir}/merged").agg(F.max(BATCH)).first()[0]
    if merged is None:
        rows = read_batches(spark, sink_dir)
    else:
        rows = read_batches(spark, f"{sink_dir}/merged", merged - 1).unionByName(read_batches(spark, sink_dir, merged))
    return rows.groupBy(*keys).agg(F.max_by(value, BATCH).alias(value))
