"""Product requests answered as they stream in, against a static table of matrix cells.

Each micro-batch of requests is multiplied with the same plan as the batch job. It reads only the
folders of stored cells that hold a matrix it asks for. The file source
records read request files in the checkpoint, and readers take one attempt of each batch, so after a
restart no request counts as answered twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabula.operators.matrix import answer_requests, requested
from tabula.plans.tables import SCHEMAS
from tabula.streaming.sinks import batch_writer, read_batches


#: Folders over which stored cells are dealt by matrix.
PARTS = 64


def _part(matrix_id: str) -> Column:
    return F.pmod(F.xxhash64(matrix_id), F.lit(PARTS)).cast("int")


def store_cells(cells: DataFrame, cells_dir: str) -> DataFrame:
    """Write matrix cells to the new folder ``cells_dir``, dealt by matrix, for :func:`start_request_stream`.

    Folders with more cells than others are written by several tasks.
    """
    dealt = cells.withColumn("part", _part("matrix_id"))
    dealt.hint("rebalance", "part").write.partitionBy("part").parquet(cells_dir)
    return cells.sparkSession.read.schema(dealt.schema).parquet(cells_dir)


def cells_to_read(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells of the matrices that ``requests`` name, read from their folders alone."""
    asked = requests.select(F.explode(F.array("left_matrix", "right_matrix")).alias("matrix_id"))
    parts = [row.part for row in asked.select(_part("matrix_id").alias("part")).distinct().collect()]
    return requested(cells.filter(F.col("part").isin(parts)), requests).drop("part")


def start_request_stream(
    spark: SparkSession,
    requests_dir: str,
    cells: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Answer request files arriving in ``requests_dir`` with dense products over ``cells`` of :func:`store_cells`."""
    requests = (
        spark.readStream.schema(SCHEMAS["product_requests"])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(requests_dir)
    )
    return (
        requests.writeStream.foreachBatch(batch_writer(sink_dir, lambda b: answer_requests(b, cells_to_read(b, cells))))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def answered_cells(spark: SparkSession, sink_dir: str) -> DataFrame:
    """``(request_id, row_id, col_id, value)`` of every request answered so far."""
    return read_batches(spark, sink_dir).select("request_id", "row_id", "col_id", "value")
