"""Loading the named tables of a folder with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "text_files": "file_path STRING, source STRING, encoding STRING, written_at TIMESTAMP, landed_at TIMESTAMP",
    "text_lines": "line_id BIGINT, file_path STRING, line_no BIGINT, line STRING",
    "matrix_lines": "line_id BIGINT, matrix_id STRING, line STRING",
    "product_requests": "request_id BIGINT, left_matrix STRING, right_matrix STRING, "
    "right_transposed BOOLEAN, requested_at TIMESTAMP",
    "students": "id BIGINT, name STRING, age INT",
    "staff": "staff_id BIGINT, name STRING, dept STRING, salary STRING, hired_at TIMESTAMP",
    "partial_counts": "partial_id BIGINT, corpus STRING, shard_no INT, word STRING, cnt BIGINT",
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir``, read with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
