"""Shared fixtures: one local Spark session, the test-table folders, and a DuckDB comparer."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["text_files", "text_lines", "matrix_lines", "product_requests", "students", "staff", "partial_counts", "orders", "lineitem"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tabula-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tabula-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


class Result:
    """Rows and column names of a DuckDB statement, as plain Python values."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)


def duck(tables_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(rows) -> list[tuple]:
    return sorted(
        (tuple(_norm(v) for v in row) for row in rows),
        key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r),
    )


def assert_same(spark_df, expected: Result) -> None:
    assert spark_df.columns == expected.columns, (spark_df.columns, expected.columns)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    assert rows_of(got) == rows_of(expected.rows)
