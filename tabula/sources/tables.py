"""Warehouse tables through the catalog, and query results from databases over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_table(df: DataFrame, name: str) -> None:
    """Expose ``df`` to SQL as the session view ``name``."""
    df.createOrReplaceTempView(name)


def query_table(spark: SparkSession, sql: str) -> DataFrame:
    """Run a SQL statement against catalog tables and views; errors propagate."""
    return spark.sql(sql)


def jdbc_range_options(
    url: str,
    table: str,
    partition_column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    fetch_size: int = 10000,
) -> dict[str, str]:
    """Options for a JDBC read split into ``num_partitions`` ranges of ``partition_column``.

    Spark turns the bounds into one WHERE clause per range; the first range also takes NULLs and
    the outer ranges are open-ended, so the bounds change the parallelism and never the rows.
    """
    options = {
        "url": url,
        "dbtable": table,
        "partitionColumn": partition_column,
        "lowerBound": str(lower),
        "upperBound": str(max(upper, lower + 1)),
        "numPartitions": str(num_partitions),
        "fetchsize": str(fetch_size),
    }
    for name, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            options[name] = value
    return options


def bounds_query(table: str, column: str) -> str:
    """The smallest and largest ``column`` of a table name, or of a parenthesised subquery with its alias."""
    return f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised, aliased subquery) from a database.

    With ``partition_column``, its minimum and maximum are fetched first and the read is split
    into ``num_partitions`` parallel ranges between them. Connection settings are always the
    caller's; connection and query errors propagate.
    """
    base = {"url": url}
    for name, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            base[name] = value
    if partition_column is None:
        return spark.read.format("jdbc").options(dbtable=table, **base).load()
    bounds_sql = bounds_query(table, partition_column)
    bounds = spark.read.format("jdbc").options(dbtable=bounds_sql, **base).load().first()
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if lo is None or hi is None:
        return spark.read.format("jdbc").options(dbtable=table, **base).load()
    options = jdbc_range_options(
        url, table, partition_column, int(lo), int(hi), num_partitions, user, password, driver
    )
    return spark.read.format("jdbc").options(**options).load()
