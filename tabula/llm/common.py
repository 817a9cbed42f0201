"""Helpers that several operators of this package share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.session import fresh_dir

#: A group counts as large when it holds more than one row in this many, so fewer groups than this are large.
LARGE_GROUPS = 1000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which tells Spark its true size."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` and its row count in ``size``.

    Large groups, fewer than :data:`LARGE_GROUPS` by definition, are broadcast, so their rows stay
    where they are; all others are shuffled by key. ``rows`` is read twice and should be stored.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * LARGE_GROUPS > total
    hot = F.broadcast(groups.filter(large))
    rest = rows.join(F.broadcast(groups.filter(large).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(groups.filter(~large), key))


def map_batches(df: DataFrame, schema: str, rows: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Apply ``rows`` to every Arrow batch of ``df``; it returns the columns of ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = rows(batch)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], type=f.type) for f in target], schema=target
                )

    return df.mapInArrow(run, schema)
