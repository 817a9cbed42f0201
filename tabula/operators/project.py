"""Rendering rows as delimited text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def project_delimited(df: DataFrame, cols: list[str], sep: str = "\t") -> DataFrame:
    """``line``: the chosen columns joined by ``sep``, other columns dropped.

    Numbers are written in base 10 with NULL as ``0``; other values as stored with NULL as the
    four letters ``null``. Nothing is trimmed, quoted or escaped.
    """
    parts = []
    for c in cols:
        missing = "0" if isinstance(df.schema[c].dataType, NumericType) else "null"
        parts.append(F.coalesce(F.col(c).cast("string"), F.lit(missing)))
    pieces = [parts[0]]
    for p in parts[1:]:
        pieces += [F.lit(sep), p]
    return df.select(F.concat(*pieces).alias("line"))
