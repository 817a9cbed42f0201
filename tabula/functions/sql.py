"""SQL registration of the scalar functions, as SQL-bodied temporary functions.

SQL-bodied functions are inlined by the analyzer, so queries that call them run as ordinary
JVM expressions inside whole-stage code generation - no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tabula.functions.salary import (
    EDGE_CONTROL_PATTERN,
    GRADE_A_BELOW,
    GRADE_B_BELOW,
    GRADES,
    NUMBER_PATTERN,
    STARS,
)

_STRIPPED = f"regexp_replace(s, r'{EDGE_CONTROL_PATTERN}', '')"

FUNCTION_DEFINITIONS = {
    "concat_stars": (
        "(x STRING, y STRING) RETURNS STRING "
        f"RETURN concat(x, '{STARS}', y)"
    ),
    "is_salary_number": (
        "(s STRING) RETURNS BOOLEAN "
        f"RETURN {_STRIPPED} RLIKE r'{NUMBER_PATTERN}'"
    ),
    "salary_grade": (
        "(s STRING) RETURNS STRING RETURN CASE "
        "WHEN s IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN NOT ({_STRIPPED} RLIKE r'{NUMBER_PATTERN}') "
        "THEN raise_error(concat('salary is not a number: ', s)) "
        f"WHEN CAST({_STRIPPED} AS DOUBLE) < {GRADE_A_BELOW} THEN '{GRADES[0]}' "
        f"WHEN CAST({_STRIPPED} AS DOUBLE) < {GRADE_B_BELOW} THEN '{GRADES[1]}' "
        f"ELSE '{GRADES[2]}' END"
    ),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Register ``concat_stars``, ``salary_grade`` and ``is_salary_number`` for SQL.

    Uses ``CREATE OR REPLACE``, so registering again in the same session succeeds.
    Returns the registered names.
    """
    for name, body in FUNCTION_DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(FUNCTION_DEFINITIONS)
