"""Warehouse and salary queries against DuckDB statements, and the functions on edge inputs."""

from __future__ import annotations

import pytest
from tabula.functions.sql import register_functions


GRADES = [
    ("-5", "Grade A"), ("0", "Grade A"), ("999.99", "Grade A"), (" 800 ", "Grade A"), ("-Infinity", "Grade A"),
    ("\t12\n", "Grade A"), ("1000", "Grade B"), ("2999.99", "Grade B"), ("1e3", "Grade B"), ("1.5E3", "Grade B"),
    ("3000", "Grade C"), ("Infinity", "Grade C"), ("+Infinity", "Grade C"), ("NaN", "Grade C"), (None, None),
]


def test_registration_is_repeatable(spark):
    register_functions(spark)
    register_functions(spark)
    assert spark.sql("SELECT concat_stars('a', 'b')").first()[0] == "a****b"
