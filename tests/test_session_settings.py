"""Results and errors do not depend on the session's time zone or ANSI setting."""

from __future__ import annotations

import pytest
from tabula.plans import corpus, matrices
from tests.conftest import assert_same, duck


@pytest.fixture
def other_settings(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def test_hours_are_utc_hours(other_settings, sf001):
    assert_same(corpus.word_count_by_hour(other_settings, sf001), duck(sf001, corpus.WORD_COUNT_BY_HOUR_SQL))


def test_products_and_parsing_without_ansi(other_settings, sf001):
    assert_same(matrices.multiply(other_settings, sf001), duck(sf001, matrices.MULTIPLY_SQL))
    assert_same(matrices.matrix_line_check(other_settings, sf001), duck(sf001, matrices.MATRIX_LINE_CHECK_SQL))
