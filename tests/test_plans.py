"""Physical-plan properties that keep the queries cheap as the tables grow."""

from __future__ import annotations

from tabula.plans import corpus, matrices


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_combines_before_the_shuffle(spark, sf001):
    plan = plan_of(corpus.word_count(spark, sf001))
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(word")
    assert "ReadSchema: struct<line:string>" in plan


def test_top_words_by_source_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(corpus.top_words_by_source(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_words_takes_ordered(spark, sf001):
    plan = plan_of(corpus.top_words(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_request_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(matrices.multiply_transposed(spark, sf001))
    assert "PushedFilters: [IsNotNull(right_transposed), EqualTo(right_transposed,true)" in plan


def test_transpose_adds_no_exchange(spark, sf001):
    base = plan_of(matrices.read_matrix(spark, sf001)).count("Exchange")
    assert plan_of(matrices.transpose(spark, sf001)).count("Exchange") == base


def test_heavy_hitter_candidates_are_broadcast(spark, sf001):
    plan = plan_of(corpus.approx_top_words(spark, sf001))
    assert "BroadcastExchange" in plan and "approx_top_k_combine" in plan
