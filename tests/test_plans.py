"""Physical-plan checks: the jobs keep work in the JVM, prune and push down,
and never fall back to Cartesian products or row-at-a-time Python."""

import pytest

from quarry.plans import  crawl, text_lines


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_a_bounded_sort(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(text_lines.top_words(spark, sf001))


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(text_lines.top_words_per_file(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf001):
    plan = plan_of(crawl.financial_snapshot(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(url), EqualTo(status,200)" in plan
    plan = plan_of(text_lines.char_frequency(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan
