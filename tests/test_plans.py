"""Physical-plan checks: built-in expressions only, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from tracklake.plans import reports, views


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


NO_PYTHON = [
    reports.project_health, reports.member_performance, reports.weekly_trends, reports.task_enrich,
    reports.bug_enrich, reports.dashboard_kpis, views.list_bugs, views.innovation_score, views.bug_tfidf,
    views.log_levels, views.trend_forecast, views.apply_task_updates,
]


@pytest.mark.parametrize("plan", NO_PYTHON, ids=[p.__name__ for p in NO_PYTHON])
def test_no_python_evaluation(spark, sf_small, plan):
    text = plan_text(plan(spark, sf_small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_health_scans_only_needed_columns(spark, sf_small):
    text = plan_text(reports.project_health(spark, sf_small))
    task_scans = [line for line in text.splitlines() if "ReadSchema" in line and "start_date" in line]
    assert task_scans, text
    for line in task_scans:
        assert "description" not in line and "name" not in line


def test_throughput_filters_reach_the_scan(spark, sf_small):
    text = plan_text(reports.daily_throughput(spark, sf_small))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("finished_date" in line and "GreaterThanOrEqual" in line for line in pushed), text
    assert any("resolved_at" in line and "LessThan" in line for line in pushed), text


def test_dashboard_totals_share_scans(spark, sf_small):
    text = plan_text(reports.dashboard_kpis(spark, sf_small))
    task_scans = [line for line in text.splitlines() if line.strip().startswith("(") and "Scan parquet" in line]
    # ten scalar figures over five tables: merged subqueries scan each table once
    assert len(task_scans) <= 5, text


def test_list_page_is_a_top_k(spark, sf_small):
    text = plan_text(views.list_bugs(spark, sf_small))
    assert "TakeOrderedAndProject" in text or "Limit" in text
    assert "Window" not in text


def test_search_takes_a_backslash_as_itself(spark):
    from tracklake.operators.listing import entity_filter_search

    rows = spark.createDataFrame([(1, "C:\\temp", None), (2, "C:/temp", None)], "id long, title string, description string")
    assert [r.id for r in entity_filter_search(rows, "bugs", None, "c:\\t").collect()] == [1]


def test_list_page_reads_tasks_at_most_twice(spark, sf_small):
    text = plan_text(views.list_tasks(spark, sf_small))
    assert 1 <= text.count("/tasks.parquet") <= 2
