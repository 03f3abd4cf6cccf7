"""Hand-computed cases for each formula, band edge and null rule, on tiny built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tracklake import schemas
from tracklake.operators import health, listing, reports, trends

T0 = dt.datetime(2024, 1, 10, 12, 0, 0)


def _rows(spark, schema, rows):
    full = [{f.name: None for f in schema.fields} | r for r in rows]
    return spark.createDataFrame(full, schema)


def _project_case(spark, n_tasks, n_done, n_overdue, n_bugs, n_resolved, pid=1):
    tasks, bugs = [], []
    for i in range(n_tasks):
        done = i < n_done
        started = (not done) and (i - n_done) < n_overdue
        tasks.append({
            "id": pid * 1000 + i, "name": "t", "project_id": pid,
            "status": " Done " if done else "doing",
            "start_date": dt.date(2024, 1, 1) if started else None,
        })
    for i in range(n_bugs):
        bugs.append({"id": pid * 1000 + i, "title": "b", "project_id": pid,
                     "status": "RESOLVED" if i < n_resolved else "active"})
    return tasks, bugs


CASES = [
    # tasks, done, overdue, bugs, resolved -> H1 score/band, H2 score/band, H3 score/band, H4 label
    ((10, 5, 5, 4, 2), (50.0, "medium"), (65.0, "medium"), (55.0, "medium"), 2),
    ((4, 4, 0, 2, 2), (100.0, "low"), (100.0, "low"), (100.0, "low"), 1),
    ((20, 0, 20, 6, 0), (0.0, "critical"), (30.0, "high"), (0.0, "critical"), 3),
    ((3, 1, 2, 0, 0), (23.333333, "critical"), (43.2, "high"), (39.3, "high"), 3),
    ((0, 0, 0, 0, 0), (30.0, "high"), (30.0, "high"), (30.0, "high"), None),
]


@pytest.mark.parametrize("case,h1,h2,h3,h4", CASES)
def test_project_formulas(spark, case, h1, h2, h3, h4):
    tasks, bugs = _project_case(spark, *case)
    projects = _rows(spark, schemas.PROJECTS, [{"id": 1, "name": "p", "code": "P1", "status": "doing"}])
    t = _rows(spark, schemas.TASKS, tasks)
    b = _rows(spark, schemas.BUGS, bugs)
    r1 = health.project_health(projects, t, b).first()
    assert r1.health_score == pytest.approx(h1[0], abs=1e-4) and r1.risk_level == h1[1]
    if case[0] == 0:
        assert r1.task_total is None and r1.bug_total is None
    r2 = health.project_health_simple(projects, t, b).first()
    assert (r2.health_score, r2.risk_level) == h2
    r3 = health.project_risk(projects, t, b).first()
    assert (r3.risk_score, r3.risk_level) == h3
    r4 = health.risk_training_labels(projects, t, b).collect()
    assert (r4[0].label if r4 else None) == h4


def test_risk_factors_all_four(spark):
    tasks, bugs = _project_case(spark, 20, 0, 20, 6, 0)
    projects = _rows(spark, schemas.PROJECTS, [{"id": 1, "name": "p", "code": "P1"}, {"id": 2, "name": "q", "code": "P2"}])
    out = {r.project_id: r.factors for r in health.risk_factors(
        projects, _rows(spark, schemas.TASKS, tasks), _rows(spark, schemas.BUGS, bugs)).collect()}
    assert out[1] == ["low_completion", "low_bug_resolution", "large_backlog", "many_open_bugs"]
    assert out[2] == ["low_completion", "low_bug_resolution"]


def test_member_performance_cases(spark):
    members = _rows(spark, schemas.MEMBERS, [{"id": 1, "account": "a", "realname": "A", "role": "dev"},
                                             {"id": 2, "account": "b", "realname": "B", "role": "dev"}])
    tasks = _rows(spark, schemas.TASKS, [{"id": i, "name": "t", "project_id": 1, "assigned_to": 1,
                                          "status": "done" if i < 3 else "todo"} for i in range(4)])
    bugs = _rows(spark, schemas.BUGS, [
        {"id": 1, "title": "x", "assigned_to": 1, "status": "resolved"},
        {"id": 2, "title": "x", "assigned_to": 1, "status": "active"},
        {"id": 3, "title": "x", "assigned_to": 2, "status": "resolved"},
        {"id": 4, "title": "x", "assigned_to": 2, "status": "resolved"},
    ])
    out = {r.user_id: r for r in health.member_performance(members, tasks, bugs).collect()}
    assert out[1].efficiency_score == pytest.approx(65.0)
    assert out[2].efficiency_score == 0.0 and out[2].tasks_total is None and out[2].bugs_fixed == 2


def test_week_start_and_throughput_edges(spark):
    as_of = "2024-01-31 00:00:00"
    tasks = _rows(spark, schemas.TASKS, [
        {"id": 1, "name": "t", "project_id": 1, "status": "done", "created_at": dt.datetime(2024, 1, 10, 9),
         "finished_date": dt.datetime(2024, 1, 24, 0, 0, 0)},
        {"id": 2, "name": "t", "project_id": 1, "status": "todo", "created_at": dt.datetime(2024, 1, 10, 9),
         "finished_date": dt.datetime(2024, 1, 31, 0, 0, 0)},
    ])
    bugs = _rows(spark, schemas.BUGS, [{"id": 1, "title": "b", "project_id": None, "status": "resolved",
                                        "created_at": dt.datetime(2024, 1, 13, 23)}])
    weeks = reports.weekly_trends(tasks, bugs).collect()
    assert {(r.week_start, r.project_id) for r in weeks} == {(dt.date(2024, 1, 7), 1), (dt.date(2024, 1, 7), 0)}
    out = {r.bucket: r for r in reports.daily_throughput(spark, tasks, bugs, as_of).collect()}
    assert len(out) == 7 and out[0].tasks_finished == 1 and sum(r.tasks_finished for r in out.values()) == 1
    assert out[0].label == "01-24"


def test_text_order_and_rank_order(spark):
    tasks = _rows(spark, schemas.TASKS, [{"id": i, "name": "t", "project_id": 1, "priority": p}
                                         for i, p in enumerate(["high", "low", "medium", None, "urgent"])])
    empty_p = _rows(spark, schemas.PROJECTS, [])
    empty_m = _rows(spark, schemas.MEMBERS, [])
    text_order = [r.priority for r in listing.list_tasks(tasks, empty_p, empty_m).collect()]
    assert text_order == ["urgent", "medium", "low", "high", None]
    rank_order = [r.priority for r in listing.list_tasks(tasks, empty_p, empty_m, order="rank").collect()]
    assert rank_order == ["urgent", "high", "medium", "low", None]


def test_pages_and_totals(spark):
    products = _rows(spark, schemas.PRODUCTS, [{"id": i, "name": f"n{i}", "code": f"C{i}", "status": "active"}
                                               for i in range(1, 46)])
    page3 = listing.list_products(products, page=3, page_size=20).collect()
    assert [r.id for r in page3] == [5, 4, 3, 2, 1] and {r.total for r in page3} == {45}
    assert listing.list_products(products, page=4, page_size=20).count() == 0
    with pytest.raises(ValueError):
        listing.list_products(products, page_size=101)


def test_forecast_example(spark):
    series = spark.createDataFrame(
        [("s", dt.date(2024, 1, d), float(d)) for d in range(1, 8)], "series_id string, date date, value double"
    )
    r = trends.trend_forecast(series, h=7).where("step = 7").first()
    assert (r.prediction, r.lower, r.upper, r.confidence) == (11.0, 9.0, 13.0, 0.83)
    short = series.where("date < '2024-01-07'")
    assert trends.trend_forecast(short).count() == 0


def test_log_levels_and_last_n(spark):
    logs = spark.createDataFrame(
        [("a", i, T0, line) for i, line in enumerate(["Warning: error count 0", "WARN x", "ok", None, "", "é" * 400])]
        + [("a", 5, T0, "é" * 400), ("b", 1, T0, "ERROR")],
        schemas.SERVICE_LOGS,
    )
    out = {(r.source, r.line_no): r for r in listing.log_levels(logs).collect()}
    assert out[("a", 0)].level == "err" and out[("a", 1)].level == "warn" and out[("a", 3)].level == "ok"
    assert out[("a", 3)].text is None and len(out[("a", 5)].text) == 300
    last = listing.log_levels(logs, last_n=2).collect()
    assert sorted((r.source, r.line_no) for r in last) == [("a", 4), ("a", 5), ("a", 5), ("b", 1)]


def test_overdue_by_deadline(spark):
    projects = _rows(spark, schemas.PROJECTS, [{"id": 1, "name": "p", "code": "P1"}])
    tasks = _rows(spark, schemas.TASKS, [
        {"id": 1, "name": "t", "project_id": 1, "status": "doing", "deadline": dt.date(2024, 1, 5),
         "start_date": dt.date(2024, 1, 1)},
        {"id": 2, "name": "t", "project_id": 1, "status": "doing", "deadline": dt.date(2024, 2, 5)},
        {"id": 3, "name": "t", "project_id": 1, "status": "done", "deadline": dt.date(2024, 1, 5)},
        {"id": 4, "name": "t", "project_id": 1, "status": None, "deadline": dt.date(2024, 1, 5)},
    ])
    bugs = _rows(spark, schemas.BUGS, [])
    by_start = health.project_health(projects, tasks, bugs, as_of="2024-01-31 00:00:00").first()
    by_deadline = health.project_health(projects, tasks, bugs, as_of="2024-01-31 00:00:00", overdue="deadline").first()
    assert by_start.overdue_tasks == 1 and by_deadline.overdue_tasks == 1
    later = health.project_health(projects, tasks, bugs, as_of="2024-03-01 00:00:00", overdue="deadline").first()
    assert later.overdue_tasks == 2
