"""Planning reports, department rollups and duplicate bugs: DuckDB formulations and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tracklake import schemas
from tracklake.operators import duplicates, hierarchy, planning
from tracklake.plans import reports


def _rows(spark, schema, *rows):
    return spark.createDataFrame([{**{f.name: None for f in schema.fields}, **r} for r in rows], schema)


def test_departments_in_a_cycle_and_a_deep_chain(spark):
    parents = {1: 2, 2: 3, 3: 1, 4: 4, 5: None, 6: 99, **{k: k - 1 for k in range(101, 140)}, 100: None}
    rows = _rows(spark, schemas.DEPARTMENTS, *[{"id": k, "name": f"d{k}", "parent_id": p} for k, p in parents.items()])
    members = _rows(spark, schemas.MEMBERS, *[{"id": k, "department_id": d} for k, d in enumerate([1, 2, 2, 4, 139, 120, 0, None])])
    tasks = _rows(spark, schemas.TASKS, *[{"id": k, "assigned_to": m, "status": s} for k, (m, s) in enumerate([(0, "todo"), (1, "Doing"), (4, "todo"), (4, "done")])])
    found = hierarchy.department_workload(rows, members, tasks, _rows(spark, schemas.BUGS))
    got = {r.department_id: (r.departments, r.members, r.open_tasks) for r in found.collect()}
    assert got[1] == got[2] == got[3] == (3, 3, 2)
    assert (got[4], got[5], got[6], got[100], got[139]) == ((1, 1, 0), (1, 0, 0), (1, 0, 0), (40, 2, 1), (1, 1, 1))


def test_burndown_of_two_tasks(spark):
    day = lambda d: dt.datetime(2024, 5, d, 12)
    tasks = _rows(
        spark, schemas.TASKS, {"id": 1, "project_id": 1, "estimate": 5.0, "created_at": day(1), "finished_date": day(3)},
        {"id": 2, "project_id": 1, "estimate": 3.0, "created_at": day(1)}, {"id": 3, "project_id": 2, "created_at": day(4), "finished_date": day(2)},
    )
    got = [(r.project_id, r.day.day, r.open_tasks, r.remaining_hours) for r in planning.project_burndown(tasks).orderBy("project_id", "day").collect()]
    assert got == [(1, 1, 2, 8.0), (1, 2, 2, 8.0), (1, 3, 1, 3.0), (2, 4, 0, 0.0)]


def test_schedule_example(spark):
    projects = _rows(spark, schemas.PROJECTS, {"id": 1, "start_date": dt.date(2024, 1, 1), "end_date": dt.date(2024, 1, 11)})
    tasks = _rows(spark, schemas.TASKS, *[{"id": k, "project_id": 1, "status": s, "deadline": dt.date(2024, 1, 2 + k)} for k, s in enumerate(["done", "closed", None, "todo"])])
    (row,) = planning.project_schedule_deviation(projects, tasks, "2024-01-06").collect()
    assert tuple(row) == (1, 50.0, 25.0, -25.0, 3, 3)


def test_titles_differ_by_case_and_space_only(spark):
    titles = ["abcde", "ABC def", " a b c　de", "", None, "x", "X", "😀a", "😀 A", "unlike"]
    bugs = _rows(spark, schemas.BUGS, *[{"id": k, "title": t} for k, t in enumerate(titles)])
    got = {r.id: (r.duplicate_of, r.similarity) for r in duplicates.bug_duplicate_candidates(bugs).collect()}
    assert got == {1: (0, 0.8), 2: (0, 1.0), 6: (5, 1.0), 8: (7, 1.0)}
    other = bugs.withColumn("product_id", F.col("id"))
    assert duplicates.bug_duplicate_candidates(other).count() == 0


def test_duplicates_do_not_depend_on_how_rarity_is_counted(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(duplicates, "BUCKETS", 3)
    assert_same(reports.bug_duplicate_candidates(spark, odd_dir), duck(odd_dir), duplicates.BUG_DUPLICATE_CANDIDATES_SQL)
