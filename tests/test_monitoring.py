"""Services, tables, late records, waiting times and track records: DuckDB formulations and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same, duck, rows_of_spark
from tracklake import schemas
from tracklake.ml import track_record
from tracklake.operators import health, monitoring
from tracklake.sources.tables import read_table
from tracklake.streaming import lateness


def _at(hour, minute=0, day=1):
    return dt.datetime(2024, 5, day, hour, minute)


def _rows(spark, schema, *rows):
    return spark.createDataFrame([{**{f.name: None for f in schema.fields}, **r} for r in rows], schema)


def test_silent_hours_are_kept(spark):
    lines = [(1, _at(10, 15), "ERROR: warned"), (2, _at(12, 30), None), (2, _at(12, 30), None), (3, _at(12, 5), "Warning")]
    logs = _rows(spark, schemas.SERVICE_LOGS, *[{"source": "a", "line_no": n, "logged_at": t, "line": x} for n, t, x in lines])
    got = [tuple(r)[2:] for r in monitoring.service_health_hourly(logs).orderBy("hour").collect()]
    assert got == [(1, 1, 0, 2700.0), (0, 0, 0, 6300.0), (2, 0, 1, 1800.0)]


def test_catalogue_of_blank_and_empty_tables(spark):
    tables = {t: _rows(spark, schemas.TABLES[t]) for t in schemas.ENTITY_TABLES}
    tables["departments"] = _rows(spark, schemas.DEPARTMENTS, {"id": 1, "name": "　\t", "sort": 0}, {"id": 2, "name": "x"})
    got = {r.asset: tuple(r)[1:] for r in monitoring.data_asset_catalogue(tables, "2025-01-01 00:00:00").collect()}
    assert got.pop("departments") == (2, 50.0, 100.0, None, None)
    assert set(got.values()) == {(0, None, None, None, None)} and len(got) == 7


def test_only_earlier_work_of_others_counts(spark):
    done = {"assigned_to": 1, "project_id": 7, "estimate": 2.0, "consumed": 3.0}
    tasks = _rows(
        spark, schemas.TASKS, {**done, "id": 1, "created_at": _at(9), "finished_date": _at(8)}, {**done, "id": 2, "created_at": _at(8), "finished_date": _at(9)},
        {**done, "id": 3, "created_at": _at(10), "assigned_to": None}, {**done, "id": 4, "finished_date": _at(1), "consumed": 0.0}, {**done, "id": 5, "created_at": _at(9, 1), "project_id": 8},
    )
    got = {r.id: tuple(r)[1:] for r in track_record.task_history_features(tasks).collect()}
    assert got == {1: (0, None, 0, None), 2: (0, None, 0, None), 3: (0, None, 2, 1.5), 4: (0, None, 0, None), 5: (2, 1.5, 0, None)}


def test_an_empty_change_log_moves_nothing(spark, odd_dir):
    projects, tasks, bugs = (read_table(spark, odd_dir, t) for t in ("projects", "tasks", "bugs"))
    assert health.project_health_changes(projects, tasks, bugs, tasks, bugs).count() == 0


def test_late_records_in_any_order(spark, tmp_path):
    times = [(_at(10, 20), 1), (_at(11, 5), 2), (_at(10, 50), 3), (_at(10, 59), 2)]
    rows = _rows(spark, schemas.TOPIC_RECEIPTS, *[{"topic": "t", "partition": 0, "offset": k, "timestamp": t, "received_at": _at(12, m)} for k, (t, m) in enumerate(times)])
    for k, part in enumerate(reversed(rows.collect())):
        spark.createDataFrame([part], schemas.TOPIC_RECEIPTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    found = lateness.run_late_records(spark, str(tmp_path / "in"), str(tmp_path / "job"), max_files=1)
    want = [("t", "2024-05-01T10:00:00", 3, 1, 300.0), ("t", "2024-05-01T11:00:00", 1, 0, None)]
    assert rows_of_spark(found)[1] == want
    again = lateness.run_late_records(spark, str(tmp_path / "in"), str(tmp_path / "job"))
    assert rows_of_spark(again)[1] == want
