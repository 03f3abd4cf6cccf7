"""Batch jobs: oracle comparisons where SQL states the result, laws otherwise."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from tests.compare import assert_same, duck
from tracklake.operators import validation
from tracklake.plans import jobs, reports
from tracklake.sources.marts import ResultStore
from tracklake.sources.tables import read_table


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"{prefix}-")


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_reject_invalid_rows_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(jobs.reject_invalid_rows(spark, base), duck(base), validation.REJECT_INVALID_ROWS_SQL)


def test_batch_refresh_replaces_and_appends(spark, odd_dir):
    root = _fresh("refresh")
    first = {r.mart: (r.mode, r.rows) for r in jobs.batch_refresh(spark, odd_dir, root=root).collect()}
    expected = {
        "project_health": reports.project_health(spark, odd_dir).count(),
        "member_performance": reports.member_performance(spark, odd_dir).count(),
        "bug_severity_stats": reports.bug_severity_stats(spark, odd_dir).count(),
        "weekly_trends": reports.weekly_trends(spark, odd_dir).count(),
        "training_union": jobs.training_union(spark, odd_dir).count(),
    }
    assert {k: v[1] for k, v in first.items()} == expected
    assert first["training_union"][0] == "append" and first["project_health"][0] == "overwrite"
    jobs.batch_refresh(spark, odd_dir, root=root)
    store = ResultStore(spark, root)
    assert store.read("project_health").count() == expected["project_health"]
    assert store.read("training_union").count() == 2 * expected["training_union"]


def test_simple_health_refresh_counts(spark, odd_dir):
    out = {r.mart: r.rows for r in jobs.simple_health_refresh(spark, odd_dir, root=_fresh("simple")).collect()}
    assert out == {
        "project_health_simple": reports.project_health_simple(spark, odd_dir).count(),
        "severity_distribution": reports.severity_distribution(spark, odd_dir).count(),
        "task_status_distribution": reports.task_status_distribution(spark, odd_dir).count(),
    }


def test_snapshot_export_keeps_nulls_and_counts(spark, odd_dir):
    root = _fresh("export")
    out = {r.topic: r.records for r in jobs.snapshot_export(spark, odd_dir, root=root).collect()}
    assert out["pm.tasks"] == read_table(spark, odd_dir, "tasks").count()
    assert out["pm.bugs"] == read_table(spark, odd_dir, "bugs").count()
    assert out["pm.projects"] == read_table(spark, odd_dir, "projects").count()
    assert out["pm.events"] == 50
    rec = ResultStore(spark, root).read("pm.bugs").where("value like '%\"project_id\":null%'").first()
    payload = json.loads(rec.value)
    assert "project_id" in payload and payload["project_id"] is None
    assert rec.key == str(payload["id"])


def test_incremental_export_resumes_from_mark(spark, odd_dir):
    root = _fresh("incremental")
    first = jobs.incremental_export(spark, odd_dir, root=root)
    n_tasks = read_table(spark, odd_dir, "tasks").count()
    n_bugs = read_table(spark, odd_dir, "bugs").count()
    counts = {r.topic: r["count"] for r in first.groupBy("topic").count().collect()}
    assert counts == {"pm.tasks": n_tasks, "pm.bugs": n_bugs}
    assert jobs.incremental_export(spark, odd_dir, root=root).count() == 0


def test_entity_ingest_validation_partitions_rows(spark, odd_dir):
    root = _fresh("ingest")
    rows = jobs.entity_ingest_validation(spark, odd_dir, root=root).collect()
    assert len(rows) == 8
    for r in rows:
        assert r.rows_read == r.rows_kept + r.rows_rejected
    clean = ResultStore(spark, root).read("tasks")
    statuses = {r.status for r in clean.select("status").distinct().collect()}
    assert all(s is None or s == s.strip().lower() for s in statuses)
    assert os.path.isdir(os.path.join(root, "quarantine"))


def test_dashboard_stats_sections(spark, sf_small):
    sections = {r.section for r in jobs.dashboard_stats(spark, sf_small).select("section").distinct().collect()}
    assert sections == {
        "totals", "open_bug_severity", "tasks_by_user", "project_progress",
        "daily_throughput", "user_open_work", "recent_activity",
    }


def test_batch_refresh_on_empty_tables_leaves_declared_tables(spark):
    from tracklake import schemas

    base = _fresh("empty-tables")
    for name in ("tasks", "bugs", "projects", "members"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(os.path.join(base, f"{name}.parquet"))
    root = _fresh("empty-refresh")
    out = {r.mart: r.rows for r in jobs.batch_refresh(spark, base, root=root).collect()}
    assert out == {m: 0 for m in ("project_health", "member_performance", "bug_severity_stats", "weekly_trends", "training_union")}
    store = ResultStore(spark, root)
    assert store.read("project_health").columns[:2] == ["project_id", "project_name"]
    assert "target_label" in store.read("training_union").columns


def test_apply_deletes_writes_snapshots(spark, odd_dir, tmp_path):
    outcomes = jobs.apply_deletes(spark, odd_dir, root=str(tmp_path))
    store = ResultStore(spark, str(tmp_path))
    for entity in ("task", "bug"):
        gone = outcomes.where(f"entity = '{entity}' and outcome = 'deleted'").select("id")
        assert gone.count() and not store.read(f"{entity}s").join(gone, "id", "left_semi").count()
    assert store.read("rejects").where("outcome != 'unknown_id'").count() == 0
