"""Model features, rules and trained-model invariants."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tracklake.ml.registry import ModelRegistry
from tracklake.plans import models
from tracklake.sources.tables import read_table


def test_label_encode_sorted(spark, sf_small):
    rows = models.label_encode(spark, sf_small).orderBy("index").collect()
    labels = [r.label for r in rows]
    assert labels == sorted(labels) and [r["index"] for r in rows] == list(range(len(rows)))


def test_holdout_metrics_of_a_constant_target(spark, sf_tiny):
    from tracklake.ml import holdout

    bugs = read_table(spark, sf_tiny, "bugs")
    tasks = read_table(spark, sf_tiny, "tasks").withColumn("consumed", F.lit(2.0))
    found = {r.metric: r.value for r in holdout.holdout_metrics(bugs, tasks, holdout.holdout_assignment(bugs, tasks)).collect()}
    assert found["r2"] is None and found["mae"] is not None


def test_prediction_reuses_the_current_model(spark, sf_small, tmp_path):
    models.predict_project_risk(spark, sf_small, root=str(tmp_path))
    runs = ModelRegistry(spark, str(tmp_path)).runs().count()
    models.predict_project_risk(spark, sf_small, root=str(tmp_path))
    assert ModelRegistry(spark, str(tmp_path)).runs().count() == runs


def test_refresh_scores_with_saved_models_only(spark, sf_small, tmp_path):
    root = str(tmp_path)
    models.train_project_risk(spark, sf_small, root=root)
    first = sorted(map(tuple, models.prediction_refresh(spark, sf_small, root=root).collect()), key=str)
    runs = ModelRegistry(spark, root).runs().count()
    assert sorted(map(tuple, models.prediction_refresh(spark, sf_small, root=root).collect()), key=str) == first
    assert ModelRegistry(spark, root).runs().count() == runs == 1
    methods = {(model, method) for model, _, _, _, method in first}
    assert ("project_risk", "forest") in methods and ("task_duration", "heuristic") in methods
    assert {model for model, method in methods} == {"bug_severity", "task_duration", "project_risk"}
    risks = {r.project_id: (r.risk_level, float(r.risk_score)) for r in models.predict_project_risk(spark, sf_small, root=root).collect()}
    assert {i: (label, value) for model, i, label, value, _ in first if model == "project_risk"} == risks
