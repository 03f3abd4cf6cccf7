"""Score all bugs, tasks and projects with the models that earlier training runs saved."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.ml import duration, risk, severity
from tracklake.ml.registry import ModelRegistry


def score_all(bugs: DataFrame, tasks: DataFrame, projects: DataFrame, registry: ModelRegistry | None) -> DataFrame:
    """One row per model and entity: ``model``, ``id``, ``label``, ``value`` and ``method``.

    The newest trained version of each model counts; nothing is trained here.
    Where none was saved, the rules or the heuristic answer, and ``method`` says so.
    """
    scored = [
        (severity.MODEL, severity.predict(bugs, registry), "id", F.col("severity"), "confidence"),
        (duration.MODEL, duration.predict(tasks, registry), "id", F.lit(None), "predicted_hours"),
        (risk.MODEL, risk.predict(projects, tasks, bugs, registry), "project_id", F.col("risk_level"), "risk_score"),
    ]
    parts = [
        rows.select(
            F.lit(model).alias("model"), F.col(key).cast("bigint").alias("id"), label.cast("string").alias("label"),
            F.col(value).cast("double").alias("value"), "method",
        )
        for model, rows, key, label, value in scored
    ]
    return reduce(DataFrame.unionByName, parts)
