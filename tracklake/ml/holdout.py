"""Holdout quality of the keyword rules and the duration heuristic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.expr import severity_label
from tracklake.ml import duration, text
from tracklake.ml.split import in_holdout


def holdout_assignment(bugs: DataFrame, tasks: DataFrame) -> DataFrame:
    """(entity, id, holdout) for every bug and task."""
    return bugs.select(F.lit("bug").alias("entity"), "id", in_holdout("id").alias("holdout")).unionByName(
        tasks.select(F.lit("task").alias("entity"), "id", in_holdout("id").alias("holdout"))
    )


def holdout_metrics(bugs: DataFrame, tasks: DataFrame, assignment: DataFrame) -> DataFrame:
    """Rule accuracy and heuristic MAE, RMSE, R² over the holdout side of ``assignment``."""
    held = assignment.where("holdout").select("entity", "id")
    hb = held.where(F.col("entity") == "bug").select("id")
    ht = held.where(F.col("entity") == "task").select("id")
    labelled = bugs.join(hb, "id", "left_semi").select("id", severity_label("severity", None).alias("label")).where(
        F.col("label").isNotNull()
    )
    guessed = text.bug_severity_rules(bugs.join(hb, "id", "left_semi")).select("id", F.col("severity").alias("guess"))
    acc = labelled.join(guessed, "id").agg(
        F.avg((F.col("label") == F.col("guess")).cast("double")).alias("value"), F.count(F.lit(1)).alias("rows")
    )
    rows = duration.task_duration_features(tasks).join(ht, "id", "left_semi")
    pred = duration.task_duration_heuristic(tasks).select("id", "predicted_hours")
    scored = rows.join(pred, "id")
    err = F.col("predicted_hours") - F.col("target")
    m = scored.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop("target") * F.count(F.lit(1)))).alias("r2"),
        F.count(F.lit(1)).alias("rows"),
    )
    out = acc.select(F.lit("bug_severity_rules").alias("model"), F.lit("accuracy").alias("metric"), "value", "rows")
    for metric in ("mae", "rmse", "r2"):
        out = out.unionByName(
            m.select(F.lit("task_duration_heuristic").alias("model"), F.lit(metric).alias("metric"),
                     F.col(metric).alias("value"), "rows")
        )
    return out
