"""Model queries: features, rules, training reports and predictions over a folder of tables.

Training queries save their models under a fresh folder beneath the shared
checkpoint folder; prediction queries score with the current model under ``root``
and train one only where there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.ml import duration, holdout, risk, sales, scoring, severity
from tracklake.ml.registry import ModelRegistry
from tracklake.session import run_dir
from tracklake.sources.marts import ResultStore
from tracklake.sources.tables import read_table


def _registry(spark: SparkSession, job: str, root: str | None) -> ModelRegistry:
    return ModelRegistry(spark, root or run_dir(spark, job))


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return severity.label_encode(read_table(spark, base_dir, "bugs"))


def train_bug_severity(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return severity.train(read_table(spark, base_dir, "bugs"), _registry(spark, "train_bug_severity", root))


def predict_bug_severity(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    reg = _registry(spark, "predict_bug_severity", root)
    bugs = read_table(spark, base_dir, "bugs")
    if reg.current_version(severity.MODEL) is None:
        severity.train(bugs, reg)
    return severity.predict(bugs, reg)


def task_duration_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return duration.task_duration_features(read_table(spark, base_dir, "tasks"))


def task_duration_heuristic(spark: SparkSession, base_dir: str) -> DataFrame:
    return duration.task_duration_heuristic(read_table(spark, base_dir, "tasks"))


def train_task_duration(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return duration.train(read_table(spark, base_dir, "tasks"), _registry(spark, "train_task_duration", root))


def predict_task_duration(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    reg = _registry(spark, "predict_task_duration", root)
    tasks = read_table(spark, base_dir, "tasks")
    if reg.current_version(duration.MODEL) is None:
        duration.train(tasks, reg)
    return duration.predict(tasks, reg)


def _risk_inputs(spark: SparkSession, base_dir: str):
    return [read_table(spark, base_dir, n) for n in ("projects", "tasks", "bugs")]


def train_project_risk(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    report, _ = risk.train(*_risk_inputs(spark, base_dir), _registry(spark, "train_project_risk", root))
    return report


def predict_project_risk(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    reg = _registry(spark, "predict_project_risk", root)
    inputs = _risk_inputs(spark, base_dir)
    if reg.current_version(risk.MODEL) is None:
        risk.train(*inputs, reg)
    return risk.predict(*inputs, reg)


def _sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_feature_rows(read_table(spark, base_dir, "lineitem"), read_table(spark, base_dir, "part"))


def sales_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_features(read_table(spark, base_dir, "lineitem"), read_table(spark, base_dir, "part"))


def sales_rule_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_rule_predict(_sales_rows(spark, base_dir))


def prediction_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.prediction_bands(sales.sales_rule_predict(_sales_rows(spark, base_dir)))


def sales_model_selection(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return sales.model_selection(_sales_rows(spark, base_dir), _registry(spark, "sales_model_selection", root))


def sales_predict(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    reg = _registry(spark, "sales_predict", root)
    rows = _sales_rows(spark, base_dir)
    if reg.current_version(sales.MODEL) is None:
        sales.model_selection(rows, reg)
    return sales.predict(rows, reg)


def holdout_metrics(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the holdout assignment, then measure the rules and the heuristic on it."""
    bugs, tasks = read_table(spark, base_dir, "bugs"), read_table(spark, base_dir, "tasks")
    store = ResultStore(spark, root or run_dir(spark, "holdout_metrics"))
    store.replace("holdout_assignment", holdout.holdout_assignment(bugs, tasks))
    return holdout.holdout_metrics(bugs, tasks, store.read("holdout_assignment"))


def model_training_run(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Train the severity, duration and risk models together and report the run."""
    reg = _registry(spark, "model_training_run", root)
    bugs, tasks, projects = (read_table(spark, base_dir, n) for n in ("bugs", "tasks", "projects"))
    severity.train(bugs, reg)
    duration.train(tasks, reg)
    risk.train(projects, tasks, bugs, reg)
    runs = reg.runs()
    latest = runs.groupBy("model").agg(F.max("version").alias("version"))
    return runs.join(latest, ["model", "version"]).select("model", "samples", "trained", "metric_name", "metric_value")


def prediction_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish one table of predictions for all bugs, tasks and projects.

    With ``root``, the folder of earlier training runs, this only scores.
    Without it, the models are trained first, in a new folder.
    """
    if root is None:
        root = run_dir(spark, "prediction_refresh")
        model_training_run(spark, base_dir, root)
    inputs = [read_table(spark, base_dir, name) for name in ("bugs", "tasks", "projects")]
    store = ResultStore(spark, f"{root}/predictions")
    store.replace("predictions", scoring.score_all(*inputs, ModelRegistry(spark, root)))
    return store.read("predictions")
