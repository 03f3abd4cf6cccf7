"""Queries over the entity tables: enrichment, health, reports and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake import schemas
from tracklake.functions.expr import DEFAULT_AS_OF
from tracklake.ml import track_record
from tracklake.operators import duplicates, enrich, health, hierarchy, measures, monitoring, planning
from tracklake.operators import reports as rep
from tracklake.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def project_health(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per project health score and risk band (the flagship report)."""
    return health.project_health(*_t(spark, base_dir, "projects", "tasks", "bugs"), as_of=as_of)


def project_health_simple(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.project_health_simple(*_t(spark, base_dir, "projects", "tasks", "bugs"))


def project_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.project_risk(*_t(spark, base_dir, "projects", "tasks", "bugs"))


def risk_training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.risk_training_labels(*_t(spark, base_dir, "projects", "tasks", "bugs"))


def risk_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.risk_factors(*_t(spark, base_dir, "projects", "tasks", "bugs"))


def project_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.project_rollup(*_t(spark, base_dir, "projects", "tasks", "bugs"))


def member_performance(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return health.member_performance(*_t(spark, base_dir, "members", "tasks", "bugs"), as_of=as_of)


def task_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.task_enrich(*_t(spark, base_dir, "tasks", "projects", "members"))


def bug_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.bug_enrich(*_t(spark, base_dir, "bugs", "projects", "members"))


def name_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.name_lookup(*_t(spark, base_dir, "tasks", "bugs", "projects", "members"))


def product_story_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.product_story_counts(*_t(spark, base_dir, "products", "stories"))


def severity_normalize(spark: SparkSession, base_dir: str, unknown_as: str = "normal") -> DataFrame:
    return enrich.severity_normalize(read_table(spark, base_dir, "bugs"), unknown_as)


# ---- aggregate reports -------------------------------------------------------




def bug_severity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.bug_severity_stats(read_table(spark, base_dir, "bugs"))


def severity_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.severity_distribution(read_table(spark, base_dir, "bugs"))


def task_status_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.task_status_distribution(read_table(spark, base_dir, "tasks"))


def distribution_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.distribution_shares(read_table(spark, base_dir, "tasks"))


def open_bug_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.open_bug_severity(read_table(spark, base_dir, "bugs"))


def weekly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.weekly_trends(*_t(spark, base_dir, "tasks", "bugs"))


def monthly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.monthly_trends(*_t(spark, base_dir, "tasks", "bugs"))


def member_efficiency_ranking(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return health.member_efficiency_ranking(*_t(spark, base_dir, "members", "tasks", "bugs"), k=k)


def daily_throughput(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rep.daily_throughput(spark, *_t(spark, base_dir, "tasks", "bugs"), as_of=as_of)


def dashboard_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.dashboard_kpis(spark, *_t(spark, base_dir, "projects", "tasks", "bugs", "stories", "members"))


def completion_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.completion_summary(spark, *_t(spark, base_dir, "projects", "tasks", "bugs"))


def tasks_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.tasks_by_user(*_t(spark, base_dir, "members", "tasks"))


def user_open_work(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.user_open_work(*_t(spark, base_dir, "members", "tasks", "bugs"))


def project_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.project_status_counts(*_t(spark, base_dir, "projects", "tasks"))


def project_progress(spark: SparkSession, base_dir: str, dashboard: bool = False) -> DataFrame:
    return rep.project_progress(*_t(spark, base_dir, "projects", "tasks"), dashboard=dashboard)


def progress_bands(spark: SparkSession, base_dir: str, thresholds=(80, 50, 20)) -> DataFrame:
    return rep.progress_bands(*_t(spark, base_dir, "projects", "tasks"), thresholds=thresholds)


def data_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.data_insights(*_t(spark, base_dir, "tasks", "bugs", "projects", "members", "products", "stories"))


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.table_row_counts(*_t(spark, base_dir, "members", "products", "projects", "tasks", "bugs"))


def asset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.asset_overview(rep.asset_catalogue(read_table(spark, base_dir, "part")))


def list_assets(spark: SparkSession, base_dir: str, category: str | None = None) -> DataFrame:
    return rep.list_assets(rep.asset_catalogue(read_table(spark, base_dir, "part")), category)


def bug_duplicate_candidates(spark: SparkSession, base_dir: str, min_similarity: float = 0.8) -> DataFrame:
    """Bugs whose title nearly repeats an older one of the same product."""
    return duplicates.bug_duplicate_candidates(*_t(spark, base_dir, "bugs"), min_similarity)


def department_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members and open work per department, with all departments below it."""
    return hierarchy.department_workload(*_t(spark, base_dir, "departments", "members", "tasks", "bugs"))


def project_burndown(spark: SparkSession, base_dir: str) -> DataFrame:
    return planning.project_burndown(*_t(spark, base_dir, "tasks"))


def bug_resolution_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return planning.bug_resolution_times(*_t(spark, base_dir, "bugs"))


def project_schedule_deviation(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    return planning.project_schedule_deviation(*_t(spark, base_dir, "projects", "tasks"), as_of=as_of)


def story_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    return planning.story_delivery(*_t(spark, base_dir, "stories", "tasks"))


def project_scorecard_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality, speed, punctuality and output of each project."""
    return measures.project_scorecard_measures(*_t(spark, base_dir, "projects", "tasks", "bugs", "stories", "members"))


def service_health_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.service_health_hourly(*_t(spark, base_dir, "service_logs"))


def data_asset_catalogue(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Volume, completeness, accuracy and growth of each entity table."""
    return monitoring.data_asset_catalogue(dict(zip(schemas.ENTITY_TABLES, _t(spark, base_dir, *schemas.ENTITY_TABLES))), as_of)


def task_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each task's assignee and project had finished before it, and at what cost."""
    return track_record.task_history_features(*_t(spark, base_dir, "tasks"))
