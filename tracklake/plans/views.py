"""Queries behind list views, search, scorecards, trends and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import listing, scorecards, trends
from tracklake.sources.tables import read_table


def entity_filter_search(
    spark: SparkSession, base_dir: str, entity: str = "bugs",
    filters=listing.DEFAULT_BUG_FILTERS, search: str | None = listing.DEFAULT_BUG_SEARCH,
) -> DataFrame:
    return listing.entity_filter_search(read_table(spark, base_dir, entity), entity, filters, search)


def entity_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Look up every bug id that the change log refers to."""
    changes = read_table(spark, base_dir, "change_log")
    ids = changes.where(F.lower(F.trim("entity")) == "bug").select("id")
    return listing.entity_lookup(read_table(spark, base_dir, "bugs"), ids)


def list_projects(spark, base_dir, search=None, status=None, page=1, page_size=20) -> DataFrame:
    return listing.list_projects(
        read_table(spark, base_dir, "projects"), read_table(spark, base_dir, "tasks"), search, status, page, page_size
    )


def list_tasks(spark, base_dir, project_id=None, status=None, assigned_to=None, page=1, page_size=50) -> DataFrame:
    return listing.list_tasks(
        read_table(spark, base_dir, "tasks"), read_table(spark, base_dir, "projects"),
        read_table(spark, base_dir, "members"), project_id, status, assigned_to, page, page_size,
    )


def list_bugs(
    spark, base_dir, search=None, status=None, severity=None, product_id=None, project_id=None,
    assigned_to=None, page=1, page_size=20,
) -> DataFrame:
    return listing.list_bugs(
        read_table(spark, base_dir, "bugs"), read_table(spark, base_dir, "projects"),
        read_table(spark, base_dir, "members"), search, status, severity, product_id, project_id,
        assigned_to, page, page_size,
    )


def list_products(spark, base_dir, search=None, status=None, page=1, page_size=20) -> DataFrame:
    return listing.list_products(read_table(spark, base_dir, "products"), search, status, page, page_size)


def list_stories(spark, base_dir, product_id: int = 1, status=None, page=1, page_size=20) -> DataFrame:
    return listing.list_stories(read_table(spark, base_dir, "stories"), product_id, status, page, page_size)


def list_users(spark, base_dir, search=None, role=None, department_id=None, page=1, page_size=50) -> DataFrame:
    return listing.list_users(
        read_table(spark, base_dir, "members"), read_table(spark, base_dir, "departments"),
        search, role, department_id, page, page_size,
    )


def list_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing.list_departments(read_table(spark, base_dir, "departments"))


def recent_activity(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return listing.recent_activity(read_table(spark, base_dir, "activities"), k)


def task_event_feed(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    return listing.task_event_feed(read_table(spark, base_dir, "tasks"), k)


def open_deadline_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing.open_deadline_tasks(read_table(spark, base_dir, "tasks"))


def workload_ranking(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return listing.workload_ranking(read_table(spark, base_dir, "members"), read_table(spark, base_dir, "tasks"), k)


def display_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing.display_labels(read_table(spark, base_dir, "bugs"), read_table(spark, base_dir, "tasks"))


def log_levels(spark: SparkSession, base_dir: str, last_n: int | None = None) -> DataFrame:
    return listing.log_levels(read_table(spark, base_dir, "service_logs"), last_n)


def innovation_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecards.innovation_score(read_table(spark, base_dir, "dimension_scores"))


def commercialisation_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecards.commercialisation_score(read_table(spark, base_dir, "dimension_scores"))


def industry_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecards.industry_comparison(read_table(spark, base_dir, "dimension_scores"))


def score_trend(spark: SparkSession, base_dir: str, as_of: str | None = None, days: int = 30) -> DataFrame:
    return scorecards.score_trend(read_table(spark, base_dir, "dimension_scores"), as_of, days)


def advice_table(spark: SparkSession, advice: dict | None = None) -> DataFrame:
    rows = list((advice or scorecards.DEFAULT_ADVICE).items())
    return spark.createDataFrame(rows, "dimension string, advice string")


def weakest_dimensions(spark: SparkSession, base_dir: str, advice: dict | None = None) -> DataFrame:
    return scorecards.weakest_dimensions(read_table(spark, base_dir, "dimension_scores"), advice_table(spark, advice))


def path_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecards.path_ranking(read_table(spark, base_dir, "dimension_scores"))


def snapshot_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.snapshot_deltas(read_table(spark, base_dir, "tasks"), read_table(spark, base_dir, "bugs"))


def asset_growth(spark: SparkSession, base_dir: str, base_volume: int = 0, base_calls: int = 0) -> DataFrame:
    return trends.asset_growth(read_table(spark, base_dir, "activities"), base_volume, base_calls)


def trend_forecast(spark: SparkSession, base_dir: str, h: int = 30) -> DataFrame:
    return trends.trend_forecast(trends.activity_series(read_table(spark, base_dir, "activities")), h)


def apply_inserts(spark: SparkSession, base_dir: str) -> DataFrame:
    from tracklake.operators import changes

    return changes.apply_inserts(*(read_table(spark, base_dir, n) for n in ("change_log", "tasks", "bugs")))


def apply_task_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    from tracklake.operators import changes

    return changes.apply_task_updates(read_table(spark, base_dir, "change_log"), read_table(spark, base_dir, "tasks"))


def apply_bug_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    from tracklake.operators import changes

    return changes.apply_bug_updates(read_table(spark, base_dir, "change_log"), read_table(spark, base_dir, "bugs"))


def bug_text_features(spark: SparkSession, base_dir: str) -> DataFrame:
    from tracklake.ml import text

    return text.bug_text_features(read_table(spark, base_dir, "bugs"))


def bug_severity_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    from tracklake.ml import text

    return text.bug_severity_rules(read_table(spark, base_dir, "bugs"))


def bug_tfidf(spark: SparkSession, base_dir: str, vocab_size: int = 100) -> DataFrame:
    from tracklake.ml import text

    return text.bug_tfidf(read_table(spark, base_dir, "bugs"), vocab_size)
