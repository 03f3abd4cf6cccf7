"""Batch jobs: scheduled refreshes, exports, change application, ingest validation.

Each job writes through a ``ResultStore`` (new version folders plus a commit
log), so no result table is left half-written and a snapshot being read is
never overwritten.  ``root`` defaults to a fresh folder under the shared
checkpoint folder; pass the same ``root`` to run a job again over its own
earlier results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.functions.expr import DEFAULT_AS_OF
from tracklake.operators import changes, enrich, health, history, listing, reports, validation
from tracklake.session import run_dir
from tracklake.sources import topics
from tracklake.sources.marts import ResultStore
from tracklake.sources.tables import read_table


def _tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def _summary(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A job's run report: one small row per result table it wrote."""
    return spark.createDataFrame(rows, ddl)


def training_union(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir, "tasks", "bugs")
    return changes.training_union(t["tasks"], t["bugs"])


def batch_refresh(
    spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Publish project health, member performance, bug severity stats and weekly
    trends (replaced) and append the training union."""
    t = _tables(spark, base_dir, "tasks", "bugs", "projects", "members")
    store = ResultStore(spark, root or run_dir(spark, "batch_refresh"))
    results = {
        "project_health": (health.project_health(t["projects"], t["tasks"], t["bugs"], as_of), "overwrite"),
        "member_performance": (health.member_performance(t["members"], t["tasks"], t["bugs"], as_of), "overwrite"),
        "bug_severity_stats": (reports.bug_severity_stats(t["bugs"]), "overwrite"),
        "weekly_trends": (reports.weekly_trends(t["tasks"], t["bugs"]), "overwrite"),
        "training_union": (changes.training_union(t["tasks"], t["bugs"]), "append"),
    }
    # Each write creates its table with the declared columns, even from empty input.
    written = [(name, mode, store.write(name, df, mode)) for name, (df, mode) in results.items()]
    return _summary(spark, written, "mart string, mode string, rows bigint")


def simple_health_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish simple project health, severity distribution and task status distribution."""
    t = _tables(spark, base_dir, "tasks", "bugs", "projects")
    store = ResultStore(spark, root or run_dir(spark, "simple_health_refresh"))
    results = {
        "project_health_simple": health.project_health_simple(t["projects"], t["tasks"], t["bugs"]),
        "severity_distribution": reports.severity_distribution(t["bugs"]),
        "task_status_distribution": reports.task_status_distribution(t["tasks"]),
    }
    written = [(name, store.replace(name, df)) for name, df in results.items()]
    return _summary(spark, written, "mart string, rows bigint")


def export_records(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four export topics as keyed JSON records."""
    tasks = enrich.task_enrich(t["tasks"], t["projects"], t["members"])
    bugs = enrich.bug_enrich(t["bugs"], t["projects"], t["members"])
    rollup = health.project_rollup(t["projects"], t["tasks"], t["bugs"])
    feed = listing.task_event_feed(t["tasks"])
    return {
        "pm.tasks": topics.encode(tasks, "pm.tasks", F.col("id"), F.col("created_at")),
        "pm.bugs": topics.encode(bugs, "pm.bugs", F.col("id"), F.col("created_at")),
        "pm.projects": topics.encode(rollup, "pm.projects", F.col("id"), F.lit(None)),
        "pm.events": topics.encode(feed, "pm.events", F.col("key"), F.col("created_at")),
    }


def snapshot_export(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish enriched tasks and bugs, project rollups and the task feed to four topic folders."""
    t = _tables(spark, base_dir, "tasks", "bugs", "projects", "members")
    store = ResultStore(spark, root or run_dir(spark, "snapshot_export"))
    written = [(topic, store.append(topic, recs)) for topic, recs in export_records(t).items()]
    return _summary(spark, written, "topic string, records bigint")


MARKS = "export_marks"


def incremental_export(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Export tasks and bugs with ids above each topic's stored mark, then advance the marks.

    Records are written first; the marks table is appended only after that
    write is committed, so a failed run exports the same rows again.
    """
    t = _tables(spark, base_dir, "tasks", "bugs", "projects", "members")
    store = ResultStore(spark, root or run_dir(spark, "incremental_export"))
    if store.exists(MARKS):
        marks = store.read(MARKS).groupBy("topic").agg(F.max("mark").alias("mark"))
    else:
        marks = spark.createDataFrame([], "topic string, mark bigint")

    def mark_of(topic: str) -> F.Column:
        return F.coalesce(marks.where(F.col("topic") == topic).select(F.max("mark")).scalar(), F.lit(0))

    sources = {
        "pm.tasks": enrich.task_enrich(t["tasks"], t["projects"], t["members"]),
        "pm.bugs": enrich.bug_enrich(t["bugs"], t["projects"], t["members"]),
    }
    paths = []
    for topic, df in sources.items():
        fresh = df.where(F.col("id") > mark_of(topic))
        records = topics.encode(fresh, topic, F.col("id"), F.col("created_at")).withColumn(
            "id", F.col("key").cast("bigint")
        )
        path, rows = store.write_version(topic, records, "append")
        paths.append(path)
        if rows:
            new_mark = spark.read.parquet(path).agg(F.max("id").alias("mark")).select(F.lit(topic).alias("topic"), "mark")
            store.append(MARKS, new_mark)
    out = spark.read.parquet(*paths)
    return out.select("topic", "id", "key", "value")


def change_apply(spark: SparkSession, base_dir: str, root: str | None = None, as_of: str | None = None) -> DataFrame:
    """Apply the change log: write new task and bug snapshots and the rejects, report counts.

    With ``as_of``, only changes made until then are applied.
    """
    t = _tables(spark, base_dir, "change_log", "tasks", "bugs")
    store = ResultStore(spark, root or run_dir(spark, "change_apply"))
    # Six outputs read the de-duplicated log; materialise it once in the shared folder.
    log = t["change_log"] if as_of is None else t["change_log"].where(F.col("changed_at") <= F.lit(as_of).cast("timestamp"))
    log = changes.normalize_changes(log).checkpoint(eager=True)
    produced = changes.apply_change_log(log, t["tasks"], t["bugs"], normalized=True)
    for name, df in produced.items():
        store.replace(name, df)
    written = {name: store.read(name) for name in produced}
    return changes.change_summary(written)


def apply_deletes(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the task and bug snapshots without the deleted rows; one outcome per deleted or unknown id."""
    t = _tables(spark, base_dir, "change_log", "tasks", "bugs")
    store = ResultStore(spark, root or run_dir(spark, "apply_deletes"))
    store.replace("deletes", changes.apply_deletes(t["change_log"], t["tasks"], t["bugs"]))
    outcomes = store.read("deletes")
    store.replace("rejects", outcomes.where(F.col("outcome") == "unknown_id"))
    for entity in ("task", "bug"):
        store.replace(f"{entity}s", changes.remove_deleted(t[f"{entity}s"], outcomes, entity))
    return outcomes


def reject_invalid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.reject_invalid_rows(_tables(spark, base_dir, *schemas.ENTITY_TABLES))


def entity_ingest_validation(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Typed load of the eight entity tables, quarantine of rule breakers, clean snapshots."""
    tables = _tables(spark, base_dir, *schemas.ENTITY_TABLES)
    store = ResultStore(spark, root or run_dir(spark, "entity_ingest_validation"))
    store.replace("quarantine", validation.reject_invalid_rows(tables))
    quarantine = store.read("quarantine")
    kept = []
    for name, df in tables.items():
        rejected_ids = quarantine.where(F.col("table") == name).select("id").distinct()
        clean = validation.normalize_vocabulary(name, df.join(rejected_ids, "id", "left_anti"))
        kept.append((name, store.replace(name, clean)))
    read = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(name).alias("table"), "rows_read")
        read = part if read is None else read.unionByName(part)
    rejected = quarantine.groupBy("table").agg(F.count_distinct("id").alias("rows_rejected"))
    kept_df = _summary(spark, kept, "table string, rows_kept bigint")
    out = read.join(kept_df, "table").join(rejected, "table", "left")
    return out.select(
        "table", "rows_read", "rows_kept", F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected")
    )


def dashboard_stats(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All dashboard figures as one long table ``(section, key, metric, value, text)``.

    Sections: totals, open bug severities, tasks per member, progress of
    non-closed projects, seven-day throughput, open work per member and the
    recent activity feed.
    """
    t = _tables(spark, base_dir, "projects", "tasks", "bugs", "stories", "members", "activities")

    def long(df: DataFrame, section: str, key: F.Column, metrics: list[str], text: F.Column | None = None):
        stacked = None
        for m in metrics:
            part = df.select(
                F.lit(section).alias("section"), key.cast("string").alias("key"), F.lit(m).alias("metric"),
                F.col(m).cast("double").alias("value"),
                (text if text is not None else F.lit(None)).cast("string").alias("text"),
            )
            stacked = part if stacked is None else stacked.unionByName(part)
        return stacked

    kpis = reports.dashboard_kpis(spark, t["projects"], t["tasks"], t["bugs"], t["stories"], t["members"])
    parts = [
        long(kpis, "totals", F.lit(""), kpis.columns),
        long(reports.open_bug_severity(t["bugs"]), "open_bug_severity", F.col("severity"), ["count"], F.col("label")),
        long(reports.tasks_by_user(t["members"], t["tasks"]), "tasks_by_user", F.col("user_id"), ["total", "done"],
             F.col("realname")),
        long(reports.project_progress(t["projects"], t["tasks"], dashboard=True), "project_progress",
             F.col("project_id"), ["total", "done", "progress"], F.col("name")),
        long(reports.daily_throughput(spark, t["tasks"], t["bugs"], as_of), "daily_throughput", F.col("bucket"),
             ["tasks_finished", "bugs_resolved"], F.col("label")),
        long(reports.user_open_work(t["members"], t["tasks"], t["bugs"]), "user_open_work", F.col("user_id"),
             ["open_tasks", "active_bugs"]),
        long(listing.recent_activity(t["activities"]), "recent_activity", F.col("id"), ["user_id"],
             F.concat_ws(" ", F.col("time"), F.col("action"), F.col("object_name"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def task_status_times(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """How long tasks stay in each status, per project."""
    t = _tables(spark, base_dir, "change_log", "tasks", "bugs")
    log = changes.normalize_changes(t["change_log"]).checkpoint(eager=True)
    return history.task_status_times(log, t["tasks"], t["bugs"], as_of, normalized=True)


def project_health_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects whose health the change log moves, before and after it."""
    t = _tables(spark, base_dir, "projects", "tasks", "bugs", "change_log")
    log = changes.normalize_changes(t["change_log"]).checkpoint(eager=True)
    new = changes.apply_change_log(log, t["tasks"], t["bugs"], normalized=True)
    return health.project_health_changes(t["projects"], t["tasks"], t["bugs"], new["tasks"], new["bugs"])


def change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every task and bug that the snapshots and the change log tell of."""
    t = _tables(spark, base_dir, "change_log", "tasks", "bugs")
    log = changes.normalize_changes(t["change_log"]).checkpoint(eager=True)
    return history.change_history(log, t["tasks"], t["bugs"], normalized=True)
