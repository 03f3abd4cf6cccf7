"""Aggregate reports: distributions, trends, dashboard totals, per-member counts.

All are grouped or global aggregates, which Spark runs as partial (map-side)
plus final hash aggregation; a hot key never ships more than one partial row
per map task.  One-row summaries combine per-table aggregates through scalar
subqueries, which the optimizer merges so each table is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracklake.functions.expr import (
    DEFAULT_AS_OF,
    SEVERITY_DISPLAY,
    band_index,
    count_where,
    display_label,
    is_word,
    round_half_up,
    severity_label,
    ts_literal,
    word,
)


def bug_severity_stats(bugs: DataFrame) -> DataFrame:
    """Counts, resolved counts and mean resolution hours per project and raw severity."""
    both = F.col("resolved_at").isNotNull() & F.col("created_at").isNotNull()
    hours = (F.unix_micros("resolved_at") - F.unix_micros("created_at")) / F.lit(3.6e9)
    return bugs.groupBy("project_id", "severity").agg(
        F.count(F.lit(1)).alias("count"),
        count_where(is_word("status", "resolved")).alias("resolved_count"),
        F.avg(F.when(both, hours)).alias("avg_resolve_hours"),
    )


def severity_distribution(bugs: DataFrame) -> DataFrame:
    """Bugs per normalised label (unknown counts as minor), sorted by label."""
    return (
        bugs.groupBy(severity_label("severity", "minor").alias("severity_label"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("severity_label")
    )


def task_status_distribution(tasks: DataFrame) -> DataFrame:
    """Tasks per trimmed, lower-cased status, null first, then ascending."""
    return (
        tasks.groupBy(word("status").alias("status"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("status").asc_nulls_first())
    )


def distribution_shares(tasks: DataFrame) -> DataFrame:
    """Each status's share of all tasks in percent (unrounded)."""
    dist = tasks.groupBy(word("status").alias("status")).agg(F.count(F.lit(1)).alias("count"))
    # The window runs over the aggregated rows (one per distinct status), not over tasks.
    total = F.sum("count").over(Window.partitionBy())
    return dist.select("status", "count", (F.col("count") / total * 100.0).alias("share_pct"))


def open_bug_severity(bugs: DataFrame) -> DataFrame:
    """Bugs whose status is not closed, per severity, with its display label."""
    open_bugs = bugs.where(word("status") != "closed")
    counted = open_bugs.groupBy(word("severity").alias("severity")).agg(F.count(F.lit(1)).alias("count"))
    return counted.select("severity", display_label(F.col("severity"), SEVERITY_DISPLAY).alias("label"), "count")


def week_start(ts) -> F.Column:
    """The Sunday on or before the UTC date of ``ts``."""
    d = F.to_date(ts)
    return F.date_sub(d, F.dayofweek(d) - 1)


def weekly_trends(tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Per Sunday-start creation week and project: tasks created/done, bugs found/resolved."""
    return _period_trends(tasks, bugs, week_start, "week_start")


def monthly_trends(tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Per calendar month of creation and project: tasks created/done, bugs found/resolved."""
    return _period_trends(tasks, bugs, lambda ts: F.trunc(F.to_date(ts), "month"), "month_start")


def _period_trends(tasks: DataFrame, bugs: DataFrame, period, name: str) -> DataFrame:
    """Counts per (period start, project); the period key is named ``name`` on output."""
    t = (
        tasks.where(F.col("created_at").isNotNull())
        .groupBy(period(F.col("created_at")).alias("week_start"), "project_id")
        .agg(
            F.count(F.lit(1)).alias("tasks_created"),
            count_where(is_word("status", "done")).alias("tasks_done"),
        )
    )
    b = (
        bugs.where(F.col("created_at").isNotNull())
        .groupBy(
            period(F.col("created_at")).alias("week_start"),
            F.coalesce(F.col("project_id"), F.lit(0)).cast("bigint").alias("project_id"),
        )
        .agg(
            F.count(F.lit(1)).alias("bugs_found"),
            count_where(is_word("status", "resolved")).alias("bugs_resolved"),
        )
    )
    out = t.join(b, ["week_start", "project_id"], "full_outer")
    for c in ("tasks_created", "tasks_done", "bugs_found", "bugs_resolved"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out.select(
        F.col("week_start").alias(name), "project_id", "tasks_created", "tasks_done", "bugs_found", "bugs_resolved"
    )


def daily_throughput(
    spark: SparkSession, tasks: DataFrame, bugs: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Tasks finished and bugs resolved in seven 24-hour buckets ending at ``as_of``."""
    end = ts_literal(as_of)
    start = end - F.expr("INTERVAL 7 DAYS")

    def bucketed(df: DataFrame, ts_col: str, alias: str) -> DataFrame:
        ts = F.col(ts_col)
        micros = F.unix_micros(ts) - F.unix_micros(start)
        return (
            df.where(ts.isNotNull() & (ts >= start) & (ts < end))
            .groupBy(F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias(alias))
        )

    buckets = spark.range(7).select(F.col("id").cast("int").alias("bucket"))
    out = (
        buckets.join(bucketed(tasks, "finished_date", "tasks_finished"), "bucket", "left")
        .join(bucketed(bugs, "resolved_at", "bugs_resolved"), "bucket", "left")
        .withColumn("bucket_start", start + F.make_interval(days=F.col("bucket")))
    )
    return out.select(
        "bucket",
        "bucket_start",
        F.date_format("bucket_start", "MM-dd").alias("label"),
        F.coalesce("tasks_finished", F.lit(0)).cast("bigint").alias("tasks_finished"),
        F.coalesce("bugs_resolved", F.lit(0)).cast("bigint").alias("bugs_resolved"),
    )


def _table_figures(df: DataFrame, **figures: F.Column) -> F.Column:
    """One scalar subquery computing several figures of one table in a single scan."""
    return df.select(F.struct(*[c.alias(n) for n, c in figures.items()])).scalar()


def dashboard_kpis(
    spark: SparkSession,
    projects: DataFrame,
    tasks: DataFrame,
    bugs: DataFrame,
    stories: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """One row of dashboard totals and working-state counts (one scan per table)."""
    one = F.lit(1)
    p = _table_figures(projects, n=F.count(one))
    t = _table_figures(
        tasks, n=F.count(one), doing=count_where(is_word("status", "doing")), done=count_where(is_word("status", "done"))
    )
    b = _table_figures(
        bugs, n=F.count(one), active=count_where(is_word("status", "active")),
        resolved=count_where(is_word("status", "resolved")),
    )
    s = _table_figures(stories, n=F.count(one), working=count_where(is_word("status", "active", "developing", "testing")))
    m = _table_figures(members, n=F.count(one))
    row = spark.range(1).select(p.alias("p"), t.alias("t"), b.alias("b"), s.alias("s"), m.alias("m"))
    return row.select(
        F.col("p.n").alias("total_projects"),
        F.col("t.n").alias("total_tasks"),
        F.col("b.n").alias("total_bugs"),
        F.col("s.n").alias("total_stories"),
        F.col("m.n").alias("total_members"),
        F.col("t.doing").alias("tasks_doing"),
        F.col("t.done").alias("tasks_done"),
        F.col("b.active").alias("bugs_active"),
        F.col("b.resolved").alias("bugs_resolved"),
        F.col("s.working").alias("stories_in_progress"),
    )


def completion_summary(spark: SparkSession, projects: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """One row: projects, tasks, bugs, done tasks, active bugs and completion percent."""
    one = F.lit(1)
    p = _table_figures(projects, n=F.count(one))
    t = _table_figures(tasks, n=F.count(one), done=count_where(is_word("status", "done")))
    b = _table_figures(bugs, n=F.count(one), active=count_where(is_word("status", "active")))
    row = spark.range(1).select(p.alias("p"), t.alias("t"), b.alias("b")).select(
        F.col("p.n").alias("projects"),
        F.col("t.n").alias("tasks"),
        F.col("b.n").alias("bugs"),
        F.col("t.done").alias("done_tasks"),
        F.col("b.active").alias("active_bugs"),
    )
    pct = F.when(F.col("tasks") > 0, round_half_up(F.col("done_tasks") / F.col("tasks") * 100.0, 1)).otherwise(0.0)
    return row.withColumn("completion_pct", pct.cast("double"))


def _member_counts(members: DataFrame, facts: DataFrame, aggs: dict[str, F.Column]) -> DataFrame:
    counted = (
        facts.where(F.col("assigned_to").isNotNull())
        .groupBy(F.col("assigned_to").alias("user_id"))
        .agg(*[c.alias(n) for n, c in aggs.items()])
    )
    out = members.select(F.col("id").alias("user_id"), "realname").join(counted, "user_id", "left")
    for n in aggs:
        out = out.withColumn(n, F.coalesce(F.col(n), F.lit(0)).cast("bigint"))
    return out


def tasks_by_user(members: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per member: assigned and done tasks, zeros for members without tasks."""
    return _member_counts(
        members, tasks, {"total": F.count(F.lit(1)), "done": count_where(is_word("status", "done"))}
    ).select("user_id", "realname", "total", "done")


def user_open_work(members: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Per member: open tasks (todo or doing) and active bugs."""
    t = _member_counts(members, tasks, {"open_tasks": count_where(is_word("status", "todo", "doing"))})
    b = _member_counts(members, bugs, {"active_bugs": count_where(is_word("status", "active"))})
    return t.select("user_id", "open_tasks").join(b.select("user_id", "active_bugs"), "user_id")


def project_status_counts(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per project: tasks in todo, doing, done and closed (0 when none)."""
    states = ("todo", "doing", "done", "closed")
    counted = tasks.groupBy("project_id").agg(*[count_where(is_word("status", s)).alias(s) for s in states])
    out = projects.select(F.col("id").alias("project_id")).join(counted, "project_id", "left")
    for s in states:
        out = out.withColumn(s, F.coalesce(F.col(s), F.lit(0)).cast("bigint"))
    return out


def project_progress(projects: DataFrame, tasks: DataFrame, dashboard: bool = False) -> DataFrame:
    """Per project completion percent from its tasks (0 for an empty project)."""
    counted = tasks.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("total"), count_where(is_word("status", "done")).alias("done")
    )
    p = projects
    if dashboard:
        p = p.where(~F.coalesce(is_word("status", "closed"), F.lit(False)))
    out = p.select(F.col("id").alias("project_id"), "name", "status").join(counted, "project_id", "left")
    out = out.withColumn("total", F.coalesce("total", F.lit(0)).cast("bigint")).withColumn(
        "done", F.coalesce("done", F.lit(0)).cast("bigint")
    )
    progress = F.when(F.col("total") > 0, round_half_up(F.col("done") / F.col("total") * 100.0, 1)).otherwise(0.0)
    return out.withColumn("progress", progress.cast("double"))


def progress_bands(
    projects: DataFrame, tasks: DataFrame, thresholds: Sequence[float] = (80, 50, 20)
) -> DataFrame:
    """Per project remaining tasks and the index of the first threshold reached."""
    counted = tasks.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("total"), count_where(is_word("status", "done")).alias("done")
    )
    out = projects.select(F.col("id").alias("project_id")).join(counted, "project_id", "left")
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    done = F.coalesce("done", F.lit(0)).cast("bigint")
    out = out.select("project_id", total.alias("total"), done.alias("done"))
    progress = F.when(F.col("total") > 0, F.col("done") / F.col("total") * 100.0).otherwise(0.0)
    return out.select(
        "project_id", "total", "done",
        F.greatest(F.col("total") - F.col("done"), F.lit(0)).cast("bigint").alias("remaining"),
        progress.cast("double").alias("progress"),
        band_index(progress, thresholds).alias("band"),
    )


def data_insights(
    tasks: DataFrame, bugs: DataFrame, projects: DataFrame, members: DataFrame, products: DataFrame, stories: DataFrame
) -> DataFrame:
    """Long table of status and severity histograms and entity totals."""

    def hist(df: DataFrame, metric: str, column: str) -> DataFrame:
        return df.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(metric).alias("metric"), "key", "count"
        )

    def total(df: DataFrame, key: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("count")).select(F.lit("total").alias("metric"), F.lit(key).alias("key"), "count")

    parts = [
        hist(tasks, "task_status", "status"),
        hist(bugs, "bug_severity", "severity"),
        hist(projects, "project_status", "status"),
        total(members, "members"),
        total(products, "products"),
        total(stories, "stories"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(members: DataFrame, products: DataFrame, projects: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Row count of each core entity table."""
    named = [("members", members), ("products", products), ("projects", projects), ("tasks", tasks), ("bugs", bugs)]
    out = None
    for name, df in named:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def asset_catalogue(part: DataFrame) -> DataFrame:
    """Data-asset catalogue: one asset per part."""
    return part.select(
        F.col("p_partkey").cast("string").alias("key"),
        F.col("p_name").alias("name"),
        F.col("p_type").alias("category"),
        (F.col("p_size") % 5 + 1).cast("int").alias("value_level"),
        (F.lit(80) + F.col("p_partkey") % 20).cast("double").alias("quality_score"),
        F.col("p_size").cast("bigint").alias("data_volume"),
    )


def asset_overview(catalogue: DataFrame) -> DataFrame:
    """One row: categories (count and sorted list), assets, volume, mean quality, high-value assets."""
    return catalogue.agg(
        F.count_distinct("category").alias("category_count"),
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.count(F.lit(1)).alias("asset_count"),
        F.coalesce(F.sum("data_volume"), F.lit(0)).cast("bigint").alias("total_volume"),
        round_half_up(F.avg("quality_score"), 1).alias("avg_quality"),
        count_where(F.col("value_level") >= 4).alias("high_value_count"),
    )


def list_assets(catalogue: DataFrame, category: str | None = None) -> DataFrame:
    """The catalogue, optionally one category (exact match)."""
    out = catalogue if category is None else catalogue.where(F.col("category") == F.lit(category))
    return out.select("key", "name", "category", "value_level", "quality_score", "data_volume")


BUG_SEVERITY_STATS_SQL = """
SELECT project_id, severity, count(*) AS count,
  count(*) FILTER (WHERE lower(trim(status)) = 'resolved') AS resolved_count,
  avg(CASE WHEN resolved_at IS NOT NULL AND created_at IS NOT NULL
      THEN (epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9 END) AS avg_resolve_hours
FROM bugs GROUP BY project_id, severity
"""

SEVERITY_DISTRIBUTION_SQL = """
SELECT CASE
    WHEN lower(trim(severity)) IN ('1', 'fatal', 'critical') THEN 'fatal'
    WHEN lower(trim(severity)) IN ('2', 'serious', 'major') THEN 'serious'
    WHEN lower(trim(severity)) IN ('3', 'normal') THEN 'normal'
    WHEN lower(trim(severity)) IN ('4', 'minor') THEN 'minor'
    WHEN lower(trim(severity)) = 'suggestion' THEN 'suggestion'
    ELSE 'minor' END AS severity_label,
  count(*) AS count
FROM bugs GROUP BY 1 ORDER BY 1
"""

TASK_STATUS_DISTRIBUTION_SQL = """
SELECT lower(trim(status)) AS status, count(*) AS count FROM tasks GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

DISTRIBUTION_SHARES_SQL = """
SELECT lower(trim(status)) AS status, count(*) AS count,
  count(*) / (SELECT count(*) FROM tasks) * 100.0 AS share_pct
FROM tasks GROUP BY 1
"""

OPEN_BUG_SEVERITY_SQL = """
SELECT lower(trim(severity)) AS severity,
  CASE lower(trim(severity))
    WHEN 'fatal' THEN '致命' WHEN 'serious' THEN '严重' WHEN 'normal' THEN '一般' WHEN 'minor' THEN '轻微'
    WHEN 'suggestion' THEN '建议' WHEN 'critical' THEN '致命' WHEN 'major' THEN '严重'
    ELSE lower(trim(severity)) END AS label,
  count(*) AS count
FROM bugs WHERE lower(trim(status)) <> 'closed' GROUP BY 1
"""

WEEKLY_TRENDS_SQL = """
WITH t AS (
  SELECT CAST(created_at AS DATE) - CAST(dayofweek(CAST(created_at AS DATE)) AS INTEGER) AS week_start, project_id,
    count(*) AS tasks_created, count(*) FILTER (WHERE lower(trim(status)) = 'done') AS tasks_done
  FROM tasks WHERE created_at IS NOT NULL GROUP BY 1, 2),
b AS (
  SELECT CAST(created_at AS DATE) - CAST(dayofweek(CAST(created_at AS DATE)) AS INTEGER) AS week_start,
    coalesce(project_id, 0) AS project_id,
    count(*) AS bugs_found, count(*) FILTER (WHERE lower(trim(status)) = 'resolved') AS bugs_resolved
  FROM bugs WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(t.week_start, b.week_start) AS week_start, coalesce(t.project_id, b.project_id) AS project_id,
  coalesce(tasks_created, 0)::BIGINT AS tasks_created, coalesce(tasks_done, 0)::BIGINT AS tasks_done,
  coalesce(bugs_found, 0)::BIGINT AS bugs_found, coalesce(bugs_resolved, 0)::BIGINT AS bugs_resolved
FROM t FULL OUTER JOIN b ON t.week_start = b.week_start AND t.project_id = b.project_id
"""

DAILY_THROUGHPUT_SQL = """
WITH k AS (SELECT TIMESTAMPTZ '2024-12-31 00:00:00+00' - INTERVAL 7 DAY AS s, TIMESTAMPTZ '2024-12-31 00:00:00+00' AS e),
b AS (SELECT range::INTEGER AS bucket FROM range(7)),
t AS (SELECT CAST(floor((epoch_us(finished_date) - epoch_us(k.s)) / 86400000000) AS INTEGER) AS bucket, count(*) AS n
      FROM tasks, k WHERE finished_date >= k.s AND finished_date < k.e GROUP BY 1),
g AS (SELECT CAST(floor((epoch_us(resolved_at) - epoch_us(k.s)) / 86400000000) AS INTEGER) AS bucket, count(*) AS n
      FROM bugs, k WHERE resolved_at >= k.s AND resolved_at < k.e GROUP BY 1)
SELECT b.bucket, k.s + b.bucket * INTERVAL 1 DAY AS bucket_start,
  strftime(k.s + b.bucket * INTERVAL 1 DAY, '%m-%d') AS label,
  coalesce(t.n, 0)::BIGINT AS tasks_finished, coalesce(g.n, 0)::BIGINT AS bugs_resolved
FROM b CROSS JOIN k LEFT JOIN t ON t.bucket = b.bucket LEFT JOIN g ON g.bucket = b.bucket
"""

DASHBOARD_KPIS_SQL = """
SELECT (SELECT count(*) FROM projects) AS total_projects,
  (SELECT count(*) FROM tasks) AS total_tasks,
  (SELECT count(*) FROM bugs) AS total_bugs,
  (SELECT count(*) FROM stories) AS total_stories,
  (SELECT count(*) FROM members) AS total_members,
  (SELECT count(*) FROM tasks WHERE lower(trim(status)) = 'doing') AS tasks_doing,
  (SELECT count(*) FROM tasks WHERE lower(trim(status)) = 'done') AS tasks_done,
  (SELECT count(*) FROM bugs WHERE lower(trim(status)) = 'active') AS bugs_active,
  (SELECT count(*) FROM bugs WHERE lower(trim(status)) = 'resolved') AS bugs_resolved,
  (SELECT count(*) FROM stories WHERE lower(trim(status)) IN ('active', 'developing', 'testing')) AS stories_in_progress
"""

COMPLETION_SUMMARY_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM projects) AS projects, (SELECT count(*) FROM tasks) AS tasks,
  (SELECT count(*) FROM bugs) AS bugs,
  (SELECT count(*) FROM tasks WHERE lower(trim(status)) = 'done') AS done_tasks,
  (SELECT count(*) FROM bugs WHERE lower(trim(status)) = 'active') AS active_bugs)
SELECT *, CASE WHEN tasks > 0 THEN CAST(round(CAST(done_tasks / tasks * 100.0 AS DECIMAL(38,12)), 1) AS DOUBLE)
  ELSE 0.0 END AS completion_pct FROM c
"""

TASKS_BY_USER_SQL = """
SELECT m.id AS user_id, m.realname, coalesce(t.total, 0)::BIGINT AS total, coalesce(t.done, 0)::BIGINT AS done
FROM members m LEFT JOIN (
  SELECT assigned_to, count(*) AS total, count(*) FILTER (WHERE lower(trim(status)) = 'done') AS done
  FROM tasks GROUP BY assigned_to) t ON t.assigned_to = m.id
"""

USER_OPEN_WORK_SQL = """
SELECT m.id AS user_id, coalesce(t.n, 0)::BIGINT AS open_tasks, coalesce(b.n, 0)::BIGINT AS active_bugs
FROM members m
LEFT JOIN (SELECT assigned_to, count(*) FILTER (WHERE lower(trim(status)) IN ('todo', 'doing')) AS n
           FROM tasks GROUP BY 1) t ON t.assigned_to = m.id
LEFT JOIN (SELECT assigned_to, count(*) FILTER (WHERE lower(trim(status)) = 'active') AS n
           FROM bugs GROUP BY 1) b ON b.assigned_to = m.id
"""

PROJECT_STATUS_COUNTS_SQL = """
SELECT p.id AS project_id,
  coalesce(t.todo, 0)::BIGINT AS todo, coalesce(t.doing, 0)::BIGINT AS doing,
  coalesce(t.done, 0)::BIGINT AS done, coalesce(t.closed, 0)::BIGINT AS closed
FROM projects p LEFT JOIN (
  SELECT project_id,
    count(*) FILTER (WHERE lower(trim(status)) = 'todo') AS todo,
    count(*) FILTER (WHERE lower(trim(status)) = 'doing') AS doing,
    count(*) FILTER (WHERE lower(trim(status)) = 'done') AS done,
    count(*) FILTER (WHERE lower(trim(status)) = 'closed') AS closed
  FROM tasks GROUP BY project_id) t ON t.project_id = p.id
"""

PROJECT_PROGRESS_SQL = """
SELECT p.id AS project_id, p.name, p.status, coalesce(t.total, 0)::BIGINT AS total, coalesce(t.done, 0)::BIGINT AS done,
  CASE WHEN coalesce(t.total, 0) > 0 THEN CAST(round(CAST(t.done / t.total * 100.0 AS DECIMAL(38,12)), 1) AS DOUBLE)
       ELSE 0.0 END AS progress
FROM projects p LEFT JOIN (
  SELECT project_id, count(*) AS total, count(*) FILTER (WHERE lower(trim(status)) = 'done') AS done
  FROM tasks GROUP BY project_id) t ON t.project_id = p.id
"""

PROGRESS_BANDS_SQL = """
WITH c AS (
  SELECT p.id AS project_id, coalesce(t.total, 0)::BIGINT AS total, coalesce(t.done, 0)::BIGINT AS done
  FROM projects p LEFT JOIN (
    SELECT project_id, count(*) AS total, count(*) FILTER (WHERE lower(trim(status)) = 'done') AS done
    FROM tasks GROUP BY project_id) t ON t.project_id = p.id),
g AS (SELECT *, CASE WHEN total > 0 THEN done / total * 100.0 ELSE 0.0 END AS progress FROM c)
SELECT project_id, total, done, greatest(total - done, 0)::BIGINT AS remaining, progress,
  (CASE WHEN progress >= 80 THEN 0 WHEN progress >= 50 THEN 1 WHEN progress >= 20 THEN 2 ELSE 3 END)::INTEGER AS band
FROM g
"""

DATA_INSIGHTS_SQL = """
SELECT 'task_status' AS metric, status AS key, count(*) AS count FROM tasks GROUP BY status
UNION ALL SELECT 'bug_severity', severity, count(*) FROM bugs GROUP BY severity
UNION ALL SELECT 'project_status', status, count(*) FROM projects GROUP BY status
UNION ALL SELECT 'total', 'members', count(*) FROM members
UNION ALL SELECT 'total', 'products', count(*) FROM products
UNION ALL SELECT 'total', 'stories', count(*) FROM stories
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'members' AS table_name, count(*) AS rows FROM members
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'projects', count(*) FROM projects
UNION ALL SELECT 'tasks', count(*) FROM tasks
UNION ALL SELECT 'bugs', count(*) FROM bugs
"""

ASSET_OVERVIEW_SQL = """
WITH a AS (SELECT p_type AS category, (p_size % 5 + 1) AS value_level, (80 + p_partkey % 20)::DOUBLE AS quality_score,
                  p_size::BIGINT AS data_volume FROM part)
SELECT count(DISTINCT category) AS category_count,
  list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) AS categories,
  count(*) AS asset_count, coalesce(sum(data_volume), 0)::BIGINT AS total_volume,
  CAST(round(CAST(avg(quality_score) AS DECIMAL(38,12)), 1) AS DOUBLE) AS avg_quality,
  count(*) FILTER (WHERE value_level >= 4) AS high_value_count
FROM a
"""

LIST_ASSETS_SQL = """
SELECT CAST(p_partkey AS VARCHAR) AS key, p_name AS name, p_type AS category, (p_size % 5 + 1)::INTEGER AS value_level,
  (80 + p_partkey % 20)::DOUBLE AS quality_score, p_size::BIGINT AS data_volume
FROM part
"""

MONTHLY_TRENDS_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month_start, project_id,
    count(*) AS tasks_created, count(*) FILTER (WHERE lower(trim(status)) = 'done') AS tasks_done
  FROM tasks WHERE created_at IS NOT NULL GROUP BY 1, 2),
b AS (
  SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month_start,
    coalesce(project_id, 0) AS project_id,
    count(*) AS bugs_found, count(*) FILTER (WHERE lower(trim(status)) = 'resolved') AS bugs_resolved
  FROM bugs WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(t.month_start, b.month_start) AS month_start, coalesce(t.project_id, b.project_id) AS project_id,
  coalesce(tasks_created, 0)::BIGINT AS tasks_created, coalesce(tasks_done, 0)::BIGINT AS tasks_done,
  coalesce(bugs_found, 0)::BIGINT AS bugs_found, coalesce(bugs_resolved, 0)::BIGINT AS bugs_resolved
FROM t FULL OUTER JOIN b ON t.month_start = b.month_start AND t.project_id = b.project_id
"""
