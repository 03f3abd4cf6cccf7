"""List views, search, lookups, top-k feeds and log classification.

A page is ``where(filters).orderBy(keys).offset(o).limit(n)``: Spark plans
it as a distributed top-k (each task keeps its best ``o + n`` rows) with no
global sort, and the filtered total is a scalar subquery attached to the
page, so no job ever materialises the whole ordered list.  Names are looked
up after the page is cut, so the join touches only page rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.expr import (
    PRIORITY_VALUES,
    SEVERITY_DISPLAY,
    STATUS_DISPLAY,
    col_of,
    display_label,
    lookup,
    severity_rank,
    word,
)
from tracklake.operators.enrich import attach_name

# Columns searched by each entity's free-text search.
SEARCH_COLUMNS = {
    "projects": ("name",),
    "bugs": ("title",),
    "products": ("name", "code"),
    "members": ("realname", "account"),
    "tasks": (),
}


def _switched_off(value) -> bool:
    return value is None or value == "" or (not isinstance(value, bool) and value == 0)


def filter_predicate(df: DataFrame, filters: Mapping[str, object] | None) -> Column:
    """AND of the active equality filters; strings compare trimmed and case-insensitively."""
    pred = F.lit(True)
    for column, value in (filters or {}).items():
        if _switched_off(value):
            continue
        if isinstance(value, str):
            pred = pred & (word(column) == F.lit(value.strip().lower()))
        else:
            pred = pred & (F.col(column) == F.lit(value))
    return pred


def search_predicate(columns: Sequence[str], search: str | None) -> Column:
    """Case-insensitive substring search; ``%`` and ``_`` act as wildcards, a backslash does not."""
    if not search or not columns:
        return F.lit(True)
    pattern = "%" + search.replace("\\", "\\\\") + "%"
    pred = F.lit(False)
    for c in columns:
        pred = pred | F.coalesce(F.col(c).ilike(pattern), F.lit(False))
    return pred


def entity_filter_search(
    df: DataFrame, entity: str, filters: Mapping[str, object] | None = None, search: str | None = None
) -> DataFrame:
    """Ids of the rows passing the filters and the search."""
    pred = filter_predicate(df, filters) & search_predicate(SEARCH_COLUMNS[entity], search)
    return df.where(pred).select("id")


def paginate(
    df: DataFrame, order: Sequence[Column], page: int, page_size: int, max_page_size: int
) -> DataFrame:
    """One page of ``df`` in ``order`` plus ``total``, the row count of ``df``."""
    if page < 1:
        raise ValueError("page starts at 1")
    if not 1 <= page_size <= max_page_size:
        raise ValueError(f"page_size must be between 1 and {max_page_size}")
    total = df.select(F.count(F.lit(1))).scalar()
    start = (page - 1) * page_size
    cut = df.orderBy(*order).limit(start + page_size).offset(start)
    return cut.withColumn("total", total)


def list_projects(
    projects: DataFrame, tasks: DataFrame, search: str | None = None, status: str | None = None,
    page: int = 1, page_size: int = 20,
) -> DataFrame:
    """Projects newest first with computed progress and the filtered total."""
    kept = projects.where(filter_predicate(projects, {"status": status}) & search_predicate(("name",), search))
    cut = paginate(kept.select("id", "name", "code", "status"), [F.col("id").desc()], page, page_size, 100)
    counted = (
        tasks.join(F.broadcast(cut.select(F.col("id").alias("project_id"))), "project_id", "left_semi")
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(word("status") == "done", F.lit(False))).alias("d"))
    )
    out = cut.join(counted, cut["id"] == counted["project_id"], "left")
    progress = F.when(F.col("n") > 0, F.round((F.col("d") / F.col("n") * 100).cast("decimal(38,12)"), 1)).otherwise(0)
    return out.select("id", "name", "code", "status", progress.cast("double").alias("progress"), "total")


def _named(page: DataFrame, projects: DataFrame, members: DataFrame) -> DataFrame:
    page = attach_name(page, members, "assigned_to", "realname", "assignee_name")
    return attach_name(page, projects, "project_id", "name", "project_name")


def list_tasks(
    tasks: DataFrame, projects: DataFrame, members: DataFrame, project_id=None, status=None,
    assigned_to=None, page: int = 1, page_size: int = 50, order: str = "text",
) -> DataFrame:
    """Tasks by priority descending, then id descending, with names.

    ``order="text"`` sorts the stored priority as text (so medium, low,
    high); ``order="rank"`` sorts by urgency (urgent, high, medium, low).
    """
    kept = tasks.where(
        filter_predicate(tasks, {"project_id": project_id, "status": status, "assigned_to": assigned_to})
    ).select("id", "name", "status", "priority", "project_id", "assigned_to")
    key = F.col("priority") if order == "text" else priority_value_or_null(F.col("priority"))
    cut = paginate(kept, [key.desc_nulls_last(), F.col("id").desc()], page, page_size, 200)
    return _named(cut, projects, members).select(
        "id", "name", "status", "priority", "project_id", "assigned_to", "assignee_name", "project_name", "total"
    )


def list_bugs(
    bugs: DataFrame, projects: DataFrame, members: DataFrame, search=None, status=None, severity=None,
    product_id=None, project_id=None, assigned_to=None, page: int = 1, page_size: int = 20,
    order: str = "text",
) -> DataFrame:
    """Bugs by severity descending, then id descending, with names.

    ``order="text"`` sorts the stored severity as text; ``order="rank"``
    puts the most severe first (fatal, serious, normal, minor, suggestion).
    """
    filters = {
        "status": status, "severity": severity, "product_id": product_id,
        "project_id": project_id, "assigned_to": assigned_to,
    }
    kept = bugs.where(filter_predicate(bugs, filters) & search_predicate(("title",), search)).select(
        "id", "title", "severity", "status", "project_id", "assigned_to"
    )
    key = F.col("severity").desc_nulls_last() if order == "text" else severity_rank("severity", None).asc_nulls_last()
    cut = paginate(kept, [key, F.col("id").desc()], page, page_size, 500)
    return _named(cut, projects, members).select(
        "id", "title", "severity", "status", "project_id", "assigned_to", "assignee_name", "project_name", "total"
    )


def priority_value_or_null(c: Column) -> Column:
    """Urgency of a task priority (urgent highest); unknown values are null."""
    return lookup(word(c), PRIORITY_VALUES)


def list_products(products: DataFrame, search=None, status=None, page: int = 1, page_size: int = 20) -> DataFrame:
    kept = products.where(
        filter_predicate(products, {"status": status}) & search_predicate(("name", "code"), search)
    ).select("id", "name", "code", "status")
    return paginate(kept, [F.col("id").desc()], page, page_size, 100)


def list_stories(
    stories: DataFrame, product_id: int, status=None, page: int = 1, page_size: int = 20
) -> DataFrame:
    kept = stories.where(
        (F.col("product_id") == F.lit(product_id)) & filter_predicate(stories, {"status": status})
    ).select("id", "title", "status", "priority", "estimate")
    return paginate(kept, [F.col("priority").desc_nulls_last(), F.col("id").desc()], page, page_size, 100)


def list_users(
    members: DataFrame, departments: DataFrame, search=None, role=None, department_id=None,
    page: int = 1, page_size: int = 50,
) -> DataFrame:
    kept = members.where(
        filter_predicate(members, {"role": role, "department_id": department_id})
        & search_predicate(("realname", "account"), search)
    ).select("id", "account", "realname", "role", "department_id")
    cut = paginate(kept, [F.col("id").asc()], page, page_size, 100)
    cut = attach_name(cut, departments, "department_id", "name", "department_name")
    return cut.select("id", "account", "realname", "role", "department_id", "department_name", "total")


def list_departments(departments: DataFrame) -> DataFrame:
    """Departments in display order.  The table is small and fixed in size."""
    from pyspark.sql.window import Window

    w = Window.orderBy(F.col("sort").asc_nulls_last(), F.col("id").asc())
    return departments.select(
        F.row_number().over(w).cast("int").alias("position"), "id", "name", "parent_id", "sort"
    )


def entity_lookup(bugs: DataFrame, ids: DataFrame) -> DataFrame:
    """Requested bug ids with their public columns, ``found`` false for unknown ids."""
    wanted = ids.select(F.col("id").cast("bigint").alias("id")).where(F.col("id").isNotNull()).distinct()
    cols = bugs.select("id", "title", "status", "severity", "project_id", "assigned_to").withColumn("found", F.lit(True))
    out = wanted.join(cols, "id", "left")
    return out.select(
        "id", F.coalesce("found", F.lit(False)).alias("found"), "title", "status", "severity", "project_id", "assigned_to"
    )


def recent_activity(activities: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest activity entries (by time, then id) with a display time."""
    top = activities.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc()).limit(k)
    time = F.coalesce(F.date_format("created_at", "MM-dd HH:mm"), F.lit(""))
    return top.select("id", "user_id", "action", "object_type", "object_name", time.alias("time"))


def task_event_feed(tasks: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` newest tasks as feed events with a display title and message key."""
    top = tasks.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc()).limit(k)
    return top.select(
        F.lit("task").alias("event_type"),
        F.col("id").alias("entity_id"),
        F.concat(F.lit("Task #"), F.col("id").cast("string"), F.lit(": "), F.col("name")).alias("title"),
        "status",
        "created_at",
        F.concat(F.lit("task_"), F.col("id").cast("string")).alias("key"),
    )


def open_deadline_tasks(tasks: DataFrame) -> DataFrame:
    """Flag tasks that have a deadline and are not done (the date is not compared)."""
    flagged = F.col("deadline").isNotNull() & F.coalesce(word("status") != "done", F.lit(True))
    return tasks.select("id", "deadline", "status", flagged.alias("flagged"))


def workload_ranking(members: DataFrame, tasks: DataFrame, k: int = 10) -> DataFrame:
    """Members with assigned tasks ranked by count descending, then id ascending."""
    from pyspark.sql.window import Window

    counts = tasks.where(F.col("assigned_to").isNotNull()).groupBy(F.col("assigned_to").alias("user_id")).agg(
        F.count(F.lit(1)).alias("task_count")
    )
    ranked = (
        counts.join(members.select(F.col("id").alias("user_id"), "realname"), "user_id")
        .orderBy(F.col("task_count").desc(), F.col("user_id").asc())
        .limit(k)
    )
    # The window runs over the k rows kept by the top-k, not over members.
    w = Window.orderBy(F.col("task_count").desc(), F.col("user_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "realname", "task_count")


def display_labels(bugs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Severity and status codes replaced by display labels; unknown codes pass through."""
    sev = bugs.select(
        F.lit("severity").alias("kind"), "id", F.col("severity").alias("code"),
        display_label(F.col("severity"), SEVERITY_DISPLAY).alias("label"),
    )
    st = tasks.select(
        F.lit("status").alias("kind"), "id", F.col("status").alias("code"),
        display_label(F.col("status"), STATUS_DISPLAY).alias("label"),
    )
    return sev.unionByName(st)


def line_level(line: Column | str) -> Column:
    """err, warn or ok, by the words in a log line; a null line is ok."""
    low = F.lower(col_of(line))
    return F.when(low.contains("error"), "err").when(low.contains("warn"), "warn").otherwise("ok")


def log_levels(logs: DataFrame, last_n: int | None = None, salt_buckets: int = 16) -> DataFrame:
    """Classify log lines as err / warn / ok and trim them to 300 characters.

    With ``last_n``, only each source's ``last_n`` largest line numbers are
    kept (repeated lines included).  One source may hold most of the log, so
    the top line numbers are found in two exact steps: the top ``last_n``
    within each (source, salt) bucket, then the top ``last_n`` of those
    candidates per source; no task ever ranks a whole source.
    """
    if last_n is not None:
        from pyspark.sql.window import Window

        if last_n < 1:
            raise ValueError("last_n must be positive")
        distinct_lines = logs.select("source", "line_no").distinct()
        salted = distinct_lines.withColumn("salt", F.pmod(F.xxhash64("line_no"), F.lit(salt_buckets)))
        w1 = Window.partitionBy("source", "salt").orderBy(F.col("line_no").desc())
        candidates = (
            salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= last_n).select("source", "line_no")
        )
        w2 = Window.partitionBy("source").orderBy(F.col("line_no").desc())
        keep = candidates.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= last_n).drop("_r")
        logs = logs.join(keep, ["source", "line_no"], "left_semi")
    return logs.select(
        "source", "line_no", line_level("line").alias("level"),
        F.substring(F.col("line"), 1, 300).alias("text"),
    )


# The default report over bugs: active bugs whose title mentions an error (case-insensitive).
DEFAULT_BUG_FILTERS = {"status": "active"}
DEFAULT_BUG_SEARCH = "error"

ENTITY_FILTER_SEARCH_SQL = """
SELECT id FROM bugs
WHERE lower(trim(status)) = 'active' AND coalesce(title ILIKE '%error%', false)
"""

LIST_PROJECTS_SQL = """
WITH k AS (SELECT id, name, code, status FROM projects),
c AS (SELECT project_id, count(*) AS n, count(*) FILTER (WHERE lower(trim(status)) = 'done') AS d FROM tasks GROUP BY 1),
page AS (SELECT * FROM k ORDER BY id DESC LIMIT 20)
SELECT page.id, page.name, page.code, page.status,
  CASE WHEN coalesce(c.n, 0) > 0 THEN CAST(round(CAST(c.d / c.n * 100 AS DECIMAL(38,12)), 1) AS DOUBLE) ELSE 0.0 END
    AS progress,
  (SELECT count(*) FROM k) AS total
FROM page LEFT JOIN c ON c.project_id = page.id
"""

LIST_TASKS_SQL = """
WITH page AS (SELECT id, name, status, priority, project_id, assigned_to FROM tasks
              ORDER BY priority DESC NULLS LAST, id DESC LIMIT 50)
SELECT page.*,
  CASE WHEN page.assigned_to IS NULL THEN NULL WHEN m.id IS NULL THEN '' ELSE coalesce(m.realname, '') END
    AS assignee_name,
  CASE WHEN page.project_id IS NULL THEN NULL WHEN p.id IS NULL THEN '' ELSE coalesce(p.name, '') END AS project_name,
  (SELECT count(*) FROM tasks) AS total
FROM page LEFT JOIN members m ON m.id = page.assigned_to LEFT JOIN projects p ON p.id = page.project_id
"""

LIST_BUGS_SQL = """
WITH page AS (SELECT id, title, severity, status, project_id, assigned_to FROM bugs
              ORDER BY severity DESC NULLS LAST, id DESC LIMIT 20)
SELECT page.*,
  CASE WHEN page.assigned_to IS NULL THEN NULL WHEN m.id IS NULL THEN '' ELSE coalesce(m.realname, '') END
    AS assignee_name,
  CASE WHEN page.project_id IS NULL THEN NULL WHEN p.id IS NULL THEN '' ELSE coalesce(p.name, '') END AS project_name,
  (SELECT count(*) FROM bugs) AS total
FROM page LEFT JOIN members m ON m.id = page.assigned_to LEFT JOIN projects p ON p.id = page.project_id
"""

LIST_PRODUCTS_SQL = """
SELECT id, name, code, status, (SELECT count(*) FROM products) AS total FROM products ORDER BY id DESC LIMIT 20
"""

LIST_STORIES_SQL = """
SELECT id, title, status, priority, estimate, (SELECT count(*) FROM stories WHERE product_id = 1) AS total
FROM stories WHERE product_id = 1 ORDER BY priority DESC NULLS LAST, id DESC LIMIT 20
"""

LIST_USERS_SQL = """
WITH page AS (SELECT id, account, realname, role, department_id FROM members ORDER BY id LIMIT 50)
SELECT page.*,
  CASE WHEN page.department_id IS NULL THEN NULL WHEN d.id IS NULL THEN '' ELSE coalesce(d.name, '') END
    AS department_name,
  (SELECT count(*) FROM members) AS total
FROM page LEFT JOIN departments d ON d.id = page.department_id
"""

LIST_DEPARTMENTS_SQL = """
SELECT (row_number() OVER (ORDER BY sort ASC NULLS LAST, id))::INTEGER AS position, id, name, parent_id, sort
FROM departments
"""

ENTITY_LOOKUP_SQL = """
WITH w AS (SELECT DISTINCT id FROM change_log WHERE lower(trim(entity)) = 'bug' AND id IS NOT NULL)
SELECT w.id, b.id IS NOT NULL AS found, b.title, b.status, b.severity, b.project_id, b.assigned_to
FROM w LEFT JOIN bugs b ON b.id = w.id
"""

RECENT_ACTIVITY_SQL = """
SELECT id, user_id, action, object_type, object_name, coalesce(strftime(created_at, '%m-%d %H:%M'), '') AS time
FROM activities ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 20
"""

TASK_EVENT_FEED_SQL = """
SELECT 'task' AS event_type, id AS entity_id, 'Task #' || id || ': ' || name AS title, status, created_at,
  'task_' || id AS key
FROM tasks ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 50
"""

OPEN_DEADLINE_TASKS_SQL = """
SELECT id, deadline, status, deadline IS NOT NULL AND coalesce(lower(trim(status)) <> 'done', true) AS flagged FROM tasks
"""

WORKLOAD_RANKING_SQL = """
WITH c AS (SELECT assigned_to AS user_id, count(*) AS task_count FROM tasks WHERE assigned_to IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY c.task_count DESC, c.user_id))::INTEGER AS rank, c.user_id, m.realname, c.task_count
FROM c JOIN members m ON m.id = c.user_id ORDER BY c.task_count DESC, c.user_id LIMIT 10
"""

DISPLAY_LABELS_SQL = """
SELECT 'severity' AS kind, id, severity AS code,
  CASE severity WHEN 'fatal' THEN '致命' WHEN 'serious' THEN '严重' WHEN 'normal' THEN '一般' WHEN 'minor' THEN '轻微'
    WHEN 'suggestion' THEN '建议' WHEN 'critical' THEN '致命' WHEN 'major' THEN '严重' ELSE severity END AS label
FROM bugs
UNION ALL
SELECT 'status', id, status,
  CASE status WHEN 'done' THEN '已完成' WHEN 'doing' THEN '进行中' WHEN 'todo' THEN '待办' WHEN 'closed' THEN '已关闭'
    ELSE status END
FROM tasks
"""

LOG_LEVELS_SQL = """
SELECT source, line_no,
  CASE WHEN contains(lower(line), 'error') THEN 'err' WHEN contains(lower(line), 'warn') THEN 'warn' ELSE 'ok' END AS level,
  substring(line, 1, 300) AS text
FROM service_logs
"""
