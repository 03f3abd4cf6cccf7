"""Project health, risk and member performance scores.

Four project formulas coexist and are kept apart on purpose:

* ``project_health``        40c + 30b + 0.3 * (100 - overdue penalty), counts null when absent
* ``project_health_simple`` rates rounded to 2 places first, then 40c + 30b + 30
* ``project_risk``          40c + 30b + max(0, 30 - 2 * open backlog)
* ``risk_training_labels``  40c + 30b banded into a class label for the risk model

c is the completed share of tasks (status done) and b the resolved share of
bugs (status resolved); ``closed`` counts as neither.  Every formula counts
each fact table once per project with a grouped aggregate (partial on the
map side, so a project holding a third of all tasks becomes one row per map
task) and only then joins the per-project counts to the projects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.expr import (
    DEFAULT_AS_OF,
    array_of_true,
    count_where,
    is_word,
    risk_band,
    round_half_up,
    safe_ratio,
    ts_literal,
    word,
)
from tracklake.operators.changes import APPLY_BUG_UPDATES_SQL, APPLY_DELETES_SQL, APPLY_INSERTS_SQL, APPLY_TASK_UPDATES_SQL


def task_counts(tasks: DataFrame, overdue: str = "started", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per project: all tasks, done tasks and overdue tasks.

    ``overdue="started"`` (the default) counts tasks that are not done and
    have a start date; ``overdue="deadline"`` counts tasks that are not done
    and whose deadline lies before the date of ``as_of``.
    """
    status = word("status")
    if overdue == "started":
        late = F.col("start_date").isNotNull()
    elif overdue == "deadline":
        late = F.col("deadline") < F.to_date(ts_literal(as_of))
    else:
        raise ValueError("overdue is 'started' or 'deadline'")
    return tasks.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("task_total"),
        count_where(status == "done").alias("task_done"),
        count_where((status != "done") & late).alias("overdue_tasks"),
    )


def bug_counts(bugs: DataFrame) -> DataFrame:
    """Per project: all bugs and resolved bugs (null project ids dropped)."""
    return (
        bugs.where(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(
            F.count(F.lit(1)).alias("bug_total"),
            count_where(is_word("status", "resolved")).alias("bug_resolved"),
        )
    )


def project_rollup(projects: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Each project with task, done, bug and resolved counts, 0 when none."""
    t = task_counts(tasks).select(
        F.col("project_id").alias("id"), F.col("task_total").alias("task_count"), F.col("task_done").alias("done_count")
    )
    b = bug_counts(bugs).select(
        F.col("project_id").alias("id"), F.col("bug_total").alias("bug_count"), F.col("bug_resolved").alias("resolved_count")
    )
    out = projects.select("id", "name", "status").join(t, "id", "left").join(b, "id", "left")
    for c in ("task_count", "done_count", "bug_count", "resolved_count"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


def project_health(
    projects: DataFrame, tasks: DataFrame, bugs: DataFrame, as_of: str = DEFAULT_AS_OF, overdue: str = "started"
) -> DataFrame:
    """Weighted health score and risk band per project (counts null when absent)."""
    joined = (
        projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
        .join(task_counts(tasks, overdue, as_of), "project_id", "left")
        .join(bug_counts(bugs), "project_id", "left")
    )
    c = safe_ratio("task_done", "task_total")
    b = safe_ratio("bug_resolved", "bug_total")
    penalty = F.when(F.col("task_total") > 0, F.col("overdue_tasks") / F.col("task_total") * 100.0).otherwise(0.0)
    scored = (
        joined.withColumn("completion_rate", c)
        .withColumn("bug_resolve_rate", b)
        .withColumn("overdue_penalty", penalty.cast("double"))
        .withColumn(
            "health_score",
            F.col("completion_rate") * 40
            + F.col("bug_resolve_rate") * 30
            + F.lit(0.3) * (F.lit(100.0) - F.col("overdue_penalty")),
        )
    )
    return scored.select(
        "project_id", "project_name", "task_total", "task_done", "bug_total", "bug_resolved",
        "overdue_tasks", "completion_rate", "bug_resolve_rate", "overdue_penalty", "health_score",
        risk_band("health_score").alias("risk_level"),
        ts_literal(as_of).alias("updated_at"),
    )


HEALTH_COUNTS = ("task_total", "task_done", "overdue_tasks", "bug_total", "bug_resolved")


def project_health_changes(projects: DataFrame, tasks: DataFrame, bugs: DataFrame, new_tasks: DataFrame, new_bugs: DataFrame) -> DataFrame:
    """Projects whose counts differ between two snapshots of tasks and bugs, with score and risk band of both."""
    before = project_health(projects, tasks, bugs).alias("b")
    after = project_health(projects, new_tasks, new_bugs).alias("a")
    moved = F.lit(False)
    for c in HEALTH_COUNTS:
        moved = moved | ~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    both = before.join(after, F.col("b.project_id") == F.col("a.project_id")).where(moved)
    return both.select(
        "b.project_id", F.col("b.health_score").alias("score_before"), F.col("a.health_score").alias("score_after"),
        F.col("b.risk_level").alias("risk_before"), F.col("a.risk_level").alias("risk_after"),
    )


def project_health_simple(projects: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Zero-filled counts, rates rounded to 2 places, score 40c + 30b + 30 to 1 place."""
    r = project_rollup(projects, tasks, bugs)
    cr = round_half_up(safe_ratio("done_count", "task_count"), 2)
    br = round_half_up(safe_ratio("resolved_count", "bug_count"), 2)
    scored = (
        r.withColumn("completion_rate", cr)
        .withColumn("bug_resolve_rate", br)
        .withColumn(
            "health_score",
            round_half_up(F.col("completion_rate") * 40 + F.col("bug_resolve_rate") * 30 + 30, 1),
        )
    )
    return scored.select(
        "id", "name", "health_score", risk_band("health_score").alias("risk_level"),
        F.col("task_count").alias("task_total"), F.col("done_count").alias("task_done"), "completion_rate",
        F.col("bug_count").alias("bug_total"), F.col("resolved_count").alias("bug_resolved"), "bug_resolve_rate",
    )


def _rates(rollup: DataFrame) -> DataFrame:
    return rollup.withColumn("c", safe_ratio("done_count", "task_count")).withColumn(
        "b", safe_ratio("resolved_count", "bug_count")
    )


def project_risk(projects: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Risk score from completion, bug resolution and open backlog, with its band."""
    r = _rates(project_rollup(projects, tasks, bugs))
    backlog = F.greatest(F.col("task_count") - F.col("done_count"), F.lit(0))
    score = F.col("c") * 40 + F.col("b") * 30 + F.greatest(F.lit(30) - backlog * 2, F.lit(0)).cast("double")
    r = r.withColumn("score", score)
    return r.select(
        F.col("id").alias("project_id"),
        F.col("name").alias("project_name"),
        round_half_up("score", 1).alias("risk_score"),
        risk_band("score").alias("risk_level"),
        round_half_up(F.col("c") * 100, 1).alias("completion_pct"),
        round_half_up(F.col("b") * 100, 1).alias("bug_resolve_pct"),
        "task_count", "done_count", "bug_count", "resolved_count",
    )


def risk_label(score) -> F.Column:
    """Class label of a 40c + 30b score: 0 (>= 75) to 3 (< 25)."""
    return F.when(score >= 75, 0).when(score >= 50, 1).when(score >= 25, 2).otherwise(3).cast("int")


def risk_training_labels(projects: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Training rows of the risk model: counts, rates and a banded label."""
    r = _rates(project_rollup(projects, tasks, bugs)).where(
        (F.col("task_count") > 0) | (F.col("bug_count") > 0)
    )
    return r.select(
        F.col("id").alias("project_id"), "task_count", "done_count", "bug_count", "resolved_count",
        F.col("c").alias("completion_rate"), F.col("b").alias("bug_resolve_rate"),
        risk_label(F.col("c") * 40 + F.col("b") * 30).alias("label"),
    )


def risk_factors_column() -> F.Column:
    """Ordered risk factors of a row carrying counts and rates ``c`` and ``b``."""
    return array_of_true(
        [
            (F.col("c") < 0.5, "low_completion"),
            (F.col("b") < 0.5, "low_bug_resolution"),
            ((F.col("task_count") - F.col("done_count")) > 10, "large_backlog"),
            ((F.col("bug_count") - F.col("resolved_count")) > 5, "many_open_bugs"),
        ]
    )


def risk_factors(projects: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    r = _rates(project_rollup(projects, tasks, bugs))
    return r.select(F.col("id").alias("project_id"), risk_factors_column().alias("factors"))


def member_performance(
    members: DataFrame, tasks: DataFrame, bugs: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Per member task and bug counts, mean hours and an efficiency score."""
    t = (
        tasks.where(F.col("assigned_to").isNotNull())
        .groupBy(F.col("assigned_to").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("tasks_total"),
            count_where(is_word("status", "done")).alias("tasks_done"),
            F.avg("estimate").alias("avg_estimate"),
            F.avg("consumed").alias("avg_consumed"),
        )
    )
    b = (
        bugs.where(F.col("assigned_to").isNotNull())
        .groupBy(F.col("assigned_to").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("bugs_assigned"),
            count_where(is_word("status", "resolved")).alias("bugs_fixed"),
        )
    )
    joined = (
        members.select(F.col("id").alias("user_id"), "realname")
        .join(t, "user_id", "left")
        .join(b, "user_id", "left")
    )
    bug_term = F.when(F.col("bugs_assigned") > 0, F.col("bugs_fixed") / F.col("bugs_assigned") * 40.0).otherwise(0.0)
    score = F.when(
        F.col("tasks_total") > 0, F.col("tasks_done") / F.col("tasks_total") * 60.0 + bug_term
    ).otherwise(0.0)
    return joined.select(
        "user_id", "realname", "tasks_total", "tasks_done", "bugs_fixed", "bugs_assigned",
        "avg_estimate", "avg_consumed", score.cast("double").alias("efficiency_score"),
        ts_literal(as_of).alias("updated_at"),
    )


_COUNTS_SQL = """
t AS (
  SELECT project_id, count(*) AS task_total,
    count(*) FILTER (WHERE lower(trim(status)) = 'done') AS task_done,
    count(*) FILTER (WHERE lower(trim(status)) <> 'done' AND start_date IS NOT NULL) AS overdue_tasks
  FROM tasks GROUP BY project_id),
b AS (
  SELECT project_id, count(*) AS bug_total,
    count(*) FILTER (WHERE lower(trim(status)) = 'resolved') AS bug_resolved
  FROM bugs WHERE project_id IS NOT NULL GROUP BY project_id)"""

PROJECT_HEALTH_SQL = (
    "WITH" + _COUNTS_SQL + """,
j AS (
  SELECT p.id AS project_id, p.name AS project_name, t.task_total, t.task_done, b.bug_total, b.bug_resolved,
    t.overdue_tasks,
    CASE WHEN t.task_total > 0 THEN t.task_done::DOUBLE / t.task_total ELSE 0.0 END AS completion_rate,
    CASE WHEN b.bug_total > 0 THEN b.bug_resolved::DOUBLE / b.bug_total ELSE 0.0 END AS bug_resolve_rate,
    CASE WHEN t.task_total > 0 THEN t.overdue_tasks / t.task_total * 100.0 ELSE 0.0 END AS overdue_penalty
  FROM projects p LEFT JOIN t ON t.project_id = p.id LEFT JOIN b ON b.project_id = p.id),
s AS (SELECT *, completion_rate * 40 + bug_resolve_rate * 30 + 0.3::DOUBLE * (100.0 - overdue_penalty) AS health_score FROM j)
SELECT project_id, project_name, task_total, task_done, bug_total, bug_resolved, overdue_tasks,
  completion_rate, bug_resolve_rate, overdue_penalty, health_score,
  CASE WHEN health_score >= 75 THEN 'low' WHEN health_score >= 50 THEN 'medium'
       WHEN health_score >= 25 THEN 'high' ELSE 'critical' END AS risk_level,
  TIMESTAMPTZ '2024-12-31 00:00:00+00' AS updated_at
FROM s
"""
)

_ROLLUP_SQL = (
    "WITH" + _COUNTS_SQL + """,
r AS (
  SELECT p.id, p.name, p.status,
    coalesce(t.task_total, 0)::BIGINT AS task_count, coalesce(t.task_done, 0)::BIGINT AS done_count,
    coalesce(b.bug_total, 0)::BIGINT AS bug_count, coalesce(b.bug_resolved, 0)::BIGINT AS resolved_count
  FROM projects p LEFT JOIN t ON t.project_id = p.id LEFT JOIN b ON b.project_id = p.id),
q AS (
  SELECT *,
    CASE WHEN task_count > 0 THEN done_count::DOUBLE / task_count ELSE 0.0 END AS c,
    CASE WHEN bug_count > 0 THEN resolved_count::DOUBLE / bug_count ELSE 0.0 END AS b
  FROM r)"""
)

PROJECT_ROLLUP_SQL = _ROLLUP_SQL + """
SELECT id, name, status, task_count, done_count, bug_count, resolved_count FROM q
"""

PROJECT_HEALTH_SIMPLE_SQL = _ROLLUP_SQL + """,
rr AS (
  SELECT *, CAST(round(CAST(c AS DECIMAL(38,12)), 2) AS DOUBLE) AS completion_rate,
    CAST(round(CAST(b AS DECIMAL(38,12)), 2) AS DOUBLE) AS bug_resolve_rate FROM q),
s AS (SELECT *, CAST(round(CAST(completion_rate * 40 + bug_resolve_rate * 30 + 30 AS DECIMAL(38,12)), 1) AS DOUBLE) AS health_score FROM rr)
SELECT id, name, health_score,
  CASE WHEN health_score >= 75 THEN 'low' WHEN health_score >= 50 THEN 'medium'
       WHEN health_score >= 25 THEN 'high' ELSE 'critical' END AS risk_level,
  task_count AS task_total, done_count AS task_done, completion_rate,
  bug_count AS bug_total, resolved_count AS bug_resolved, bug_resolve_rate
FROM s
"""

PROJECT_RISK_SQL = _ROLLUP_SQL + """,
s AS (SELECT *, c * 40 + b * 30 + greatest(30 - 2 * greatest(task_count - done_count, 0), 0)::DOUBLE AS score FROM q)
SELECT id AS project_id, name AS project_name,
  CAST(round(CAST(score AS DECIMAL(38,12)), 1) AS DOUBLE) AS risk_score,
  CASE WHEN score >= 75 THEN 'low' WHEN score >= 50 THEN 'medium'
       WHEN score >= 25 THEN 'high' ELSE 'critical' END AS risk_level,
  CAST(round(CAST(c * 100 AS DECIMAL(38,12)), 1) AS DOUBLE) AS completion_pct,
  CAST(round(CAST(b * 100 AS DECIMAL(38,12)), 1) AS DOUBLE) AS bug_resolve_pct,
  task_count, done_count, bug_count, resolved_count
FROM s
"""

RISK_TRAINING_LABELS_SQL = _ROLLUP_SQL + """
SELECT id AS project_id, task_count, done_count, bug_count, resolved_count,
  c AS completion_rate, b AS bug_resolve_rate,
  (CASE WHEN c * 40 + b * 30 >= 75 THEN 0 WHEN c * 40 + b * 30 >= 50 THEN 1
        WHEN c * 40 + b * 30 >= 25 THEN 2 ELSE 3 END)::INTEGER AS label
FROM q WHERE task_count > 0 OR bug_count > 0
"""

RISK_FACTORS_SQL = _ROLLUP_SQL + """
SELECT id AS project_id,
  list_filter([
    CASE WHEN c < 0.5 THEN 'low_completion' END,
    CASE WHEN b < 0.5 THEN 'low_bug_resolution' END,
    CASE WHEN task_count - done_count > 10 THEN 'large_backlog' END,
    CASE WHEN bug_count - resolved_count > 5 THEN 'many_open_bugs' END], lambda x: x IS NOT NULL) AS factors
FROM q
"""

MEMBER_PERFORMANCE_SQL = """
WITH t AS (
  SELECT assigned_to AS user_id, count(*) AS tasks_total,
    count(*) FILTER (WHERE lower(trim(status)) = 'done') AS tasks_done,
    avg(estimate) AS avg_estimate, avg(consumed) AS avg_consumed
  FROM tasks WHERE assigned_to IS NOT NULL GROUP BY assigned_to),
b AS (
  SELECT assigned_to AS user_id, count(*) AS bugs_assigned,
    count(*) FILTER (WHERE lower(trim(status)) = 'resolved') AS bugs_fixed
  FROM bugs WHERE assigned_to IS NOT NULL GROUP BY assigned_to)
SELECT m.id AS user_id, m.realname, t.tasks_total, t.tasks_done, b.bugs_fixed, b.bugs_assigned,
  t.avg_estimate, t.avg_consumed,
  CASE WHEN t.tasks_total > 0 THEN t.tasks_done / t.tasks_total * 60.0
       + CASE WHEN b.bugs_assigned > 0 THEN b.bugs_fixed / b.bugs_assigned * 40.0 ELSE 0.0 END
       ELSE 0.0 END AS efficiency_score,
  TIMESTAMPTZ '2024-12-31 00:00:00+00' AS updated_at
FROM members m LEFT JOIN t ON t.user_id = m.id LEFT JOIN b ON b.user_id = m.id
"""


def member_efficiency_ranking(members: DataFrame, tasks: DataFrame, bugs: DataFrame, k: int = 10) -> DataFrame:
    """Members with tasks ranked by efficiency score descending, ties by id (top ``k``)."""
    from pyspark.sql.window import Window

    perf = member_performance(members, tasks, bugs).where(F.col("tasks_total") > 0)
    order = [F.col("efficiency_score").desc(), F.col("user_id").asc()]
    top = perf.orderBy(*order).limit(k)
    # The window numbers the k rows the top-k kept.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id", "realname", "efficiency_score", "tasks_total", "tasks_done", "bugs_fixed", "bugs_assigned",
    )


MEMBER_EFFICIENCY_RANKING_SQL = """
WITH p AS (""" + MEMBER_PERFORMANCE_SQL + """)
SELECT (row_number() OVER (ORDER BY efficiency_score DESC, user_id))::INTEGER AS rank, user_id, realname,
  efficiency_score, tasks_total, tasks_done, bugs_fixed, bugs_assigned
FROM p WHERE tasks_total > 0 ORDER BY efficiency_score DESC, user_id LIMIT 10
"""

PROJECT_HEALTH_CHANGES_SQL = f"""
WITH gone AS (SELECT entity, id FROM ({APPLY_DELETES_SQL}) WHERE outcome = 'deleted'),
made AS ({APPLY_INSERTS_SQL}),
new_tasks AS (
  SELECT u.id, s.project_id, u.status, s.start_date, s.deadline FROM ({APPLY_TASK_UPDATES_SQL}) u JOIN tasks s ON s.id = u.id
  WHERE u.id NOT IN (SELECT id FROM gone WHERE entity = 'task' AND id IS NOT NULL)
  UNION ALL SELECT id, project_id, status, NULL, NULL FROM made WHERE entity = 'task'),
new_bugs AS (
  SELECT id, project_id, status FROM ({APPLY_BUG_UPDATES_SQL}) WHERE id NOT IN (SELECT id FROM gone WHERE entity = 'bug' AND id IS NOT NULL)
  UNION ALL SELECT id, project_id, status FROM made WHERE entity = 'bug'),
b AS ({PROJECT_HEALTH_SQL}),
a AS (WITH tasks AS (SELECT * FROM new_tasks), bugs AS (SELECT * FROM new_bugs) SELECT * FROM ({PROJECT_HEALTH_SQL}))
SELECT b.project_id, b.health_score AS score_before, a.health_score AS score_after, b.risk_level AS risk_before, a.risk_level AS risk_after
FROM a JOIN b ON a.project_id = b.project_id
WHERE (a.task_total, a.task_done, a.overdue_tasks, a.bug_total, a.bug_resolved)
  IS DISTINCT FROM (b.task_total, b.task_done, b.overdue_tasks, b.bug_total, b.bug_resolved)
"""
