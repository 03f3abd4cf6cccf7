"""Progress against time: burndown, schedule deviation, resolution times and delivery of stories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracklake.functions.expr import count_where, is_word, round_half_up, severity_label
from tracklake.functions.percentiles import exact_percentiles

EXACT = "decimal(38,12)"


def project_burndown(tasks: DataFrame) -> DataFrame:
    """Per project and day: tasks still open at its end and the hours they were estimated at.

    Days run from the first task's creation to the last creation or finish,
    none left out.  What opens and closes is summed per day first, so running
    sums see days, not tasks.
    """
    rows = tasks.where("created_at is not null").select(
        "project_id", F.to_date("created_at").alias("opened"), F.to_date("finished_date").alias("closed"),
        F.coalesce(F.col("estimate").cast(EXACT), F.lit(0).cast(EXACT)).alias("hours"),
    )
    ever_open = F.col("closed").isNull() | (F.col("closed") > F.col("opened"))
    opens = F.struct(F.col("opened").alias("day"), F.when(ever_open, 1).otherwise(0).alias("n"), F.when(ever_open, F.col("hours")).alias("hours"))
    closes = F.struct(F.when(ever_open, F.col("closed")).alias("day"), F.when(ever_open, -1).otherwise(0).alias("n"), F.when(ever_open, (-F.col("hours")).cast(EXACT)).alias("hours"))
    moves = rows.select("project_id", F.explode(F.array(opens, closes)).alias("m")).select("project_id", "m.*").where("day is not null")
    moves = moves.groupBy("project_id", "day").agg(F.sum("n").alias("n"), F.sum("hours").alias("hours"))

    known = Window.partitionBy("project_id").orderBy("day")
    until_next = F.coalesce(F.date_sub(F.lead("day").over(known), 1), F.col("day"))
    levels = moves.select(
        "project_id", F.sequence("day", until_next).alias("days"), F.sum("n").over(known).alias("open_tasks"),
        F.coalesce(F.sum("hours").over(known), F.lit(0)).alias("hours"),
    )
    return levels.select("project_id", F.explode("days").alias("day"), F.col("open_tasks").cast("bigint").alias("open_tasks"), round_half_up("hours", 2).alias("remaining_hours"))


def bug_resolution_times(bugs: DataFrame) -> DataFrame:
    """Per project and severity label: median and 90th-percentile hours from creation to resolution."""
    hours = (F.unix_micros("resolved_at") - F.unix_micros("created_at")) / 3_600_000_000
    rows = bugs.select("project_id", severity_label("severity", "minor").alias("severity_label"), hours.alias("hours")).where("hours is not null")
    found = exact_percentiles(rows, ["project_id", "severity_label"], "hours", {"median_hours": 0.5, "p90_hours": 0.9})
    return found.withColumnRenamed("n", "bugs")


def project_schedule_deviation(projects: DataFrame, tasks: DataFrame, as_of: str) -> DataFrame:
    """Per project: completion planned by the calendar and reached, their difference, and overdue tasks."""
    day = F.lit(as_of).cast("date")
    done = F.coalesce(is_word("status", "done"), F.lit(False))
    late = (F.col("deadline") < day) & ~done
    counted = tasks.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if(done).alias("done"), count_where(late).alias("overdue_tasks"),
        F.min(F.when(late, F.col("deadline"))).alias("earliest"),
    )
    start, end = F.col("start_date"), F.col("end_date")
    inside = F.date_diff(day, start) / F.nullif(F.date_diff(end, start), F.lit(0)) * 100
    planned = F.when(start.isNull() | end.isNull() | (end < start), None).when(day < start, 0.0).when(day >= end, 100.0).otherwise(inside)
    rows = projects.select(F.col("id").alias("project_id"), planned.cast("double").alias("planned_pct")).join(counted, "project_id", "left")
    actual = F.coalesce(F.col("done") / F.col("tasks") * 100, F.lit(0.0))
    return rows.select(
        "project_id", "planned_pct", actual.alias("actual_pct"), (actual - F.col("planned_pct")).alias("deviation"),
        F.coalesce("overdue_tasks", F.lit(0)).cast("bigint").alias("overdue_tasks"), F.date_diff(day, "earliest").alias("max_days_late"),
    )


def story_delivery(stories: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per story: its tasks done and open, hours, delivery time, and whether its status contradicts them."""
    counted = tasks.where("story_id is not null").groupBy("story_id").agg(
        F.count(F.lit(1)).alias("tasks"), count_where(is_word("status", "done")).alias("done_tasks"),
        count_where(is_word("status", "todo", "doing")).alias("open_tasks"),
        F.sum(F.col("estimate").cast(EXACT)).cast("double").alias("estimate_hours"),
        F.sum(F.col("consumed").cast(EXACT)).cast("double").alias("consumed_hours"), F.max("finished_date").alias("last"),
    )
    rows = stories.select(F.col("id").alias("story_id"), "status").join(counted, "story_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tasks", "done_tasks", "open_tasks")]
    hours = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("estimate_hours", "consumed_hours")]
    ended = F.coalesce(is_word("status", "done", "closed"), F.lit(False))
    all_done = F.coalesce(F.col("tasks") == F.col("done_tasks"), F.lit(False))
    finding = F.when(ended & (F.col("open_tasks") > 0), "open_work").when(~ended & all_done, "ready_to_close")
    return rows.select("story_id", *counts, *hours, F.when(all_done, F.col("last")).alias("delivered_at"), finding.alias("finding"))


PROJECT_BURNDOWN_SQL = """
WITH t AS (SELECT project_id, created_at::DATE AS o, finished_date::DATE AS c, coalesce(estimate, 0)::DECIMAL(38, 12) AS h
           FROM tasks WHERE created_at IS NOT NULL),
d AS (SELECT project_id, unnest(generate_series(min(o), greatest(max(o), max(c)), INTERVAL 1 DAY))::DATE AS day FROM t GROUP BY project_id),
m AS (SELECT project_id, o AS day, 1 AS n, h FROM t WHERE c IS NULL OR c > o UNION ALL SELECT project_id, c, -1, -h FROM t WHERE c > o),
s AS (SELECT project_id, day, sum(n) AS n, sum(h) AS h FROM m GROUP BY ALL)
SELECT project_id, day, coalesce(sum(s.n) OVER w, 0)::BIGINT AS open_tasks, round(coalesce(sum(s.h) OVER w, 0), 2)::DOUBLE AS remaining_hours
FROM d LEFT JOIN s USING (project_id, day) WINDOW w AS (PARTITION BY project_id ORDER BY day)
"""

BUG_RESOLUTION_TIMES_SQL = """
WITH b AS (SELECT project_id, CASE WHEN lower(trim(severity)) IN ('1', 'fatal', 'critical') THEN 'fatal'
    WHEN lower(trim(severity)) IN ('2', 'serious', 'major') THEN 'serious' WHEN lower(trim(severity)) IN ('3', 'normal') THEN 'normal'
    WHEN lower(trim(severity)) = 'suggestion' THEN 'suggestion' ELSE 'minor' END AS severity_label,
  (epoch_us(resolved_at) - epoch_us(created_at)) / 3600000000 AS hours FROM bugs WHERE created_at IS NOT NULL AND resolved_at IS NOT NULL)
SELECT project_id, severity_label, count(*) AS bugs, quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM b GROUP BY ALL
"""

PROJECT_SCHEDULE_DEVIATION_SQL = """
WITH t AS (SELECT project_id, count(*) AS n, count(*) FILTER (WHERE lower(trim(status)) = 'done') AS d,
    count(*) FILTER (WHERE deadline < DATE '2024-12-31' AND lower(trim(status)) IS DISTINCT FROM 'done') AS late,
    min(deadline) FILTER (WHERE deadline < DATE '2024-12-31' AND lower(trim(status)) IS DISTINCT FROM 'done') AS earliest
  FROM tasks GROUP BY project_id),
p AS (SELECT id AS project_id, CASE WHEN start_date IS NULL OR end_date IS NULL OR end_date < start_date THEN NULL
    WHEN DATE '2024-12-31' < start_date THEN 0 WHEN DATE '2024-12-31' >= end_date THEN 100
    ELSE (DATE '2024-12-31' - start_date) / (end_date - start_date) * 100 END::DOUBLE AS planned_pct FROM projects)
SELECT project_id, planned_pct, coalesce(d / n * 100, 0) AS actual_pct, coalesce(d / n * 100, 0) - planned_pct AS deviation,
  coalesce(late, 0) AS overdue_tasks, (DATE '2024-12-31' - earliest)::INT AS max_days_late
FROM p LEFT JOIN t USING (project_id)
"""

STORY_DELIVERY_SQL = """
WITH t AS (SELECT story_id, count(*) AS n, count(*) FILTER (WHERE lower(trim(status)) = 'done') AS d,
    count(*) FILTER (WHERE lower(trim(status)) IN ('todo', 'doing')) AS o, sum(estimate) AS e, sum(consumed) AS c, max(finished_date) AS f
  FROM tasks WHERE story_id IS NOT NULL GROUP BY story_id)
SELECT s.id AS story_id, coalesce(n, 0) AS tasks, coalesce(d, 0) AS done_tasks, coalesce(o, 0) AS open_tasks,
  coalesce(e, 0)::DOUBLE AS estimate_hours, coalesce(c, 0)::DOUBLE AS consumed_hours, CASE WHEN n = d THEN f END AS delivered_at,
  CASE WHEN lower(trim(s.status)) IN ('done', 'closed') THEN CASE WHEN o > 0 THEN 'open_work' END WHEN n = d THEN 'ready_to_close' END AS finding
FROM stories s LEFT JOIN t ON t.story_id = s.id
"""
