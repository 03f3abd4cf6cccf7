"""What was known of a task's assignee and project when the task was created."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.running import running_sums

EXACT = "decimal(38,12)"


def task_history_features(tasks: DataFrame) -> DataFrame:
    """Per task: the tasks that its assignee and its project had finished before it was created, and hours consumed per hour estimated.

    Only tasks with estimated and consumed hours count, never the task itself.
    Each task asks once per assignee and project and, when finished, answers
    once; sums run over questions and answers in order of time, by hours, so a
    project with a large share of all tasks is not one task of the cluster.
    """
    usable = F.coalesce((F.col("estimate") > 0) & (F.col("consumed") > 0), F.lit(False))
    rows = tasks.select(
        "id", "assigned_to", "project_id", "created_at", F.when(usable, F.col("finished_date")).alias("finished"),
        F.col("consumed").cast(EXACT).alias("consumed"), F.col("estimate").cast(EXACT).alias("estimate"),
    )
    owners = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("key")) for kind, c in (("member", "assigned_to"), ("project", "project_id"))])
    itself = F.coalesce(F.col("finished") < F.col("created_at"), F.lit(False))
    less = [F.when(itself, -v).alias(n) for n, v in (("n", F.lit(1)), ("consumed", F.col("consumed")), ("estimate", F.col("estimate")))]
    question = F.struct(F.col("created_at").alias("at"), F.lit(0).alias("answer"), *[F.lit(None).cast(t).alias(n) for n, t in (("n", "int"), ("consumed", EXACT), ("estimate", EXACT))])
    answer = F.struct(F.col("finished").alias("at"), F.lit(1).alias("answer"), F.lit(1).alias("n"), "consumed", "estimate")
    events = rows.select("id", F.struct(*less).alias("less"), owners.alias("owners"), F.array(question, answer).alias("events"))
    events = events.select("id", "less", F.explode("owners").alias("o"), "events").where("o.key is not null")
    events = events.select("id", "less", "o.*", F.explode("events").alias("e")).select("id", "less", "kind", "key", "e.*").where("at is not null")

    # An answer of the same instant comes after the question, and so does not count.
    events = events.withColumn("hour", F.date_trunc("hour", "at"))
    asked = running_sums(events, ["kind", "key"], "hour", ["at", "answer"], ["n", "consumed", "estimate"]).where("answer = 0")
    total = lambda c: F.col(f"sum_{c}") + F.coalesce(F.col(f"less.{c}"), F.lit(0))
    asked = asked.select("id", "kind", total("n").alias("n"), total("consumed").cast("double").alias("spent"), total("estimate").cast("double").alias("planned"))

    def of(kind: str, value) -> F.Column:
        return F.max(F.when(F.col("kind") == kind, value))

    ratio = F.when(F.col("n") > 0, F.col("spent") / F.col("planned"))
    found = asked.groupBy("id").agg(*[of(k, v).alias(f"{k}_{n}") for k in ("member", "project") for n, v in (("tasks", F.col("n")), ("ratio", ratio))])
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return tasks.select("id").join(found, "id", "left").select("id", count("member_tasks"), "member_ratio", count("project_tasks"), "project_ratio")


TASK_HISTORY_FEATURES_SQL = """
WITH f AS (SELECT id, assigned_to, project_id, finished_date, consumed::DECIMAL(38, 12) AS consumed, estimate::DECIMAL(38, 12) AS estimate
           FROM tasks WHERE estimate > 0 AND consumed > 0)
SELECT t.id, count(*) FILTER (WHERE f.assigned_to = t.assigned_to) AS member_tasks,
  sum(f.consumed) FILTER (WHERE f.assigned_to = t.assigned_to) / sum(f.estimate) FILTER (WHERE f.assigned_to = t.assigned_to) AS member_ratio,
  count(*) FILTER (WHERE f.project_id = t.project_id) AS project_tasks,
  sum(f.consumed) FILTER (WHERE f.project_id = t.project_id) / sum(f.estimate) FILTER (WHERE f.project_id = t.project_id) AS project_ratio
FROM tasks t LEFT JOIN f ON f.finished_date < t.created_at AND f.id <> t.id AND (f.assigned_to = t.assigned_to OR f.project_id = t.project_id)
GROUP BY t.id
"""
