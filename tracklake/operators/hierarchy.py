"""Figures rolled up a hierarchy of departments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.reports import USER_OPEN_WORK_SQL, user_open_work


def descendants(rows: DataFrame, node: str = "id", parent: str = "parent_id") -> DataFrame:
    """Each ``top`` with itself and every ``below`` that it reaches from parent to child, once.

    Cycles and rows that are their own parent do no harm.  Each round doubles
    the length of the paths followed, so a chain of n takes log n rounds.
    """
    nodes = rows.select(F.col(node).alias("top"), F.col(node).alias("below"))
    edges = rows.where(F.col(parent).isNotNull()).select(F.col(parent).alias("top"), F.col(node).alias("below"))
    known = nodes.union(edges.join(nodes.select("top"), "top", "left_semi")).distinct().checkpoint(eager=True)
    size = known.count()
    while True:
        onward = known.select(F.col("top").alias("below"), F.col("below").alias("further"))
        known = known.union(known.join(onward, "below").select("top", "further")).distinct().checkpoint(eager=True)
        before, size = size, known.count()
        if size == before:
            return known


def department_workload(departments: DataFrame, members: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Per department, for itself and all below it: departments, members, and their open tasks and active bugs."""
    work = members.select(F.col("id").alias("user_id"), "department_id").join(user_open_work(members, tasks, bugs), "user_id")
    sums = {"members": F.count(F.lit(1)), "open_tasks": F.sum("open_tasks"), "active_bugs": F.sum("active_bugs")}
    own = work.groupBy(F.col("department_id").alias("below")).agg(*[a.alias(n) for n, a in sums.items()])
    total = descendants(departments).join(own, "below", "left").groupBy(F.col("top").alias("department_id")).agg(
        F.count(F.lit(1)).alias("departments"), *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in sums]
    )
    return departments.select(F.col("id").alias("department_id"), "name").join(total, "department_id")


DEPARTMENT_WORKLOAD_SQL = f"""
WITH RECURSIVE tree(top, below) AS (
  SELECT id, id FROM departments UNION SELECT t.top, d.id FROM tree t JOIN departments d ON d.parent_id = t.below),
w AS (SELECT m.department_id, u.* FROM members m JOIN ({USER_OPEN_WORK_SQL}) u ON u.user_id = m.id)
SELECT d.id AS department_id, d.name, count(DISTINCT t.below) AS departments, count(w.user_id) AS members,
  coalesce(sum(w.open_tasks), 0)::BIGINT AS open_tasks, coalesce(sum(w.active_bugs), 0)::BIGINT AS active_bugs
FROM departments d JOIN tree t ON t.top = d.id LEFT JOIN w ON w.department_id = t.below GROUP BY d.id, d.name
"""
