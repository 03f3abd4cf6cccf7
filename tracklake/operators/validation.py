"""Entity-table rules: required fields, case-insensitive uniqueness, references.

Every rule yields rows ``(table, id, reason)``.  Reference checks first
reduce the referencing column to its distinct values (partial aggregation,
so a hot project id becomes one row per task), find the dangling values
with an anti join against the target ids, and only then pick the rows that
carry a dangling value; a key held by a third of all rows is never shuffled
row by row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns that must not be null, per table.
REQUIRED = {
    "departments": ("name",),
    "members": ("account", "realname", "role"),
    "products": ("name", "code"),
    "stories": ("title", "product_id"),
    "projects": ("name", "code"),
    "tasks": ("name", "project_id"),
    "bugs": ("title",),
    "activities": ("action",),
}

# Columns unique ignoring case; the row with the smallest id keeps the value.
UNIQUE = {"departments": "name", "members": "account", "products": "code", "projects": "code"}

# References: table -> column -> referenced table (0 and null mean "none").
REFERENCES = {
    "members": {"department_id": "departments"},
    "products": {"created_by": "members"},
    "stories": {"product_id": "products", "created_by": "members", "assigned_to": "members"},
    "projects": {"pm_id": "members", "product_id": "products"},
    "tasks": {"project_id": "projects", "assigned_to": "members", "story_id": "stories"},
    "bugs": {"product_id": "products", "project_id": "projects", "assigned_to": "members", "created_by": "members"},
    "activities": {"user_id": "members"},
}

# Vocabulary columns normalised (trimmed, lower-cased) in clean snapshots.
VOCABULARY = {
    "members": ("role",),
    "products": ("status",),
    "stories": ("status",),
    "projects": ("status",),
    "tasks": ("status", "priority"),
    "bugs": ("status", "severity"),
}


def _dangling(df: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """Distinct non-null, non-zero values of ``column`` that match no target id."""
    refs = df.where(F.col(column).isNotNull() & (F.col(column) != 0)).select(F.col(column).alias("_ref")).distinct()
    return refs.join(target.select(F.col("id").alias("_ref")), "_ref", "left_anti")


def table_rejects(table: str, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table, id, reason) for every broken rule of one table, in one pass over its rows.

    Null checks are expressions on the row.  The duplicate check joins each
    row to the smallest id holding its lower-cased value (one row per
    value).  Each orphan check joins the row to the set of dangling values
    of that column, found beforehand from the column's distinct values.
    """
    reasons = [F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in REQUIRED.get(table, ())]
    rows = df
    unique = UNIQUE.get(table)
    if unique is not None:
        firsts = (
            df.where(F.col(unique).isNotNull())
            .groupBy(F.lower(F.col(unique)).alias("_dup_key"))
            .agg(F.min("id").alias("_dup_first"))
        )
        rows = rows.join(firsts, F.lower(rows[unique]) == firsts["_dup_key"], "left")
        reasons.append(F.when(F.col("id") > F.col("_dup_first"), F.lit(f"duplicate:{unique}")))
    for i, (c, target) in enumerate(REFERENCES.get(table, {}).items()):
        flag = f"_orphan_{i}"
        dangling = _dangling(df, c, tables[target]).select(F.col("_ref").alias(f"_ref_{i}"), F.lit(True).alias(flag))
        rows = rows.join(dangling, rows[c] == dangling[f"_ref_{i}"], "left")
        reasons.append(F.when(F.col(flag), F.lit(f"orphan:{c}")))
    return rows.select(
        F.lit(table).alias("table"), "id", F.explode(F.array_compact(F.array(*reasons))).alias("reason")
    )


def reject_invalid_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table, id, reason) for every broken rule of every entity table."""
    out = None
    for table, df in tables.items():
        part = table_rejects(table, df, tables)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def normalize_vocabulary(table: str, df: DataFrame) -> DataFrame:
    """Vocabulary text columns trimmed and lower-cased."""
    for c in VOCABULARY.get(table, ()):
        if isinstance(df.schema[c].dataType, T.StringType):
            df = df.withColumn(c, F.lower(F.trim(F.col(c))))
    return df


def _required_sql() -> list[str]:
    return [
        f"SELECT '{t}' AS \"table\", id, 'missing:{c}' AS reason FROM {t} WHERE {c} IS NULL"
        for t, cols in REQUIRED.items()
        for c in cols
    ]


def _unique_sql() -> list[str]:
    return [
        f"SELECT '{t}', id, 'duplicate:{c}' FROM {t} x WHERE {c} IS NOT NULL AND id > "
        f"(SELECT min(id) FROM {t} y WHERE lower(y.{c}) = lower(x.{c}))"
        for t, c in UNIQUE.items()
    ]


def _orphan_sql() -> list[str]:
    return [
        f"SELECT '{t}', id, 'orphan:{c}' FROM {t} x WHERE {c} IS NOT NULL AND {c} <> 0 AND NOT EXISTS "
        f"(SELECT 1 FROM {target} y WHERE y.id = x.{c})"
        for t, refs in REFERENCES.items()
        for c, target in refs.items()
    ]


REJECT_INVALID_ROWS_SQL = (
    "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(_required_sql() + _unique_sql() + _orphan_sql()) + "\n)"
)
