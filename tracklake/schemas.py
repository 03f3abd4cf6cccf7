"""Declared column types of the tracker's tables.

Reading with a declared schema fixes the types (priority is text on tasks
and an integer on bugs and stories), skips footer-based schema inference
over thousands of files, and lets a scan prune to the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampType()
_DT = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DEPARTMENTS = _struct(("id", _L), ("name", _S), ("parent_id", _L), ("sort", _I))

MEMBERS = _struct(
    ("id", _L), ("account", _S), ("realname", _S), ("role", _S), ("email", _S),
    ("phone", _S), ("department_id", _L), ("avatar_color", _S),
    ("created_at", _TS), ("last_login", _TS),
)

PRODUCTS = _struct(
    ("id", _L), ("name", _S), ("code", _S), ("description", _S), ("status", _S),
    ("created_by", _L), ("created_at", _TS), ("updated_at", _TS),
)

STORIES = _struct(
    ("id", _L), ("title", _S), ("description", _S), ("product_id", _L),
    ("status", _S), ("priority", _I), ("estimate", _D), ("created_by", _L),
    ("assigned_to", _L), ("created_at", _TS), ("updated_at", _TS),
)

PROJECTS = _struct(
    ("id", _L), ("name", _S), ("code", _S), ("description", _S),
    ("start_date", _DT), ("end_date", _DT), ("status", _S), ("pm_id", _L),
    ("product_id", _L), ("progress", _D), ("created_at", _TS), ("updated_at", _TS),
)

TASKS = _struct(
    ("id", _L), ("name", _S), ("description", _S), ("project_id", _L),
    ("assigned_to", _L), ("status", _S), ("priority", _S), ("estimate", _D),
    ("consumed", _D), ("start_date", _DT), ("deadline", _DT),
    ("finished_date", _TS), ("story_id", _L), ("created_at", _TS), ("updated_at", _TS),
)

BUGS = _struct(
    ("id", _L), ("title", _S), ("description", _S), ("steps", _S),
    ("product_id", _L), ("project_id", _L), ("severity", _S), ("priority", _I),
    ("status", _S), ("assigned_to", _L), ("created_by", _L),
    ("resolved_build", _S), ("resolution", _S), ("created_at", _TS),
    ("resolved_at", _TS), ("closed_at", _TS),
)

ACTIVITIES = _struct(
    ("id", _L), ("user_id", _L), ("action", _S), ("object_type", _S),
    ("object_id", _L), ("object_name", _S), ("detail", _S), ("created_at", _TS),
)

TOPIC_MESSAGES = _struct(
    ("topic", _S), ("partition", _I), ("offset", _L), ("key", _S),
    ("value", _S), ("timestamp", _TS),
)

TOPIC_RECEIPTS = _struct(("topic", _S), ("partition", _I), ("offset", _L), ("timestamp", _TS), ("received_at", _TS))

CHANGE_LOG = T.StructType(
    [
        T.StructField("seq", _L, True),
        T.StructField("op", _S, True),
        T.StructField("entity", _S, True),
        T.StructField("id", _L, True),
        T.StructField("changed_at", _TS, True),
        T.StructField("set_fields", T.ArrayType(_S, True), True),
        T.StructField("name", _S, True),
        T.StructField("status", _S, True),
        T.StructField("priority", _S, True),
        T.StructField("assigned_to", _L, True),
        T.StructField("consumed", _D, True),
        T.StructField("description", _S, True),
        T.StructField("severity", _S, True),
        T.StructField("project_id", _L, True),
    ]
)

DIMENSION_SCORES = _struct(
    ("project_id", _L), ("scorecard", _S), ("dimension", _S), ("score", _D),
    ("scored_on", _DT),
)

SERVICE_LOGS = _struct(("source", _S), ("line_no", _L), ("logged_at", _TS), ("line", _S))

PART = _struct(
    ("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S),
    ("p_size", _I), ("p_retailprice", _D),
)

LINEITEM = _struct(
    ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
    ("l_quantity", _D), ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D),
    ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", T.TimestampNTZType()),
)

TABLES: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "members": MEMBERS,
    "products": PRODUCTS,
    "stories": STORIES,
    "projects": PROJECTS,
    "tasks": TASKS,
    "bugs": BUGS,
    "activities": ACTIVITIES,
    "topic_messages": TOPIC_MESSAGES,
    "topic_receipts": TOPIC_RECEIPTS,
    "change_log": CHANGE_LOG,
    "dimension_scores": DIMENSION_SCORES,
    "service_logs": SERVICE_LOGS,
    "part": PART,
    "lineitem": LINEITEM,
}

# The eight entity tables of the tracker, in dependency order.
ENTITY_TABLES = (
    "departments", "members", "products", "stories", "projects", "tasks", "bugs", "activities",
)
