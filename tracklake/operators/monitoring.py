"""Whether services are alive and how complete the tracker's own tables are."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tracklake import schemas
from tracklake.functions.expr import ts_literal
from tracklake.operators.listing import line_level
from tracklake.operators.validation import REJECT_INVALID_ROWS_SQL, reject_invalid_rows

HOUR = "INTERVAL 1 HOUR"
GROWTH_DAYS = 30


def service_health_hourly(logs: DataFrame) -> DataFrame:
    """Per service and hour: lines, errors, warnings, and the seconds since its newest line when the hour ends.

    Hours run from a service's first line to its last, none left out.  A line
    that was logged twice counts once.  Lines are counted per hour first, so
    the steps that fill gaps see hours, not lines.
    """
    lines = logs.select("source", "line_no", "logged_at", line_level("line").alias("level")).dropDuplicates(["source", "line_no"])
    hours = lines.groupBy("source", F.date_trunc("hour", "logged_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("level") == "err").alias("errors"),
        F.count_if(F.col("level") == "warn").alias("warnings"), F.max("logged_at").alias("newest"),
    )
    hour = F.expr(HOUR)
    following = F.lead("hour").over(Window.partitionBy("source").orderBy("hour"))
    hours = hours.withColumn("until", F.coalesce(following - hour, F.col("hour")))
    filled = hours.withColumn("at", F.explode(F.sequence("hour", "until", hour)))
    counts = [F.when(F.col("at") == F.col("hour"), F.col(c)).otherwise(0).alias(c) for c in ("lines", "errors", "warnings")]
    silent = (F.unix_micros(F.col("at") + hour) - F.unix_micros("newest")) / 1_000_000
    return filled.select("source", F.col("at").alias("hour"), *counts, silent.alias("silent_seconds"))


def data_asset_catalogue(tables: Mapping[str, DataFrame], as_of: str) -> DataFrame:
    """One row per entity table: rows, percentage of values filled and of rows without a fault, newest row and growth.

    Empty text and text of white space only are not filled.  Growth compares
    the rows created in the ``GROWTH_DAYS`` days before ``as_of`` with those
    created earlier.  Each table is read once for its own figures.
    """
    end = ts_literal(as_of)
    begin = end - F.expr(f"INTERVAL {GROWTH_DAYS} DAYS")
    measured = None
    for name, df in tables.items():
        filled = F.lit(0)
        for field in df.schema.fields:
            text = isinstance(field.dataType, T.StringType)
            there = F.coalesce(F.col(field.name).rlike(r"(?U)\S"), F.lit(False)) if text else F.col(field.name).isNotNull()
            filled = filled + there.cast("int")
        created = F.col("created_at") if "created_at" in df.columns else F.lit(None).cast("timestamp")
        one = df.agg(
            F.count(F.lit(1)).alias("records"), F.sum(filled).alias("filled"), F.max(created).alias("newest"),
            F.count_if((created >= begin) & (created < end)).alias("recent"), F.count_if(created < begin).alias("earlier"),
        ).select(F.lit(name).alias("asset"), "*", F.lit(len(df.columns)).alias("width"))
        measured = one if measured is None else measured.unionByName(one)
    faulty = reject_invalid_rows(tables).groupBy(F.col("table").alias("asset")).agg(F.count_distinct("id").alias("faulty"))

    def percent(part, whole):
        return part / F.nullif(whole, F.lit(0)) * 100

    rows = measured.join(faulty, "asset", "left")
    return rows.select(
        "asset", "records", percent(F.col("filled"), F.col("records") * F.col("width")).alias("completeness"),
        percent(F.col("records") - F.coalesce("faulty", F.lit(0)), F.col("records")).alias("accuracy"),
        "newest", percent(F.col("recent"), F.col("earlier")).alias("growth_rate"),
    )


SERVICE_HEALTH_HOURLY_SQL = """
WITH l AS (SELECT DISTINCT ON (source, line_no) source, logged_at, date_trunc('hour', logged_at) AS hour, lower(line) AS line FROM service_logs),
h AS (SELECT source, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM l GROUP BY source)
SELECT h.source, h.hour, count(*) FILTER (WHERE l.hour = h.hour) AS lines,
  count(*) FILTER (WHERE l.hour = h.hour AND contains(line, 'error')) AS errors,
  count(*) FILTER (WHERE l.hour = h.hour AND contains(line, 'warn') AND NOT contains(line, 'error')) AS warnings,
  (epoch_us(h.hour + INTERVAL 1 HOUR) - epoch_us(max(l.logged_at))) / 1000000 AS silent_seconds
FROM h JOIN l ON l.source = h.source AND l.hour <= h.hour GROUP BY h.source, h.hour
"""


def _asset_sql(table: str) -> str:
    fields = schemas.TABLES[table].fields
    there = " + ".join(
        f"count(*) FILTER (WHERE regexp_matches({f.name}, '[^\\p{{Z}}\\x{{09}}-\\x{{0D}}\\x{{85}}]'))" if isinstance(f.dataType, T.StringType) else f"count({f.name})"
        for f in fields
    )
    created = "created_at" if any(f.name == "created_at" for f in fields) else "NULL::TIMESTAMPTZ"
    begin, end = "TIMESTAMPTZ '2024-12-02 00:00:00+00'", "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
    return f"""SELECT '{table}' AS asset, count(*) AS records, ({there}) / nullif(count(*) * {len(fields)}, 0) * 100 AS completeness,
  (count(*) - (SELECT count(DISTINCT id) FROM r WHERE "table" = '{table}')) / nullif(count(*), 0) * 100 AS accuracy, max({created}) AS newest,
  count(*) FILTER (WHERE {created} >= {begin} AND {created} < {end}) / nullif(count(*) FILTER (WHERE {created} < {begin}), 0) * 100 AS growth_rate
FROM {table}"""


DATA_ASSET_CATALOGUE_SQL = f"WITH r AS ({REJECT_INVALID_ROWS_SQL})\n" + "\nUNION ALL\n".join(map(_asset_sql, schemas.ENTITY_TABLES))
