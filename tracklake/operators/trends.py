"""Daily series: snapshot deltas, running growth totals and trend forecasts.

Facts are first aggregated to one row per series and day; the calendar of
days is generated with ``sequence`` between each series' first and last
day, so running sums and lags run over a few hundred rows per series rather
than over the fact table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracklake.functions.expr import round_half_up, word


def _daily(df: DataFrame, ts_col: str, key: F.Column, aggs: list[F.Column]) -> DataFrame:
    return (
        df.where(F.col(ts_col).isNotNull())
        .groupBy(key.alias("series"), F.to_date(F.col(ts_col)).alias("day"))
        .agg(*aggs)
    )


def _calendar(daily: DataFrame) -> DataFrame:
    """Every day from each series' first to last day."""
    bounds = daily.groupBy("series").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    return bounds.select("series", F.explode(F.sequence("d0", "d1")).alias("day"))


def snapshot_deltas(tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Daily totals of tasks and bugs created so far, with day-over-day change."""
    count = [F.count(F.lit(1)).alias("n")]
    daily = _daily(tasks, "created_at", F.lit("tasks"), count).unionByName(
        _daily(bugs, "created_at", F.lit("bugs"), count)
    )
    filled = _calendar(daily).join(daily, ["series", "day"], "left").fillna(0, ["n"])
    w = Window.partitionBy("series").orderBy("day")
    total = F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = filled.select(F.col("series").alias("scope"), F.col("day").alias("snapshot_date"), total.cast("bigint").alias("total"))
    delta = F.col("total") - F.lag("total", 1, 0).over(Window.partitionBy("scope").orderBy("snapshot_date"))
    out = out.withColumn("delta", delta.cast("bigint"))
    return out.withColumn("changed", F.col("delta") != 0)


def asset_growth(activities: DataFrame, base_volume: int = 0, base_calls: int = 0) -> DataFrame:
    """Daily running totals of activity volume and task calls from a base."""
    daily = _daily(
        activities,
        "created_at",
        F.lit("activity"),
        [
            F.count(F.lit(1)).alias("volume_increment"),
            F.count_if(F.coalesce(F.col("object_type") == "task", F.lit(False))).alias("calls_increment"),
        ],
    )
    filled = _calendar(daily).join(daily, ["series", "day"], "left").fillna(0, ["volume_increment", "calls_increment"])
    w = Window.partitionBy("series").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        F.col("day").alias("date"),
        F.col("volume_increment").cast("bigint").alias("volume_increment"),
        (F.lit(base_volume) + F.sum("volume_increment").over(w)).cast("bigint").alias("volume_total"),
        F.col("calls_increment").cast("bigint").alias("calls_increment"),
        (F.lit(base_calls) + F.sum("calls_increment").over(w)).cast("bigint").alias("calls_total"),
    )


def activity_series(activities: DataFrame) -> DataFrame:
    """Daily action counts per trimmed, lower-cased action, zero-filled."""
    daily = _daily(activities, "created_at", word("action"), [F.count(F.lit(1)).alias("value")])
    filled = _calendar(daily).join(daily, ["series", "day"], "left").fillna(0, ["value"])
    return filled.select(F.col("series").alias("series_id"), F.col("day").alias("date"), F.col("value").cast("double"))


def trend_forecast(series: DataFrame, h: int = 30, min_points: int = 7) -> DataFrame:
    """Forecast ``h`` days of each series from its mean, slope, spread and weekly wave.

    ``series`` is ``(series_id, date, value)`` with one row per day.  Series
    with fewer than ``min_points`` values produce no rows.
    """
    first = series.groupBy("series_id").agg(F.min("date").alias("d0"))
    indexed = series.join(first, "series_id").withColumn("x", F.datediff("date", "d0").cast("double"))
    stats = indexed.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("m"),
        F.stddev_pop("value").alias("s"),
        F.regr_slope("value", "x").alias("b"),
        F.max("date").alias("last"),
    )
    stats = stats.where(F.col("n") >= min_points).withColumn("b", F.coalesce("b", F.lit(0.0)))
    steps = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"))
    i = F.col("step").cast("double")
    wave = F.lit(0.2) * F.col("s") * F.sin(F.lit(2 * math.pi) * i / 7)
    p = F.greatest(F.lit(0.0), F.col("m") + F.col("b") * i + wave)
    steps = steps.withColumn("p", p)
    return steps.select(
        "series_id",
        F.col("step").cast("int").alias("step"),
        F.date_add("last", F.col("step")).alias("date"),
        round_half_up("p", 2).alias("prediction"),
        round_half_up(F.greatest(F.lit(0.0), F.col("p") - F.col("s")), 2).alias("lower"),
        round_half_up(F.col("p") + F.col("s"), 2).alias("upper"),
        round_half_up(F.greatest(F.lit(0.5), F.lit(0.9) - F.lit(0.01) * i), 2).alias("confidence"),
    )


SNAPSHOT_DELTAS_SQL = """
WITH d AS (
  SELECT 'tasks' AS scope, CAST(created_at AS DATE) AS day, count(*) AS n FROM tasks WHERE created_at IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'bugs', CAST(created_at AS DATE), count(*) FROM bugs WHERE created_at IS NOT NULL GROUP BY 2),
b AS (SELECT scope, min(day) AS d0, max(day) AS d1 FROM d GROUP BY 1),
c AS (SELECT scope, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
f AS (SELECT c.scope, c.day, coalesce(d.n, 0) AS n FROM c LEFT JOIN d ON d.scope = c.scope AND d.day = c.day),
r AS (SELECT scope, day AS snapshot_date, (sum(n) OVER (PARTITION BY scope ORDER BY day))::BIGINT AS total FROM f)
SELECT scope, snapshot_date, total,
  (total - coalesce(lag(total) OVER (PARTITION BY scope ORDER BY snapshot_date), 0))::BIGINT AS delta,
  (total - coalesce(lag(total) OVER (PARTITION BY scope ORDER BY snapshot_date), 0)) <> 0 AS changed
FROM r
"""

ASSET_GROWTH_SQL = """
WITH d AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS v, count(*) FILTER (WHERE object_type = 'task') AS c
           FROM activities WHERE created_at IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT c.day, coalesce(d.v, 0) AS v, coalesce(d.c, 0) AS c FROM c LEFT JOIN d ON d.day = c.day)
SELECT day AS date, v::BIGINT AS volume_increment, (sum(v) OVER (ORDER BY day))::BIGINT AS volume_total,
  c::BIGINT AS calls_increment, (sum(c) OVER (ORDER BY day))::BIGINT AS calls_total
FROM f
"""

TREND_FORECAST_SQL = """
WITH d AS (SELECT lower(trim(action)) AS series_id, CAST(created_at AS DATE) AS day, count(*) AS v
           FROM activities WHERE created_at IS NOT NULL GROUP BY 1, 2),
b AS (SELECT series_id, min(day) AS d0, max(day) AS d1 FROM d GROUP BY 1),
c AS (SELECT series_id, d0, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
f AS (SELECT c.series_id, (c.day - c.d0)::DOUBLE AS x, c.day, coalesce(d.v, 0)::DOUBLE AS y
      FROM c LEFT JOIN d ON d.series_id = c.series_id AND d.day = c.day),
s AS (SELECT series_id, count(*) AS n, avg(y) AS m, stddev_pop(y) AS s, coalesce(regr_slope(y, x), 0.0) AS b,
             max(day) AS last FROM f GROUP BY 1 HAVING count(*) >= 7),
p AS (SELECT series_id, i AS step, last + CAST(i AS INTEGER) AS date, s,
             greatest(0.0, m + b * i + 0.2 * s * sin(2 * pi() * i / 7)) AS p,
             greatest(0.5, 0.9 - 0.01 * i) AS conf
      FROM s, range(1, 31) t(i))
SELECT series_id, step::INTEGER AS step, date,
  CAST(round(CAST(p AS DECIMAL(38,12)), 2) AS DOUBLE) AS prediction,
  CAST(round(CAST(greatest(0.0, p - s) AS DECIMAL(38,12)), 2) AS DOUBLE) AS lower,
  CAST(round(CAST(p + s AS DECIMAL(38,12)), 2) AS DOUBLE) AS upper,
  CAST(round(CAST(conf AS DECIMAL(38,12)), 2) AS DOUBLE) AS confidence
FROM p
"""
