"""How late topic records arrive, so that a watermark can be chosen that loses none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracklake import schemas
from tracklake.sources.topics import read_topic_stream

RECEIPT = "topic string, timestamp timestamp, received_at timestamp"


def late_records(receipts: DataFrame) -> DataFrame:
    """Per topic and hour of record time: receipts, late ones, and how many seconds the latest of them lagged behind.

    A receipt is late when its topic had already received a record from after
    its hour.  Two facts keep this free of a running value over all receipts:
    an hour closes at one moment, the first receipt from any later hour; and the
    last receipt of an hour lags most, since what a topic has seen only grows.
    """
    rows = receipts.select("topic", F.date_trunc("hour", "timestamp").alias("hour"), "timestamp", "received_at")
    hours = rows.groupBy("topic", "hour").agg(F.count(F.lit(1)).alias("records"), F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    later = Window.partitionBy("topic").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("closed", F.min("first").over(later)).drop("first")

    closed = hours.where("last > closed").select("topic", "hour", "closed", "last")
    late = rows.join(closed, ["topic", "hour"]).where("received_at > closed").groupBy("topic", "hour").agg(F.count(F.lit(1)).alias("late_records"))

    # The newest record before that last receipt came in an earlier minute or in the same one.
    rows = rows.withColumn("minute", F.date_trunc("minute", "received_at"))
    before = Window.partitionBy("topic").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = rows.groupBy("topic", "minute").agg(F.max("timestamp").alias("newest")).select("topic", "minute", F.max("newest").over(before).alias("newest"))
    asked = closed.select("topic", "hour", "last", F.date_trunc("minute", "last").alias("minute"))
    same = rows.select("topic", "minute", "received_at", "timestamp").join(asked, ["topic", "minute"]).where("received_at < last")
    seen = same.select("topic", "hour", F.col("timestamp").alias("newest"))
    seen = seen.unionByName(asked.join(minutes, ["topic", "minute"]).select("topic", "hour", "newest"))
    seen = seen.groupBy("topic", "hour").agg(F.max("newest").alias("newest"))

    behind = (F.unix_micros("newest") - F.unix_micros(F.col("hour") + F.expr("INTERVAL 1 HOUR"))) / 1_000_000
    out = hours.join(late, ["topic", "hour"], "left").join(seen, ["topic", "hour"], "left")
    return out.select("topic", "hour", "records", F.coalesce("late_records", F.lit(0)).alias("late_records"), behind.alias("behind_seconds"))


def run_late_records(spark: SparkSession, source: str, root: str, trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """Read receipts as a stream, keep their times under ``root`` and report on all kept so far.

    The order in which receipts are read says nothing about when they were
    received, so none can be dropped early.  Spark's file sink writes each
    micro-batch exactly once, also after a restart.
    """
    kept = f"{root}/receipts"
    stream = read_topic_stream(spark, source, max_files, schemas.TOPIC_RECEIPTS).select("topic", "timestamp", "received_at")
    query = stream.writeStream.format("parquet").option("path", kept).option("checkpointLocation", f"{root}/_checkpoints/receipts")
    query.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()
    return late_records(spark.read.schema(RECEIPT).parquet(kept))


STREAM_LATE_RECORDS_SQL = """
WITH r AS (SELECT topic, date_trunc('hour', timestamp) AS hour, max(timestamp) OVER (
    PARTITION BY topic ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM topic_receipts),
l AS (SELECT *, (epoch_us(newest) - epoch_us(hour + INTERVAL 1 HOUR)) / 1000000 AS behind FROM r)
SELECT topic, hour, count(*) AS records, count(*) FILTER (WHERE behind >= 0) AS late_records, max(behind) FILTER (WHERE behind >= 0) AS behind_seconds
FROM l GROUP BY ALL
"""
