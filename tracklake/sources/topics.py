"""Topic records: keyed JSON encoding and typed decoding.

A topic record is ``(topic, key, value, timestamp)`` with a UTF-8 JSON
object as value.  Encoding keeps nulls as JSON null and writes dates and
timestamps as ISO-8601 text.  Decoding parses the value as a map of text,
so a JSON number keeps its decimal text, a present-but-null field is told
apart from an absent one, and a value that is not a JSON object is set
aside instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake import schemas

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def encode(df: DataFrame, topic: str, key: Column, ts: Column | None = None) -> DataFrame:
    """Rows as topic records: every column by name in one JSON object."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)
    timestamp = ts if ts is not None else F.current_timestamp()
    return df.select(
        F.lit(topic).alias("topic"), key.cast("string").alias("key"), value.alias("value"),
        timestamp.cast("timestamp").alias("timestamp"),
    )


def write_kafka(records: DataFrame, bootstrap_servers: str, options: dict | None = None) -> None:
    """Publish records to Kafka (needs the Spark Kafka connector on the classpath)."""
    writer = records.select("topic", "key", "value").write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str, starting: str = "earliest") -> DataFrame:
    """Topic records from Kafka as a stream with the same columns as the file form."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), "timestamp",
    )


def read_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: T.StructType = schemas.TOPIC_MESSAGES
) -> DataFrame:
    """Topic records stored as Parquet, read as a stream (one file or a folder); receipts, with their ``schema``.

    Files dropped into the folder later are picked up by later triggers.  A
    path with wildcards is taken as a pattern; any other matches only itself
    (one letter in brackets makes it a pattern, which a single file needs).
    """
    path = path.rstrip("/")
    pattern = path if any(ch in path for ch in "*?[") else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)


PAYLOAD = T.MapType(T.StringType(), T.StringType())


def payload(value: Column) -> Column:
    """The JSON value as a map of field text; null when it is not one JSON object and nothing else."""
    # As an element of an array, a value followed by other text no longer parses.
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    fields = F.from_json(value, PAYLOAD, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.when(alone, fields)


def as_bigint(text: Column) -> Column:
    """Integer from numeric text ('52', ' 52 ', '52.0'), null when not numeric; all 64 bits are kept."""
    d = F.trim(text).try_cast("decimal(38,10)")
    return F.when(F.floor(d) == d, d.try_cast("bigint"))


def parse_created_at(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or with a 'T', as UTC."""
    return F.try_to_timestamp(F.regexp_replace(F.trim(text), "T", " "), F.lit("yyyy-MM-dd HH:mm:ss"))


def decode(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed task and bug rows, records of any topic set aside because the value is not a JSON object)."""
    parsed = records.withColumn("_m", payload(F.col("value")))
    bad = parsed.where(F.col("_m").isNull()).select("topic", "partition", "offset")
    wanted = parsed.where(F.col("topic").isin("pm.tasks", "pm.bugs"))
    m = F.col("_m")
    rows = wanted.where(m.isNotNull()).select(
        "topic", "partition", "offset", "timestamp",
        as_bigint(m["id"]).alias("id"),
        F.when(F.col("topic") == "pm.bugs", m["title"]).otherwise(m["name"]).alias("name"),
        m["status"].alias("status"),
        m["priority"].alias("priority"),
        m["severity"].alias("severity"),
        as_bigint(m["project_id"]).alias("project_id"),
        F.map_contains_key(m, "project_id").alias("has_project_id"),
        as_bigint(m["assigned_to"]).alias("assigned_to"),
        m["estimate"].try_cast("double").alias("estimate"),
        m["consumed"].try_cast("double").alias("consumed"),
        parse_created_at(m["created_at"]).alias("created_at"),
    )
    return rows, bad


TOPIC_DECODE_SQL = """
WITH r AS (SELECT * FROM topic_messages WHERE topic IN ('pm.tasks', 'pm.bugs')),
ok AS (SELECT * FROM r WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'),
f AS (SELECT *, value::JSON AS j FROM ok)
SELECT topic, "partition", "offset", "timestamp",
  CASE WHEN floor(TRY_CAST(j->>'id' AS DECIMAL(38,10))) = TRY_CAST(j->>'id' AS DECIMAL(38,10))
       THEN TRY_CAST(j->>'id' AS DECIMAL(38,10))::BIGINT END AS id,
  CASE WHEN topic = 'pm.bugs' THEN j->>'title' ELSE j->>'name' END AS name,
  j->>'status' AS status, j->>'priority' AS priority, j->>'severity' AS severity,
  CASE WHEN floor(TRY_CAST(j->>'project_id' AS DECIMAL(38,10))) = TRY_CAST(j->>'project_id' AS DECIMAL(38,10))
       THEN TRY_CAST(j->>'project_id' AS DECIMAL(38,10))::BIGINT END AS project_id,
  json_exists(j, '$.project_id') AS has_project_id,
  CASE WHEN floor(TRY_CAST(j->>'assigned_to' AS DECIMAL(38,10))) = TRY_CAST(j->>'assigned_to' AS DECIMAL(38,10))
       THEN TRY_CAST(j->>'assigned_to' AS DECIMAL(38,10))::BIGINT END AS assigned_to,
  TRY_CAST(j->>'estimate' AS DOUBLE) AS estimate, TRY_CAST(j->>'consumed' AS DOUBLE) AS consumed,
  timezone('UTC', TRY_STRPTIME(replace(trim(j->>'created_at'), 'T', ' '), '%Y-%m-%d %H:%M:%S')) AS created_at
FROM f
"""
