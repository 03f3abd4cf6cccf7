"""Result tables that are replaced or appended atomically.

A result table lives under ``<root>/<name>/<version>``.  A write goes to a
fresh version folder (Spark's commit protocol makes the folder complete or
absent), and only then is a one-row commit record appended to
``<root>/_commits``.  Readers resolve a table from committed records only,
so a failed run leaves no half-written table, and a replace never
overwrites the folder that current readers use.  Of the commit log, the driver
reads only each table's current versions and each stream's last batch.

A store object that replaces a table again and again, as a stream does,
deletes the versions that it wrote itself once ``keep_versions`` newer ones
exist; readers of the latest versions are not disturbed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("query_id", T.StringType()),
    ]
)


def new_version() -> str:
    """Sortable, unique version name."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class ResultStore:
    """Versioned result tables under one root folder.

    A store object reads the commit log once and then keeps its own commits
    in memory, so a job that writes and reads many tables does not re-read
    the log each time.  One job run writes through one store object.
    """

    def __init__(self, spark: SparkSession, root: str, keep_versions: int = 3):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep_versions = keep_versions
        self._log: list[tuple] | None = None
        self._own: dict[str, list[str]] = {}

    def _path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/{version}"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _entries(self) -> list[tuple]:
        """(name, version, mode, batch_id, query_id) of the commits that still matter, read once per store object."""
        if self._log is None:
            commits = self._commits()
            self._log = [] if commits is None else [tuple(r) for r in self._live(commits).collect()]
        return self._log

    @staticmethod
    def _live(commits: DataFrame) -> DataFrame:
        """Each table's versions since its last replace, and each stream's last batch per table."""
        replaced = commits.where("mode = 'overwrite'").groupBy("name").agg(F.max("version").alias("_last"))
        current = commits.join(replaced, "name", "left").where(F.col("_last").isNull() | (F.col("version") >= F.col("_last")))
        batches = commits.where("batch_id is not null").groupBy("name", "query_id").agg(F.max("batch_id").alias("batch_id"))
        return current.select("name", "version", "mode", "batch_id", "query_id").unionByName(
            batches.select("name", F.lit(None).cast("string").alias("version"), F.lit(None).cast("string").alias("mode"), "batch_id", "query_id")
        )

    def _commit(self, name: str, version: str, mode: str, rows: int, batch_id: int | None, query_id: str | None) -> None:
        record = self.spark.createDataFrame(
            [(name, version, mode, rows, batch_id, query_id)],
            "name string, version string, mode string, rows bigint, batch_id bigint, query_id string",
        ).withColumn("committed_at", F.current_timestamp()).select(*COMMIT_SCHEMA.fieldNames())
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        self._entries().append((name, version, mode, batch_id, query_id))
        if mode == "overwrite":
            self._drop_replaced(name, version)

    def _drop_replaced(self, name: str, version: str) -> None:
        own = self._own.setdefault(name, [])
        own.append(version)
        while len(own) > self.keep_versions:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self._path(name, own.pop(0)))
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def versions(self, name: str) -> list[tuple[str, str]]:
        """Committed (version, mode) pairs of a table since its last replace, oldest first."""
        rows = sorted((v, m) for n, v, m, *_ in self._entries() if n == name and v)
        out: list[tuple[str, str]] = []
        for version, mode in rows:
            if mode == "overwrite":
                out = []
            out.append((version, mode))
        return out

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def last_batch(self, name: str, query_id: str | None = None) -> int | None:
        """Largest batch id that the stream ``query_id`` has committed to ``name`` (None when none)."""
        ids = [b for n, _, _, b, q in self._entries() if n == name and q == query_id and b is not None]
        return max(ids) if ids else None

    def write_version(self, name: str, df: DataFrame, mode: str, batch_id: int | None = None, query_id: str | None = None) -> tuple[str, int]:
        """Write ``df`` as a new version and commit it; returns (folder, rows written)."""
        if mode not in ("overwrite", "append"):
            raise ValueError("mode is 'overwrite' or 'append'")
        version = new_version()
        path = self._path(name, version)
        df.write.mode("errorifexists").parquet(path)
        rows = self.spark.read.parquet(path).count()
        self._commit(name, version, mode, rows, batch_id, query_id)
        return path, rows

    def write(self, name: str, df: DataFrame, mode: str) -> int:
        """Write ``df`` as a new version; commit it as a replace or an append."""
        return self.write_version(name, df, mode)[1]

    def replace(self, name: str, df: DataFrame) -> int:
        return self.write(name, df, "overwrite")

    def append(self, name: str, df: DataFrame) -> int:
        return self.write(name, df, "append")

    def ensure(self, name: str, schema: T.StructType) -> None:
        """Create an empty table with the declared columns when none is committed."""
        if not self.exists(name):
            self.replace(name, self.spark.createDataFrame([], schema))

    def read(self, name: str) -> DataFrame:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"no committed result table {name!r} under {self.root}")
        paths = [self._path(name, v) for v, _ in versions]
        return self.spark.read.parquet(*paths)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append", batch_size: int = 1000) -> None:
    """Write a result table to a database over JDBC in batches."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
