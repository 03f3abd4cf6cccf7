"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import atexit
import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tracklake.session import run_dir
from tracklake.sources.tables import table_path


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


#: Folders of tables kept by this process and not yet deleted.
_kept: list[str] = []
#: With this setting, Spark deletes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Later stages then start from files that every executor can reach, so a
    lost executor never forces the work before this point to run again, and the
    shuffle files that led to the table go at once: a job of many steps needs
    the disk of its largest step, not of all.  The folder is deleted when the
    Python process that made it ends, or sooner by ``settle``.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    with _shuffles_deleted(spark):
        df.write.parquet(path)
    if not _kept:
        atexit.register(_delete_from, spark, 0)
    _kept.append(path)
    return spark.read.schema(df.schema).parquet(path)


def settle(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Keep what ``make`` returns, and delete the tables that were kept on the way to it."""
    begin = len(_kept)
    result = keep(make(), name)
    path = _kept.pop()
    _delete_from(result.sparkSession, begin)
    _kept.append(path)
    return result


def _delete_from(spark: SparkSession, begin: int) -> None:
    context = spark.sparkContext
    paths, _kept[begin:] = _kept[begin:], []
    if context._jsc is None:  # the session has ended, and with it the way to reach the folders
        return
    for path in paths:
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
    # Spark deletes shuffle files once the plans that wrote them are collected as garbage.
    gc.collect()
    context._jvm.System.gc()
