"""Read the tracker's tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder (a file or a folder of part files).  Readers apply the declared
schema, so Spark neither infers nor merges schemas and prunes every scan to
the columns the query touches; filters written later reach the scan as
pushed Parquet predicates.  ``read_jdbc`` reads the same tables straight
from the tracker's database with a partitioned scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Whole-table scan with the declared schema (unknown tables are inferred)."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, name) for name in names]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str = "id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Scan an entity table over JDBC, split into ``num_partitions`` id ranges.

    Bounds only shape the ranges; rows outside them are still read by the
    first and last partitions.  Missing ones are looked up in the database.
    Credentials come from ``properties``.
    """
    if num_partitions > 1 and (lower_bound is None or upper_bound is None):
        ends = f"SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {table}"
        low, high = read_jdbc_query(spark, url, ends, properties).first()
        lower_bound = low if lower_bound is None else lower_bound
        upper_bound = high if upper_bound is None else upper_bound
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if num_partitions > 1 and lower_bound is not None and upper_bound is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict) -> DataFrame:
    """Run a projected, filtered or aggregated query inside the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()
