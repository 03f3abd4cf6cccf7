"""Saved models and their run records.

A trained model is saved as a ``PipelineModel`` under
``<root>/models/<name>/<version>`` together with any side tables it needs
(the TF-IDF vocabulary, for instance).  Every training run appends one row
per model to the ``model_runs`` table; the current version of a model is
its newest trained run.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.sources.marts import ResultStore, new_version

RUNS = "model_runs"
RUN_DDL = (
    "model string, version string, samples bigint, trained boolean, metric_name string, metric_value double"
)


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = ResultStore(spark, f"{self.root}/registry")

    def _dir(self, name: str, version: str) -> str:
        return f"{self.root}/models/{name}/{version}"

    def record(
        self,
        name: str,
        samples: int,
        trained: bool,
        metric_name: str,
        metric_value: float | None,
        model: PipelineModel | None = None,
        tables: dict[str, DataFrame] | None = None,
    ) -> str:
        """Save a trained model (and side tables), then append its run record."""
        version = new_version()
        if trained and model is not None:
            model.write().save(f"{self._dir(name, version)}/pipeline")
            for tname, df in (tables or {}).items():
                df.write.parquet(f"{self._dir(name, version)}/{tname}")
        run = self.spark.createDataFrame(
            [(name, version, int(samples), bool(trained), metric_name, metric_value)], RUN_DDL
        ).withColumn("run_at", F.current_timestamp())
        self.store.append(RUNS, run)
        return version

    def record_metrics(self, rows: list[tuple[str, int, str, float | None]]) -> None:
        """Append (name, samples, metric, value) of models that were fitted but not saved."""
        version = new_version()
        runs = [(name, version, int(samples), True, metric, value) for name, samples, metric, value in rows]
        self.store.append(RUNS, self.spark.createDataFrame(runs, RUN_DDL).withColumn("run_at", F.current_timestamp()))

    def runs(self) -> DataFrame:
        return self.store.read(RUNS)

    def current_version(self, name: str) -> str | None:
        if not self.store.exists(RUNS):
            return None
        row = (
            self.runs().where((F.col("model") == name) & F.col("trained"))
            .agg(F.max("version").alias("v"))
            .first()
        )
        return row.v if row else None

    def load(self, name: str) -> tuple[PipelineModel, dict[str, DataFrame]] | None:
        """The current model of ``name`` and its side tables, or None."""
        version = self.current_version(name)
        if version is None:
            return None
        return PipelineModel.load(f"{self._dir(name, version)}/pipeline"), {"_dir": self._dir(name, version)}

    def table(self, name: str, table: str) -> DataFrame:
        version = self.current_version(name)
        return self.spark.read.parquet(f"{self._dir(name, version)}/{table}")
