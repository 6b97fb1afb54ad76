"""Intermediate tables of multi-step operators, kept on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.workspace import Workspace


class Steps:
    """Writes the steps of one operator run as Parquet tables.

    A written step cuts the lineage and survives the loss of executors. The
    tables lie in a fresh folder under ``spark.checkpoint.dir``; results that
    read them need them, so the folder is only removed by ``remove``.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.workspace = Workspace.create(spark, label)
        self._count = 0

    def path(self, name: str) -> str:
        self._count += 1
        return self.workspace.path(f"{self._count:03d}-{name}")

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` as written: later reads repeat none of the work before."""
        path = self.path(name)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        self.workspace.remove(self.spark)
