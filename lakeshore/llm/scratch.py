"""Intermediate tables in the shared checkpoint folder, removed when replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import new_workspace

# Removes a query's shuffle files when it ends; written tables need them no more.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables that one job writes and reads back, under one fresh folder.

    Writing cuts the lineage and survives lost executors.  ``drop`` removes a
    table this object wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_workspace(spark, label)
        self.written: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{len(self.written)}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.written[len(self.written)] = path
        saved._scratch_path = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        path = getattr(saved, "_scratch_path", None)
        if path in self.written.values():
            hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
