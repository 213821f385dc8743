"""Tables that change together: readers see all of a run's tables or none.

A run writes new files beside the old ones.  Publishing adds one small list that
names the files of every table; readers follow the newest complete list.  A run
that stops early therefore changes nothing for them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeshore.sources.sinks import path_exists

LIST_SCHEMA = "table_name string, table_schema string, paths array<string>"


class PublishedTables:
    """The tables under ``root`` as last published."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self._newest_version()
        self.tables: dict[str, tuple[str, list[str]]] = {}
        if self.version:
            for row in spark.read.schema(LIST_SCHEMA).parquet(self._list_path(self.version)).collect():
                self.tables[row["table_name"]] = (row["table_schema"], row["paths"])

    def _list_path(self, version: int) -> str:
        return f"{self.root}/published/{version:08d}"

    def _newest_version(self) -> int:
        """Complete lists carry Spark's success marker; without one nothing is published."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/published/*/_SUCCESS")
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return max((int(f.getPath().getParent().getName()) for f in files or []), default=0)

    def read(self, name: str) -> DataFrame | None:
        """A published table, or None before its first publication."""
        return read_files(self.spark, *self.tables[name]) if name in self.tables else None

    def publish(self, tables: dict[str, tuple[str, list[str]]]) -> None:
        """Make ``tables`` the ones that readers see; fails if another run published meanwhile."""
        rows = [(name, schema, paths) for name, (schema, paths) in tables.items()]
        self.spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(self._list_path(self.version + 1))
        self.version, self.tables = self.version + 1, dict(tables)


def read_files(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    """The rows at ``paths``; a partition folder that was never filled has none."""
    schema = T.StructType.fromJson(json.loads(schema))
    present = [path for path in paths if path_exists(spark, path)]
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*present)
