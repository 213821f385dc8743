"""Thin writers over Spark's own Parquet writer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def replace_table(df: DataFrame, path: str) -> None:
    """Full replace of a derived table.  Never call on a path being read."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Create on first use, append afterwards."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_quality_split(tagged: DataFrame, path: str, status_column: str = "dq_status") -> DataFrame:
    """Write clean and rejected rows in one pass, log both counts, and read the rows back.

    Rows are partitioned by ``status_column``, so ``<path>/dq_status=valid``
    and ``<path>/dq_status=rejected`` are the two tables, with one schema.
    """
    seen = Observation("quality_split")
    counts = [F.count_if(F.col(status_column) == status).alias(status) for status in ("valid", "rejected")]
    tagged.observe(seen, *counts).write.mode("errorifexists").partitionBy(status_column).parquet(path)
    logger.info("%s: %s", path, seen.get)
    return tagged.sparkSession.read.schema(tagged.schema).parquet(path)
