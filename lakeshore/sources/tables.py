"""Named Parquet tables under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the lakehouse.
RAW_TABLES = ["order_messages", "review_rows", "traffic_rows", "store_profiles", "address_links", "segment_links"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str, names: list[str] | None = None) -> None:
    """Register each table as a temporary view under its own name, for SQL."""
    for name in names or RAW_TABLES:
        read_table(spark, folder, name).createOrReplaceTempView(name)
