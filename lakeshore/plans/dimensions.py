"""Jobs that build the calendar, road and store dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import history, star
from lakeshore.plans.lake import Lake
from lakeshore.session import new_workspace
from lakeshore.sources.sinks import replace_table

VERSION_COLUMNS = [c for c in history.DIMENSION_COLUMNS if c != "gold_processed_time"]


def first_activity(spark: SparkSession, folder: str) -> DataFrame:
    return Lake(spark, folder).first_activity.select("store_id", "first_activity_time")


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return Lake(spark, folder).calendar


def road_segment_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return Lake(spark, folder).road_dimension


def build_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Replace ``dim_date`` and ``dim_road_segment`` and report their sizes."""
    lake = Lake(spark, folder)
    root = new_workspace(spark, "gold-dimensions")
    counts = []
    for name, df in (("dim_date", lake.calendar), ("dim_road_segment", lake.road_dimension)):
        replace_table(df, f"{root}/{name}")
        counts.append((name, spark.read.parquet(f"{root}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def scd2_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """First version of every store in the earliest snapshot."""
    return Lake(spark, folder).initial_dimension.select(*history.DIMENSION_COLUMNS)


def scd2_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """New or changed stores per snapshot after the first."""
    return history.snapshot_changes(Lake(spark, folder).raw("store_profiles"))


def store_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """The store dimension after every snapshot has been applied in order."""
    return Lake(spark, folder).store_history.select(*VERSION_COLUMNS)


def history_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the problems that would stop a history run."""
    p = history.dimension_problems(Lake(spark, folder).store_history)
    rows = [
        ("multiple_current", p.multiple_current), ("null_bound", p.null_bound),
        ("empty_period", p.empty_period), ("current_not_open", p.current_not_open),
        ("not_one_current", p.not_one_current),
    ]
    return spark.createDataFrame([(k, int(v)) for k, v in rows], "problem string, violations bigint")


def version_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return history.overlapping_versions(Lake(spark, folder).store_history)


def store_version_at(spark: SparkSession, folder: str) -> DataFrame:
    """The store version valid at midnight of each clean order's date."""
    lake = Lake(spark, folder)
    keyed = star.point_in_time_key(lake.orders_clean, lake.store_history, star.midnight("order_date"))
    return keyed.select("kafka_partition", "kafka_offset", "store_id", F.col("_lookup_time").alias("lookup_time"), "store_key")
