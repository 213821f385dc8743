"""Landing of file deliveries into the raw layer.

A delivery is one arrival of a named file.  A file name is loaded once: its
earliest delivery is kept whole (repeated records included) and later
deliveries of the same name are skipped, whatever their content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.joins import join_small

LINEAGE_COLUMNS = ["ingestion_time", "ingestion_date", "source_file", "source_system"]
REVIEW_SOURCE_SYSTEM = "reviews_csv"
TRAFFIC_SOURCE_SYSTEM = "traffic_csv"


def deliveries(records: DataFrame, file_column: str = "source_file", time_column: str = "delivered_time") -> DataFrame:
    """One row per delivery with its record count (a partial aggregate)."""
    return records.groupBy(file_column, time_column).agg(F.count(F.lit(1)).alias("records"))


def delivery_decisions(
    records: DataFrame,
    already_loaded: DataFrame | None = None,
    file_column: str = "source_file",
    time_column: str = "delivered_time",
) -> DataFrame:
    """Each delivery with ``loaded``: true for the first delivery of a name.

    ``already_loaded`` holds file names in the target table from earlier
    runs; their deliveries are all skipped.
    """
    per_delivery = deliveries(records, file_column, time_column)
    first = per_delivery.groupBy(file_column).agg(F.min(time_column).alias("_first_time"))
    decided = per_delivery.join(first, file_column).withColumn(
        "loaded", F.col(time_column) == F.col("_first_time")
    ).drop("_first_time")
    if already_loaded is not None:
        names = already_loaded.select(F.col(file_column).alias("_loaded_name")).distinct().withColumn("_seen", F.lit(True))
        decided = (
            decided.join(names, decided[file_column] == names["_loaded_name"], "left")
            .withColumn("loaded", F.col("loaded") & F.col("_seen").isNull())
            .drop("_loaded_name", "_seen")
        )
    return decided


def first_deliveries(
    records: DataFrame,
    already_loaded: DataFrame | None = None,
    file_column: str = "source_file",
    time_column: str = "delivered_time",
) -> DataFrame:
    """Records of the deliveries that are loaded, repeated records kept.

    The decision table has one row per delivery, so it is joined by size:
    broadcast when small, a shuffle join otherwise.  A hot file never lands
    in a single task because records are not grouped by file.
    """
    kept = (
        delivery_decisions(records, already_loaded, file_column, time_column)
        .filter("loaded")
        .select(file_column, time_column)
    )
    return join_small(records, kept, [file_column, time_column], "left_semi")


def stamp_lineage(
    records: DataFrame,
    source_system: str,
    file_column: str = "source_file",
    time_column: str = "delivered_time",
) -> DataFrame:
    """Append ``ingestion_time, ingestion_date, source_file, source_system``.

    The ingestion time is the delivery's landing time, so a rerun stamps the
    same values.
    """
    fields = [c for c in records.columns if c not in (file_column, time_column)]
    return records.select(
        *fields,
        F.col(time_column).alias("ingestion_time"),
        F.to_date(F.col(time_column)).alias("ingestion_date"),
        F.col(file_column).alias("source_file"),
        F.lit(source_system).alias("source_system"),
    )


def land_records(records: DataFrame, source_system: str, already_loaded: DataFrame | None = None) -> DataFrame:
    """Kept records of new file names, stamped with lineage."""
    return stamp_lineage(first_deliveries(records, already_loaded), source_system)
