"""Loading headed CSV files of several feeds from one list of sources."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import new_workspace
from lakeshore.sources.csv_files import FILE_PATH, header_names, read_raw_csv
from lakeshore.sources.landing import LINEAGE_COLUMNS
from lakeshore.sources.sinks import append_table, path_exists


@dataclass(frozen=True)
class Source:
    """One file to load: where it lies, its name, the raw table it goes to, and a label."""

    path: str
    file_name: str
    target: str
    system: str


def new_sources(spark: SparkSession, sources: list[Source], root: str) -> list[Source]:
    """The sources whose file name their target does not have yet, each name once, the first in the list."""
    chosen: dict[tuple[str, str], Source] = {}
    for source in sources:
        chosen.setdefault((source.target, source.file_name), source)
    for target in {source.target for source in sources}:
        if path_exists(spark, f"{root}/{target}"):
            names = spark.createDataFrame([(name,) for table, name in chosen if table == target], "source_file string")
            loaded = raw_table(spark, root, target).select("source_file").join(F.broadcast(names), "source_file", "left_semi")
            for row in loaded.distinct().collect():
                del chosen[target, row["source_file"]]
    return list(chosen.values())


def raw_table(spark: SparkSession, root: str, target: str) -> DataFrame:
    """A raw table; files with further columns add them, NULL for all others."""
    return spark.read.option("mergeSchema", True).parquet(f"{root}/{target}")


def load_sources(spark: SparkSession, sources: list[Source], root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Append the new files of the list to their raw tables under ``root``.

    Every field is loaded as text, by its name in the header.  Files with one
    target and header are read in one scan.  Returns ``target_table,
    source_file, rows`` for the files of this run, also those without records.
    """
    fresh = new_sources(spark, sources, root)
    groups: dict[tuple, list[Source]] = defaultdict(list)
    for source in fresh:
        groups[source.target, tuple(header_names(spark, source.path))].append(source)
    stamp = F.lit(run_time).cast("timestamp") if run_time else F.current_timestamp()
    uri_path = lambda path: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().getRawPath()
    listed = spark.createDataFrame([(s.target, s.file_name) for s in fresh], "target_table string, source_file string")
    counts = spark.createDataFrame([], "target_table string, source_file string, rows bigint")
    for (target, names), files in groups.items():
        if not names:
            continue
        lineage = spark.createDataFrame([(uri_path(s.path), s.file_name, s.system) for s in files], f"{FILE_PATH} string, source_file string, source_system string")
        records = read_raw_csv(spark, [s.path for s in files], list(names)).join(F.broadcast(lineage), FILE_PATH)
        stamped = records.withColumn("ingestion_time", stamp).withColumn("ingestion_date", F.to_date("ingestion_time")).select(*[f"`{name}`" for name in names], *LINEAGE_COLUMNS)
        # The files of a run are written apart first, so their records are parsed once and a failed scan appends nothing.
        batch = new_workspace(spark, "csv-batch")
        stamped.write.parquet(batch)
        written = spark.read.parquet(batch)
        append_table(written, f"{root}/{target}", partition_by=["ingestion_date"])
        counts = counts.unionByName(written.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).withColumn("target_table", F.lit(target)))
    return listed.join(counts, ["target_table", "source_file"], "left").na.fill(0, ["rows"])


def file_contents(raw: DataFrame) -> DataFrame:
    """Per loaded file: its records, its filled fields and their characters."""
    fields = [F.col(f"`{name}`") for name in raw.columns if name not in LINEAGE_COLUMNS]
    filled = sum((F.when(F.length(field) > 0, 1).otherwise(0) for field in fields), F.lit(0))
    characters = sum((F.coalesce(F.length(field), F.lit(0)) for field in fields), F.lit(0))
    return raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.sum(filled).alias("filled"), F.sum(characters).alias("characters"))
