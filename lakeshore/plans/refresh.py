"""The daily refresh: every layer built in order, guarded, audited, then published.

A run continues from the tables that the last published run left: files and log
positions already landed are skipped, address and segment mappings only grow,
and the store history takes up the day's changes.  New tables are written beside
the old ones and published together once every guard and check has passed, so a
failed run leaves readers with the last good day.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import audit, cleanse, conform, history, metrics, quality, star
from lakeshore.plans.facts import FactError
from lakeshore.plans.lake import Lake
from lakeshore.session import COMPRESSION, new_workspace
from lakeshore.sources import landing, messages
from lakeshore.sources.published import PublishedTables, read_files
from lakeshore.sources.tables import RAW_TABLES, read_table

GUARDS = (conform.MappingError, history.HistoryError, FactError, metrics.ScorecardError, quality.AuditError)
MAPPINGS = {"address_links": "review_store_map", "segment_links": "store_road_segment_map"}
LOG_SCHEMA = "step_order int, step string, table_name string, status string, row_count bigint, detail string"


class RefreshError(RuntimeError):
    """A run was held back by a guard or a check."""


class DailyRun(Lake):
    """One run of the chain over ``feeds``, on top of the published tables.

    ``feeds`` holds the raw tables by name, with all records delivered so far.
    ``address_links`` and ``segment_links`` are only the mappings to begin
    with.  Without ``store_profiles``, the run's own store reference is its
    snapshot for the store history.
    """

    def __init__(self, spark: SparkSession, feeds: dict[str, DataFrame], published: PublishedTables, run_time: dt.datetime):
        super().__init__(spark, f"{published.root}/runs/{run_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}", run_time)
        self.feeds = feeds
        self.published = published
        self.written: dict[str, tuple[str, list[str]]] = {}

    def raw(self, name: str) -> DataFrame:
        mapping = self.published.read(MAPPINGS[name]) if name in MAPPINGS else None
        return self.feeds[name] if mapping is None else mapping

    def read(self, table: str) -> DataFrame:
        """A table as this run leaves it."""
        return read_files(self.spark, *self.written[table])

    def write(self, table: str, rows: DataFrame, append: bool = False) -> DataFrame:
        """Write a table of this run and read it back; ``append`` keeps the published rows."""
        path = f"{self.folder}/{table}"
        rows.write.parquet(path, compression=COMPRESSION)
        self.written[table] = (rows.schema.json(), [*(self.earlier_files(table) if append else []), path])
        return self.read(table)

    def earlier_files(self, table: str) -> list[str]:
        return self.published.tables[table][1] if table in self.published.tables else []

    def added(self, table: str) -> DataFrame:
        """The rows that this run wrote to a table."""
        schema, paths = self.written[table]
        return read_files(self.spark, schema, paths[-1:])

    def write_split(self, feed: str, tagged: DataFrame) -> DataFrame:
        """Add clean and rejected rows to two tables of one schema, in one pass; returns both together."""
        path, files = f"{self.folder}/{feed}", []
        tagged.withColumn("split", F.col("dq_status")).write.partitionBy("split").parquet(path, compression=COMPRESSION)
        for status, name in ((cleanse.VALID, "clean"), (cleanse.REJECTED, "rejected")):
            paths = [*self.earlier_files(f"{feed}_{name}"), f"{path}/split={status}"]
            self.written[f"{feed}_{name}"] = (tagged.schema.json(), paths)
            files += paths
        return read_files(self.spark, tagged.schema.json(), files)

    # ----------------------------------------------------------------- steps
    def land(self) -> Iterator[str]:
        """New files of both file feeds and new positions of the order log."""
        for feed, source, system in (("reviews", "review_rows", landing.REVIEW_SOURCE_SYSTEM), ("traffic", "traffic_rows", landing.TRAFFIC_SOURCE_SYSTEM)):
            loaded = self.published.read(f"{feed}_raw")
            new = landing.land_records(self.raw(source), system, None if loaded is None else loaded.select("source_file"))
            setattr(self, f"{feed}_landed", self.write(f"{feed}_raw", new, append=True))
            yield f"{feed}_raw"
        stored = self.published.read("orders_stream_raw")
        new = messages.order_bronze(self.raw("order_messages"), F.lit(self.run_time).cast("timestamp"), stored)
        self.order_positions = self.write("orders_stream_raw", new, append=True)
        yield "orders_stream_raw"

    def clean(self) -> Iterator[str]:
        """Clean what this run landed; records of earlier runs are clean or rejected already."""
        self.reviews_tagged = self.write_split("reviews", cleanse.clean_reviews(cleanse.normalize_column_names(self.added("reviews_raw"))))
        self.traffic_tagged = self.write_split("traffic", cleanse.clean_traffic(self.added("traffic_raw")))
        self.orders_tagged = self.write_split("orders", cleanse.clean_orders(self.added("orders_stream_raw")))
        yield from (f"{feed}_{name}" for feed in ("reviews", "traffic", "orders") for name in ("clean", "rejected"))

    def conform(self) -> Iterator[str]:
        """Extend the stored mappings by new pairs, then link every record."""
        for links, run, require in (
            ("address_links", self.address_run, conform.require_address_map), ("segment_links", self.segment_run, conform.require_segment_map),
        ):
            require(run)
            name, created = MAPPINGS[links], F.lit(self.run_time).cast("timestamp")
            new = run.new_pairs.drop("is_new").withColumn("mapping_created_time", created)
            if name not in self.published.tables:
                self.write(name, self.feeds[links].select(new.columns).unionByName(new))
            elif run.new_keys:
                self.write(name, new, append=True)
            else:
                self.written[name] = self.published.tables[name]
            yield name
        self.address_map, self.segment_map = (self.read(name) for name in MAPPINGS.values())
        self.store_reference = self.write("store_reference", self.store_reference)
        self.reviews_enriched = self.write("reviews_enriched", self.reviews_enriched)
        self.traffic_enriched = self.write("traffic_enriched", self.traffic_enriched)
        missing = conform.rows_without_store(self.reviews_enriched) + conform.rows_without_store(self.traffic_enriched)
        if missing:
            raise conform.MappingError(f"{missing} enriched rows have no store")
        yield from ("store_reference", "reviews_enriched", "traffic_enriched")

    def dimensions(self) -> Iterator[str]:
        self.calendar = self.write("dim_date", self.calendar)
        self.road_dimension = self.write("dim_road_segment", self.road_dimension)
        yield from ("dim_date", "dim_road_segment")

    def stores(self) -> Iterator[str]:
        """Take the day's store profiles up into the history; no changes write nothing."""
        stored = self.published.read("dim_store")
        if "store_profiles" in self.feeds:
            self.store_history = self.write("dim_store", self.store_history)
        elif stored is None:
            history.require_unique_stores(self.store_reference)
            self.store_history = self.write("dim_store", history.initial_dimension(self.store_reference, self.first_activity, self.run_time))
        else:
            history.validate_dimension(stored)
            history.require_unique_stores(self.store_reference)
            merged = history.merge_snapshot(stored, self.store_reference, self.first_activity, self.run_time)
            if merged.changed or merged.opened:
                self.store_history = self.write("dim_store", merged.dimension)
            else:
                self.store_history, self.written["dim_store"] = stored, self.published.tables["dim_store"]
        yield "dim_store"

    def facts(self) -> Iterator[str]:
        """Write the facts once and check the keys of what was written."""
        failed = []
        for name, attribute in (("fact_orders", "fact_orders"), ("fact_customer_reviews", "fact_reviews"), ("fact_traffic_observations", "fact_traffic")):
            fact = self.write(name, getattr(self, attribute))
            setattr(self, attribute, fact)
            if not star.fact_key_problems(fact, star.FACT_SPECS[name]).first()["passed"]:
                failed.append(name)
            yield name
        if failed:
            raise FactError(f"key validation failed for {', '.join(failed)}")

    def rate(self) -> Iterator[str]:
        self.scorecard = self.write("agg_store_performance", self.scorecard)
        metrics.validate_scorecard(self.scorecard)
        yield "agg_store_performance"

    def check(self) -> Iterator[str]:
        """All 25 checks on the written tables."""
        audit.require_tables(self.written)
        quality.require_passing(audit.audit_lake({name: self.read(name) for name in self.written}))
        yield from ()

    def run(self) -> list[tuple]:
        """Run all steps and publish; the log's last row says whether the run was published.

        A failed guard or check ends the run, with its message in the log.
        """
        steps = [
            ("land", self.land), ("clean", self.clean), ("conform", self.conform), ("dimensions", self.dimensions),
            ("store_history", self.stores), ("facts", self.facts), ("scorecard", self.rate), ("audit", self.check),
        ]
        log: list[tuple] = []
        for order, (step, work) in enumerate(steps, start=1):
            try:
                for table in work():
                    log.append((order, step, table, "written", self.read(table).count(), None))
            except GUARDS as err:
                return [*log, (order, step, None, "failed", None, str(err))]
        self.published.publish(self.written)
        return [*log, (len(steps) + 1, "publish", None, "published", len(self.written), None)]


def require_published(log: list[tuple]) -> None:
    """Fail with the reason if the run of this log was held back."""
    *_, status, _, detail = log[-1]
    if status != "published":
        raise RefreshError(detail)


def daily_refresh(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Run the whole chain over the raw tables into a fresh lake and return its step log."""
    feeds = {name: read_table(spark, folder, name) for name in RAW_TABLES}
    published = PublishedTables(spark, new_workspace(spark, "lake"))
    log = DailyRun(spark, feeds, published, run_time or dt.datetime.now()).run()
    return spark.createDataFrame(log, LOG_SCHEMA)


def required_tables_check(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh into a fresh lake, then report which of the tables the audit needs were written."""
    feeds = {name: read_table(spark, folder, name) for name in RAW_TABLES}
    run = DailyRun(spark, feeds, PublishedTables(spark, new_workspace(spark, "lake")), dt.datetime.now())
    run.run()
    return spark.createDataFrame([(name, name in run.written) for name in audit.REQUIRED_TABLES], "table_name string, present boolean")


def store_performance(published: PublishedTables) -> DataFrame:
    """The published scorecard, with the number of versions each store has had."""
    versions = published.read("dim_store").groupBy("store_id").agg(F.count(F.lit(1)).alias("versions"))
    return published.read("agg_store_performance").join(versions, "store_id")
