"""The lakehouse derived from one folder of raw tables.

:class:`Lake` builds each layer on first use and keeps it for the rest of
the job, so a job that needs the scorecard and the audit plans each layer
once.  Layers whose plans branch many times (the tagged silver feeds, whose
parsing every later layer would otherwise repeat, store ranks, mappings, the
store history) are materialised in the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import cleanse, conform, history, metrics, star
from lakeshore.session import apply_required_settings, materialize
from lakeshore.sources import landing
from lakeshore.sources.messages import order_bronze
from lakeshore.sources.tables import read_table


class Lake:
    """Every layer of the lakehouse, derived from ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, run_time: dt.datetime | None = None):
        apply_required_settings(spark)
        self.spark = spark
        self.folder = folder
        self.run_time = run_time

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # ---------------------------------------------------------------- bronze
    @cached_property
    def order_positions(self) -> DataFrame:
        """One row per distinct log position, as the stream drain stores it."""
        return order_bronze(self.raw("order_messages"))

    @cached_property
    def reviews_landed(self) -> DataFrame:
        return landing.land_records(self.raw("review_rows"), landing.REVIEW_SOURCE_SYSTEM)

    @cached_property
    def traffic_landed(self) -> DataFrame:
        return landing.land_records(self.raw("traffic_rows"), landing.TRAFFIC_SOURCE_SYSTEM)

    # ---------------------------------------------------------------- silver
    @cached_property
    def orders_shredded(self) -> DataFrame:
        return cleanse.add_lateness(cleanse.shred_orders(self.order_positions))

    @cached_property
    def orders_tagged(self) -> DataFrame:
        return materialize(cleanse.tag_quality(self.orders_shredded, cleanse.order_rules()), "orders-tagged")

    @cached_property
    def orders_clean(self) -> DataFrame:
        return self.orders_tagged.filter(F.col("dq_status") == cleanse.VALID)

    @cached_property
    def reviews_tagged(self) -> DataFrame:
        return materialize(cleanse.clean_reviews(cleanse.normalize_column_names(self.reviews_landed)), "reviews-tagged")

    @cached_property
    def reviews_clean(self) -> DataFrame:
        return self.reviews_tagged.filter(F.col("dq_status") == cleanse.VALID)

    @cached_property
    def traffic_tagged(self) -> DataFrame:
        return materialize(cleanse.clean_traffic(self.traffic_landed), "traffic-tagged")

    @cached_property
    def traffic_clean(self) -> DataFrame:
        return self.traffic_tagged.filter(F.col("dq_status") == cleanse.VALID)

    # ------------------------------------------------------------- conformed
    @cached_property
    def universe(self) -> DataFrame:
        return materialize(conform.store_universe(self.orders_clean))

    @cached_property
    def ranked_stores(self) -> DataFrame:
        return conform.rank_stores(self.universe)

    @cached_property
    def profiles(self) -> DataFrame:
        return conform.location_profiles(self.reviews_clean)

    @cached_property
    def address_run(self) -> conform.MappingRun:
        return conform.extend_address_map(self.raw("address_links"), self.profiles, self.universe)

    @cached_property
    def segment_run(self) -> conform.MappingRun:
        return conform.extend_segment_map(self.raw("segment_links"), self.traffic_clean, self.ranked_stores)

    @cached_property
    def address_map(self) -> DataFrame:
        return materialize(conform.require_address_map(self.address_run))

    @cached_property
    def segment_map(self) -> DataFrame:
        return materialize(conform.require_segment_map(self.segment_run))

    @cached_property
    def reviews_enriched(self) -> DataFrame:
        return conform.enrich(self.reviews_clean, self.address_map, "store_address", written=True)

    @cached_property
    def traffic_enriched(self) -> DataFrame:
        return conform.enrich(self.traffic_clean, self.segment_map, "road_segment_id", written=True)

    @cached_property
    def store_reference(self) -> DataFrame:
        return conform.store_reference(self.universe, self.address_map, self.profiles)

    # ------------------------------------------------------------------ gold
    @cached_property
    def first_activity(self) -> DataFrame:
        return materialize(star.first_activity(self.orders_clean, self.reviews_enriched, self.traffic_enriched))

    @cached_property
    def calendar(self) -> DataFrame:
        bounds = star.activity_bounds(self.orders_clean, self.reviews_clean, self.traffic_clean)
        return star.calendar(bounds)

    @cached_property
    def road_dimension(self) -> DataFrame:
        return star.road_segment_dimension(self.traffic_clean)

    @cached_property
    def snapshot_times(self) -> list[dt.datetime]:
        """The profile snapshot times in order (one entry per snapshot)."""
        rows = self.raw("store_profiles").select("snapshot_time").distinct().orderBy("snapshot_time").collect()
        return [r[0] for r in rows]

    def snapshot(self, when: dt.datetime) -> DataFrame:
        rows = history.snapshot_rows(self.raw("store_profiles"), when)
        history.require_unique_stores(rows)
        return rows

    @cached_property
    def initial_dimension(self) -> DataFrame:
        first = self.snapshot_times[0]
        return materialize(history.initial_dimension(self.snapshot(first), self.first_activity, first))

    @cached_property
    def store_history(self) -> DataFrame:
        """The store dimension after applying every snapshot in time order."""
        dimension = self.initial_dimension
        for when in self.snapshot_times[1:]:
            history.validate_dimension(dimension)
            result = history.merge_snapshot(dimension, self.snapshot(when), self.first_activity, when)
            if result.changed or result.opened:
                dimension = materialize(result.dimension)
        return dimension

    @cached_property
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.orders_clean, self.store_history)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return star.fact_reviews(self.reviews_enriched, self.store_history)

    @cached_property
    def fact_traffic(self) -> DataFrame:
        return star.fact_traffic(self.traffic_enriched, self.store_history, self.road_dimension)

    @cached_property
    def order_metrics(self) -> DataFrame:
        return metrics.order_metrics(self.orders_clean)

    @cached_property
    def review_metrics(self) -> DataFrame:
        return metrics.review_metrics(self.reviews_enriched)

    @cached_property
    def traffic_metrics(self) -> DataFrame:
        return metrics.traffic_metrics(self.traffic_enriched)

    @cached_property
    def scorecard(self) -> DataFrame:
        return metrics.store_scorecard(
            self.store_history, self.order_metrics, self.review_metrics, self.traffic_metrics, self.run_time
        )
