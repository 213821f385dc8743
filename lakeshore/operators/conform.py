"""Linking reviews and traffic to stores through persistent mappings.

The feeds share no key with the orders, so stores are handed out to new
review addresses one-to-one and to new road segments round-robin.  Pairs
made by earlier runs never move; a run only appends pairs for keys it has
not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.ordering import numeric_aware_order
from lakeshore.operators.joins import join_small
from lakeshore.operators.ranking import global_rank, global_rank_with_total

ADDRESS_METHOD = "generated_persistent_rank"
SEGMENT_METHOD = "generated_persistent_round_robin"
GENERATED_NAME_PREFIX = "Store "
REVIEWS_PROFILE = "reviews_enriched_profile"
ORDERS_PROFILE = "orders_only_profile"


class MappingError(ValueError):
    """A linking run cannot proceed without breaking a mapping rule."""


def store_universe(clean_orders: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty store ids of clean orders."""
    sid = F.trim(F.col("store_id"))
    return clean_orders.select(sid.alias("store_id")).filter(F.length("store_id") > 0).distinct()


def rank_stores(universe: DataFrame) -> DataFrame:
    """Stores with ``store_rank`` in numeric-aware order."""
    return global_rank(universe.select("store_id"), numeric_aware_order("store_id"), "store_rank")


def location_profiles(clean_reviews: DataFrame) -> DataFrame:
    """Per non-blank address (kept untrimmed): minimum name and coordinates.

    Each minimum is taken on its own, so they may come from different rows.
    """
    return (
        clean_reviews.filter(F.length(F.trim("store_address")) > 0)
        .groupBy("store_address")
        .agg(
            F.min("store_name").alias("store_name"),
            F.min("latitude").alias("latitude"),
            F.min("longitude").alias("longitude"),
            F.count(F.lit(1)).alias("review_count"),
        )
    )


@dataclass
class MappingRun:
    """The extended mapping of one run and the counts its guards look at."""

    pairs: DataFrame
    new_keys: int
    free_stores: int
    universe_size: int
    keys: tuple[str, ...]

    @property
    def new_pairs(self) -> DataFrame:
        return self.pairs.filter("is_new")

    def shortage(self) -> int:
        return max(self.new_keys - self.free_stores, 0)

    def repeated(self) -> int:
        """Values of the key columns that occur more than once, summed over keys."""
        return sum(repeated_values(self.pairs, k) for k in self.keys)


def repeated_values(pairs: DataFrame, key: str) -> int:
    """How many values of ``key`` occur more than once (a two-level aggregate)."""
    return pairs.groupBy(key).count().agg(F.count_if(F.col("count") > 1)).first()[0]


def extend_address_map(existing: DataFrame, addresses: DataFrame, universe: DataFrame) -> MappingRun:
    """The i-th new address (string order) gets the i-th unused store.

    ``existing`` has ``store_address, store_id, mapping_method``;
    ``addresses`` the candidate addresses; ``universe`` the store ids.
    """
    old = existing.select("store_address", "store_id", "mapping_method")
    new_addresses = addresses.select("store_address").distinct().join(old.select("store_address"), "store_address", "left_anti")
    free = universe.select("store_id").join(old.select("store_id"), "store_id", "left_anti")
    ranked_addresses = global_rank_with_total(new_addresses, [F.col("store_address").asc()], "_pair_rank")
    ranked_free = global_rank_with_total(free, numeric_aware_order("store_id"), "_pair_rank")
    new_pairs = ranked_addresses.rows.join(ranked_free.rows, "_pair_rank").select(
        "store_address", "store_id", F.lit(ADDRESS_METHOD).alias("mapping_method"), F.lit(True).alias("is_new")
    )
    pairs = old.withColumn("is_new", F.lit(False)).unionByName(new_pairs)
    return MappingRun(pairs, ranked_addresses.total, ranked_free.total, universe.count(), ("store_address", "store_id"))


def require_address_map(run: MappingRun) -> DataFrame:
    if run.universe_size == 0:
        raise MappingError("no stores to map addresses to")
    if run.new_keys > run.free_stores:
        raise MappingError(f"{run.new_keys} new addresses but only {run.free_stores} unused stores")
    repeated = run.repeated()
    if repeated:
        raise MappingError(f"address mapping is not one-to-one ({repeated} repeated values)")
    return run.pairs


def extend_segment_map(existing: DataFrame, segments: DataFrame, ranked_stores: DataFrame) -> MappingRun:
    """New segment of rank r gets the store of rank ((r - 1) mod N) + 1.

    The count restarts at the first store on every run.
    """
    old = existing.select("road_segment_id", "store_id", "mapping_method")
    new_segments = (
        segments.select("road_segment_id").filter(F.col("road_segment_id").isNotNull()).distinct()
        .join(old.select("road_segment_id"), "road_segment_id", "left_anti")
    )
    ranked_new = global_rank_with_total(new_segments, [F.col("road_segment_id").asc()], "_segment_rank")
    store_count = ranked_stores.count()
    if store_count == 0:
        return MappingRun(old.withColumn("is_new", F.lit(False)), ranked_new.total, 0, 0, ("road_segment_id",))
    target = F.pmod(F.col("_segment_rank") - 1, F.lit(store_count)) + 1
    new_pairs = (
        ranked_new.rows.withColumn("store_rank", target)
        .join(ranked_stores.select("store_rank", "store_id"), "store_rank")
        .select("road_segment_id", "store_id", F.lit(SEGMENT_METHOD).alias("mapping_method"), F.lit(True).alias("is_new"))
    )
    pairs = old.withColumn("is_new", F.lit(False)).unionByName(new_pairs)
    return MappingRun(pairs, ranked_new.total, store_count, store_count, ("road_segment_id",))


def require_segment_map(run: MappingRun) -> DataFrame:
    if run.universe_size == 0:
        raise MappingError("no stores to map road segments to")
    repeated = run.repeated()
    if repeated:
        raise MappingError(f"{repeated} road segments would be mapped twice")
    return run.pairs


def store_reference(universe: DataFrame, address_map: DataFrame, profiles: DataFrame, name_prefix: str = GENERATED_NAME_PREFIX) -> DataFrame:
    """One row per store: its mapped address and profile, or a generated name."""
    mapped = address_map.select("store_id", "store_address")
    prof = profiles.select("store_address", F.col("store_name").alias("_profile_name"), "latitude", "longitude")
    joined = universe.select("store_id").join(mapped, "store_id", "left").join(prof, "store_address", "left")
    return joined.select(
        "store_id",
        F.coalesce(F.col("_profile_name"), F.concat(F.lit(name_prefix), F.col("store_id"))).alias("store_name"),
        "store_address",
        "latitude",
        "longitude",
        F.when(F.col("store_address").isNotNull(), REVIEWS_PROFILE).otherwise(ORDERS_PROFILE).alias("store_profile_source"),
    )


def enrich(clean: DataFrame, mapping: DataFrame, key: str, written: bool = False) -> DataFrame:
    """Attach ``store_id`` and ``store_mapping_method`` by exact ``key``.

    The mapping has one row per key and is joined by size, so a key holding
    a large share of the rows is never shuffled into one task.
    """
    m = mapping.select(key, "store_id", F.col("mapping_method").alias("store_mapping_method"))
    return join_small(clean, m, key, "left", written=written)


def rows_without_store(enriched: DataFrame) -> int:
    return enriched.agg(F.count_if(F.col("store_id").isNull())).first()[0]
