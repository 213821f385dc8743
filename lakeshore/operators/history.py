"""Type 2 slowly changing store dimension.

Each version of a store is valid over ``[valid_from, valid_to)``; the open
version ends at 9999-12-31 00:00:00.  A run compares a profile snapshot with
the current versions in one full outer join and emits one or two rows per
store from it, so the dimension is read once per run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.keys import version_key

OPEN_END = "9999-12-31 00:00:00"
TRACKED = ["store_name", "store_address", "latitude", "longitude", "store_profile_source"]
COORDINATES = ["latitude", "longitude"]
COORDINATE_PLACES = 6
DIMENSION_COLUMNS = [
    "store_key", "store_id", "store_name", "store_address", "latitude", "longitude",
    "store_profile_source", "valid_from", "valid_to", "is_current", "gold_processed_time",
]


class HistoryError(ValueError):
    """The dimension or a snapshot breaks a rule of the history."""


def open_end() -> Column:
    """The end of current versions, as text so that only the session's zone applies."""
    return F.lit(OPEN_END).cast("timestamp")


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def snapshot_rows(profiles: DataFrame, snapshot_time: dt.datetime) -> DataFrame:
    """The store rows of one snapshot, exact repeats counted once."""
    return (
        profiles.filter(F.col("snapshot_time") == _ts(snapshot_time))
        .select(
            "store_id", "store_name", "store_address", "latitude", "longitude",
            F.col("profile_source").alias("store_profile_source"),
        )
        .filter(F.col("store_id").isNotNull())
        .distinct()
    )


def require_unique_stores(snapshot: DataFrame) -> None:
    """Fail when one store has two different rows in a snapshot."""
    row = snapshot.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("store_id").alias("ids")).first()
    if row["n"] != row["ids"]:
        raise HistoryError(f"{row['n'] - row['ids']} stores have more than one row in the snapshot")


def tracked_state(side: str) -> Column:
    """What a version records of a store, as one comparable value.

    Coordinates are rounded, so that smaller moves make no new version.
    """
    rounded = {name: F.bround(f"{side}.{name}", COORDINATE_PLACES) for name in COORDINATES}
    return F.struct(*[rounded.get(name, F.col(f"{side}.{name}")).alias(name) for name in TRACKED])


def initial_dimension(snapshot: DataFrame, first_activity: DataFrame, run_time: dt.datetime) -> DataFrame:
    """First version of every store, starting at its first activity."""
    start = F.coalesce(F.col("first_activity_time"), _ts(run_time))
    return (
        snapshot.join(first_activity.select("store_id", "first_activity_time"), "store_id", "left")
        .withColumn("valid_from", start)
        .select(
            version_key("store_id", "valid_from").alias("store_key"),
            "store_id", *TRACKED, "valid_from",
            open_end().alias("valid_to"),
            F.lit(True).alias("is_current"),
            _ts(run_time).alias("gold_processed_time"),
        )
    )


@dataclass
class DimensionProblems:
    multiple_current: int
    null_bound: int
    empty_period: int
    current_not_open: int
    not_one_current: int

    def blocking(self) -> int:
        return self.multiple_current + self.null_bound + self.empty_period


def dimension_problems(dimension: DataFrame) -> DimensionProblems:
    """Counts of the problems that stop a run, from one two-level aggregate."""
    per_store = dimension.groupBy("store_id").agg(
        F.count_if("is_current").alias("current"),
        F.count_if(F.col("valid_from").isNull() | F.col("valid_to").isNull()).alias("null_bound"),
        F.count_if(F.col("valid_from") >= F.col("valid_to")).alias("empty_period"),
        F.count_if(F.col("is_current") & ~F.col("valid_to").eqNullSafe(open_end())).alias("current_not_open"),
    )
    row = per_store.agg(
        F.count_if(F.col("current") > 1).alias("multiple_current"),
        F.sum("null_bound").alias("null_bound"),
        F.sum("empty_period").alias("empty_period"),
        F.sum("current_not_open").alias("current_not_open"),
        F.count_if(F.col("current") != 1).alias("not_one_current"),
    ).first()
    return DimensionProblems(
        row["multiple_current"] or 0, row["null_bound"] or 0, row["empty_period"] or 0,
        row["current_not_open"] or 0, row["not_one_current"] or 0,
    )


def validate_dimension(dimension: DataFrame) -> None:
    problems = dimension_problems(dimension)
    if problems.blocking():
        raise HistoryError(f"existing store dimension is invalid: {problems}")


@dataclass
class MergeResult:
    dimension: DataFrame
    changed: int
    opened: int


def merge_snapshot(dimension: DataFrame, snapshot: DataFrame, first_activity: DataFrame, run_time: dt.datetime) -> MergeResult:
    """Apply one snapshot at ``run_time``.

    New stores open at their first activity (else the run time); changed
    stores close their current version at the run time and open a new one
    there; all other versions are kept as they are.  A change at or before
    the current version's start is refused.
    """
    run = _ts(run_time)
    closed_history = dimension.filter(~F.col("is_current"))
    current = dimension.filter(F.col("is_current")).alias("c")
    incoming = snapshot.join(first_activity.select("store_id", "first_activity_time"), "store_id", "left").alias("s")
    joined = current.join(incoming, F.col("c.store_id") == F.col("s.store_id"), "full_outer")
    has_c = F.col("c.store_key").isNotNull()
    has_s = F.col("s.store_id").isNotNull()
    changed = has_c & has_s & ~tracked_state("c").eqNullSafe(tracked_state("s"))
    is_new = ~has_c & has_s

    sid = F.coalesce(F.col("c.store_id"), F.col("s.store_id"))
    keep = F.struct(
        F.col("c.store_key").alias("store_key"), sid.alias("store_id"),
        *[F.col(f"c.{n}").alias(n) for n in TRACKED],
        F.col("c.valid_from").alias("valid_from"), F.col("c.valid_to").alias("valid_to"),
        F.col("c.is_current").alias("is_current"), F.col("c.gold_processed_time").alias("gold_processed_time"),
    )
    close = F.struct(
        F.col("c.store_key").alias("store_key"), sid.alias("store_id"),
        *[F.col(f"c.{n}").alias(n) for n in TRACKED],
        F.col("c.valid_from").alias("valid_from"), run.alias("valid_to"),
        F.lit(False).alias("is_current"), run.alias("gold_processed_time"),
    )

    def opened(start: Column) -> Column:
        return F.struct(
            version_key(sid, start).alias("store_key"), sid.alias("store_id"),
            *[F.col(f"s.{n}").alias(n) for n in TRACKED],
            start.alias("valid_from"), open_end().alias("valid_to"),
            F.lit(True).alias("is_current"), run.alias("gold_processed_time"),
        )

    rows = (
        F.when(changed, F.array(close, opened(run)))
        .when(is_new, F.array(opened(F.coalesce(F.col("s.first_activity_time"), run))))
        .otherwise(F.array(keep))
    )
    flags = joined.agg(
        F.count_if(changed).alias("changed"),
        F.count_if(is_new).alias("opened"),
        F.count_if(changed & (run <= F.col("c.valid_from"))).alias("too_early"),
    ).first()
    if flags["too_early"]:
        raise HistoryError(f"{flags['too_early']} changes at or before their version's start")
    if flags["changed"] == 0 and flags["opened"] == 0:
        return MergeResult(dimension, 0, 0)
    versions = joined.select(F.inline(rows)).select(*DIMENSION_COLUMNS)
    return MergeResult(closed_history.select(*DIMENSION_COLUMNS).unionByName(versions), flags["changed"], flags["opened"])


def snapshot_changes(profiles: DataFrame) -> DataFrame:
    """Per later snapshot, stores that are new or changed vs their latest earlier row.

    Rows are compared with the previous row of the same store in snapshot
    order; a store has one row per snapshot, so each window holds at most as
    many rows as there are snapshots.
    """
    rows = profiles.select(
        "snapshot_time", "store_id", "store_name", "store_address", "latitude", "longitude",
        F.col("profile_source").alias("store_profile_source"),
    ).filter(F.col("store_id").isNotNull()).distinct()
    first_snapshot = profiles.agg(F.min("snapshot_time")).first()[0]
    w = Window.partitionBy("store_id").orderBy("snapshot_time")
    prev = rows.select(
        "snapshot_time", "store_id",
        F.struct(*TRACKED).alias("cur"),
        F.lag(F.struct(*TRACKED)).over(w).alias("prev"),
        F.lag("snapshot_time").over(w).alias("prev_time"),
    )
    same = tracked_state("cur").eqNullSafe(tracked_state("prev"))
    kind = F.when(F.col("prev_time").isNull(), "new").when(~same, "changed")
    return (
        prev.filter(F.col("snapshot_time") > _ts(first_snapshot))
        .withColumn("change_kind", kind)
        .filter(F.col("change_kind").isNotNull())
        .select("snapshot_time", "store_id", "change_kind")
    )


def overlapping_versions(dimension: DataFrame) -> DataFrame:
    """Pairs (a, b) of one store's versions whose periods overlap.

    Versions are first checked against their neighbours in start order: a
    store can only hold an overlapping pair if some version starts before
    an earlier-starting version has ended.  Only such stores are paired up,
    so a correct history pairs nothing.
    """
    w = Window.partitionBy("store_id").orderBy("valid_from", "valid_to", "store_key")
    reach = F.max("valid_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = (
        dimension.select("store_id", "store_key", "valid_from", "valid_to")
        .withColumn("_reach", reach)
        .groupBy("store_id")
        .agg(F.count_if(F.col("valid_from") < F.col("_reach")).alias("_suspect"))
        .filter(F.col("_suspect") > 0)
        .select("store_id")
    )
    candidates = dimension.join(flagged, "store_id", "left_semi").select("store_id", "store_key", "valid_from", "valid_to")
    a, b = candidates.alias("a"), candidates.alias("b")
    return (
        a.join(
            b,
            (F.col("a.store_id") == F.col("b.store_id"))
            & (F.col("a.store_key") < F.col("b.store_key"))
            & (F.col("a.valid_from") < F.col("b.valid_to"))
            & (F.col("b.valid_from") < F.col("a.valid_to")),
        )
        .select(F.col("a.store_id").alias("store_id"), F.col("a.store_key").alias("store_key_a"), F.col("b.store_key").alias("store_key_b"))
    )
