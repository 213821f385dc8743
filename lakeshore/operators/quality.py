"""Data-quality checks over the lakehouse layers.

Each check is a one-row aggregate with a ``violations`` count; a check
passes only when the count is 0, so a NULL (an empty table where a count is
undefined) fails.  Checks on one table share one aggregate, and a report is
the union of the one-row results, run as a single job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators import cleanse
from lakeshore.operators.joins import sized

RATE_PAIRS = [
    ("delayed_order_rate", "order_count"),
    ("negative_review_rate", "review_count"),
    ("traffic_anomaly_rate", "traffic_observation_count"),
]


class AuditError(ValueError):
    """One or more checks found violations."""


def check(name: str, one_row: DataFrame, violations: Column | str = "violations") -> DataFrame:
    v = F.col(violations) if isinstance(violations, str) else violations
    return one_row.select(F.lit(name).alias("check_name"), v.cast("bigint").alias("violations"))


def report(checks: list[DataFrame]) -> DataFrame:
    """Union of one-row checks with ``passed`` (NULL violations fail)."""
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("passed", F.coalesce(F.col("violations") == 0, F.lit(False)))


def require_passing(checks: list[tuple[str, int | None]]) -> None:
    """Raise once, listing every failed check with its count; NULL counts fail."""
    failed = [f"{name} ({violations})" for name, violations in checks if violations != 0]
    if failed:
        raise AuditError(f"{len(failed)} checks failed: {', '.join(failed)}")


def row_count(df: DataFrame, alias: str = "v") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def gather(**scalars: DataFrame) -> DataFrame:
    """One row holding several one-row aggregates, each given by a column ``v``.

    The one-row inputs are unioned and folded by a single aggregate, so no
    join is needed to put them side by side.
    """
    parts = [df.select(F.lit(name).alias("_name"), F.col("v").cast("decimal(38,0)").alias("_v")) for name, df in scalars.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.max(F.when(F.col("_name") == n, F.col("_v"))).cast("bigint").alias(n) for n in scalars])


def quarantine_reconciliation(name: str, raw: DataFrame, tagged: DataFrame) -> DataFrame:
    """|raw - clean - rejected| for one feed."""
    counts = gather(
        raw=row_count(raw),
        clean=tagged.agg(F.count_if(F.col("dq_status") == cleanse.VALID).alias("v")),
        rejected=tagged.agg(F.count_if(F.col("dq_status") == cleanse.REJECTED).alias("v")),
    )
    return check(name, counts, F.abs(F.col("raw") - F.col("clean") - F.col("rejected")))


def count_gap(name: str, pairs: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Sum over pairs of |rows(a) - rows(b)|."""
    scalars = {}
    total = None
    for i, (a, b) in enumerate(pairs):
        scalars[f"a{i}"], scalars[f"b{i}"] = row_count(a), row_count(b)
        gap = F.abs(F.col(f"a{i}") - F.col(f"b{i}"))
        total = gap if total is None else total + gap
    return check(name, gather(**scalars), total)


def calendar_continuity(calendar: DataFrame) -> DataFrame:
    """First and last day, day count and gaps or repeats (NULL when empty)."""
    stats = calendar.agg(
        F.min("calendar_date").alias("first_date"), F.max("calendar_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"), F.count_distinct("date_key").alias("_keys"),
    )
    violations = F.abs(F.datediff("last_date", "first_date") + 1 - F.col("days")) + (F.col("days") - F.col("_keys"))
    return stats.select(
        "first_date", "last_date", "days", violations.cast("bigint").alias("violations"),
        F.coalesce(violations == 0, F.lit(False)).alias("passed"),
    )


def any_null(*columns: str) -> Column:
    bad = F.lit(False)
    for c in columns:
        bad = bad | F.col(c).isNull()
    return bad


def road_segment_keys(road: DataFrame) -> DataFrame:
    missing = any_null("road_segment_key", "road_segment_id", "latitude", "longitude")
    stats = road.agg(
        F.sum(F.when(missing, 1).otherwise(0)).alias("nulls"), F.count(F.lit(1)).alias("n"),
        F.count_distinct("road_segment_key").alias("keys"), F.count_distinct("road_segment_id").alias("ids"),
    )
    return check("road_segment_keys", stats, F.col("nulls") + (F.col("n") - F.col("keys")) + (F.col("n") - F.col("ids")))


def bad_version() -> Column:
    missing = any_null("store_key", "store_id", "store_name", "store_profile_source", "valid_from", "valid_to", "is_current")
    return missing | (F.col("valid_from") >= F.col("valid_to"))


def store_fields(dimension: DataFrame) -> DataFrame:
    return check("store_fields", dimension.agg(F.count_if(bad_version()).alias("violations")))


def key_set(dimension: DataFrame, key: str) -> DataFrame:
    """The distinct keys of a dimension, written once and broadcast if they are few."""
    fixed, fits = sized(dimension.select(F.col(key).alias("_known")).filter(F.col("_known").isNotNull()).distinct())
    return F.broadcast(fixed) if fits else fixed


def mark_orphans(fact: DataFrame, key_sets: dict[str, DataFrame]) -> DataFrame:
    """Adds ``_orphan_<key>`` per key: whether it is NULL or missing from its dimension."""
    for key, known in key_sets.items():
        fact = fact.join(known, fact[key] == known["_known"], "left").withColumn(f"_orphan_{key}", F.col("_known").isNull()).drop("_known")
    return fact


def orphan_keys(facts: dict[str, DataFrame], dimension: DataFrame, calendar: DataFrame, road: DataFrame) -> DataFrame:
    """(fact, dimension, orphans) for every foreign key of the three facts."""
    labels = {"store_key": "dim_store", "date_key": "dim_date", "road_segment_key": "dim_road_segment"}
    known = {key: key_set(dim, key) for key, dim in zip(labels, (dimension, calendar, road), strict=True)}
    out = None
    for name, fact in facts.items():
        use = {key: keys for key, keys in known.items() if key in fact.columns}
        counts = mark_orphans(fact, use).agg(*[F.count_if(f"_orphan_{key}").alias(labels[key]) for key in use])
        for key in use:
            row = counts.select(F.lit(name).alias("fact"), F.lit(labels[key]).alias("dimension"), F.col(labels[key]).alias("orphans"))
            out = row if out is None else out.unionByName(row)
    return out


def bad_order() -> Column:
    return (
        F.col("order_value").isNull() | (F.col("order_value") <= 0)
        | F.col("customer_rating").isNull() | ~F.col("customer_rating").between(1, 5)
    )


def bad_review() -> Column:
    return F.col("rating").isNull() | ~F.col("rating").between(1, 5)


def bad_reading() -> Column:
    bad = F.lit(False)
    for c in ("vehicle_count", "average_speed", "lane_occupancy_rate", "jam_density_index"):
        bad = bad | F.col(c).isNull() | (F.col(c) < 0)
    return bad


def bad_lateness() -> Column:
    h = F.col("lateness_hours")
    return h.isNull() | ~h.between(0, cleanse.MAX_LATENESS_HOURS)


def order_ranges(fact_orders: DataFrame) -> DataFrame:
    return check("order_ranges", fact_orders.agg(F.count_if(bad_order()).alias("violations")))


def review_ranges(fact_reviews: DataFrame) -> DataFrame:
    return check("review_ranges", fact_reviews.agg(F.count_if(bad_review()).alias("violations")))


def traffic_ranges(fact_traffic: DataFrame) -> DataFrame:
    return check("traffic_ranges", fact_traffic.agg(F.count_if(bad_reading()).alias("violations")))


def lateness_range(clean_orders: DataFrame) -> DataFrame:
    return check("lateness_range", clean_orders.agg(F.count_if(bad_lateness()).alias("violations")))


def bad_rate() -> Column:
    bad = F.lit(False)
    for rate, denominator in RATE_PAIRS:
        r, d = F.col(rate), F.col(denominator)
        bad = bad | ((d > 0) & (r.isNull() | (r < 0) | (r > 1))) | ((d == 0) & r.isNotNull())
    return bad


def scorecard_checks(scorecard: DataFrame, dimension: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Uniqueness, coverage, rate ranges and agreement of counts with the facts."""
    card = scorecard.agg(
        F.sum(F.when(F.col("store_key").isNull() | F.col("store_id").isNull(), 1).otherwise(0)).alias("nulls"),
        F.count(F.lit(1)).alias("n"), F.count_distinct("store_id").alias("ids"),
        F.count_if(bad_rate()).alias("bad_rates"),
        F.sum("order_count").alias("orders"), F.sum("review_count").alias("reviews"),
        F.sum("traffic_observation_count").alias("observations"),
    )
    one = gather(
        nulls=card.select(F.col("nulls").alias("v")), n=card.select(F.col("n").alias("v")),
        ids=card.select(F.col("ids").alias("v")), bad_rates=card.select(F.col("bad_rates").alias("v")),
        orders=card.select(F.col("orders").alias("v")), reviews=card.select(F.col("reviews").alias("v")),
        observations=card.select(F.col("observations").alias("v")),
        current=dimension.agg(F.count_if("is_current").alias("v")),
        fo=row_count(facts["fact_orders"]), fr=row_count(facts["fact_customer_reviews"]),
        ft=row_count(facts["fact_traffic_observations"]),
    )
    checks = [
        check("uniqueness", one, F.col("nulls") + F.col("n") - F.col("ids")),
        check("coverage", one, F.abs(F.col("current") - F.col("n"))),
        check("rate_ranges", one, F.col("bad_rates")),
    ]
    gaps = {
        "orders_match": F.abs(F.col("orders") - F.col("fo")),
        "reviews_match": F.abs(F.col("reviews") - F.col("fr")),
        "traffic_match": F.abs(F.col("observations") - F.col("ft")),
    }
    checks += [check(n, one, g) for n, g in gaps.items()]
    return report(checks)


def duplicate_values(df: DataFrame, key_name: str, value: Column) -> DataFrame:
    """Values of a key that occur more than once, with their count."""
    return (
        df.select(value.alias("key_value")).filter(F.col("key_value").isNotNull())
        .groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(key_name).alias("key_name"), "key_value", "occurrences")
    )
