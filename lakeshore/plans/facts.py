"""Jobs that build and check the facts, the per-store measures and the scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.numeric import exact_mean, joined, parts
from lakeshore.operators import metrics, quality, star
from lakeshore.plans.lake import Lake
from lakeshore.session import materialize, new_workspace
from lakeshore.sources.sinks import replace_table

# Names of the fact tables, as the lake stores them.
FACT_TABLES = ["fact_orders", "fact_customer_reviews", "fact_traffic_observations"]
# Weekday names from day_of_week 1 (Sunday) to 7 (Saturday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


class FactError(ValueError):
    """A fact has a missing or repeated key."""


def facts_of(lake: Lake) -> dict[str, DataFrame]:
    return {
        "fact_orders": lake.fact_orders,
        "fact_customer_reviews": lake.fact_reviews,
        "fact_traffic_observations": lake.fact_traffic,
    }


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return Lake(spark, folder).fact_orders.select(
        "order_key", "order_id", "store_key", "store_id", "date_key", "customer_id", "order_value",
        "delivery_delay", "customer_rating", "is_delayed_delivery", "is_late_arriving", "event_time",
    )


def fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return Lake(spark, folder).fact_reviews.select(
        "review_key", "reviewer_id", "store_key", "store_id", "date_key", "rating", "review_time", "has_coordinates"
    )


def fact_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return Lake(spark, folder).fact_traffic.select(
        "traffic_observation_key", "store_key", "store_id", "road_segment_key", "road_segment_id", "date_key",
        "event_time", "vehicle_count", "average_speed", "jam_density_index", "anomaly_label",
    )


def key_report(lake: Lake) -> DataFrame:
    parts = [star.fact_key_problems(df, star.FACT_SPECS[name]) for name, df in facts_of(lake).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def fact_key_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Key problems per fact that stop the fact build."""
    return key_report(Lake(spark, folder))


def build_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all three facts, then replace them; nothing is written on failure."""
    lake = Lake(spark, folder)
    failed = [r["fact"] for r in key_report(lake).collect() if not r["passed"]]
    if failed:
        raise FactError(f"key validation failed for {', '.join(failed)}")
    root = new_workspace(spark, "gold-facts")
    counts = []
    for name, df in facts_of(lake).items():
        replace_table(df, f"{root}/{name}")
        counts.append((name, spark.read.parquet(f"{root}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return Lake(spark, folder).order_metrics


def review_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return Lake(spark, folder).review_metrics


def traffic_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return Lake(spark, folder).traffic_metrics


SCORECARD_COLUMNS = [
    "store_id", "store_key", "store_name", "order_count", "total_revenue", "delayed_order_count",
    "review_count", "negative_review_count", "traffic_observation_count", "traffic_anomaly_count",
    "delayed_order_rate", "negative_review_rate", "traffic_anomaly_rate",
]


def store_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-store performance scorecard, and replace the table only if it is valid."""
    written = materialize(Lake(spark, folder).scorecard, "scorecard")
    metrics.validate_scorecard(written)
    path = new_workspace(spark, "agg-store-performance")
    replace_table(written, path)
    return spark.read.parquet(path).select(*SCORECARD_COLUMNS)


def scorecard_checks(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return quality.scorecard_checks(lake.scorecard, lake.store_history, facts_of(lake))


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return quality.orphan_keys(facts_of(lake), lake.store_history, lake.calendar, lake.road_dimension)


def store_key_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per store version, plus unmatched rows per store."""
    lake = Lake(spark, folder)
    counted = []
    for name, label in (("fact_orders", "orders"), ("fact_customer_reviews", "reviews"), ("fact_traffic_observations", "observations")):
        agg = facts_of(lake)[name].groupBy("store_id", "store_key").agg(F.count(F.lit(1)).alias(label))
        counted.append(agg)
    union = None
    for df, label in zip(counted, ("orders", "reviews", "observations")):
        filled = df.select("store_id", "store_key", *[
            (F.col(label) if other == label else F.lit(0).cast("bigint")).alias(other)
            for other in ("orders", "reviews", "observations")
        ])
        union = filled if union is None else union.unionByName(filled)
    totals = union.groupBy("store_id", "store_key").agg(
        F.sum("orders").alias("orders"), F.sum("reviews").alias("reviews"), F.sum("observations").alias("observations")
    )
    versions = lake.store_history.select("store_id", "store_key", "valid_from", "valid_to")
    matched = versions.join(totals, ["store_id", "store_key"], "left")
    unmatched = totals.filter(F.col("store_key").isNull()).select(
        "store_id", "store_key", F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), "orders", "reviews", "observations",
    )
    return matched.unionByName(unmatched).fillna(0, subset=["orders", "reviews", "observations"])


def weekday_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue, reviews and traffic anomalies per day of the week."""
    lake = Lake(spark, folder)
    facts = facts_of(lake)
    days = lake.calendar.select("date_key", "day_of_week")
    exact, large = parts("order_value")
    per_date = [
        facts["fact_orders"].groupBy("date_key").agg(
            F.count(F.lit(1)).alias("orders"), F.sum(exact).alias("_exact"), F.sum(large).alias("_large")
        ),
        facts["fact_customer_reviews"].groupBy("date_key").agg(F.count(F.lit(1)).alias("reviews")),
        facts["fact_traffic_observations"].groupBy("date_key").agg(
            F.count(F.lit(1)).alias("observations"), F.count_if(F.col("anomaly_label") == 1).alias("anomalies")
        ),
    ]
    by_day = []
    for agg in per_date:
        measures = [c for c in agg.columns if c != "date_key"]
        by_day.append(agg.join(days, "date_key").groupBy("day_of_week").agg(*[F.sum(c).alias(c) for c in measures]))
    weekdays = spark.createDataFrame(list(enumerate(WEEKDAY_NAMES, start=1)), "day_of_week int, day_name string")
    out = weekdays
    for agg in by_day:
        out = out.join(agg, "day_of_week", "left")
    out = out.fillna(0, subset=["orders", "reviews", "observations", "anomalies"])
    return out.select(
        "day_of_week", "day_name", F.col("orders").cast("bigint"),
        joined("_exact", "_large", 2).alias("revenue"),
        F.col("reviews").cast("bigint"), F.col("observations").cast("bigint"), F.col("anomalies").cast("bigint"),
    )


def delay_vs_road_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a store's deliveries run later on days when its roads are fuller."""
    lake = Lake(spark, folder)
    delays = lake.orders_clean.groupBy(F.trim("store_id").alias("store_id"), F.col("order_date").alias("day")).agg(exact_mean("delivery_delay", 2).alias("delay"))
    jams = lake.traffic_enriched.groupBy("store_id", F.to_date("event_time").alias("day")).agg(exact_mean("jam_density_index", 4).alias("jam"))
    return daily_correlation(delays.join(jams, ["store_id", "day"]))


def daily_correlation(days: DataFrame) -> DataFrame:
    """Means and correlation of the daily ``delay`` and ``jam`` of each store.

    Days that lack a value don't count.  Fewer than three days, or a series
    that never changes, have no correlation.
    """
    varied = (F.count(F.lit(1)) >= 3) & (F.min("delay") < F.max("delay")) & (F.min("jam") < F.max("jam"))
    # corr() stops on a series that never changes.
    correlation = F.try_divide(F.covar_pop("delay", "jam"), F.stddev_pop("delay") * F.stddev_pop("jam"))
    return days.where("delay IS NOT NULL AND jam IS NOT NULL").groupBy("store_id").agg(
        F.count(F.lit(1)).alias("days"), exact_mean("delay", 6).alias("mean_delay"), exact_mean("jam", 6).alias("mean_jam"),
        F.when(varied, F.round(correlation, 6)).alias("correlation"),
    )
