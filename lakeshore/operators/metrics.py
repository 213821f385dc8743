"""Per-store measures and the store performance scorecard.

Each feed is aggregated to one row per store before any join (partial
aggregation runs map-side, so a hot store costs one row per task), then the
current store versions are joined to the three small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.numeric import exact_mean, exact_sum, safe_rate

ORDER_COUNTS = ["order_count", "unique_customers", "delayed_order_count", "late_arriving_order_count"]
REVIEW_COUNTS = ["review_count", "negative_review_count"]
TRAFFIC_COUNTS = ["traffic_observation_count", "traffic_anomaly_count"]
NEGATIVE_RATING = 2


class ScorecardError(ValueError):
    """The scorecard has a missing key or a repeated store."""


def order_metrics(clean_orders: DataFrame) -> DataFrame:
    return clean_orders.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_if(F.col("delivery_delay") > 0).alias("delayed_order_count"),
        F.count_if(F.col("is_late")).alias("late_arriving_order_count"),
        exact_sum("order_value", 2).alias("total_revenue"),
        exact_mean("order_value", 2).alias("average_order_value"),
        exact_mean("delivery_delay", 2).alias("average_delivery_delay"),
        exact_mean("customer_rating", 2).alias("average_customer_rating"),
        exact_mean("customer_satisfaction", 2).alias("average_customer_satisfaction"),
    )


def review_metrics(enriched_reviews: DataFrame) -> DataFrame:
    return (
        enriched_reviews.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            exact_mean("rating", 2).alias("average_review_rating"),
            F.count_if(F.col("rating") <= NEGATIVE_RATING).alias("negative_review_count"),
        )
    )


def traffic_metrics(enriched_traffic: DataFrame) -> DataFrame:
    return (
        enriched_traffic.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("traffic_observation_count"),
            exact_mean("vehicle_count", 2).alias("average_vehicle_count"),
            exact_mean("average_speed", 2).alias("average_traffic_speed"),
            exact_mean("jam_density_index", 4).alias("average_jam_density"),
            F.count_if(F.col("anomaly_label") == 1).alias("traffic_anomaly_count"),
        )
    )


def store_scorecard(dimension: DataFrame, orders: DataFrame, reviews: DataFrame, traffic: DataFrame, processed_time=None) -> DataFrame:
    """Current versions with the measures of all versions of their store."""
    current = dimension.filter(F.col("is_current")).select(
        "store_id", "store_key", "store_name", "store_address", "latitude", "longitude", "store_profile_source"
    )
    joined = current.join(orders, "store_id", "left").join(reviews, "store_id", "left").join(traffic, "store_id", "left")
    joined = joined.fillna(0, subset=ORDER_COUNTS + REVIEW_COUNTS + TRAFFIC_COUNTS)
    stamp = F.current_timestamp() if processed_time is None else F.lit(processed_time).cast("timestamp")
    return joined.select(
        "store_id", "store_key", "store_name", "store_address", "latitude", "longitude", "store_profile_source",
        *ORDER_COUNTS, "total_revenue", "average_order_value", "average_delivery_delay",
        "average_customer_rating", "average_customer_satisfaction",
        "review_count", "average_review_rating", "negative_review_count",
        "traffic_observation_count", "average_vehicle_count", "average_traffic_speed",
        "average_jam_density", "traffic_anomaly_count",
        safe_rate("delayed_order_count", "order_count").alias("delayed_order_rate"),
        safe_rate("negative_review_count", "review_count").alias("negative_review_rate"),
        safe_rate("traffic_anomaly_count", "traffic_observation_count").alias("traffic_anomaly_rate"),
        stamp.alias("gold_processed_time"),
    )


def validate_scorecard(scorecard: DataFrame) -> int:
    """Fail on a NULL store key or id or a repeated store; returns the row count."""
    row = scorecard.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("store_key").isNull() | F.col("store_id").isNull()).alias("null_keys"),
        F.count_distinct("store_id").alias("stores"),
    ).first()
    if row["null_keys"] or row["n"] != row["stores"]:
        raise ScorecardError(f"scorecard has {row['null_keys']} NULL keys and {row['n'] - row['stores']} repeats")
    return row["n"]
