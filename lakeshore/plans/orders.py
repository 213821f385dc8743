"""Jobs over the order stream: shredding, lateness, quarantine and reports.

Every job reads ``order_messages`` from the given folder, keeps one row per
log position and works from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.numeric import exact_mean, exact_sum, joined, parts, safe_rate
from lakeshore.operators import approx, cleanse
from lakeshore.plans.lake import Lake
from lakeshore.session import new_workspace
from lakeshore.sources import messages as msg
from lakeshore.sources.sinks import write_quality_split


def _trimmed_store(df: DataFrame) -> DataFrame:
    return df.withColumn("store_id", F.trim("store_id"))


def shred_order_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order fields per stored message; unparseable payloads give NULLs."""
    return Lake(spark, folder).orders_shredded.select(
        "kafka_partition", "kafka_offset", "is_valid_json", "order_id", "restaurant_id", "store_id",
        "order_value", "delivery_distance", "customer_rating", "order_date", "event_time",
    )


def order_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Lateness of each message from the two instants in its own payload."""
    rows = Lake(spark, folder).orders_shredded.filter(
        F.col("is_valid_json") & F.col("event_time").isNotNull() & F.col("event_ingestion_time").isNotNull()
    )
    return rows.select(
        "kafka_partition", "kafka_offset", "order_id", "lateness_hours", "is_late",
        cleanse.lateness_class("lateness_hours").alias("lateness_class"),
    )


ORDER_SILVER_COLUMNS = [
    "raw_payload", "kafka_key", "kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp",
    "ingestion_time", "ingestion_date", "source_system",
    *cleanse.ORDER_TEXT_FIELDS, *cleanse.ORDER_DOUBLE_FIELDS, *cleanse.ORDER_INT_FIELDS,
    "order_date", "delivery_date", "event_time", "event_ingestion_time", "lateness_hours", "is_late",
    "silver_processed_time", "dq_reasons", "dq_status",
]


def write_clean_orders(lake: Lake, path: str) -> DataFrame:
    """Write the clean and rejected order tables (payload kept) and read them back."""
    silver = lake.orders_tagged.withColumn("silver_processed_time", F.current_timestamp())
    return write_quality_split(silver.select(*ORDER_SILVER_COLUMNS), path)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine split of the orders; both tables are written, then read back."""
    lake = Lake(spark, folder)
    return write_clean_orders(lake, new_workspace(spark, "orders-silver")).select(
        "kafka_partition", "kafka_offset", "order_id", "store_id", "restaurant_id", "customer_id",
        "order_value", "delivery_distance", "delivery_delay", "customer_rating", "customer_satisfaction",
        "order_date", "event_time", "event_ingestion_time", "lateness_hours", "is_late", "dq_status",
    )


def store_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Stores with at least one clean order, and how many they have."""
    clean = Lake(spark, folder).orders_clean
    return (
        _trimmed_store(clean).filter(F.length("store_id") > 0)
        .groupBy("store_id").agg(F.count(F.lit(1)).alias("clean_orders"))
    )


def store_rank_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every store with its rank in numeric-aware order."""
    return Lake(spark, folder).ranked_stores.select("store_id", "store_rank")


def order_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed surrogate keys of order ids and reviewer ids."""
    lake = Lake(spark, folder)
    orders = lake.orders_shredded.filter("is_valid_json").select(
        F.lit("order").alias("kind"), F.col("order_id").alias("source_id")
    )
    reviews = lake.raw("review_rows").select(F.lit("review").alias("kind"), F.col("reviewer_id").alias("source_id"))
    ids = orders.unionByName(reviews).filter(F.col("source_id").isNotNull()).distinct()
    return ids.withColumn("surrogate_key", F.sha2("source_id", 256))


def store_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders, revenue and delays per store and order day."""
    clean = _trimmed_store(Lake(spark, folder).orders_clean)
    return clean.groupBy("store_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum("order_value", 2).alias("revenue"),
        F.count_if(F.col("delivery_delay") > 0).alias("delayed"),
        F.count_if(F.col("lateness_hours") > 0).alias("late_arriving"),
    )


def top_stores_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` stores with the largest clean-order revenue (a top-k report)."""
    clean = _trimmed_store(Lake(spark, folder).orders_clean)
    exact, large = parts("order_value")
    per_store = clean.groupBy("store_id").agg(F.sum(exact).alias("_exact"), F.sum(large).alias("_large"), F.count(F.lit(1)).alias("orders"))
    order = [F.col("_large").desc_nulls_last(), F.col("_exact").desc(), F.col("store_id").asc()]
    top = per_store.orderBy(*order).limit(k)
    # The window sees only the k rows that survive the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "store_id", joined("_exact", "_large", 2).alias("revenue"), "orders",
    )


def delay_by_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Delayed-delivery rate per reported traffic and weather condition."""
    clean = Lake(spark, folder).orders_clean
    grouped = clean.groupBy("traffic_condition", "weather_condition").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delivery_delay") > 0).alias("delayed"),
        exact_mean("delivery_delay", 2).alias("average_delay"),
    )
    return grouped.select(
        "traffic_condition", "weather_condition", "orders", "delayed",
        safe_rate("delayed", "orders").alias("delayed_rate"), "average_delay",
    )


def late_arrival_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """How late order events reach the lake per store, rejected ones included."""
    rows = _trimmed_store(Lake(spark, folder).orders_shredded).filter(
        F.col("is_valid_json") & (F.length("store_id") > 0)
        & F.col("event_time").isNotNull() & F.col("event_ingestion_time").isNotNull()
    )
    h = F.col("lateness_hours")
    is_late = (h > 0) & (h <= cleanse.MAX_LATENESS_HOURS)
    return rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(h == 0).alias("on_time"),
        F.count_if(is_late).alias("late"),
        F.count_if(h > cleanse.MAX_LATENESS_HOURS).alias("too_late"),
        F.count_if(h < 0).alias("early"),
        F.max(h).alias("max_lateness_hours"),
        F.avg(F.when(is_late, h)).alias("mean_late_hours"),
    )


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers per store: a sketch for large stores, exact for small."""
    clean = _trimmed_store(Lake(spark, folder).orders_clean)
    return approx.distinct_per_group(clean, "store_id", "customer_id", "exact_orders", "approx_unique_customers")


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th percentile of order value per store, rank error bounded."""
    clean = _trimmed_store(Lake(spark, folder).orders_clean).filter(F.col("order_value").isNotNull())
    return approx.quantiles_per_group(clean, "store_id", "order_value", {"p50": 0.5, "p95": 0.95}, "orders")


def encode_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders turned back into keyed JSON messages, written as JSON files."""
    lake = Lake(spark, folder)
    encoded = msg.encode_orders(lake.orders_clean)
    path = new_workspace(spark, "order-messages")
    msg.write_message_files(encoded, path)
    return msg.read_message_files(spark, path)


def late_revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's orders and revenue of a day, as known at its end and finally.

    A day ends at the next midnight UTC; orders that arrive from then on change
    its figures.
    """
    clean = _trimmed_store(Lake(spark, folder).orders_clean).withColumn("event_date", F.to_date("event_time"))
    in_time = F.col("event_ingestion_time") < F.date_add("event_date", 1).cast("timestamp")
    return clean.groupBy("store_id", "event_date").agg(
        F.count_if(in_time).alias("orders_at_close"),
        F.coalesce(exact_sum(F.when(in_time, F.col("order_value")), 2), F.lit(0.0)).alias("revenue_at_close"),
        F.count(F.lit(1)).alias("orders_final"),
        exact_sum("order_value", 2).alias("revenue_final"),
        F.max("event_ingestion_time").alias("last_arrival"),
    )


def recover_rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected orders, and which of them are valid with their restaurant id as store id.

    Recovered orders are written to the clean table, all others stay rejected.
    """
    restored = write_quality_split(restore_store_ids(Lake(spark, folder).orders_tagged), new_workspace(spark, "orders-recovered"))
    return restored.where("was_rejected").select(
        "kafka_topic", "kafka_partition", "kafka_offset", "order_id", "store_id", (F.col("dq_status") == cleanse.VALID).alias("recovered"),
    )


def restore_store_ids(tagged: DataFrame) -> DataFrame:
    """Judges orders again with ``restaurant_id``, which carries the same id, as store id.

    ``was_rejected`` tells how they were judged before.  Orders that are still
    rejected keep the store id they came with.
    """
    received = tagged.withColumns({"was_rejected": F.col("dq_status") == cleanse.REJECTED, "_received": F.col("store_id")})
    judged = cleanse.tag_quality(received.withColumn("store_id", F.col("restaurant_id")), cleanse.order_rules())
    kept = F.when(F.col("dq_status") == cleanse.VALID, F.col("store_id")).otherwise(F.col("_received"))
    return judged.withColumn("store_id", kept).drop("_received")
