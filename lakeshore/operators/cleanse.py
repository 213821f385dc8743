"""Typing and quarantine of the three raw feeds.

Each feed is declared as data (which fields are text, integer, double or
time) and typed in one ``select``; validity rules are boolean Columns.  The
quarantine split tags every row once, so clean and rejected rows always add
up to the input.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.parsing import (
    digits_only_long,
    first_rating_digit,
    iso_instant,
    plain_double,
    text_date,
    truncated_int,
    utc_timestamp,
)

VALID = "valid"
REJECTED = "rejected"

# --------------------------------------------------------------------------
# Header normalisation
# --------------------------------------------------------------------------


def normalized_name(name: str) -> str:
    """Strip, lower-case, collapse runs outside [a-z0-9_] to '_', strip '_'."""
    lowered = name.strip().lower()
    return re.sub(r"[^a-z0-9_]+", "_", lowered).strip("_")


def header_mapping(names: Iterable[str]) -> list[tuple[int, str, str]]:
    """(1-based position, original, normalised) per column; fails on a clash."""
    rows = [(i + 1, n, normalized_name(n)) for i, n in enumerate(names)]
    seen: dict[str, str] = {}
    for _, original, new in rows:
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return rows


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name in one projection."""
    return df.toDF(*[new for _, _, new in header_mapping(df.columns)])


# --------------------------------------------------------------------------
# Quarantine
# --------------------------------------------------------------------------


def tag_quality(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``dq_reasons``, the rules that a row fails, and ``dq_status``.

    A rule that is NULL fails.  A row is 'valid' if it fails none, else 'rejected'.
    """
    failed = [F.when(~F.coalesce(rule, F.lit(False)), name) for name, rule in rules.items()]
    reasons = df.withColumn("dq_reasons", F.array_compact(F.array(*failed)))
    return reasons.withColumn("dq_status", F.when(F.size("dq_reasons") == 0, VALID).otherwise(REJECTED))


def rejection_counts(tagged: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``(rule, failed, failed_alone)`` per rule: rows that fail it, and those that fail no other."""
    counts = [
        F.struct(F.lit(name).alias("rule"), F.count_if(F.array_contains("dq_reasons", name)).alias("failed"), F.count_if(F.col("dq_reasons") == F.array(F.lit(name))).alias("failed_alone"))
        for name in rules
    ]
    return tagged.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def quality_counts(tagged: DataFrame, status_column: str = "dq_status") -> DataFrame:
    """One row: input, clean and rejected counts, from a single aggregate."""
    return tagged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col(status_column) == VALID).alias("clean_rows"),
        F.count_if(F.col(status_column) == REJECTED).alias("rejected_rows"),
    )


def _blank(c: Column) -> Column:
    return F.length(F.trim(c)) == 0


# --------------------------------------------------------------------------
# Reviews
# --------------------------------------------------------------------------

# The ten text fields of a review record, in file order.
REVIEW_FIELDS = [
    "reviewer_id", "store_name", "category", "store_address", "latitude",
    "longitude", "rating_count", "review_time", "review", "rating",
]


def type_reviews(records: DataFrame) -> DataFrame:
    """Typed review columns; the rating text is kept as ``rating_raw``.

    Columns other than the ten source fields (lineage, file name) pass
    through unchanged.
    """
    extra = [c for c in records.columns if c not in REVIEW_FIELDS]
    lat = plain_double("latitude")
    lon = plain_double("longitude")
    return records.select(
        "reviewer_id", "store_name", "category", "store_address",
        lat.alias("latitude"), lon.alias("longitude"),
        digits_only_long("rating_count").alias("rating_count"),
        "review_time", "review",
        F.col("rating").alias("rating_raw"),
        first_rating_digit("rating").alias("rating"),
        (lat.isNotNull() & lon.isNotNull()).alias("has_coordinates"),
        *extra,
    )


def review_rules() -> dict[str, Column]:
    lat, lon = F.col("latitude"), F.col("longitude")
    return {
        "reviewer_id": ~_blank(F.col("reviewer_id")),
        "store_address": F.col("store_address").isNotNull(),
        "rating": F.col("rating").between(1, 5),
        "latitude": lat.isNull() | lat.between(-90, 90),
        "longitude": lon.isNull() | lon.between(-180, 180),
    }


def clean_reviews(records: DataFrame) -> DataFrame:
    """Typed reviews tagged with ``dq_status``."""
    return tag_quality(type_reviews(records), review_rules())


# --------------------------------------------------------------------------
# Traffic
# --------------------------------------------------------------------------

# The 23 text fields of a traffic record, in file order.
TRAFFIC_FIELDS = [
    "timestamp", "time_of_day", "day_of_week", "gps_latitude", "gps_longitude",
    "road_segment_id", "distance_to_intersection", "vehicle_count", "average_speed",
    "lane_occupancy_rate", "jam_density_index", "hard_braking_events",
    "rapid_acceleration_events", "lane_changes_per_minute", "stop_duration_avg",
    "weather_condition", "visibility_range", "road_surface_status",
    "v2x_packet_loss_rate", "v2v_beacon_interval_avg", "v2x_message_delay_avg",
    "anomaly_label", "incident_type",
]
TRAFFIC_INT_FIELDS = ["vehicle_count", "hard_braking_events", "rapid_acceleration_events", "anomaly_label"]
TRAFFIC_DOUBLE_FIELDS = [
    "gps_latitude", "gps_longitude", "distance_to_intersection", "average_speed",
    "lane_occupancy_rate", "jam_density_index", "lane_changes_per_minute",
    "stop_duration_avg", "visibility_range", "v2x_packet_loss_rate",
    "v2v_beacon_interval_avg", "v2x_message_delay_avg",
]


def traffic_typed_columns() -> dict[str, tuple[str, Column]]:
    """Target type and parser of each typed traffic column."""
    typed: dict[str, tuple[str, Column]] = {"timestamp": ("timestamp", utc_timestamp("timestamp"))}
    for name in TRAFFIC_INT_FIELDS:
        typed[name] = ("int", truncated_int(name))
    for name in TRAFFIC_DOUBLE_FIELDS:
        typed[name] = ("double", plain_double(name))
    return typed


def type_traffic(records: DataFrame) -> DataFrame:
    """Typed traffic columns; the time text is kept as ``timestamp_raw``."""
    typed = traffic_typed_columns()
    event_time = typed["timestamp"][1]
    out: list[Column] = [F.col("timestamp").alias("timestamp_raw"), event_time.alias("event_time"),
                         F.to_date(event_time).alias("event_date")]
    for name in records.columns:
        if name == "timestamp":
            continue
        out.append(typed[name][1].alias(name) if name in typed else F.col(name))
    return records.select(*out)


def traffic_rules() -> dict[str, Column]:
    return {
        "road_segment_id": F.col("road_segment_id").isNotNull(),
        "event_time": F.col("event_time").isNotNull(),
        "vehicle_count": F.col("vehicle_count") >= 0,
        "average_speed": F.col("average_speed") >= 0,
        "gps_latitude": F.col("gps_latitude").between(-90, 90),
        "gps_longitude": F.col("gps_longitude").between(-180, 180),
    }


def clean_traffic(records: DataFrame) -> DataFrame:
    """Typed traffic tagged with ``dq_status``."""
    return tag_quality(type_traffic(records), traffic_rules())


# --------------------------------------------------------------------------
# Orders
# --------------------------------------------------------------------------

ORDER_TEXT_FIELDS = [
    "order_id", "restaurant_id", "store_id", "food_item", "delivery_method",
    "traffic_condition", "weather_condition", "route_taken", "customer_id", "gender",
    "location", "preferred_cuisine", "order_frequency", "loyalty_program",
    "food_freshness", "packaging_quality", "food_condition", "small_route",
    "bike_friendly_route", "route_type", "traffic_avoidance", "source_dataset",
]
ORDER_DOUBLE_FIELDS = [
    "delivery_distance", "order_value", "delivery_delay", "food_temperature",
    "customer_satisfaction", "route_efficiency",
]
ORDER_INT_FIELDS = ["age", "order_history", "customer_rating"]
ORDER_TIME_FIELDS = ["order_time", "delivery_time", "event_time", "ingestion_time"]
ORDER_PAYLOAD_FIELDS = ORDER_TEXT_FIELDS + ORDER_DOUBLE_FIELDS + ORDER_INT_FIELDS + ORDER_TIME_FIELDS

PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ORDER_PAYLOAD_FIELDS])
MAX_LATENESS_HOURS = 48


def parse_payload(payload: Column) -> Column:
    """The payload as the first of two elements of an array, the second NULL, all fields as text.

    The parser stops after the first value it finds.  Between brackets, a
    payload of anything but one JSON value gives no array of two elements.
    """
    return F.from_json(F.concat(F.lit("["), payload, F.lit(",null]")), T.ArrayType(PAYLOAD_SCHEMA))


def shred_orders(bronze: DataFrame, payload_column: str = "raw_payload") -> DataFrame:
    """Typed order fields from the JSON payload, next to the bronze columns.

    Invalid JSON and NULL payloads give NULL fields and ``is_valid_json``
    false; extra fields are ignored.
    """
    parsed = bronze.withColumn("_parsed", parse_payload(F.col(payload_column)))
    is_valid = F.coalesce(F.size("_parsed") == 2, F.lit(False))
    parsed = parsed.withColumn("_payload", F.when(is_valid, F.get("_parsed", F.lit(0))))

    def p(name: str) -> Column:
        return F.col("_payload").getField(name)

    typed: list[Column] = [F.col(c) for c in bronze.columns]
    typed.append(is_valid.alias("is_valid_json"))
    typed += [p(n).alias(n) for n in ORDER_TEXT_FIELDS]
    typed += [plain_double(p(n)).alias(n) for n in ORDER_DOUBLE_FIELDS]
    typed += [truncated_int(p(n)).alias(n) for n in ORDER_INT_FIELDS]
    typed += [p("order_time").alias("order_time"), p("delivery_time").alias("delivery_time")]
    typed += [
        text_date(p("order_time")).alias("order_date"),
        text_date(p("delivery_time")).alias("delivery_date"),
        iso_instant(p("event_time")).alias("event_time"),
        iso_instant(p("ingestion_time")).alias("event_ingestion_time"),
    ]
    return parsed.select(*typed)


def lateness_hours(event_time: Column | str = "event_time", ingested: Column | str = "event_ingestion_time") -> Column:
    """(ingestion - event) in whole seconds / 3600, as double."""
    e = F.col(event_time) if isinstance(event_time, str) else event_time
    i = F.col(ingested) if isinstance(ingested, str) else ingested
    return (F.unix_seconds(i) - F.unix_seconds(e)) / F.lit(3600.0)


def lateness_class(hours: Column | str = "lateness_hours", limit: float = MAX_LATENESS_HOURS) -> Column:
    """'early' (< 0), 'on_time' (0), 'late' (0, limit], 'too_late' (> limit)."""
    h = F.col(hours) if isinstance(hours, str) else hours
    return (
        F.when(h < 0, "early").when(h == 0, "on_time").when(h <= limit, "late").when(h > limit, "too_late")
    )


def add_lateness(shredded: DataFrame) -> DataFrame:
    h = lateness_hours()
    return shredded.withColumns({"lateness_hours": h, "is_late": h > 0})


def order_rules(max_hours: float = MAX_LATENESS_HOURS) -> dict[str, Column]:
    return {
        "order_id": ~_blank(F.col("order_id")),
        "store_id": ~_blank(F.col("store_id")),
        "restaurant_id": F.col("restaurant_id") == F.col("store_id"),
        "order_value": F.col("order_value") > 0,
        "delivery_distance": F.col("delivery_distance") >= 0,
        "customer_rating": F.col("customer_rating").between(1, 5),
        "order_date": F.col("order_date").isNotNull(),
        "event_time": F.col("event_time").isNotNull(),
        "event_ingestion_time": F.col("event_ingestion_time").isNotNull(),
        "lateness_hours": F.col("lateness_hours").between(0, max_hours),
    }


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Shredded orders with lateness, tagged with ``dq_status``."""
    return tag_quality(add_lateness(shred_orders(bronze)), order_rules())
