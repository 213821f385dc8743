"""Jobs over the review and road-traffic file feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.numeric import exact_mean, safe_rate
from lakeshore.operators import cleanse
from lakeshore.operators.sampling import exact_sample
from lakeshore.plans.lake import Lake
from lakeshore.session import new_workspace
from lakeshore.sources import landing
from lakeshore.sources.csv_files import write_headed_csv
from lakeshore.sources.sinks import append_table, path_exists, write_quality_split

# Relative review times: an amount (digits, 'a' or 'an') and a unit.
RELATIVE_TIME_PATTERN = r"(?i)^\s*([0-9]+|an?)\s+(hour|day|week|month|year)s?(\s+ago)?\s*$"
LATE_REVIEW_HOURS = 48


def normalize_review_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw review column with its normalised name; fails on a clash."""
    names = Lake(spark, folder).raw("review_rows").columns
    rows = cleanse.header_mapping(names)
    return spark.createDataFrame(rows, "position int, original_name string, normalized_name string")


def parse_review_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rating and rating count per distinct pair of texts."""
    pairs = Lake(spark, folder).raw("review_rows").groupBy("rating", "rating_count").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.select(
        F.col("rating").alias("rating_text"), F.col("rating_count").alias("rating_count_text"),
        cleanse.first_rating_digit("rating").alias("rating"),
        cleanse.digits_only_long("rating_count").alias("rating_count"), "rows",
    )


def type_traffic_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed traffic column: landed non-NULL values and how many fail to parse."""
    landed = Lake(spark, folder).traffic_landed
    typed = cleanse.traffic_typed_columns()
    aggs: list[Column] = []
    for name, (_, parsed) in typed.items():
        aggs.append(F.count(F.col(name)).alias(f"{name}__n"))
        aggs.append(F.count_if(F.col(name).isNotNull() & parsed.isNull()).alias(f"{name}__bad"))
    wide = landed.agg(*aggs)
    entries = ", ".join(f"'{n}', '{t}', `{n}__n`, `{n}__bad`" for n, (t, _) in typed.items())
    return wide.selectExpr(
        f"stack({len(typed)}, {entries}) as (column_name, target_type, non_null, unparsed)"
    ).select("column_name", "target_type", F.col("non_null").cast("bigint"), F.col("unparsed").cast("bigint"))


REVIEW_OUTPUT = [
    "reviewer_id", "store_name", "category", "store_address", "latitude", "longitude", "rating_count",
    "review_time", "review", "rating_raw", "rating", "has_coordinates", "source_file", "dq_status",
]
TRAFFIC_OUTPUT = [
    "timestamp_raw", "event_time", "event_date", "road_segment_id", "gps_latitude", "gps_longitude",
    "vehicle_count", "average_speed", "lane_occupancy_rate", "jam_density_index", "hard_braking_events",
    "rapid_acceleration_events", "anomaly_label", "weather_condition", "road_surface_status",
    "incident_type", "dq_status",
]


def _silver(tagged: DataFrame) -> DataFrame:
    return tagged.withColumn("silver_processed_time", F.current_timestamp())


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reviews split into clean and rejected tables, read back together."""
    return write_quality_split(_silver(Lake(spark, folder).reviews_tagged), new_workspace(spark, "reviews-silver")).select(*REVIEW_OUTPUT)


def clean_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Typed traffic split into clean and rejected tables, read back together."""
    return write_quality_split(_silver(Lake(spark, folder).traffic_tagged), new_workspace(spark, "traffic-silver")).select(*TRAFFIC_OUTPUT)


def quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Input, clean and rejected rows per feed; input = clean + rejected."""
    lake = Lake(spark, folder)
    parts = [
        cleanse.quality_counts(lake.orders_tagged).select(F.lit("orders").alias("feed"), "*"),
        cleanse.quality_counts(lake.reviews_tagged).select(F.lit("reviews").alias("feed"), "*"),
        cleanse.quality_counts(lake.traffic_tagged).select(F.lit("traffic").alias("feed"), "*"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and validity rule: rejected rows that fail it, and those that fail it alone."""
    lake = Lake(spark, folder)
    feeds = [
        ("orders", lake.orders_tagged, cleanse.order_rules()), ("reviews", lake.reviews_tagged, cleanse.review_rules()),
        ("traffic", lake.traffic_tagged, cleanse.traffic_rules()),
    ]
    parts = [cleanse.rejection_counts(tagged, rules).select(F.lit(feed).alias("feed"), "*") for feed, tagged, rules in feeds]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def lineage_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: whether it was loaded or skipped, and its record count."""
    lake = Lake(spark, folder)
    out = None
    for feed, table in (("reviews", "review_rows"), ("traffic", "traffic_rows")):
        decided = landing.delivery_decisions(lake.raw(table)).select(
            F.lit(feed).alias("feed"), "source_file", "delivered_time",
            F.to_date("delivered_time").alias("ingestion_date"), "loaded", "records",
        )
        out = decided if out is None else out.unionByName(decided)
    return out


def land_into(spark: SparkSession, records: DataFrame, raw_path: str, source_system: str) -> DataFrame:
    """Append the new file deliveries to the raw table at ``raw_path``.

    File names already in the table are skipped.  Returns the rows loaded
    per file of this run.
    """
    loaded = spark.read.parquet(raw_path).select("source_file") if path_exists(spark, raw_path) else None
    landed = landing.land_records(records, source_system, loaded)
    path = new_workspace(spark, "landing-batch")
    landed.write.parquet(path)
    batch = spark.read.parquet(path)
    append_table(batch, raw_path, partition_by=["ingestion_date"])
    return batch.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded"))


def _land_twice(spark: SparkSession, folder: str, table: str, source_system: str) -> DataFrame:
    records = Lake(spark, folder).raw(table)
    raw_path = new_workspace(spark, f"raw-{table}")
    land_into(spark, records, raw_path, source_system)
    # Loading the same deliveries again must add nothing.
    land_into(spark, records, raw_path, source_system)
    return spark.read.parquet(raw_path)


def land_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw review layer after landing every delivery (and once more, to no effect)."""
    raw = _land_twice(spark, folder, "review_rows", landing.REVIEW_SOURCE_SYSTEM)
    return raw.select(*cleanse.REVIEW_FIELDS, *landing.LINEAGE_COLUMNS)


def land_traffic_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw traffic layer after landing every delivery (and once more, to no effect)."""
    raw = _land_twice(spark, folder, "traffic_rows", landing.TRAFFIC_SOURCE_SYSTEM)
    return raw.select(*cleanse.TRAFFIC_FIELDS, *landing.LINEAGE_COLUMNS)


# Longer ages, about two thousand years, lie before any calendar date.
LONGEST_AGE = {"hour": 17_000_000, "day": 700_000, "week": 100_000, "month": 23_000, "year": 1_900}


def review_instant(review_time: Column, landed_at: Column) -> Column:
    """Landing time minus the relative review time; NULL when it does not parse."""
    amount_text = F.regexp_extract(review_time, RELATIVE_TIME_PATTERN, 1)
    unit = F.lower(F.regexp_extract(review_time, RELATIVE_TIME_PATTERN, 2))
    amount = F.when(F.lower(amount_text).isin("a", "an"), F.lit(1)).otherwise(amount_text.try_cast("int"))
    back = -amount
    longest = F.create_map(*[F.lit(x) for pair in LONGEST_AGE.items() for x in pair])
    return (
        F.when(~review_time.rlike(RELATIVE_TIME_PATTERN) | (amount > longest[unit]), F.lit(None).cast("timestamp"))
        .when(unit == "hour", F.timestamp_add("HOUR", back, landed_at))
        .when(unit == "day", F.timestamp_add("DAY", back, landed_at))
        .when(unit == "week", F.timestamp_add("WEEK", back, landed_at))
        .when(unit == "month", F.timestamp_add("MONTH", back, landed_at))
        .when(unit == "year", F.timestamp_add("YEAR", back, landed_at))
    )


def review_lateness_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reviews flagged when their relative time lies over 48 h before landing."""
    clean = Lake(spark, folder).reviews_clean
    instant = review_instant(F.col("review_time"), F.col("ingestion_time"))
    flagged = clean.withColumn("review_instant", instant).withColumn(
        "age_hours", (F.unix_micros("ingestion_time") - F.unix_micros("review_instant")) / F.lit(3_600_000_000.0)
    )
    return flagged.select(
        "reviewer_id", "source_file", "review_time", "review_instant", "age_hours",
        (F.col("age_hours") > LATE_REVIEW_HOURS).alias("is_late"),
    )


def review_rating_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rating distribution and negative share of clean reviews per category."""
    clean = Lake(spark, folder).reviews_clean
    stars = [F.count_if(F.col("rating") == s).alias(f"stars_{s}") for s in range(1, 6)]
    grouped = clean.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"), *stars, exact_mean("rating", 2).alias("average_rating")
    )
    return grouped.select(
        "category", "reviews", *[f"stars_{s}" for s in range(1, 6)],
        safe_rate(F.col("stars_1") + F.col("stars_2"), "reviews").alias("negative_rate"), "average_rating",
    )


def segment_hourly_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, mean speed, jam density and anomalies per segment and hour."""
    clean = Lake(spark, folder).traffic_clean
    return clean.groupBy("road_segment_id", F.hour("event_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("average_speed").alias("average_speed"),
        F.avg("jam_density_index").alias("average_jam_density"),
        F.count_if(F.col("anomaly_label") == 1).alias("anomalies"),
    )


def sample_traffic_records(records: DataFrame, n: int = 20_000, seed: int = 42) -> DataFrame:
    return exact_sample(records.select(*[c for c in cleanse.TRAFFIC_FIELDS if c in records.columns]), n, seed, cleanse.TRAFFIC_FIELDS)


def exact_traffic_sample(spark: SparkSession, folder: str, n: int = 20_000, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly ``n`` traffic records, written as one headed CSV."""
    sample = sample_traffic_records(Lake(spark, folder).raw("traffic_rows"), n, seed)
    path = new_workspace(spark, "traffic-sample")
    write_headed_csv(sample, path)
    return (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .schema(", ".join(f"`{c}` string" for c in cleanse.TRAFFIC_FIELDS)).csv(path)
    )


def redelivery_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How every skipped delivery of a file differs from the loaded one of the same name.

    Records are compared as whole rows of text, repeats counted.
    """
    lake = Lake(spark, folder)
    reviews = compare_deliveries(lake.raw("review_rows"), cleanse.REVIEW_FIELDS)
    traffic = compare_deliveries(lake.raw("traffic_rows"), cleanse.TRAFFIC_FIELDS)
    return reviews.select(F.lit("reviews").alias("feed"), "*").unionByName(traffic.select(F.lit("traffic").alias("feed"), "*"))


def compare_deliveries(records: DataFrame, fields: list[str]) -> DataFrame:
    """Records in common, only loaded and only skipped, per later delivery of a file."""
    # JSON leaves NULL fields out, so they differ from empty text.
    record = F.sha2(F.to_json(F.struct(*fields)), 256).alias("record")
    counts = records.groupBy("source_file", "delivered_time", record).agg(F.count(F.lit(1)).alias("n"))
    sizes = records.groupBy("source_file", "delivered_time").agg(F.count(F.lit(1)).alias("size"))
    loaded = sizes.groupBy("source_file").agg(F.min_by("size", "delivered_time").alias("loaded_size"), F.min("delivered_time").alias("loaded_time"))
    placed = counts.join(loaded, "source_file")
    first = placed.where("delivered_time = loaded_time").select("source_file", "record", F.col("n").alias("n_loaded"))
    later = placed.where("delivered_time > loaded_time").join(first, ["source_file", "record"], "left")
    unchanged = F.sum(F.least("n", F.coalesce("n_loaded", F.lit(0))))
    return later.groupBy("source_file", "delivered_time").agg(
        unchanged.alias("unchanged"), (F.max("loaded_size") - unchanged).alias("only_loaded"), (F.sum("n") - unchanged).alias("only_skipped"),
    )


def complaint_words(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often than average the reviews with a word are negative."""
    return word_lift(Lake(spark, folder).reviews_clean.where("review IS NOT NULL").select("review", (F.col("rating") <= 2).alias("negative")))


def word_lift(reviews: DataFrame) -> DataFrame:
    """Reviews, negative reviews and lift of every word of ``(review, negative)`` rows.

    A word is a run of letters and combining marks in lower case, counted once
    per review.  The lift is NULL when no review is negative.
    """
    total, negative = reviews.agg(F.count(F.lit(1)), F.count_if("negative")).first()
    found = F.array_distinct(F.regexp_extract_all(F.lower("review"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    words = reviews.select(F.explode(found).alias("word"), "negative").groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("negative").alias("negative_reviews"),
    )
    share = F.lit(negative / total if negative else None).cast("double")
    return words.withColumn("lift", F.col("negative_reviews") / F.col("reviews") / share)
