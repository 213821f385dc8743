"""The order message envelope, shared by batch and stream reads.

A message is identified by its log position (topic, partition, offset).
Redelivered copies of a position are identical, so keeping one row per
position is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.joins import sized

SOURCE_SYSTEM = "kafka_orders_stream"
POSITION = ["kafka_topic", "kafka_partition", "kafka_offset"]


def envelope(messages: DataFrame, ingestion_time: Column | None = None, source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Payload kept as text, Kafka metadata renamed, ingestion stamped."""
    stamp = ingestion_time if ingestion_time is not None else F.current_timestamp()
    return messages.select(
        F.col("value").cast("string").alias("raw_payload"),
        F.col("key").cast("string").alias("kafka_key"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        stamp.alias("ingestion_time"),
        F.to_date(stamp).alias("ingestion_date"),
        F.lit(source_system).alias("source_system"),
    )


def distinct_positions(bronze: DataFrame) -> DataFrame:
    """One row per log position; shuffles on the position, which never skews."""
    return bronze.dropDuplicates(POSITION)


def without_stored(bronze: DataFrame, stored: DataFrame) -> DataFrame:
    """Messages at positions that ``stored`` does not hold.

    Those beyond the newest stored offset of their log partition are new.  Only
    the positions of the others are compared, so no payload is shuffled.
    """
    log = POSITION[:2]
    newest = F.broadcast(stored.groupBy(*log).agg(F.max("kafka_offset").alias("_newest")))
    marked = bronze.join(newest, log, "left")
    reached = F.coalesce(F.col("kafka_offset") <= F.col("_newest"), F.lit(False))
    late = marked.where(reached).select(*POSITION).distinct().join(stored.select(*POSITION), POSITION, "left_anti")
    fixed, fits = sized(late.withColumn("_late", F.lit(True)))
    found = marked.join(F.broadcast(fixed) if fits else fixed, POSITION, "left")
    return found.where(~reached | F.col("_late").isNotNull()).select(*bronze.columns)


def order_bronze(messages: DataFrame, ingestion_time: Column | None = None, stored: DataFrame | None = None) -> DataFrame:
    """The raw order table as a replay-safe drain leaves it, without positions already ``stored``.

    Positions delivered once, usually nearly all, pass without a shuffle of
    their payloads.
    """
    bronze = envelope(messages, ingestion_time)
    if stored is not None:
        bronze = without_stored(bronze, stored)
    repeated, fits = sized(bronze.groupBy(*POSITION).count().where("count > 1").select(*[F.col(name).alias(f"_{name}") for name in POSITION]))
    if not fits:
        return distinct_positions(bronze)
    again = F.lit(True)
    for name in POSITION:
        again = again & F.col(name).eqNullSafe(F.col(f"_{name}"))
    copies = bronze.join(F.broadcast(repeated), again, "left_semi")
    return bronze.join(F.broadcast(repeated), again, "left_anti").unionByName(distinct_positions(copies))


# Producer label of re-encoded messages.
ENCODED_SOURCE_DATASET = "lakehouse_clean_orders"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def decimal_text(c: Column) -> Column:
    """A number as plain decimal text (never an exponent), trailing zeros cut."""
    text = c.cast("decimal(38,12)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def encode_orders(orders: DataFrame, source_dataset: str = ENCODED_SOURCE_DATASET) -> DataFrame:
    """Typed orders as keyed JSON messages: key = order id, every field text.

    ``store_id`` repeats ``restaurant_id`` and the instants are ISO-8601
    with '+00:00', as the producer writes them.
    """
    from lakeshore.operators.cleanse import ORDER_DOUBLE_FIELDS, ORDER_INT_FIELDS, ORDER_TEXT_FIELDS

    fields = []
    for name in ORDER_TEXT_FIELDS:
        if name == "store_id":
            fields.append(F.col("restaurant_id").alias("store_id"))
        elif name == "source_dataset":
            fields.append(F.lit(source_dataset).alias(name))
        else:
            fields.append(F.col(name).alias(name))
    fields += [decimal_text(F.col(n)).alias(n) for n in ORDER_DOUBLE_FIELDS]
    fields += [F.col(n).cast("string").alias(n) for n in ORDER_INT_FIELDS]
    fields += [F.col("order_time").alias("order_time"), F.col("delivery_time").alias("delivery_time")]
    fields += [
        F.date_format("event_time", ISO_INSTANT_FORMAT).alias("event_time"),
        F.date_format("event_ingestion_time", ISO_INSTANT_FORMAT).alias("ingestion_time"),
    ]
    return orders.select(F.col("order_id").alias("message_key"), F.to_json(F.struct(*fields)).alias("message_value"))


def write_message_files(messages: DataFrame, path: str) -> None:
    """One JSON line per message, ``key`` and ``value`` as text."""
    messages.select(F.col("message_key").alias("key"), F.col("message_value").alias("value")).write.mode(
        "errorifexists"
    ).json(path)


def read_message_files(spark, path: str) -> DataFrame:
    return spark.read.schema("key string, value string").json(path).select(
        F.col("key").alias("message_key"), F.col("value").alias("message_value")
    )
