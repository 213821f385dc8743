"""Stream jobs over ``order_messages`` of a table folder, each in its own workspace.

Every job drains the whole message table through a file stream into a fresh
raw order table under the checkpoint root and reads its result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import cleanse
from lakeshore.session import new_workspace
from lakeshore.sources import messages as msg
from lakeshore.sources.tables import read_table, table_path
from lakeshore.streaming import orders as stream

BRONZE_COLUMNS = ["raw_payload", "kafka_key", "kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp",
                  "source_system"]
POSITION_COLUMNS = ["kafka_topic", "kafka_partition", "kafka_offset", "raw_payload", "kafka_key", "kafka_timestamp"]


def _drained(spark: SparkSession, folder: str, label: str) -> tuple[str, str]:
    """Drain the folder's order messages once; returns (workspace, raw table)."""
    workspace = new_workspace(spark, label)
    table = f"{workspace}/orders_stream_raw"
    query = stream.drain_orders(spark, table_path(folder, "order_messages"), table, f"{workspace}/drain-checkpoint")
    query.awaitTermination()
    return workspace, table


def stream_orders_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order table after one checkpointed drain of the message stream."""
    _, table = _drained(spark, folder, "stream-bronze")
    return stream.read_raw_table(spark, table).select(*BRONZE_COLUMNS)


def stream_always_on(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order table after the ten-second always-on drain has caught up.

    The query runs until all available messages are processed and is then
    stopped, as an operator stops it on request.
    """
    workspace = new_workspace(spark, "stream-always-on")
    table = f"{workspace}/orders_stream_raw"
    query = stream.drain_orders(
        spark, table_path(folder, "order_messages"), table, f"{workspace}/drain-checkpoint", mode=stream.ALWAYS_ON
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return stream.read_raw_table(spark, table).select(*POSITION_COLUMNS)


def stream_lateness_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of messages per arrival hour and lateness class."""
    workspace, table = _drained(spark, folder, "stream-lateness")
    output = f"{workspace}/lateness_by_hour"
    stream.monitor_lateness(spark, table, output, f"{workspace}/monitor-checkpoint").awaitTermination()
    return spark.read.parquet(output).select("arrival_hour", "lateness_class", "messages")


def stream_order_dedup_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Order messages with repeated order ids dropped within a 48-hour watermark."""
    workspace, table = _drained(spark, folder, "stream-dedup")
    output = f"{workspace}/orders_deduplicated"
    stream.dedup_orders(spark, table, output, f"{workspace}/dedup-checkpoint").awaitTermination()
    return spark.read.schema("order_id string, event_time timestamp, kafka_partition int, kafka_offset bigint").parquet(
        output
    )


def positions_report(messages: DataFrame, raw: DataFrame) -> DataFrame:
    """Per log partition: delivered messages against the positions that the raw table stores.

    ``repeated_order_ids`` counts stored positions whose order id (valid JSON
    only) already occurred at an earlier position of any partition, earlier
    meaning smaller broker timestamp, then partition, then offset.  The first
    position of each order id comes from a grouped minimum (partial
    aggregation, so a hot order id never lands whole in one task), and is
    joined back to per-(order id, partition) counts, which hold at most one
    row per log partition for each order id.
    """
    partition_key = ["topic", "partition"]
    delivered = messages.groupBy(*partition_key).agg(F.count(F.lit(1)).alias("delivered"))
    shredded = cleanse.shred_orders(raw.select(*msg.POSITION, "kafka_timestamp", "raw_payload"))
    parsed = shredded.select(
        F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"), F.col("kafka_timestamp").alias("timestamp"),
        F.col("raw_payload").isNull().alias("null_payload"), (F.col("raw_payload").isNotNull() & ~F.col("is_valid_json")).alias("invalid_payload"), "order_id",
    )
    # One row per (order id, partition); both branches below reuse its shuffle.
    per_partition = parsed.groupBy("order_id", *partition_key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if("null_payload").alias("null_payloads"),
        F.count_if("invalid_payload").alias("invalid_payloads"),
        F.min(F.struct("timestamp", "partition", "offset", "topic")).alias("first_here"),
    )
    health = per_partition.groupBy(*partition_key).agg(
        F.sum("n").alias("stored"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
        F.sum("null_payloads").alias("null_payloads"),
        F.sum("invalid_payloads").alias("invalid_payloads"),
    )
    with_id = per_partition.filter(F.col("order_id").isNotNull())
    first = with_id.groupBy("order_id").agg(F.min("first_here").alias("first"))
    is_first_partition = (F.col("first.topic") == F.col("topic")) & (F.col("first.partition") == F.col("partition"))
    repeats = (
        with_id.join(first, "order_id")
        .select(*partition_key, (F.col("n") - F.when(is_first_partition, 1).otherwise(0)).alias("r"))
        .groupBy(*partition_key)
        .agg(F.sum("r").alias("repeated_order_ids"))
    )
    return (
        delivered.join(health, partition_key, "left")
        .join(repeats, partition_key, "left")
        .select(
            *partition_key, "delivered",
            F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
            (F.col("delivered") - F.coalesce("stored", F.lit(0))).cast("bigint").alias("replays_dropped"),
            "min_offset", "max_offset",
            F.col("null_payloads").cast("bigint").alias("null_payloads"),
            F.col("invalid_payloads").cast("bigint").alias("invalid_payloads"),
            F.coalesce("repeated_order_ids", F.lit(0)).cast("bigint").alias("repeated_order_ids"),
        )
    )


def stream_order_positions_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the drained raw table holds per log partition, against what was delivered."""
    _, table = _drained(spark, folder, "stream-positions")
    return positions_report(read_table(spark, folder, "order_messages"), stream.read_raw_table(spark, table))

