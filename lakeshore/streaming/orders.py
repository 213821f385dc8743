"""Structured Streaming jobs over the order message stream.

The source is a folder (or one file) of message records with the Kafka
columns ``key, value, topic, partition, offset, timestamp``; on a cluster
the same jobs take ``readStream.format("kafka")``.  The drain appends each
log position to the raw order table exactly once: every micro-batch drops
its own repeats and the positions the table already holds, so replays, a
rerun and even a lost checkpoint add no row.  Downstream monitors stream
from that raw table, so they see every position once as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lakeshore.operators import cleanse
from lakeshore.sources import messages as msg
from lakeshore.sources.sinks import path_exists

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

RAW_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("raw_payload", T.StringType()),
        T.StructField("kafka_key", T.StringType()),
        T.StructField("kafka_topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)
RAW_ORDER_COLUMNS = [f.name for f in RAW_ORDER_SCHEMA.fields]

# Trigger modes of the drain: process what is there and stop, or run a
# micro-batch every ten seconds until stopped.
AVAILABLE_NOW = "available_now"
ALWAYS_ON = "always_on"
# Bounds of one micro-batch, so that a first drain of a long log is many batches.
MAX_FILES = 1_000
MAX_OFFSETS = 10_000_000
ALWAYS_ON_INTERVAL = "10 seconds"


def _source_pattern(spark: SparkSession, path: str) -> str:
    """A file-stream path for ``path``: folders as they are, a single file
    as a glob matching only itself (the file source lists folders)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message records under ``source`` as a stream, from the start."""
    reader = spark.readStream.schema(_message_schema(spark, source))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_source_pattern(spark, source))


def kafka_stream(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int = MAX_OFFSETS) -> DataFrame:
    """A Kafka topic from its earliest offset; needs Spark's Kafka package.

    Messages that the broker has already deleted are skipped.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    reader = reader.option("startingOffsets", "earliest").option("failOnDataLoss", "false")
    return reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger)).load()


def _message_schema(spark: SparkSession, source: str) -> T.StructType:
    """The stored message schema; ``key``/``value`` may be text or bytes."""
    stored = spark.read.parquet(source).schema
    names = {f.name for f in stored.fields}
    missing = [f.name for f in MESSAGE_SCHEMA.fields if f.name not in names]
    if missing:
        raise ValueError(f"message records lack columns {missing}")
    return T.StructType([stored[f.name] for f in MESSAGE_SCHEMA.fields])


def create_raw_table(spark: SparkSession, table: str) -> None:
    """Create the empty raw order table, partitioned by ingestion date, if missing."""
    if not path_exists(spark, table):
        spark.createDataFrame([], RAW_ORDER_SCHEMA).write.partitionBy("ingestion_date").parquet(table)


def read_raw_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(RAW_ORDER_SCHEMA).parquet(table)


def stored_positions_like(batch: DataFrame, table: str) -> DataFrame:
    """Positions of ``table`` in the offset range of ``batch``.

    The range test reaches the Parquet scan, so row groups outside the
    batch's offsets are skipped; only the three position columns are read.
    """
    spark = batch.sparkSession
    bounds = batch.agg(F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi")).first()
    stored = read_raw_table(spark, table).select(*msg.POSITION)
    return stored.filter(F.col("kafka_offset").between(bounds["lo"], bounds["hi"]))


def append_new_positions(batch: DataFrame, table: str) -> int:
    """Append the positions of one micro-batch the table does not hold yet.

    Repeats inside the batch collapse to one row (copies of a position are
    identical), and an anti join drops positions stored by earlier batches or
    runs.  An empty batch writes nothing.  A retried batch finds its own rows
    already stored and adds none, since each append commits as one job.
    Returns the number of rows appended.
    """
    rows = msg.distinct_positions(msg.envelope(batch)).persist()
    try:
        if rows.isEmpty():
            return 0
        fresh = rows.join(stored_positions_like(rows, table), msg.POSITION, "left_anti")
        seen = Observation("appended_positions")
        observed = fresh.select(*RAW_ORDER_COLUMNS).observe(seen, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("append").partitionBy("ingestion_date").parquet(table)
        return int(seen.get.get("rows", 0) or 0)
    finally:
        rows.unpersist()


def drain_orders(
    spark: SparkSession,
    source: str | DataFrame,
    table: str,
    checkpoint: str,
    mode: str = AVAILABLE_NOW,
    max_files_per_trigger: int = MAX_FILES,
) -> StreamingQuery:
    """Start the replay-safe drain of ``source`` into the raw order table.

    ``source`` is a folder of message files, or any streaming DataFrame with
    the message columns, such as :func:`kafka_stream`.
    ``available_now`` processes what the source holds and stops; the next
    start resumes from ``checkpoint``.  ``always_on`` runs a micro-batch
    every ten seconds until stopped.  Progress is checkpointed every batch.
    """
    create_raw_table(spark, table)
    messages = message_stream(spark, source, max_files_per_trigger) if isinstance(source, str) else source
    writer = (
        messages.writeStream.foreachBatch(lambda batch, _batch_id: append_new_positions(batch, table))
        .option("checkpointLocation", checkpoint)
    )
    if mode == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif mode == ALWAYS_ON:
        writer = writer.trigger(processingTime=ALWAYS_ON_INTERVAL)
    else:
        raise ValueError(f"unknown trigger mode {mode!r}")
    return writer.start()


def raw_order_stream(spark: SparkSession, table: str) -> DataFrame:
    """The raw order table as a stream of its appended files, one row per position."""
    return (
        spark.readStream.schema(T.StructType([f for f in RAW_ORDER_SCHEMA.fields if f.name != "ingestion_date"]))
        .option("recursiveFileLookup", "true")
        .parquet(table)
    )


def lateness_counts(raw: DataFrame) -> DataFrame:
    """Messages per payload arrival hour and lateness class.

    Only valid JSON with both payload instants parseable counts.  The state
    holds one counter per (hour, class), so it stays small at any volume.
    """
    shredded = cleanse.shred_orders(raw).filter(
        F.col("is_valid_json") & F.col("event_time").isNotNull() & F.col("event_ingestion_time").isNotNull()
    )
    return shredded.groupBy(
        F.date_trunc("hour", "event_ingestion_time").alias("arrival_hour"),
        cleanse.lateness_class(cleanse.lateness_hours()).alias("lateness_class"),
    ).agg(F.count(F.lit(1)).alias("messages"))


def monitor_lateness(spark: SparkSession, raw_table: str, output: str, checkpoint: str) -> StreamingQuery:
    """Keep ``output`` equal to the running lateness counts of the raw table.

    Complete mode hands every batch the whole (small) result, which replaces
    the output table; a retried batch writes the same rows again.
    """

    def publish(counts: DataFrame, _batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(output)

    return (
        lateness_counts(raw_order_stream(spark, raw_table))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


DEDUP_HOURS = 48
DEDUP_COLUMNS = "order_id string, event_time timestamp, kafka_partition int, kafka_offset bigint"
# Order ids share this many states, as a call of Python for every id would cost more than the work.
DEDUP_GROUPS = 4_096


def keep_spaced_orders(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keeps the messages of each order that no kept one lies within 48 hours of.

    The state holds, for all order ids of a group, the kept event times, in
    microseconds, that a message still in the watermark can be near.
    """
    near, watermark = DEDUP_HOURS * 3_600_000_000, state.getCurrentWatermarkMs()
    kept: dict[str, list[int]] = {}
    for order_id, time in zip(*state.get, strict=True) if state.exists else ():
        kept.setdefault(order_id, []).append(time)
    if not state.hasTimedOut:
        rows = pd.concat(list(batches)).sort_values(["kafka_partition", "kafka_offset"])
        times = rows["event_time"].to_numpy("datetime64[us]").astype("int64").tolist()
        chosen = []
        for order_id, time in zip(rows["order_id"].tolist(), times, strict=True):
            earlier = kept.setdefault(order_id, []) if isinstance(order_id, str) else []
            chosen.append(all(abs(time - other) > near for other in earlier))
            if chosen[-1]:
                earlier.append(time)
        yield rows.loc[chosen, ["order_id", "event_time", "kafka_partition", "kafka_offset"]]
    needed = [(order_id, time) for order_id, times in kept.items() for time in times if time + near >= watermark * 1000]
    if needed:
        state.update(tuple(map(list, zip(*needed, strict=True))))
        state.setTimeoutTimestamp(max(watermark, (max(time for _, time in needed) + near) // 1000) + 1)
    elif state.exists:
        state.remove()


def orders_within_watermark(raw: DataFrame) -> DataFrame:
    """Valid order messages without repeats of an order id within 48 hours.

    A message is dropped only if a kept one with the same order id lies within
    48 hours of its event time, however the stream is cut into batches.
    Messages behind the watermark, 48 hours before the latest event, may be
    dropped.  Messages without an order id repeat nothing and are spread by
    their position.
    """
    shredded = cleanse.shred_orders(raw).filter(F.col("is_valid_json") & F.col("event_time").isNotNull())
    spread = F.coalesce("order_id", F.concat_ws("/", "kafka_partition", "kafka_offset"))
    return (
        shredded.select("order_id", "event_time", "kafka_partition", "kafka_offset", F.pmod(F.xxhash64(spread), F.lit(DEDUP_GROUPS)).alias("id_group"))
        .withWatermark("event_time", f"{DEDUP_HOURS} hours")
        .groupBy("id_group")
        .applyInPandasWithState(keep_spaced_orders, DEDUP_COLUMNS, "order_ids array<string>, kept array<bigint>", "append", GroupStateTimeout.EventTimeTimeout)
    )


def dedup_orders(spark: SparkSession, raw_table: str, output: str, checkpoint: str) -> StreamingQuery:
    """Append the kept order messages of the raw table to ``output``."""
    return (
        orders_within_watermark(raw_order_stream(spark, raw_table))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
