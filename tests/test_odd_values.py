"""Huge amounts, malformed payloads, lost rows and rejected rows, all made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.numeric import exact_mean, exact_sum
from lakeshore.operators import cleanse
from lakeshore.session import new_workspace
from lakeshore.streaming import jobs, orders

PAYLOADS = {
    '{"order_id": "a", "extra": [1, {"b": "}"}]}': True, ' {"order_id": "a"}\n': True, "{}": True, "null": True,
    '{"order_id": "a"}{"order_id": "b"}': False, '{"order_id": "a"} x}': False, '{"order_id": "a"}] }': False, '{"order_id": "a"},{"order_id": "b"}': False,
    '{"order_id": "a"': False, "not json": False, "": False, "  ": False,
}


def test_sums_stay_exact_beside_a_huge_value(spark):
    rows = [("small", 1.005), ("small", 0.01), ("huge", 1e30), ("huge", 2.5), ("none", None)]
    totals = spark.createDataFrame(rows, "g string, v double").groupBy("g").agg(exact_sum("v", 2).alias("total"), exact_mean("v", 2).alias("mean"))
    assert {r["g"]: (r["total"], r["mean"]) for r in totals.collect()} == {"small": (1.02, 0.51), "huge": (1e30, 5e29), "none": (None, None)}


def test_only_one_json_value_is_valid(spark):
    rows = cleanse.shred_orders(spark.createDataFrame([(p,) for p in [*PAYLOADS, None]], "raw_payload string")).collect()
    assert {r["raw_payload"]: r["is_valid_json"] for r in rows} == {**PAYLOADS, None: False}
    assert all(r["order_id"] is None for r in rows if not r["is_valid_json"])
    assert rows[0]["order_id"] == "a"


def test_the_positions_report_sees_lost_rows_and_bad_payloads(spark):
    when = dt.datetime(2024, 1, 1)
    messages = spark.createDataFrame([(None, payload.encode(), "t", 0, i, when) for i, payload in enumerate(PAYLOADS)], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    raw = messages.select(F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_timestamp"), F.col("value").cast("string").alias("raw_payload"))
    whole = jobs.positions_report(messages, raw).first()
    assert (whole["delivered"], whole["stored"], whole["invalid_payloads"], whole["repeated_order_ids"]) == (12, 12, 8, 1)
    lost = jobs.positions_report(messages, raw.where("kafka_offset != 3")).first()
    assert (lost["stored"], lost["replays_dropped"]) == (11, 1)


def test_any_message_stream_can_be_drained(spark):
    """A rate source stands in for a broker; its counter is the offset."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 40).option("numPartitions", 2).load()
    stream = ticks.select(
        F.lit(None).cast("binary").alias("key"), F.lit("{}").cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.col("value").alias("offset"), "timestamp",
    )
    folder = new_workspace(spark, "drained")
    for checkpoint in ("first", "lost"):
        orders.drain_orders(spark, stream, f"{folder}/table", f"{folder}/{checkpoint}").awaitTermination()
    offsets = [r[0] for r in orders.read_raw_table(spark, f"{folder}/table").select("kafka_offset").collect()]
    assert offsets and sorted(offsets) == list(range(len(offsets)))


@pytest.mark.parametrize(("values", "reasons"), [
    (("v", "a", "5 stars", "1", "1"), []), ((" ", None, "n/a", "95", None), ["reviewer_id", "store_address", "rating", "latitude"]), (("v", "a", "1 star", None, "-190.5"), ["longitude"]),
])
def test_rejected_rows_carry_their_reasons(spark, values, reasons):
    fields = dict(zip(("reviewer_id", "store_address", "rating", "latitude", "longitude"), values, strict=True))
    record = spark.createDataFrame([tuple(fields.get(name) for name in cleanse.REVIEW_FIELDS)], ", ".join(f"{name} string" for name in cleanse.REVIEW_FIELDS))
    tagged = cleanse.clean_reviews(record)
    row = tagged.first()
    assert (row["dq_reasons"], row["dq_status"]) == (reasons, "rejected" if reasons else "valid")
    counts = {r["rule"]: (r["failed"], r["failed_alone"]) for r in cleanse.rejection_counts(tagged, cleanse.review_rules()).collect()}
    assert counts == {rule: (int(rule in reasons), int(reasons == [rule])) for rule in cleanse.review_rules()}
