"""Operators without reference SQL, checked against brute force or an exact round trip.

Every input here is made up for the test.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import approx, cleanse, ranking
from lakeshore.sources import messages


def _records(spark, n: int = 400):
    rng = random.Random(3)
    rows = [(f"r{rng.randrange(150)}", None if i % 37 == 0 else str(rng.randrange(9))) for i in range(n)]
    rows += [("dup", "1")] * 5  # repeated rows: each one is its own candidate
    return spark.createDataFrame(rows, "a string, b string"), rows


def test_global_rank_is_gap_free_and_in_order(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(1000), i) for i in range(500)] + [(7, 10_000 + i) for i in range(50)]  # a hot value
    df = spark.createDataFrame(rows, "v int, id int")
    got = ranking.global_rank(df, [F.col("v"), F.col("id")], partitions=5).select("v", "id", "rank").collect()
    want = {row: i + 1 for i, row in enumerate(sorted(rows))}
    assert sorted(r["rank"] for r in got) == list(range(1, len(rows) + 1))
    assert all(want[(r["v"], r["id"])] == r["rank"] for r in got)


def test_distinct_per_group_is_exact_for_small_groups_and_close_for_large(spark, monkeypatch):
    rows = [("big", f"c{i % 3000}") for i in range(9000)] + [("small", f"c{i % 40}") for i in range(200)]
    rows += [("small", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, c string")
    monkeypatch.setattr(approx, "EXACT_DISTINCT_LIMIT", 100)
    got = {r["g"]: r for r in approx.distinct_per_group(df, "g", "c", "n", "distinct").collect()}
    assert got["small"]["n"] == 201 and got["small"]["distinct"] == 40
    assert got["nulls"]["distinct"] == 0
    assert got["big"]["n"] == 9000
    assert abs(got["big"]["distinct"] - 3000) <= 0.05 * 3000


def test_quantiles_per_group_pick_values_of_the_group(spark):
    rng = random.Random(5)
    rows = [("a", float(rng.randrange(10_000)) / 100) for _ in range(999)] + [("b", 1.5), ("b", 2.5), ("b", 2.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in approx.quantiles_per_group(df, "g", "v", {"p50": 0.5, "p95": 0.95}, "n").collect()}
    for group in ("a", "b"):
        values = sorted(v for g, v in rows if g == group)
        assert got[group]["n"] == len(values)
        for name, p in (("p50", 0.5), ("p95", 0.95)):
            assert got[group][name] == values[math.ceil(p * len(values)) - 1]


def test_order_messages_round_trip_through_the_shredder(spark):
    text = {n: f"{n}-x" for n in cleanse.ORDER_TEXT_FIELDS}
    text["order_id"], text["restaurant_id"], text["store_id"] = "o1", "42", "42"
    rows = [{
        **text, "delivery_distance": 3.25, "order_value": 20.61, "delivery_delay": -1.5, "food_temperature": 60.0,
        "customer_satisfaction": 4.0, "route_efficiency": 0.875, "age": 31, "order_history": 12, "customer_rating": 5,
        "order_time": "2023-04-01 10:00:00", "delivery_time": "2023-04-01 10:40:00",
    }]
    typed = spark.createDataFrame(rows).withColumns({
        "event_time": F.lit("2023-04-01 10:00:00.123456").cast("timestamp"),
        "event_ingestion_time": F.lit("2023-04-01 12:30:00").cast("timestamp"),
        "order_value": F.col("order_value").cast("double"),
    })
    encoded = messages.encode_orders(typed)
    shredded = cleanse.shred_orders(encoded.select(F.col("message_value").alias("raw_payload"))).first()
    original = typed.first()
    assert encoded.first()["message_key"] == "o1"
    assert shredded["is_valid_json"]
    for name in cleanse.ORDER_TEXT_FIELDS:
        if name != "source_dataset":
            assert shredded[name] == original[name], name
    for name in cleanse.ORDER_DOUBLE_FIELDS + cleanse.ORDER_INT_FIELDS + ["event_time", "event_ingestion_time"]:
        assert shredded[name] == original[name], name
