"""Two days of the daily refresh and a bad one between them, on feeds made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from lakeshore.operators.cleanse import ORDER_PAYLOAD_FIELDS, REVIEW_FIELDS, TRAFFIC_FIELDS
from lakeshore.plans.refresh import DailyRun, RefreshError, require_published, store_performance
from lakeshore.session import new_workspace
from lakeshore.sources.messages import order_bronze
from lakeshore.sources.published import PublishedTables

MESSAGE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
LANDED = ", source_file string, delivered_time timestamp"
LINKS = {"address_links": "store_address", "segment_links": "road_segment_id"}
DAYS = [dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 5)]


def text_columns(names):
    return ", ".join(f"`{name}` string" for name in names)


def order(number, store, day, value="12.5"):
    instant = f"2024-01-0{day}T10:00:00.000000+00:00"
    fields = dict.fromkeys(ORDER_PAYLOAD_FIELDS, "1") | {
        "order_id": f"o{number}", "restaurant_id": store, "store_id": store, "order_value": value, "customer_rating": "5",
        "order_time": f"2024-01-0{day} 10:00:00", "delivery_time": f"2024-01-0{day} 10:30:00", "event_time": instant, "ingestion_time": instant,
    }
    return (f"o{number}".encode(), json.dumps(fields).encode(), "orders", 0, number, dt.datetime(2024, 1, day, 10))


def review(number, address, day):
    fields = {"reviewer_id": f"v{number}", "store_name": f"Shop {address}", "store_address": address, "latitude": "1.5", "longitude": "2.5", "rating": "2 stars", "review": 'so "so",\nreally'}
    return (*[fields.get(name) for name in REVIEW_FIELDS], f"reviews-{day}.csv", dt.datetime(2024, 1, day, 9))


def reading(segment, day, hour, occupancy="0.5"):
    fields = dict.fromkeys(TRAFFIC_FIELDS, "1") | {"timestamp": f"2024-01-0{day} {hour:02}:00:00", "road_segment_id": segment, "lane_occupancy_rate": occupancy}
    return (*[fields[name] for name in TRAFFIC_FIELDS], f"traffic-{day}.csv", dt.datetime(2024, 1, day, 12))


def feeds(spark, last_day, occupancy="0.5"):
    """All records up to a day; on the third day a store, an address and a segment are new."""
    orders = [order(1, "1", 1), order(2, "2", 1), order(3, "10", 2), order(4, "1", 3), order(5, "3", 4)]
    reviews = [review(1, "9 Elm", 1), review(2, "9 Elm", 2), review(3, "1 Ash", 3), review(4, "9 Elm", 4)]
    readings = [reading("RS2", 1, 8), reading("RS10", 2, 8), reading("RS1", 3, 8, occupancy), reading("RS2", 4, 9)]
    days = ([1, 1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 3, 4])
    tables = zip(("order_messages", "review_rows", "traffic_rows"), (MESSAGE, text_columns(REVIEW_FIELDS) + LANDED, text_columns(TRAFFIC_FIELDS) + LANDED), (orders, reviews, readings), days, strict=True)
    seen = {name: spark.createDataFrame([row for row, day in zip(rows, dated, strict=True) if day <= last_day], schema).coalesce(1) for name, schema, rows, dated in tables}
    links = {name: spark.createDataFrame([], f"{key} string, store_id string, mapping_method string, mapping_created_time timestamp") for name, key in LINKS.items()}
    return {**seen, **links}


def pairs(published, name, key):
    return {row[key]: (row["store_id"], row["mapping_created_time"]) for row in published.read(name).collect()}


@pytest.fixture(scope="module")
def two_days(spark):
    """The lake after the first day, after a bad second one, and after the second one again."""
    root, states = new_workspace(spark, "lake"), []
    for day, occupancy, run_time in ((2, "0.5", DAYS[0]), (4, "-1", DAYS[1]), (4, "0.5", DAYS[1])):
        published = PublishedTables(spark, root)
        log = DailyRun(spark, feeds(spark, day, occupancy), published, run_time).run()
        states.append((log, PublishedTables(spark, root)))
    return states


def test_both_days_are_published_and_the_bad_one_is_not(two_days):
    (first, after_first), (bad, after_bad), (second, after_second) = two_days
    require_published(first)
    require_published(second)
    with pytest.raises(RefreshError, match=r"traffic_ranges \(1\)"):
        require_published(bad)
    assert after_bad.tables == after_first.tables != after_second.tables


def test_old_pairs_never_move(two_days):
    (_, first), _, (_, second) = two_days
    for name, key in (("review_store_map", "store_address"), ("store_road_segment_map", "road_segment_id")):
        before, after = pairs(first, name, key), pairs(second, name, key)
        assert before.items() < after.items() and len(after) == len(before) + 1
    assert pairs(second, "review_store_map", "store_address") == {"9 Elm": ("1", DAYS[0]), "1 Ash": ("2", DAYS[1])}
    assert pairs(second, "store_road_segment_map", "road_segment_id") == {"RS10": ("1", DAYS[0]), "RS2": ("2", DAYS[0]), "RS1": ("1", DAYS[1])}


def test_the_store_history_goes_on(two_days):
    versions = [(r["store_id"], r["store_name"], r["valid_from"], r["is_current"]) for r in two_days[2][1].read("dim_store").collect()]
    assert sorted(versions) == [
        ("1", "Shop 9 Elm", dt.datetime(2024, 1, 1), True), ("10", "Store 10", dt.datetime(2024, 1, 2), True),
        ("2", "Shop 1 Ash", DAYS[1], True), ("2", "Store 2", dt.datetime(2024, 1, 1), False), ("3", "Store 3", dt.datetime(2024, 1, 4), True),
    ]


def test_files_and_positions_land_once(two_days):
    after = two_days[2][1]
    assert after.read("orders_stream_raw").count() == 5 and after.read("reviews_raw").count() == 4 and after.read("traffic_raw").count() == 4
    assert after.read("reviews_rejected").isEmpty()


def test_measures_span_both_days(two_days):
    rows = {r["store_id"]: (r["versions"], r["order_count"], r["total_revenue"], r["review_count"], r["traffic_observation_count"]) for r in store_performance(two_days[2][1]).collect()}
    assert rows == {"1": (1, 2, 25.0, 3, 2), "2": (2, 1, 12.5, 1, 2), "10": (1, 1, 12.5, 0, 0), "3": (1, 1, 12.5, 0, 0)}


def test_a_feed_without_records_is_no_error(spark):
    empty = {name: rows.limit(0) if name in ("review_rows", "traffic_rows") else rows for name, rows in feeds(spark, 2).items()}
    run = DailyRun(spark, empty, PublishedTables(spark, new_workspace(spark, "lake")), DAYS[0])
    log = run.run()
    assert run.read("reviews_clean").isEmpty() and run.read("traffic_rejected").isEmpty()
    assert log[-1][1] == "audit" and "order" not in log[-1][5]


def test_the_second_day_cleans_only_its_own_records(two_days):
    (_, first), _, (_, second) = two_days
    for name in ("orders_clean", "reviews_clean", "traffic_clean"):
        (earlier,), files = first.tables[name][1], second.tables[name][1]
        assert files[0] == earlier and len(files) == 2
    assert second.read("orders_clean").count() == 5 and second.read("traffic_clean").count() == 4


def test_late_positions_land_once(spark):
    """A position before the newest stored one still lands, and copies land once."""
    messages = lambda *numbers: spark.createDataFrame([order(number, "1", 1) for number in numbers], MESSAGE)
    landed = order_bronze(messages(1, 2, 2, 3, 4, 4), stored=order_bronze(messages(1, 3)))
    assert sorted(row["kafka_offset"] for row in landed.collect()) == [2, 4]
