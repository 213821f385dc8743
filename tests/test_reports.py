"""Reports on small rows whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeshore.plans.facts import daily_correlation
from lakeshore.plans.files import compare_deliveries, word_lift


def test_words_count_once_per_review_and_ignore_case(spark):
    # Reviews made up for the test.
    rows = [("Cold, COLD café!", True), ("cold\nbut it's fine 5", False), ("Fine", False), ("\U0001f600 12", False)]
    found = word_lift(spark.createDataFrame(rows, "review string, negative boolean")).collect()
    assert {r["word"]: (r["reviews"], r["negative_reviews"], r["lift"]) for r in found} == {
        "cold": (2, 1, 2.0), "café": (1, 1, 4.0), "but": (1, 0, 0.0), "it": (1, 0, 0.0), "s": (1, 0, 0.0), "fine": (2, 0, 0.0),
    }


def test_lift_is_null_without_negative_reviews(spark):
    rows = spark.createDataFrame([("good", False)], "review string, negative boolean")
    assert [r["lift"] for r in word_lift(rows).collect()] == [None]
    assert word_lift(rows.limit(0)).collect() == []


def test_correlation_needs_three_days_and_change(spark):
    days = [("a", 1.0, 2.0), ("a", 2.0, 4.0), ("a", 3.0, 6.0), ("a", None, 9.0), ("b", 1.0, 2.0), ("b", 2.0, 1.0)]
    days += [("c", 0.1, float(i)) for i in range(4)]
    found = {r["store_id"]: r for r in daily_correlation(spark.createDataFrame(days, "store_id string, delay double, jam double")).collect()}
    assert {k: (r["days"], r["correlation"]) for k, r in found.items()} == {"a": (3, 1.0), "b": (2, None), "c": (4, None)}
    assert found["a"]["mean_jam"] == pytest.approx(4.0)


def test_deliveries_are_compared_record_by_record(spark):
    first, second, third = (dt.datetime(2023, 1, day) for day in (1, 2, 3))
    rows = [("f", first, "x", None)] * 3 + [("f", first, "y", "")] + [("f", second, "x", None)] * 2 + [("f", second, "y", None), ("f", third, "X", None)]
    rows.append(("g", first, "x", None))
    records = spark.createDataFrame(rows, "source_file string, delivered_time timestamp, a string, b string")
    found = compare_deliveries(records, ["a", "b"]).orderBy("delivered_time").collect()
    assert [(r["source_file"], r["unchanged"], r["only_loaded"], r["only_skipped"]) for r in found] == [("f", 2, 2, 1), ("f", 0, 4, 1)]
