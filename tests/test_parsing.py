"""Text values that are easy to read wrongly; all made up for these tests."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from lakeshore.functions import parsing
from lakeshore.operators import cleanse, history
from lakeshore.plans.files import review_instant
from lakeshore.streaming.orders import keep_spaced_orders


def _column(spark, values, expression):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("v"))).collect()]


def test_truncation_never_rounds(spark):
    values = ["4.99999999999", "-4.7", ".5", "-.5", "7.", "1e2", "", None]
    assert _column(spark, values, parsing.truncated_int) == [4, -4, 0, 0, 7, None, None, None]


def test_instants_need_date_time_and_offset(spark):
    values = ["2023-01-01T02:00:00+00:00", "2023-01-01", "2023-01-01T02:00:00", "T10:30", "now", None]
    found = _column(spark, values, parsing.iso_instant)
    assert found[0] is not None and found[1:] == [None] * 5


def test_only_whole_json_is_valid(spark):
    payloads = ['{"order_id":"a"}', ' {"order_id":"a"}\n', "", " ", '{"order_id":"a"} x', '{"order_id"', None]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, raw_payload string")
    valid = [r["is_valid_json"] for r in cleanse.shred_orders(rows).orderBy("i").collect()]
    assert valid == [True, True, False, False, False, False, False]


def test_absurd_review_ages_are_null(spark):
    landed = F.lit("2024-01-01").cast("timestamp")
    found = _column(spark, ["999999999 years ago", "2 days ago"], lambda v: review_instant(v, landed))
    assert found[0] is None and found[1] is not None


def test_open_end_is_the_same_in_every_python_time_zone(spark):
    assert spark.range(1).select(history.open_end().cast("string")).first()[0] == "9999-12-31 00:00:00"


class _State:
    """Stands in for the state of one order id."""

    hasTimedOut = False

    def __init__(self):
        self.value = None

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def update(self, value):
        self.value = value

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, value):
        assert value > 0


def test_orders_are_dropped_only_within_48_hours():
    start = dt.datetime(2023, 1, 1)
    hours = [0, 1, 47, 120, 121]
    rows = pd.DataFrame({"order_id": "a", "event_time": [start + dt.timedelta(hours=h) for h in hours], "kafka_partition": 0, "kafka_offset": range(5)})
    whole = pd.concat(keep_spaced_orders(("a",), iter([rows]), _State()))
    state = _State()
    split = pd.concat([out for i in range(5) for out in keep_spaced_orders(("a",), iter([rows[i : i + 1]]), state)])
    assert whole["kafka_offset"].tolist() == split["kafka_offset"].tolist() == [0, 3]
