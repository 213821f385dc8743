"""The scorecard and the store history checked by brute force over the layers they summarise."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeshore.plans import facts
from lakeshore.plans.lake import Lake


def _round(value, places: int):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    step = Decimal(1).scaleb(-places)
    return float(Decimal(repr(value) if isinstance(value, float) else str(value)).quantize(step, ROUND_HALF_UP))


def _mean(values: pd.Series, places: int):
    values = values.dropna()
    if values.empty:
        return None
    total = sum(Decimal(repr(float(v))) for v in values)
    return float((total / len(values)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


@pytest.fixture(scope="module")
def odd_lake(spark, odd_folder):
    return Lake(spark, odd_folder)


def test_scorecard_order_measures_match_the_order_fact(odd_lake):
    card = odd_lake.scorecard.toPandas().set_index("store_id")
    facts = odd_lake.fact_orders.select(
        "store_id", "customer_id", "order_value", "delivery_delay", "customer_rating", "is_delayed_delivery",
        "is_late_arriving",
    ).toPandas()
    current = odd_lake.store_history.filter("is_current").select("store_id").toPandas()
    assert card.index.is_unique
    assert set(card.index) == set(current.store_id)
    for store, row in card.iterrows():
        mine = facts[facts.store_id == store]
        assert row.order_count == len(mine), store
        assert row.unique_customers == mine.customer_id.dropna().nunique(), store
        assert row.delayed_order_count == int(mine.is_delayed_delivery.fillna(False).sum()), store
        assert row.late_arriving_order_count == int(mine.is_late_arriving.fillna(False).sum()), store
        if len(mine):
            revenue = sum(Decimal(repr(float(v))) for v in mine.order_value.dropna())
            assert row.total_revenue == float(revenue.quantize(Decimal("0.01"), ROUND_HALF_UP)), store
            assert row.average_order_value == _mean(mine.order_value, 2), store
            assert row.average_delivery_delay == _mean(mine.delivery_delay, 2), store
            expected_rate = _round(Decimal(int(mine.is_delayed_delivery.fillna(False).sum())) / len(mine), 4)
            assert row.delayed_order_rate == expected_rate, store
        else:
            assert row.delayed_order_rate is None or math.isnan(row.delayed_order_rate)


def test_scorecard_review_and_traffic_counts_match_the_enriched_feeds(odd_lake):
    card = odd_lake.scorecard.toPandas().set_index("store_id")
    reviews = odd_lake.reviews_enriched.select("store_id", "rating").toPandas()
    traffic = odd_lake.traffic_enriched.select("store_id", "anomaly_label").toPandas()
    for store, row in card.iterrows():
        r = reviews[reviews.store_id == store]
        t = traffic[traffic.store_id == store]
        assert row.review_count == len(r), store
        assert row.negative_review_count == int((r.rating.dropna() <= 2).sum()), store
        assert row.traffic_observation_count == len(t), store
        assert row.traffic_anomaly_count == int((t.anomaly_label == 1).sum()), store


def test_store_history_has_one_current_version_and_no_overlaps(odd_lake):
    rows = odd_lake.store_history.select("store_id", "store_key", "valid_from", "valid_to", "is_current").collect()
    assert len({r["store_key"] for r in rows}) == len(rows)
    by_store: dict[str, list] = {}
    for r in rows:
        by_store.setdefault(r["store_id"], []).append(r)
    for store, versions in by_store.items():
        assert sum(1 for v in versions if v["is_current"]) == 1, store
        ordered = sorted(versions, key=lambda v: v["valid_from"])
        for earlier, later in zip(ordered, ordered[1:]):
            assert earlier["valid_to"] is not None and earlier["valid_to"] <= later["valid_from"], store


def test_weekday_profile_matches_the_facts(spark, odd_folder, odd_lake):
    import datetime as dt

    from lakeshore.plans import facts as fact_jobs

    got = {r["day_of_week"]: r for r in fact_jobs.weekday_activity_profile(spark, odd_folder).collect()}
    assert sorted(got) == list(range(1, 8))

    def weekday(key: int) -> int:
        day = dt.date(key // 10000, key // 100 % 100, key % 100)
        return (day.isoweekday() % 7) + 1  # Sunday is 1

    orders = odd_lake.fact_orders.select("date_key", "order_value").collect()
    reviews = odd_lake.fact_reviews.select("date_key").collect()
    traffic = odd_lake.fact_traffic.select("date_key", "anomaly_label").collect()
    for day in range(1, 8):
        mine = [r for r in orders if r["date_key"] is not None and weekday(r["date_key"]) == day]
        revenue = sum(Decimal(repr(float(r["order_value"]))) for r in mine if r["order_value"] is not None)
        assert got[day]["orders"] == len(mine)
        if mine:
            assert got[day]["revenue"] == float(revenue.quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert got[day]["reviews"] == sum(1 for r in reviews if r["date_key"] is not None and weekday(r["date_key"]) == day)
        readings = [r for r in traffic if r["date_key"] is not None and weekday(r["date_key"]) == day]
        assert got[day]["observations"] == len(readings)
        assert got[day]["anomalies"] == sum(1 for r in readings if r["anomaly_label"] == 1)


def test_order_measures_need_only_orders(spark, tiny_folder, tmp_path):
    spark.read.parquet(f"{tiny_folder}/order_messages.parquet").write.parquet(f"{tmp_path}/order_messages.parquet")
    measures = facts.order_metrics(spark, str(tmp_path)).select("store_id", "order_count", "delayed_order_count", "late_arriving_order_count")
    by_store = Lake(spark, tiny_folder).fact_orders.groupBy("store_id").agg(
        F.count("*"), F.count_if("is_delayed_delivery"), F.count_if("is_late_arriving")
    )
    assert sorted(map(tuple, measures.collect())) == sorted(map(tuple, by_store.collect()))
