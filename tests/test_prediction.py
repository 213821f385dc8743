"""The underperformance model: its monthly measures, its labels and its held-out accuracy.

Every input here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lakeshore.operators import prediction

ORDER_SCHEMA = "store_id string, date_key int, order_value double, delivery_delay double, customer_rating int, is_delayed_delivery boolean"
REVIEW_SCHEMA = "store_id string, date_key int, rating int"
TRAFFIC_SCHEMA = "store_id string, date_key int, anomaly_label int, jam_density_index double"


def _orders():
    return [
        ("1", 20230105, 10.5, 5.0, 4, True),
        ("1", 20230105, 10.5, 5.0, 4, True),  # repeated row: both count
        ("1", 20230131, 20.25, None, None, False),
        ("1", 20230301, 7.0, -2.0, 1, False),  # February has no orders
        ("2", 20230210, 100.0, 0.0, 5, False),
        (None, 20230210, 50.0, 1.0, 3, True),  # no store: ignored
        ("3", 20230115, 0.01, 3.0, 2, True),
    ]


def _reviews():
    return [("1", 20230220, 1), ("1", 20230221, 5), ("1", 20230222, None), ("2", 20230210, 2), (None, 20230210, 1)]


def _traffic():
    return [("2", 20230211, 1, 0.5), ("2", 20230212, 0, None), ("4", 20230401, 0, 0.25)]


def _month(key: int) -> dt.date:
    return dt.date(key // 10000, key // 100 % 100, 1)


def _brute_measures() -> pd.DataFrame:
    orders = pd.DataFrame(_orders(), columns=["store_id", "date_key", "order_value", "delivery_delay", "customer_rating", "delayed"])
    reviews = pd.DataFrame(_reviews(), columns=["store_id", "date_key", "rating"])
    traffic = pd.DataFrame(_traffic(), columns=["store_id", "date_key", "anomaly", "jam"])
    rows = {}
    for frame in (orders, reviews, traffic):
        for _, r in frame.dropna(subset=["store_id"]).iterrows():
            rows.setdefault((r["store_id"], _month(int(r["date_key"]))), None)
    out = []
    for store, month in rows:
        o = orders[(orders.store_id == store) & orders.date_key.map(lambda k: _month(k) == month)]
        v = reviews[(reviews.store_id == store) & reviews.date_key.map(lambda k: _month(k) == month)]
        t = traffic[(traffic.store_id == store) & traffic.date_key.map(lambda k: _month(k) == month)]
        ratings = v.rating.dropna()
        out.append({
            "store_id": store, "month": month, "order_count": len(o),
            "total_revenue": round(o.order_value.sum(), 2) if len(o) else 0.0,
            "average_delivery_delay": round(o.delivery_delay.dropna().mean(), 2) if o.delivery_delay.notna().any() else None,
            "review_count": len(v), "negative_review_count": int((ratings <= 2).sum()),
            "average_review_rating": round(ratings.mean(), 2) if len(ratings) else None,
            "traffic_observation_count": len(t), "traffic_anomaly_count": int((t.anomaly == 1).sum()),
            "average_jam_density": round(t.jam.dropna().mean(), 4) if t.jam.notna().any() else None,
        })
    return pd.DataFrame(out).sort_values(["store_id", "month"]).reset_index(drop=True)


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return a == pytest.approx(b)


def test_monthly_measures_match_brute_force(spark):
    got = prediction.monthly_measures(
        spark.createDataFrame(_orders(), ORDER_SCHEMA),
        spark.createDataFrame(_reviews(), REVIEW_SCHEMA),
        spark.createDataFrame(_traffic(), TRAFFIC_SCHEMA),
    ).toPandas().sort_values(["store_id", "month"]).reset_index(drop=True)
    want = _brute_measures()
    assert len(got) == len(want)
    for column in want.columns:
        for g, w in zip(got[column].tolist(), want[column].tolist()):
            assert _same(g, w), (column, g, w)


def test_complete_months_fill_gaps_without_losing_rows(spark):
    measures = prediction.monthly_measures(
        spark.createDataFrame(_orders(), ORDER_SCHEMA),
        spark.createDataFrame(_reviews(), REVIEW_SCHEMA),
        spark.createDataFrame(_traffic(), TRAFFIC_SCHEMA),
    )
    grid = prediction.complete_months(measures, dt.date(2023, 4, 1)).toPandas()
    months = grid.groupby("store_id")["month"].apply(list).to_dict()
    assert months["1"] == [dt.date(2023, m, 1) for m in (1, 2, 3, 4)]
    assert months["4"] == [dt.date(2023, 4, 1)]
    february = grid[(grid.store_id == "1") & (grid.month == dt.date(2023, 2, 1))].iloc[0]
    assert february.order_count == 0 and february.total_revenue == 0 and february.review_count == 3
    assert grid.order_count.sum() == 6


def _store_months(stores: int = 60, months: int = 14, seed: int = 7) -> list[tuple]:
    """Store-month measures where weak stores stay weak, with a few odd stores."""
    rng = random.Random(seed)
    rows = []
    for s in range(stores):
        level = rng.uniform(200, 2000)
        first = 0 if s % 10 else rng.randrange(1, months)  # some stores open late
        for m in range(first, months):
            if s == 3 and m == 5:
                continue  # a month without any activity
            revenue = round(level * rng.uniform(0.8, 1.2), 2)
            orders = max(1, int(revenue / 25))
            reviews = 0 if s % 7 == 0 else rng.randrange(0, 5)
            rows.append((
                f"S{s}", dt.date(2023 + m // 12, m % 12 + 1, 1), orders, int(orders * rng.uniform(0.1, 0.5)),
                reviews, min(reviews, rng.randrange(0, 2)), rng.randrange(0, 30), rng.randrange(0, 2), revenue,
                round(revenue / orders, 2), round(rng.uniform(-5, 20), 2), round(rng.uniform(1, 5), 2),
                None if reviews == 0 else round(rng.uniform(1, 5), 2), round(rng.uniform(0, 1), 4),
            ))
    rows.append(("HOT", dt.date(2023, 1, 1), 90_000, 10, 0, 0, 0, 0, 5_000_000.0, 55.5, None, None, None, None))
    return rows


MEASURE_SCHEMA = (
    "store_id string, month date, order_count bigint, delayed_order_count bigint, review_count bigint, "
    "negative_review_count bigint, traffic_observation_count bigint, traffic_anomaly_count bigint, "
    "total_revenue double, average_order_value double, average_delivery_delay double, "
    "average_customer_rating double, average_review_rating double, average_jam_density double"
)


def _grid(spark):
    measures = spark.createDataFrame(_store_months(), MEASURE_SCHEMA).select(
        "*",
        (F.col("delayed_order_count") / F.col("order_count")).alias("delayed_order_rate"),
        F.when(F.col("review_count") > 0, F.col("negative_review_count") / F.col("review_count")).alias("negative_review_rate"),
        F.when(F.col("traffic_observation_count") > 0, F.col("traffic_anomaly_count") / F.col("traffic_observation_count")).alias("traffic_anomaly_rate"),
    )
    return prediction.complete_months(measures, dt.date(2024, 2, 1))


def test_labels_match_brute_force(spark):
    got = prediction.label_next_month(_grid(spark)).toPandas()
    frame = got[["store_id", "month", "total_revenue"]].copy()
    cuts = {}
    for month, part in frame.groupby("month"):
        ordered = sorted(part.total_revenue)
        cuts[month] = ordered[math.ceil(prediction.UNDERPERFORMING_SHARE * len(ordered)) - 1]
    frame["flag"] = [r <= cuts[m] for r, m in zip(frame.total_revenue, frame.month)]
    flags = {(s, m): f for s, m, f in zip(frame.store_id, frame.month, frame.flag)}
    for row in got.itertuples():
        assert row.underperforming == flags[(row.store_id, row.month)]
        following = (row.month.year + (row.month.month == 12), row.month.month % 12 + 1)
        key = (row.store_id, dt.date(following[0], following[1], 1))
        if key in flags:
            assert row.label == float(flags[key])
        else:
            assert row.label is None or math.isnan(row.label)


def test_model_beats_the_majority_guess_on_held_out_months(spark):
    labelled = prediction.label_next_month(_grid(spark)).cache()
    split = dt.date(2023, 10, 1)
    model = prediction.fit_underperformance_model(labelled.filter(F.col("month") < split))
    held_out = labelled.filter((F.col("month") >= split) & F.col("label").isNotNull())
    scored = prediction.score(model, held_out).select("label", "predicted_underperforming").toPandas()
    assert len(scored) > 100
    accuracy = (scored.predicted_underperforming == (scored.label == 1.0)).mean()
    majority = max(scored.label.mean(), 1 - scored.label.mean())
    assert accuracy >= 0.85
    assert accuracy > majority
    labelled.unpersist()


def test_expression_scores_equal_the_model_transform(spark, tmp_path):
    labelled = prediction.label_next_month(_grid(spark)).cache()
    model = prediction.fit_underperformance_model(labelled)
    rows = labelled.filter(F.col("month") >= dt.date(2023, 12, 1))
    ours = prediction.score(model, rows).select("store_id", "month", "underperform_probability")
    # A loaded model has no training summary, which would hold the session and can't be sent to tasks.
    model.save(str(tmp_path / "model"))
    spark_ml = type(model).load(str(tmp_path / "model")).transform(prediction._features(rows)).select(
        "store_id", "month", vector_to_array("_probability")[1].alias("p")
    )
    joined = ours.join(spark_ml, ["store_id", "month"]).toPandas()
    assert len(joined) == rows.count()
    assert (joined.underperform_probability - joined.p).abs().max() < 1e-5
    labelled.unpersist()
