"""The job that flags the stores likely to underperform next month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import prediction
from lakeshore.plans.lake import Lake
from lakeshore.session import materialize

PREDICTION_COLUMNS = [
    "store_id", "store_key", "store_name", "feature_month", "order_count", "total_revenue",
    "delayed_order_rate", "average_customer_rating", "average_review_rating", "negative_review_rate",
    "traffic_anomaly_rate", "underperforming_this_month", "underperform_probability", "predicted_underperforming",
]


def underperforming_store_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Every current store with its latest monthly measures and its predicted risk.

    The model is fitted on all earlier store-months whose next month is
    known, then applied to each current store's latest month; a current
    store without any activity is scored on zero counts.
    """
    lake = Lake(spark, folder)
    measures = materialize(
        prediction.monthly_measures(lake.fact_orders, lake.fact_reviews, lake.fact_traffic), "store-months"
    )
    last_month = measures.agg(F.max("month")).first()[0]
    if last_month is None:
        raise ValueError("no store activity to learn from")
    grid = prediction.complete_months(measures, last_month)
    labelled = materialize(prediction.label_next_month(grid), "store-month-labels")
    model = prediction.fit_underperformance_model(labelled)
    latest = labelled.filter(F.col("month") == F.lit(last_month)).drop("label")
    current = lake.store_history.filter(F.col("is_current")).select("store_id", "store_key", "store_name")
    rows = current.join(latest, "store_id", "left").fillna(0, subset=prediction.COUNT_MEASURES + ["total_revenue"])
    rows = rows.withColumn("month", F.coalesce("month", F.lit(last_month).cast("date")))
    scored = prediction.score(model, rows)
    return scored.select(
        *[c for c in PREDICTION_COLUMNS if c not in ("feature_month", "underperforming_this_month")
          and c in scored.columns],
        F.col("month").alias("feature_month"),
        F.coalesce("underperforming", F.lit(True)).alias("underperforming_this_month"),
    ).select(*PREDICTION_COLUMNS)
