"""Predicting which stores will underperform next month from their scorecard measures.

The scorecard measures (orders, revenue, delays, customer and review
ratings, traffic anomalies) are taken per store and calendar month.  A store
underperforms in a month when its revenue falls in the bottom quarter of the
stores open that month; a store is open from the month of its first activity
on, so a month without orders counts as zero revenue.  A logistic regression
(Spark ML, fitted by distributed L-BFGS) learns from the measures of one
month whether the store underperforms in the next, and the latest month of
every current store is then scored.

Every step after the fact aggregation works on one row per store and month,
so the model's input grows with the number of stores, not with the events;
a hot store is one row per month like any other.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeshore.functions.numeric import exact_decimal, joined, parts, round_half_up, safe_rate
from lakeshore.operators.joins import join_small

# Share of the stores open in a month that count as underperforming.
UNDERPERFORMING_SHARE = 0.25
# Accuracy of the monthly revenue quantile (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 100_000
# Probability from which a store is predicted to underperform.
DECISION_THRESHOLD = 0.5

COUNT_MEASURES = [
    "order_count", "delayed_order_count", "review_count", "negative_review_count",
    "traffic_observation_count", "traffic_anomaly_count",
]
AVERAGE_MEASURES = [
    "average_order_value", "average_delivery_delay", "average_customer_rating",
    "average_review_rating", "average_jam_density",
]
RATE_MEASURES = ["delayed_order_rate", "negative_review_rate", "traffic_anomaly_rate"]
MEASURES = COUNT_MEASURES + ["total_revenue"] + AVERAGE_MEASURES + RATE_MEASURES

# Ratings at or below this count as negative reviews, as in the scorecard.
NEGATIVE_RATING = 2


def _month(date_key: str) -> F.Column:
    """First day of the month of an integer ``yyyyMMdd`` date key."""
    return F.trunc(F.to_date(F.col(date_key).cast("string"), "yyyyMMdd"), "month")


def monthly_measures(fact_orders: DataFrame, reviews: DataFrame, traffic: DataFrame) -> DataFrame:
    """The scorecard measures per ``(store_id, month)`` with any activity.

    ``reviews`` and ``traffic`` are the store-linked review and traffic facts
    (rows without a store are ignored).  Each feed is aggregated on its own
    (partial aggregation map-side), and the three small results are merged
    with one union and one more aggregation instead of two outer joins.
    """
    revenue, large_revenue = parts("order_value")
    orders = fact_orders.filter(F.col("store_id").isNotNull()).groupBy("store_id", _month("date_key").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("is_delayed_delivery")).alias("delayed_order_count"),
        F.sum(revenue).alias("_revenue"), F.sum(large_revenue).alias("_large_revenue"),
        F.sum(exact_decimal("delivery_delay")).alias("_delay_sum"),
        F.count("delivery_delay").alias("_delay_n"),
        F.sum(F.col("customer_rating").cast("decimal(20,0)")).alias("_rating_sum"),
        F.count("customer_rating").alias("_rating_n"),
    )
    review_rows = reviews.filter(F.col("store_id").isNotNull()).groupBy("store_id", _month("date_key").alias("month")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("rating") <= NEGATIVE_RATING).alias("negative_review_count"),
        F.sum(F.col("rating").cast("decimal(20,0)")).alias("_review_sum"),
        F.count("rating").alias("_review_n"),
    )
    traffic_rows = traffic.filter(F.col("store_id").isNotNull()).groupBy("store_id", _month("date_key").alias("month")).agg(
        F.count(F.lit(1)).alias("traffic_observation_count"),
        F.count_if(F.col("anomaly_label") == 1).alias("traffic_anomaly_count"),
        F.sum(exact_decimal("jam_density_index")).alias("_jam_sum"),
        F.count("jam_density_index").alias("_jam_n"),
    )
    feeds = [orders, review_rows, traffic_rows]
    types = {c: t for part in feeds for c, t in part.dtypes if c not in ("store_id", "month")}
    union = None
    for part in feeds:
        filled = part.select("store_id", "month", *[
            (F.col(c) if c in part.columns else F.lit(None).cast(t)).alias(c) for c, t in types.items()
        ])
        union = filled if union is None else union.unionByName(filled)
    merged = union.groupBy("store_id", "month").agg(*[F.max(c).alias(c) for c in types])
    return _finish_measures(merged.fillna(0, subset=COUNT_MEASURES))


def _finish_measures(merged: DataFrame) -> DataFrame:
    def mean(total: str, n: str, places: int) -> F.Column:
        return F.when(F.col(n) > 0, round_half_up(F.col(total) / F.col(n), places))

    total_revenue = joined(F.coalesce(F.col("_revenue"), F.lit(0).cast("decimal(38,12)")), "_large_revenue", 2)
    return merged.select(
        "store_id", "month", *COUNT_MEASURES,
        total_revenue.alias("total_revenue"),
        F.when(F.col("_large_revenue").isNull(), mean("_revenue", "order_count", 2)).otherwise(total_revenue / F.col("order_count")).alias("average_order_value"),
        mean("_delay_sum", "_delay_n", 2).alias("average_delivery_delay"),
        mean("_rating_sum", "_rating_n", 2).alias("average_customer_rating"),
        mean("_review_sum", "_review_n", 2).alias("average_review_rating"),
        mean("_jam_sum", "_jam_n", 4).alias("average_jam_density"),
        safe_rate("delayed_order_count", "order_count").alias("delayed_order_rate"),
        safe_rate("negative_review_count", "review_count").alias("negative_review_rate"),
        safe_rate("traffic_anomaly_count", "traffic_observation_count").alias("traffic_anomaly_rate"),
    )


def complete_months(measures: DataFrame, last_month) -> DataFrame:
    """One row per store and month, from its first active month to ``last_month``.

    Months without activity get zero counts and revenue and NULL averages.
    The months of each store are generated from its own first month (no
    cross join), then the measured months are joined back on their key.
    """
    first = measures.groupBy("store_id").agg(F.min("month").alias("_first"))
    months = first.select(
        "store_id",
        F.explode(F.sequence("_first", F.lit(last_month).cast("date"), F.expr("interval 1 month"))).alias("month"),
    )
    grid = months.join(measures, ["store_id", "month"], "left")
    return grid.fillna(0, subset=COUNT_MEASURES + ["total_revenue"])


def label_next_month(grid: DataFrame, share: float = UNDERPERFORMING_SHARE) -> DataFrame:
    """Add ``underperforming`` (this month) and ``label`` (the next month, as 0/1).

    A store underperforms when its revenue is at or below the ``share``
    quantile of the revenues of all stores in the grid that month.  The
    quantile is a bounded-memory sketch per month; the per-month thresholds
    are one row per month and are joined back through a size-checked
    broadcast.  ``label`` is NULL in a store's last month.
    """
    cut = grid.groupBy("month").agg(
        F.percentile_approx("total_revenue", share, QUANTILE_ACCURACY).alias("_revenue_cut")
    )
    flagged = join_small(grid, cut, "month").withColumn(
        "underperforming", F.col("total_revenue") <= F.col("_revenue_cut")
    ).drop("_revenue_cut")
    ahead = Window.partitionBy("store_id").orderBy("month")
    following = F.lead("underperforming").over(ahead)
    next_month = F.lead("month").over(ahead)
    in_sequence = next_month == F.add_months("month", 1)
    return flagged.withColumn("label", F.when(in_sequence, following.cast("double")))


def _features(rows: DataFrame) -> DataFrame:
    """Model inputs: counts and revenue on a log scale, averages and rates as they are."""
    logged = [F.log1p(F.col(c).cast("double")).alias(f"_log_{c}") for c in COUNT_MEASURES + ["total_revenue"]]
    plain = [F.col(c).cast("double").alias(f"_x_{c}") for c in AVERAGE_MEASURES + RATE_MEASURES]
    return rows.select("*", *logged, *plain)


def _input_columns() -> tuple[list[str], list[str]]:
    logged = [f"_log_{c}" for c in COUNT_MEASURES + ["total_revenue"]]
    plain = [f"_x_{c}" for c in AVERAGE_MEASURES + RATE_MEASURES]
    return logged, plain


def fit_underperformance_model(labelled: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the model on rows with a ``label``.

    Missing averages and rates (no reviews, no readings) are replaced by the
    mean of the training rows; inputs are standardised inside the regression.
    """
    logged, plain = _input_columns()
    imputed = [f"{c}_filled" for c in plain]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=plain, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=logged + imputed, outputCol="_features", handleInvalid="keep"),
        LogisticRegression(
            featuresCol="_features", labelCol="label", probabilityCol="_probability",
            rawPredictionCol="_raw", predictionCol="_prediction", regParam=reg_param, maxIter=100,
        ),
    ])
    training = _features(labelled.filter(F.col("label").isNotNull()))
    return pipeline.fit(training)


def score(model: PipelineModel, rows: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """``rows`` with ``underperform_probability`` and ``predicted_underperforming``.

    The fitted imputation values, coefficients and intercept (one number
    per input) are written into a plain column expression, so scoring runs
    inside whole-stage code generation with no model object in the tasks.
    """
    imputer, _, regression = model.stages
    logged, plain = _input_columns()
    fills = imputer.surrogateDF.first().asDict()
    inputs = [F.col(c) for c in logged] + [F.coalesce(F.col(c), F.lit(float(fills[c]))) for c in plain]
    margin = F.lit(float(regression.intercept))
    for weight, value in zip(regression.coefficients.toArray(), inputs):
        margin = margin + F.lit(float(weight)) * value
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return _features(rows).withColumn("underperform_probability", F.round(probability, 6)).withColumn(
        "predicted_underperforming", F.col("underperform_probability") >= threshold
    ).drop(*logged, *plain)
