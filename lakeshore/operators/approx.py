"""Bounded-memory estimates per group.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) aggregate partially on every task and merge, so a group holding
a large share of the rows never has its values gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Groups whose estimate is at most this size are counted exactly; the
# sketch's error cannot lift a group of 100 distinct values anywhere near it.
EXACT_DISTINCT_LIMIT = 1000
# Quantile summaries keep the rank error below 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def distinct_per_group(df: DataFrame, group: str, value: str, count_name: str, estimate_name: str) -> DataFrame:
    """Row count and distinct non-NULL ``value`` per ``group``.

    Large groups get the sketch estimate; groups whose estimate is small are
    recounted exactly, on their own rows only.
    """
    est = df.groupBy(group).agg(
        F.count(F.lit(1)).alias(count_name),
        F.approx_count_distinct(value, DISTINCT_RSD).alias("_estimate"),
    )
    small = est.filter(F.col("_estimate") <= EXACT_DISTINCT_LIMIT).select(group)
    exact = (
        df.join(small, group, "left_semi")
        .groupBy(group)
        .agg(F.count_distinct(value).alias("_exact"))
    )
    return est.join(exact, group, "left").select(
        group, count_name, F.coalesce("_exact", "_estimate").cast("bigint").alias(estimate_name)
    )


def quantiles_per_group(df: DataFrame, group: str, value: str, probabilities: dict[str, float], count_name: str) -> DataFrame:
    """Approximate quantiles of ``value`` per group; each result is a value of the group."""
    names = list(probabilities)
    q = F.percentile_approx(value, [probabilities[n] for n in names], QUANTILE_ACCURACY)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return agg.select(group, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
