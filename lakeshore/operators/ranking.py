"""Gap-free global ranks without funnelling every key into one task.

A plain ``row_number().over(Window.orderBy(k))`` has no partition key, so
Spark moves all rows to a single task.  Here the rows are range-partitioned
on the order and sorted inside each partition; ``monotonically_increasing_id``
then encodes (partition, position in partition) for every row.  The result
is written once so the ranges stay fixed, and the per-partition row counts,
one number per partition, give each partition's offset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.session import materialize

_ROW_ID = "_row_id"
# monotonically_increasing_id keeps the partition index above bit 33.
_POSITION_BITS = 33


@dataclass
class Ranked:
    rows: DataFrame
    total: int


def global_rank_with_total(df: DataFrame, order: list[Column], rank_column: str = "rank", partitions: int | None = None) -> Ranked:
    """Add ``rank_column`` = 1, 2, ... in ``order`` and report the row count.

    ``order`` must be a total order on the rows, or tied rows get an
    arbitrary order between them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(_ROW_ID, F.monotonically_increasing_id()),
        "rank",
    )
    part = F.shiftright(F.col(_ROW_ID), _POSITION_BITS)
    position = F.col(_ROW_ID).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    # One row per non-empty partition: bounded by the partition count.
    sizes = placed.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("rows")).collect()
    offsets, running = {}, 0
    for row in sorted(sizes, key=lambda r: r["p"]):
        offsets[row["p"]] = running
        running += row["rows"]
    if not offsets:
        return Ranked(placed.drop(_ROW_ID).withColumn(rank_column, F.lit(None).cast("bigint")), 0)
    offset = F.element_at(F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv]), part)
    ranked = placed.withColumn(rank_column, (offset + position + 1).cast("bigint")).drop(_ROW_ID)
    return Ranked(ranked, running)


def global_rank(df: DataFrame, order: list[Column], rank_column: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_column`` = 1, 2, ... in ``order`` (see :func:`global_rank_with_total`)."""
    return global_rank_with_total(df, order, rank_column, partitions).rows
