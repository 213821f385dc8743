"""Join helpers that keep a broadcast behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import materialize

# Largest number of rows of a side that may be copied to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def sized(small: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, written: bool = False) -> tuple[DataFrame, bool]:
    """Materialise ``small`` and report whether it fits the broadcast limit.

    The rows are written once to the checkpoint folder, so counting them
    does not run their lineage a second time.  ``written`` says the frame is
    already a scan of a written table and needs no second copy.
    """
    fixed = small if written else materialize(small, "small-side")
    return fixed, fixed.limit(row_limit + 1).count() <= row_limit


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", row_limit: int = BROADCAST_ROW_LIMIT, written: bool = False) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    Within ``row_limit`` rows the small side is broadcast, so the big side is
    not shuffled and a hot key costs nothing; beyond it the join is left to a
    shuffle join, where adaptive execution splits skewed partitions.
    """
    fixed, fits = sized(small, row_limit, written)
    return big.join(F.broadcast(fixed) if fits else fixed, on, how)
