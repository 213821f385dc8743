"""Numeric-aware ordering of identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def numeric_aware_order(c: Column | str) -> list[Column]:
    """Sort expressions: whole-number ids by value first, then the rest.

    Ids that read as a 64-bit whole number sort by value, with ties such as
    '02' and '2' broken by string order; the other ids follow in binary
    string order.  So '02' < '2' < '10' < 'A'.
    """
    c = F.col(c) if isinstance(c, str) else c
    as_number = c.try_cast("bigint")
    return [as_number.isNull().asc(), as_number.asc(), c.asc()]
