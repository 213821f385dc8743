"""Exact decimal arithmetic for reported measures.

Doubles round badly at halfway points (``round(1.005, 2)``), so measures are
summed and divided as decimals and rounded half away from zero before they
are turned back into doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working precision for sums of money and measures.
DECIMAL_TYPE = "decimal(38,12)"
LARGE = 1e15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_decimal(c: Column | str) -> Column:
    """A double as the decimal of its shortest text form (20.61 stays 20.61)."""
    return _col(c).cast(DECIMAL_TYPE)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(_col(c), places).cast("double")


def parts(c: Column | str) -> tuple[Column, Column]:
    """A value as a decimal or, from ``LARGE`` on, as a double; the other part is NULL.

    Doubles that large have no decimal places, and a sum of them as decimals
    would overflow.
    """
    value = _col(c)
    return F.when(F.abs(value) < LARGE, exact_decimal(value)), F.when(F.abs(value) >= LARGE, value.cast("double"))


def joined(exact: Column | str, large: Column | str, places: int) -> Column:
    """The rounded total of both parts of a sum; exact if it has no large part."""
    rounded = round_half_up(exact, places)
    return F.when(_col(large).isNull(), rounded).otherwise(F.coalesce(rounded, F.lit(0.0)) + _col(large))


def exact_sum(c: Column | str, places: int) -> Column:
    """Rounded sum of non-NULL values of any size; NULL when none."""
    exact, large = parts(c)
    return joined(F.sum(exact), F.sum(large), places)


def exact_mean(c: Column | str, places: int) -> Column:
    """Rounded mean of non-NULL values of any size; NULL when none."""
    exact, large = parts(c)
    count = F.count(_col(c))
    whole = (F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(large)) / count
    return F.when(F.sum(large).isNull(), round_half_up(F.sum(exact) / count, places)).otherwise(whole)


def safe_rate(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """``round(n / d, places)`` when ``d > 0``, otherwise NULL."""
    n = _col(numerator).cast("decimal(20,0)")
    d = _col(denominator).cast("decimal(20,0)")
    return F.when(d > 0, F.round(n / d, places).cast("double"))
