"""Lenient text parsing.

Every raw field lands as text.  A value that does not parse becomes NULL
instead of failing the job, so each parser is built on a ``try_*`` form and
works the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction.
# Exponents ('1e2'), words ('n/a') and empty text do not qualify.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Layout of the road-traffic timestamps.
TRAFFIC_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Review ratings are the first digit 1-5 found anywhere in the text.
RATING_DIGIT_PATTERN = "[1-5]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: Column | str) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL_PATTERN)


def plain_double(c: Column | str) -> Column:
    """Plain decimal text as double, else NULL."""
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast("double"))


def truncated_int(c: Column | str, target: str = "int") -> Column:
    """Plain decimal text truncated toward zero ('4.7' -> 4), else NULL.

    Only the digits before the point are read, so no rounding can move a value
    across an integer boundary.
    """
    c = _col(c)
    whole = F.regexp_extract(c, r"^([+-]?[0-9]*)", 1)
    return F.when(is_plain_decimal(c), F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast(target)))


def digits_only_long(c: Column | str) -> Column:
    """Every non-digit removed ('1,240' -> 1240); empty or NULL gives NULL."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def first_rating_digit(c: Column | str, pattern: str = RATING_DIGIT_PATTERN) -> Column:
    """First character matching ``pattern`` as int ('10 stars' -> 1), else NULL."""
    found = F.regexp_extract(_col(c), pattern, 0)
    return F.when(found != "", found.try_cast("int"))


def utc_timestamp(c: Column | str, fmt: str = TRAFFIC_TIME_FORMAT) -> Column:
    """Text in a fixed layout read as a UTC timestamp, else NULL.

    The session time zone must be UTC (see :mod:`lakeshore.session`).
    """
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def iso_instant(c: Column | str) -> Column:
    """ISO-8601 instant text (``2023-01-01T02:02:12.2+00:00``) as timestamp.

    Text without a date, a time of day or an offset names no instant: NULL.
    """
    c = _col(c)
    return F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))


def text_date(c: Column | str) -> Column:
    """Date part of a date or date-time text, NULL when empty or unparseable."""
    return _col(c).try_cast("date")
