"""Column-level helpers built only from Spark built-in functions."""

from lakeshore.functions.parsing import (
    digits_only_long,
    first_rating_digit,
    iso_instant,
    is_plain_decimal,
    plain_double,
    truncated_int,
    utc_timestamp,
    text_date,
)
from lakeshore.functions.keys import hashed_key, version_key, VERSION_TIME_FORMAT
from lakeshore.functions.numeric import exact_decimal, round_half_up, safe_rate, exact_mean
from lakeshore.functions.ordering import numeric_aware_order

__all__ = [
    "digits_only_long",
    "first_rating_digit",
    "iso_instant",
    "is_plain_decimal",
    "plain_double",
    "truncated_int",
    "utc_timestamp",
    "text_date",
    "hashed_key",
    "version_key",
    "VERSION_TIME_FORMAT",
    "exact_decimal",
    "round_half_up",
    "safe_rate",
    "exact_mean",
    "numeric_aware_order",
]
