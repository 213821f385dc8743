"""Stable hashed surrogate keys.

Keys are lower-case hex SHA-256 digests of text, so equal inputs give equal
keys in every run and on every engine that implements SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between key parts, and the text layout of validity instants.
KEY_SEPARATOR = "|"
VERSION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def hashed_key(*parts: Column | str) -> Column:
    """SHA-256 of the parts as text joined by '|', a NULL part hashed as ''.

    A single part is hashed as it is, with no separator.  The separator is
    not escaped, so keys stay compatible with keys made earlier.
    """
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("")) for p in parts]
    text = cols[0] if len(cols) == 1 else F.concat_ws(KEY_SEPARATOR, *cols)
    return F.sha2(text, 256)


def version_key(store_id: Column | str, valid_from: Column | str) -> Column:
    """Key of one version of a store: SHA-256 of ``id|yyyy-MM-dd HH:mm:ss``.

    NULL parts are skipped rather than hashed as empty text.
    """
    sid = F.col(store_id) if isinstance(store_id, str) else store_id
    start = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return F.sha2(F.concat_ws(KEY_SEPARATOR, sid, F.date_format(start, VERSION_TIME_FORMAT)), 256)
