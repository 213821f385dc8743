"""Word rules shared by the text operators, on UTF-8 bytes.

Both rules lower-case only A-Z.  Bytes of non-ASCII characters never equal an
ASCII separator, so splitting bytes gives the same words as splitting text and
costs no decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))
SEPARATORS_TO_SPACE = bytes(b if b in WORD_BYTES else 0x20 for b in bytes(range(256)).lower())


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of anything but space, tab, line and page breaks."""
    return text.lower().split()


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(SEPARATORS_TO_SPACE).split()


def utf8_rows(texts: pa.Array) -> Iterator[bytes]:
    """The texts as UTF-8, one at a time; NULL gives no bytes."""
    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""
