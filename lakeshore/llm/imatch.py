"""Document fingerprints by I-Match over randomised lexicons.

The terms of a document that lie in a band of inverse document frequency are
sorted and hashed once per lexicon, each lexicon being a random part of the
vocabulary.  Two documents are as alike as the share of lexicons on which
their hashes agree.  Lexicons of falling density keep that share informative
for short and long texts.

Terms are known by their hash, so a range of hashes is a random lexicon, and
apart from the first, which has all terms, the lexicons share no term.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms are counted by hash, at any corpus size as one of the odd numbers below
# this; even numbers mark where lexicons begin.
ENTRIES = 1 << 19
# The band: terms in more than this share of the documents carry no identity,
# nor do terms that the corpus doesn't have.
MOST_COMMON = 0.05
# Each lexicon keeps one entry in ``2 ** k`` for these k.
DENSITIES = (0, 2, 3, 4, 4, *(5,) * 4, *(6,) * 7, *(7,) * 10, *(8,) * 12, *(9,) * 10)
# What a lexicon gives for a text without any of its terms: Spark's hash of an empty array.
EMPTY = 42
TERM_PATTERN = r"[^\p{L}\p{N}]+"


def term_entries(text: Column) -> Column:
    """The sorted distinct lexicon entries of a text's terms."""
    terms = F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), TERM_PATTERN)), "")
    return F.sort_array(F.array_distinct(F.transform(terms, lambda t: F.xxhash64(t).bitwiseAND(F.lit(ENTRIES - 1)).bitwiseOR(F.lit(1)).cast("int"))))


def common_entries(docs: DataFrame, text_column: str = "text", most_common: float = MOST_COMMON) -> list[int]:
    """Entries outside the band: in over ``most_common`` of all documents.

    There are at most (terms per document / ``most_common``) of them, however
    large the corpus.
    """
    total = docs.count()
    counts = docs.select(F.explode(term_entries(F.col(text_column))).alias("entry")).groupBy("entry").count()
    return sorted(row[0] for row in counts.where(F.col("count") > max(1.0, most_common * total)).select("entry").collect())


def lexicon_hashes(text: Column, common: list[int]) -> Column:
    """One hash per lexicon of the text's terms in it; ``EMPTY`` where it has none.

    Equal texts have equal hashes.  NULL counts as an empty text.  The first
    lexicon has all terms; each other one has those between two marks.
    """
    band = F.array_except(term_entries(text), F.array(*[F.lit(entry) for entry in common]).cast("array<int>"))
    marks = [0, *accumulate(ENTRIES >> density for density in DENSITIES[1:])]

    def hashes(marked: Column) -> Column:
        is_mark = F.transform(marked, lambda entry, at: F.when(entry.bitwiseAND(F.lit(1)) == 0, at + 1))
        return F.flatten(F.transform(F.array(F.array_compact(is_mark)), lambda places: between(marked, places)))

    def between(marked: Column, places: Column) -> Column:
        terms = F.filter(marked, lambda entry: entry.bitwiseAND(F.lit(1)) == 1)
        firsts, lasts = (F.slice(places, start, len(marks) - 1) for start in (1, 2))
        return F.concat(F.array(F.hash(terms)), F.zip_with(firsts, lasts, lambda first, last: F.hash(F.slice(marked, first + 1, last - first - 1))))

    # The array of one element makes Spark compute the sorted entries once.
    return F.flatten(F.transform(F.array(F.sort_array(F.concat(band, F.array(*[F.lit(mark) for mark in marks])))), hashes))


def fingerprint(hashes: Column) -> Column:
    """The lexicon hashes as text, eight hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))


def likeness(left: Column, right: Column) -> Column:
    """The share of lexicons with equal hashes, of those where either has terms.

    Equal hashes throughout are wholly alike, also when all are empty.
    """
    same = F.size(F.filter(F.zip_with(left, right, lambda a, b: (a == b) & (a != EMPTY)), lambda equal: equal))
    used = F.size(F.filter(F.zip_with(left, right, lambda a, b: (a != EMPTY) | (b != EMPTY)), lambda either: either))
    return F.when(left == right, F.lit(1.0)).otherwise(same.cast("double") / used)
