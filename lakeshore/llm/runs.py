"""Runs: passages in which the same words repeat one after another.

A run is a stretch of words with a smallest period that occurs at least
``LEAST_REPEATS`` times in it.  Periods are searched at doubling scales.  For
periods from ``size`` to twice that, every run holds two neighbouring blocks of
``size`` words that occur again one period later.  The sum of squared
differences between a block and each place of the window behind it is zero
just where the block occurs; number-theoretic transforms give it exactly.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lakeshore.llm.words import utf8_rows

LEAST_REPEATS = 4
LEAST_WORDS = 6
# Below this block size, comparing words directly is cheaper than a transform.
TRANSFORMED_BLOCK = 16
# Primes with long power-of-two transforms, and a primitive root of each.
PRIMES = [(2013265921, 31), (469762049, 3), (998244353, 3), (167772161, 3)]
# Words searched together, and numbers transformed together, to bound memory.
BATCH_WORDS = 1 << 19

RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
FOUND = pa.struct({"n_words": pa.int64(), "found": pa.list_(RUN), "strongest": RUN, "kept": pa.string()})


@cache
def twiddles(prime: int, root: int, half: int) -> np.ndarray:
    """Powers 0 to ``half - 1`` of a root of unity of order ``2 * half``."""
    unit, powers = pow(root, (prime - 1) // (2 * half), prime), np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate((powers, powers * np.uint64(pow(unit, len(powers), prime)) % np.uint64(prime)))
    return powers


def reduced(values: np.ndarray, p: np.uint64) -> np.ndarray:
    """Values modulo ``p``; dividing by one number is faster than taking remainders."""
    return values - values // p * p


def cyclic_products(left: np.ndarray, right: np.ndarray, prime: int, root: int) -> np.ndarray:
    """Cyclic convolution of the rows of two arrays, modulo ``prime``."""
    width, p = left.shape[1], np.uint64(prime)
    both = reduced(np.stack((left, right)), p)
    half = width // 2
    while half:
        pairs = both.reshape(-1, 2, half)
        low, high = pairs[:, 0].copy(), pairs[:, 1].copy()
        total = low + high
        # Unsigned numbers wrap, so the smaller of both is the reduced sum.
        pairs[:, 0], pairs[:, 1] = np.minimum(total, total - p), reduced((low + p - high) * twiddles(prime, root, half), p)
        half //= 2
    product, half, inverse = reduced(both[0] * both[1], p), 1, pow(root, -1, prime)
    while half < width:
        pairs = product.reshape(-1, 2, half)
        low, high = pairs[:, 0].copy(), reduced(pairs[:, 1] * twiddles(prime, inverse, half), p)
        total, rest = low + high, low - high
        pairs[:, 0], pairs[:, 1] = np.minimum(total, total - p), np.minimum(rest, rest + p)
        half *= 2
    return reduced(product * np.uint64(pow(width, -1, prime)), p)


def block_occurrences(codes: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and distances, from ``size`` to twice that, at which they occur again.

    ``codes`` must go on for three blocks behind the last one.  As many primes
    are used as the largest possible sum needs, so a zero is never by chance.
    """
    squares = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * codes, dtype=np.uint64)))
    largest, primes, product = size * int(codes.max()) ** 2, [], 1
    for prime, root in PRIMES:
        if product <= largest:
            primes.append((prime, root))
            product *= prime
    found = []
    rows = max(1, BATCH_WORDS // (2 * size))
    for at in range(0, len(blocks), rows):
        starts = blocks[at : at + rows] * size
        block = np.zeros((len(starts), 2 * size), np.uint64)
        block[:, :size] = codes[starts[:, None] + np.arange(size - 1, -1, -1)]
        window = codes[starts[:, None] + np.arange(size, 3 * size)]
        places = starts[:, None] + np.arange(size, 2 * size)
        sums = squares[places + size] - squares[places] + (squares[starts + size] - squares[starts])[:, None]
        same = np.ones((len(starts), size), bool)
        for prime, root in primes:
            overlap = cyclic_products(block, window, prime, root)[:, size - 1 : 2 * size - 1]
            same &= sums % np.uint64(prime) == np.uint64(2) * overlap % np.uint64(prime)
        row, shift = np.nonzero(same)
        found.append((blocks[at + row], shift + size))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def matching_words(codes: np.ndarray, at: np.ndarray, periods: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from ``at`` on, going by ``step``, equal those one period later, up to ``most``."""
    count = np.zeros(len(at), np.int64)
    rows = max(1, BATCH_WORDS // most)
    for first in range(0, len(at), rows):
        places = at[first : first + rows, None] + step * np.arange(most)
        inside = (places >= 0) & (places + periods[first : first + rows, None] < len(codes))
        places = np.where(inside, places, 0)
        equal = inside & (codes[places] > 0) & (codes[places] == codes[np.where(inside, places + periods[first : first + rows, None], 0)])
        count[first : first + rows] = np.where(equal.all(axis=1), most, np.argmin(equal, axis=1))
    return count


class RunList:
    """Runs found so far, to tell multiples of a period from new periods."""

    def __init__(self) -> None:
        self.runs = np.empty((0, 3), np.int64)
        self.furthest = np.empty(0, np.int64)

    def holds(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether a known run covers each stretch."""
        before = np.searchsorted(self.runs[:, 0], starts, side="right")
        return np.concatenate(([-1], self.furthest))[before] >= ends

    def add(self, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> None:
        """Adds the stretches that repeat often enough and have no smaller period."""
        new = (ends - starts >= np.maximum(LEAST_WORDS, LEAST_REPEATS * periods)) & ~self.holds(starts, ends)
        runs = np.concatenate((self.runs, np.stack((starts, ends - starts, periods), axis=1)[new]))
        self.runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        self.furthest = np.maximum.accumulate(self.runs[:, 0] + self.runs[:, 1])


def find_runs(words: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` of all runs in word numbers, by start, then period.

    Negative numbers are never part of a run; they part texts searched together.
    """
    runs = RunList()
    if len(words) < LEAST_WORDS:
        return runs.runs
    counts = np.bincount(words[words >= 0], minlength=1)
    frequent = counts >= LEAST_REPEATS
    numbers = np.where(frequent, np.cumsum(frequent), 0)
    codes = np.where(words >= 0, numbers[np.maximum(words, 0)], 0).astype(np.uint64)
    order = np.argsort(codes, kind="stable")
    gaps = np.where(np.diff(codes[order]) == 0, np.diff(order), len(words))
    nearest = np.empty(len(words), np.int64)
    nearest[order] = np.minimum(np.append(gaps, len(words)), np.insert(gaps, 0, len(words)))
    nearest[codes == 0] = len(words)

    for period in range(1, min(TRANSFORMED_BLOCK, len(words) // LEAST_REPEATS + 1)):
        starts, ends = stretches((codes[:-period] == codes[period:]) & (codes[period:] > 0))
        long = ends - starts >= (LEAST_REPEATS - 1) * period
        runs.add(starts[long], ends[long] + period, np.full(long.sum(), period))

    size = TRANSFORMED_BLOCK
    while LEAST_REPEATS * size <= len(words):
        # A word of a run has an equal one within the period.
        whole = (nearest[: len(words) // size * size] < 2 * size).reshape(-1, size).all(axis=1)
        blocks = np.flatnonzero(whole[:-1] & whole[1:])
        if len(blocks):
            padded = np.concatenate((codes, np.zeros(3 * size, np.uint64)))
            block, period = block_occurrences(padded, blocks, size)
            order = np.lexsort((block, period))
            block, period = block[order], period[order]
            # Neighbouring blocks that occur again at one distance belong together.
            first, last = stretches((np.diff(block) == 1) & (np.diff(period) == 0))
            starts, ends, periods = block[first] * size, (block[last] + 1) * size, period[first]
            new = ~runs.holds(starts, ends + periods)
            starts, ends, periods = starts[new], ends[new], periods[new]
            if len(starts):
                starts, ends = starts - matching_words(codes, starts - 1, periods, -1, size), ends + matching_words(codes, ends, periods, 1, size)
                runs.add(starts, ends + periods, periods)
        size *= 2
    return runs.runs


def judge_texts(texts: list[list[bytes]]) -> list[dict]:
    """The runs of several texts, given as words, searched together."""
    sizes = np.array([len(words) for words in texts])
    firsts = np.cumsum(sizes + 1) - sizes - 1
    joined = pa.array([word for words in texts for word in [*words, None]], pa.binary()).dictionary_encode().indices
    runs = find_runs(joined.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64))
    bounds = np.searchsorted(runs[:, 0], np.append(firsts, len(joined)))
    judged = []
    for words, first, low, high in zip(texts, firsts, bounds, bounds[1:], strict=False):
        own = [{"start": start - int(first), "length": length, "period": period} for start, length, period in runs[low:high].tolist()]
        strongest, kept = None, words
        if own:
            strongest = max(own, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]))
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, [r["start"] + r["period"] for r in own], 1)
            np.add.at(edges, [r["start"] + r["length"] for r in own], -1)
            kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        judged.append({"n_words": len(words), "found": own, "strongest": strongest, "kept": b" ".join(kept).decode()})
    return judged


def collapse_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The input rows with a struct column ``runs``.

    Words are the runs of anything but white space; their case counts.  The
    struct has the number of words, all runs as ``start, length, period``
    counted in words, the one that repeats most often (the first of equals),
    and ``kept``: the words joined by spaces, each run shortened to its first
    period.  NULL and empty texts have no words and no runs.  An input column
    named ``runs`` is replaced; all others stay.
    """

    @F.arrow_udf(from_arrow_type(FOUND))
    def judge(texts: pa.Array) -> pa.Array:
        judged, waiting, size = [], [], 0
        for text in utf8_rows(texts):
            waiting.append(text.split())
            size += len(waiting[-1])
            if size >= BATCH_WORDS:
                judged += judge_texts(waiting)
                waiting, size = [], 0
        return pa.array(judged + judge_texts(waiting) if waiting else judged, FOUND)

    return docs.withColumn("runs", judge(F.col(text_column)))
