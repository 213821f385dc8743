"""Near-duplicate documents by SimHash and covering locality-sensitive hashing."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.graph import connected_components
from lakeshore.llm.scratch import Scratch
from lakeshore.llm.words import spaced_words, utf8_rows

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64
# Shingles hashed at once, so that a very long text needs bounded memory.
SHINGLE_BLOCK = 1 << 16
# Buckets up to this size are compared pair by pair, larger ones by pivots.
PAIRED_BUCKET = 32


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 without words."""
    words = spaced_words(text)
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLE_BLOCK):
        cuts = map(slice, starts[at : at + SHINGLE_BLOCK].tolist(), ends[at : at + SHINGLE_BLOCK].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, cuts), repeat(HASH_SEED)), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t, shingle_words) for t in utf8_rows(texts)], pa.int64())

    return fingerprints(text)


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bits are all left out by some mask.

    Every bit gets a non-zero code of ``radius + 1`` binary digits, and the
    mask of each non-zero vector keeps the bits whose code has an odd overlap
    with it.  Any ``radius`` codes have a common orthogonal vector, whose mask
    drops exactly those bits.
    """
    vectors = range(1, 1 << (radius + 1))
    return [sum(1 << bit for bit in range(BITS) if (vectors[bit % len(vectors)] & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(prints: DataFrame, radius: int, scratch: Scratch) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fp`` within ``radius`` bits.

    Fingerprints that agree on a covering mask share a bucket.  Small buckets
    compare their pairs.  In a large bucket each fingerprint also visits the
    values reached by flipping up to half the radius of its unmasked bits:
    visitors of one value are within the radius of each other and link to
    the smallest, so no bucket ever needs all its pairs.
    """
    if radius % 2:
        raise ValueError("the radius must be even, so that two equal half steps span it")
    masks = covering_masks(radius)
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks])
    entries = prints.select("fp", F.posexplode(keys).alias("mask", "bucket"))
    sizes = entries.groupBy("mask", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    entries = scratch.save(entries.join(sizes, ["mask", "bucket"]))

    paired = entries.where(F.col("n") <= PAIRED_BUCKET)
    left, right = (paired.select("mask", "bucket", F.col("fp").alias(end)) for end in "ab")
    near = left.join(right, ["mask", "bucket"]).where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))

    visits = entries.where(F.col("n") > PAIRED_BUCKET).withColumn("visited", F.col("fp"))
    free = F.element_at(F.array(*[F.array(*[F.lit(_signed(1 << b)) for b in range(BITS) if not m >> b & 1]) for m in masks]), F.col("mask") + 1)
    for _ in range(radius // 2):
        flips = F.concat(F.array(F.lit(0).cast("long")), free)
        visits = visits.withColumn("flip", F.explode(flips)).withColumn("visited", F.col("visited").bitwiseXOR(F.col("flip")))
    visits = visits.select("fp", "visited").distinct()
    first = visits.groupBy("visited").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1").select("visited", "a")
    hung = visits.join(first, "visited").where("a != fp").select("a", F.col("fp").alias("b"))
    return near.select("a", "b").unionByName(hung).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``(doc_id, fingerprint, component_id, row_key, group_key)`` per input row.

    Equal fingerprints are one node, so copies are never paired.  The
    component is the smallest id reachable over links of at most
    ``max_distance`` bits.  Texts without words, NULL included, share the
    fingerprint 0 and link like any other.  Rows with a NULL id take part and
    get the smallest id of their component, NULL if it has none.  ``row_key``
    hashes id and text, and ``group_key`` names the component whatever its
    ids.  Other input columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    doc_id, text = F.col(id_column), F.col(text_column)
    rows = scratch.save(docs.select(doc_id.alias("doc_id"), fingerprint(text, shingle_words).alias("fp"), F.xxhash64(doc_id, text).alias("row_key")))
    prints = scratch.save(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    parts = connected_components(fingerprint_links(prints, max_distance, scratch), scratch)
    placed = scratch.save(prints.join(parts, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("component", "fp").alias("group_key")))
    least = placed.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    named = placed.join(least, "group_key").select("fp", "component_id", "group_key")
    return rows.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "row_key", "group_key")


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The input rows without near duplicates, with the input columns.

    Each group keeps the row with its smallest id, NULL ids last; of rows that
    repeat both id and text, one stays.
    """
    groups = near_duplicate_groups(docs, id_column, text_column)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", F.col("row_key").alias("key")))
    kept = groups.groupBy("group_key").agg(first.alias("first")).select(F.col("first.key").alias("_row_key")).distinct()
    keyed = docs.withColumn("_row_key", F.xxhash64(id_column, text_column))
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key", id_column]).drop("_row_key")
