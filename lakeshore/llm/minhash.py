"""Near-duplicate documents by bottom-k sketches of their word shingles.

A sketch keeps the smallest hashes of a document's shingles.  Documents that
share rare kept hashes are compared: first by the union of their sketches, then
on their full sets.  Each list of documents with one hash is first compared
with its hub only, which joins most of a large group; further pairs are
compared only across the groups so found, and only if they can reach the
similarity.
"""

from __future__ import annotations

import hashlib
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lakeshore.llm.graph import connected_components
from lakeshore.llm.scratch import Scratch
from lakeshore.llm.words import spaced_words, utf8_rows

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 85
KEPT_HASHES = 64
# Of the 64 smallest hashes of two documents' union, 85 % are shared on average;
# fewer than this many are by chance less than once in ten million pairs.
LEAST_SHARED = 37
HASH_SEED = 42
# Parts of the hash range, and counts told apart in each, to bound what two sets share.
PARTS = 64
LEVELS = range(1, 9)

SKETCH = pa.struct({"n": pa.int64(), "node": pa.binary(), "kept": pa.list_(pa.int64())})
SHINGLES = pa.struct({"node": pa.binary(), "shingles": pa.list_(pa.int64())})


def shingle_set(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles as sorted hashes; one for a text of fewer words, none without words."""
    words = spaced_words(text)
    if not words:
        return np.empty(0, np.int64)
    line, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    cuts = map(slice, starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, cuts), repeat(HASH_SEED)), np.uint64)
    return np.unique(hashes.view(np.int64))


def set_name(shingles: np.ndarray) -> bytes:
    """A digest that equal sets share."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketch(text: Column) -> Column:
    @F.arrow_udf(from_arrow_type(SKETCH))
    def sketches(texts: pa.Array) -> pa.Array:
        sets = map(shingle_set, utf8_rows(texts))
        return pa.array([{"n": len(s), "node": set_name(s), "kept": s[:KEPT_HASHES]} for s in sets], SKETCH)

    return sketches(text)


def full_set(text: Column) -> Column:
    @F.arrow_udf(from_arrow_type(SHINGLES))
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([{"node": set_name(s), "shingles": s} for s in map(shingle_set, utf8_rows(texts))], SHINGLES)

    return sets(text)


def least_shared(n: Column) -> Column:
    """How many kept hashes a set of ``n`` shingles shares with any similar one."""
    complete = n * 100 <= KEPT_HASHES * SIMILAR_PERCENT
    return F.when(complete, F.ceil(n * SIMILAR_PERCENT / 100)).otherwise(LEAST_SHARED)


def rare_hash_lists(nodes: DataFrame) -> DataFrame:
    """``(hash, node, n)``: the documents under the rarest hashes they share.

    Similar sets share at least ``least_shared`` kept hashes.  So they also
    share one of those that are left when each drops all but one of that many,
    the most frequent first.  ``shared`` counts a set's hashes that others have.
    """
    entries = nodes.select("node", "n", F.explode("kept").alias("hash"))
    frequent = entries.groupBy("hash").agg(F.count("*").alias("documents")).where("documents > 1")
    shared = entries.join(frequent, "hash").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("documents", "hash"))).alias("shared"))
    spare = F.size("shared") - least_shared(F.col("n"))
    rare = shared.where(spare >= 0).select("node", "n", F.explode(F.slice("shared", 1, (spare + 1).cast("int"))).alias("rare"))
    return rare.select("rare.hash", "node", "n")


def similar(common: Column, left: Column, right: Column) -> Column:
    """Whether sets of two sizes with so many common shingles are similar enough."""
    return common * 100 >= (left + right - common) * SIMILAR_PERCENT


def similar_pairs(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of similar sets: estimated by their sketches, then confirmed."""
    for end in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col("kept").alias(f"kept_{end}")), end)
    union = F.slice(F.sort_array(F.array_union("kept_a", "kept_b")), 1, KEPT_HASHES)
    common = F.size(F.array_intersect(union, F.array_intersect("kept_a", "kept_b")))
    least = F.when(F.size(union) < KEPT_HASHES, F.ceil(F.size(union) * SIMILAR_PERCENT / 100)).otherwise(LEAST_SHARED)
    likely = pairs.where(common >= least).select("a", "b")
    for end in "ab":
        likely = likely.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return likely.where(similar(both, F.size("set_a"), F.size("set_b"))).select("a", "b")


def common_parts(sets: DataFrame) -> DataFrame:
    """How many shingles of every set occur in others too, in all and by parts of the hash range.

    Bit p of ``level_k`` tells that part p has at least k of them; ``rest``
    counts those beyond the last level.
    """
    shingles = sets.select("node", F.explode("shingles").alias("shingle"))
    frequent = shingles.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1")
    part = F.pmod("shingle", F.lit(PARTS)).cast("int").alias("part")
    counts = shingles.join(frequent, "shingle").groupBy("node", part).agg(F.count("*").alias("n_part"))
    levels = [F.bit_or(F.when(F.col("n_part") >= k, F.expr("shiftleft(1L, part)")).otherwise(0)).alias(f"level_{k}") for k in LEVELS]
    return counts.groupBy("node").agg(F.sum("n_part").alias("common"), *levels, F.sum(F.greatest(F.col("n_part") - LEVELS[-1], F.lit(0))).alias("rest"))


def crossing_pairs(lists: DataFrame, groups: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs from one list but different groups that can still be similar.

    Two sets have at most the smaller of their counts in common in each part of
    the hash range.  That rules out most members of a large group of variants
    that its hub is not similar to.
    """
    placed = lists.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    several = placed.groupBy("hash").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    able = placed.join(several.select("hash"), "hash").where(similar(F.col("common"), F.col("n"), F.col("common")))
    names = ["group", "node", "n", "rest", *[f"level_{k}" for k in LEVELS]]
    able = scratch.save(able.select("hash", *names))
    left, right = (able.select("hash", *[F.col(name).alias(f"{name}_{end}") for name in names]) for end in "ab")
    most = sum((F.bit_count(F.col(f"level_{k}_a").bitwiseAND(F.col(f"level_{k}_b"))) for k in LEVELS), F.least("rest_a", "rest_b"))
    apart = (F.col("group_a") != F.col("group_b")) & (F.col("node_a") < F.col("node_b"))
    crossing = left.join(right, "hash").where(apart & similar(most, F.col("n_a"), F.col("n_b")))
    return crossing.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per input row.

    Documents whose sets of distinct shingles are similar by
    ``SIMILAR_PERCENT`` are linked; the component is the smallest id reachable.
    A text of fewer words than a shingle is one shingle.  Texts without words,
    NULL included, have an empty set and stay alone.  Rows with a NULL id take
    part and get the smallest id of their component, NULL if it has none.
    Other columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "minhash")
    key = F.xxhash64(id_column, text_column).alias("row_key")
    rows = scratch.save(docs.select(F.col(id_column).alias("doc_id"), key, sketch(F.col(text_column)).alias("s")).select("doc_id", "row_key", "s.*"))
    # Equal sets are one node, so copies are never paired.
    nodes = scratch.save(rows.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.any_value("n").alias("n"), F.any_value("kept").alias("kept"),
    ))
    lists = scratch.save(rare_hash_lists(nodes))
    wanted = nodes.join(lists.select("node").distinct(), "node").select("row_key", F.col("node").alias("wanted"))
    texts = docs.select(key, F.col(text_column).alias("text")).join(wanted, "row_key").dropDuplicates(["row_key", "wanted"])
    sets = scratch.save(texts.select("wanted", full_set(F.col("text")).alias("s")).where("wanted = s.node").select("s.*"))

    lists = scratch.save(lists.join(common_parts(sets), "node"))
    # The hub has the fewest shingles of its own, so it is similar to most of a group.
    hubs = lists.groupBy("hash").agg(F.max_by("node", F.struct(F.col("common") / F.col("n"), "node")).alias("a"), F.count("*").alias("documents")).where("documents > 1")
    spokes = lists.join(hubs, "hash").where("a != node").select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()
    groups = scratch.save(connected_components(similar_pairs(spokes, nodes, sets), scratch))
    links = similar_pairs(crossing_pairs(lists, groups, scratch), nodes, sets)
    for end in "ab":
        links = links.join(groups.toDF(end, f"group_{end}"), end, "left")
    joined = connected_components(links.select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")), scratch)
    grouped = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).select("node", "first_id", "group")
    placed = scratch.save(grouped.join(joined.toDF("group", "final"), "group", "left").select("node", "first_id", F.coalesce("final", "group").alias("group")))
    least = placed.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = placed.join(least, "group").select("node", "component_id")
    found = rows.select("doc_id", "node", F.col("n").alias("n_shingles")).join(named, "node", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
