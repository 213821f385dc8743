"""Mixing sources to target weights with a low-discrepancy schedule.

The words of every source form a line of documents in shuffled order, cut into
blocks of (nearly) equal size.  A schedule of slots is filled by mapping
golden-ratio points through the cumulative weights, so that every stretch of
the schedule holds each source near its weight.  The n-th slot of a source
takes the n-th block of its line, starting over at the end of the line.  Every
source stops at the word that completes its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.scratch import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
# Blocks are sized so that about this many slots hold the mixture at any input size.
SLOTS = 1 << 18
# A small source has smaller blocks, at least this many, so that it is spread
# over the schedule too.  Many sources share SLOTS further blocks at most.
LEAST_BLOCKS = 1 << 8
SLOTS_PER_STRETCH = 1 << 10
CELLS_PER_SOURCE = 16
GOLDEN_STEP = (math.sqrt(5) - 1) / 2
SHUFFLE_SEED = 17


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_passes: int = MAX_PASSES) -> DataFrame:
    """Adds ``source_no`` and ``target`` to rows of ``(source, source_size)``.

    Weights repeat over the sources in code-point order, NULL last.  Sources
    share ``total_share`` of all words by weight; none gets more than
    ``max_passes`` times its size, and what it can't take goes to the others.
    In order of size per weight, the sources that hit their limit come first,
    so one pass settles all targets.  The windows see one row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) * total_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sizes.withColumn("source_no", F.row_number().over(named) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * float(max_passes))
        .withColumn("level", level)
        .withColumn("share", F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(every))
        .withColumn("target", F.least("limit", F.coalesce(F.col("share") * F.col("weight"), "limit")))
        .select("source", "source_no", "source_size", "target")
    )


def lay_out(rows: DataFrame, groups: int) -> DataFrame:
    """Adds ``start``, each row's first word on the shuffled line of its source.

    Lines are summed in two steps, over hash ranges and inside them, so that
    no task holds a whole source.
    """
    ranged = rows.withColumn("range", F.pmod("order_key", F.lit(groups)))
    inside = Window.partitionBy("source_no", "range").orderBy("order_key", "doc_id", "row_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("source_no", "range").agg(F.sum("size").alias("range_size"))
        .select("source_no", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset"))
    )
    return (
        ranged.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
        .join(offsets, ["source_no", "range"])
        .withColumn("start", F.col("offset") + F.col("inside"))
        .drop("range", "inside", "offset")
    )


def schedule(targets: DataFrame, slots: int, sources: int) -> DataFrame:
    """``(slot, source_no, turn)``: whose block each slot takes, and its how-manieth.

    Every source gets exactly its ``turns``.  Points meet the source intervals
    through a grid of cells, an equality join.  Turns are counted within
    stretches of the schedule and carried over by the stretch totals.  The
    points give a source a few turns too many or too few: the surplus is left
    out, and what is missing follows after the last slot.
    """
    cells = CELLS_PER_SOURCE * max(1, sources)
    every = Window.partitionBy()
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = (
        targets.where("turns > 0")
        .withColumn("high", F.sum("turns").over(upto) / F.sum("turns").over(every))
        .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
        .withColumn("high", F.when(F.lead("high").over(Window.orderBy("source_no")).isNull(), F.lit(1.0)).otherwise(F.col("high")))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))))
        .select("source_no", "low", "high", "cell")
    )
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN_STEP % 1).alias("point"))
    filled = points.withColumn("cell", F.floor(F.col("point") * cells)).join(ranges, "cell").where("point >= low AND point < high")
    filled = filled.select("slot", "source_no", F.floor(F.col("slot") / SLOTS_PER_STRETCH).alias("stretch"))
    inside = Window.partitionBy("source_no", "stretch").orderBy("slot")
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = filled.groupBy("source_no", "stretch").agg(F.count("*").alias("n"))
    carried = counts.select("source_no", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried"))
    hit = (
        filled.withColumn("turn", F.row_number().over(inside) - 1)
        .join(carried, ["source_no", "stretch"])
        .select("slot", "source_no", (F.col("turn") + F.col("carried")).alias("turn"))
        .join(targets.select("source_no", "turns"), "source_no").where("turn < turns")
    )
    missing = (
        targets.join(counts.groupBy("source_no").agg(F.sum("n").alias("n")), "source_no", "left")
        .withColumn("n", F.coalesce("n", F.lit(0))).where("n < turns")
        .withColumn("turn", F.explode(F.expr("sequence(n, turns - 1)")))
        .withColumn("slot", slots + (F.col("turn") - F.col("n")) * sources + F.col("source_no"))
    )
    return hit.select("slot", "source_no", "turn").unionByName(missing.select("slot", "source_no", "turn"))


class Mixture:
    """The planned mixture of one table of documents.

    ``documents``: one row per input row with ``doc_id, row_key, size, source,
    source_size, target, source_no, start``.  ``pieces``: what the mixture
    takes, in order of ``slot``, as ``source_no, start, pass, first, last``:
    words ``first`` up to but without ``last`` of the document that lies at
    ``start``, on the given pass over its source.  Every number is a function
    of the rows alone, so reruns agree.

    Texts without words, NULL included, have size 0 and are never taken.  Rows
    without a source form one source.  Repeated rows are separate documents.
    An empty table gives empty results.
    """

    def __init__(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_passes: int = MAX_PASSES, slots: int = SLOTS,
    ):
        scratch = Scratch(docs.sparkSession, "mixing")
        row_key = F.xxhash64(*[F.col(c) for c in docs.columns])
        rows = scratch.save(
            docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), row_key.alias("row_key"))
            .withColumn("order_key", F.xxhash64(F.lit(SHUFFLE_SEED), "row_key"))
        )
        sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
        words, count, sources = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        block = max(1, math.ceil(words * total_share / slots))
        targets = source_targets(sizes.drop("n"), weights, total_share, max_passes)
        least = min(LEAST_BLOCKS, slots // max(1, sources))
        targets = scratch.save(
            targets.withColumn("blocks", F.greatest(F.ceil(F.col("source_size") / block), F.least("source_size", F.lit(least))))
            .withColumn("quota", F.round("target").cast("long"))
            .withColumn("turns", F.expr("if(quota > 0, (quota - 1) div source_size * blocks + (quota - 1) % source_size * blocks div source_size + 1, 0)"))
        )

        numbered = rows.join(targets, rows.source.eqNullSafe(targets.source)).select(rows["*"], "source_no", "source_size", "target", "blocks")
        laid = scratch.save(lay_out(numbered, max(1, math.isqrt(count))))
        self.documents = laid.drop("order_key", "blocks")

        slot_count = targets.agg(F.coalesce(F.sum("turns"), F.lit(0))).first()[0]
        turns = schedule(targets, slot_count, sources).join(targets.select("source_no", "source_size", "blocks", "quota"), "source_no")
        turns = turns.withColumn("pass", F.floor(F.col("turn") / F.col("blocks"))).select(
            "slot", "source_no", "pass", (F.col("turn") % F.col("blocks")).alias("block"), (F.col("quota") - F.col("pass") * F.col("source_size")).alias("end")
        )

        pieces = (
            laid.where("size > 0")
            .withColumn("block", F.explode(F.expr("sequence(start * blocks div source_size, (start + size - 1) * blocks div source_size)")))
            .withColumn("from", F.greatest("start", F.expr("(block * source_size + blocks - 1) div blocks")))
            .withColumn("to", F.least(F.expr("start + size"), F.expr("((block + 1) * source_size + blocks - 1) div blocks")))
            .where("from < to")
        )
        self.pieces = pieces.join(turns, ["source_no", "block"]).where(F.col("from") < F.col("end")).select(
            "slot", "source_no", "start", "doc_id", "row_key", "pass",
            (F.col("from") - F.col("start")).alias("first"), (F.least("to", "end") - F.col("start")).alias("last"),
        )

    def taken(self) -> DataFrame:
        """``documents`` with ``taken``, the words the mixture takes of each."""
        sums = self.pieces.groupBy("source_no", "start").agg(F.sum(F.col("last") - F.col("first")).alias("sum"))
        joined = self.documents.join(sums, ["source_no", "start"], "left")
        return joined.withColumn("taken", F.when(F.col("size") > 0, F.coalesce("sum", F.lit(0))).otherwise(F.lit(0)).cast("long")).drop("sum")


def mixture_rows(docs: DataFrame) -> DataFrame:
    """The mixture itself: a row for every document and pass that it takes.

    Rows have the input columns and ``mixture``, a struct of the first
    ``slot`` in the schedule, the ``pass`` and the number of ``words``.  A
    document that the schedule takes in part has only those words as its text.
    """
    parts = Mixture(docs).pieces.groupBy("source_no", "start", "row_key", "pass").agg(F.min("slot").alias("slot"), F.min("first").alias("first"), F.max("last").alias("last"))
    words = (F.col("last") - F.col("first")).alias("words")
    parts = parts.select(F.col("row_key").alias("_row_key"), "first", F.struct("slot", "pass", words).alias("_mixture"))
    parts = parts.withColumnRenamed("first", "_first")
    rows = docs.withColumn("_row_key", F.xxhash64(*[F.col(c) for c in docs.columns])).dropDuplicates(["_row_key"]).join(parts, "_row_key")
    taken = F.slice(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)), (F.col("_first") + 1).cast("int"), F.col("_mixture.words").cast("int"))
    text = F.when(F.col("_mixture.words") == word_count(F.col("text")), F.col("text")).otherwise(F.array_join(taken, " "))
    return rows.withColumn("text", text).withColumn("mixture", F.col("_mixture")).drop("_row_key", "_first", "_mixture")
