"""The trie of conversation prefixes, with what its nodes share.

Every distinct sequence of first turns is a node, named by a 128-bit digest.
Conversations are dealt to shards of bounded size.  A shard numbers its
distinct digests by a minimal perfect hash and counts in flat arrays; counts of
shards are then added up, so a prefix that many conversations share costs one
row per shard.  Very long conversations are cut into bands of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.scratch import Scratch
from lakeshore.operators.ranking import global_rank_with_total

SHARD_TURNS = 1 << 20
BAND_TURNS = 1 << 16
# Conversation ids joined into one text before their digest is taken.
ID_RANGE = 1 << 16
NODE, PARENT = ["high", "low"], ["parent_high", "parent_low"]
NO_IDS = hashlib.sha256().hexdigest()


class SlotTable:
    """A minimal perfect hash: the slots 0 to n - 1 of n distinct 128-bit digests.

    Each level gives a slot to the digests that are alone in their cell and
    leaves the others to the next one.
    """

    def __init__(self, digests: np.ndarray):
        self.digests, self.levels = np.empty_like(digests), []
        taken, rest = 0, digests
        while len(rest):
            cells = self.cells(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(cells, minlength=2 * len(rest)) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            placed = alone[cells]
            self.digests[slots[cells[placed]]] = rest[placed]
            taken, rest = taken + int(placed.sum()), rest[~placed]

    @staticmethod
    def cells(digests: np.ndarray, level: int, width: int) -> np.ndarray:
        mixed = (digests[:, 0] ^ (digests[:, 1] * np.uint64(2 * level + 1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(24)) % np.uint64(width)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, checked against the one stored there; -1 if it has none."""
        found = np.full(len(digests), -1)
        for level, slots in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            found[open_] = slots[self.cells(digests[open_], level, len(slots))]
        known = np.flatnonzero(found >= 0)
        found[known[(self.digests[found[known]] != digests[known]).any(axis=1)]] = -1
        return found


def digest_columns(table: pa.Table, names: list[str]) -> np.ndarray:
    return np.stack([table[name].to_numpy().view(np.uint64) for name in names], axis=1)


def slot_table(digests: np.ndarray) -> tuple[SlotTable, np.ndarray, np.ndarray]:
    """The table of the distinct digests, the slot of every row, and a row of every slot."""
    order = np.lexsort(digests.T)
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(digests[order], axis=0) != 0).any(axis=1)
    slots = SlotTable(digests[order[new]])
    of_row = slots.find(digests)
    row_of = np.empty(int(new.sum()), np.int64)
    row_of[of_row] = np.arange(len(of_row))
    return slots, of_row, row_of


def count_members(turns: pa.Table) -> pa.Table:
    """The nodes of a shard: rows of distinct digests, with members and the smallest member."""
    slots, of_row, row_of = slot_table(digest_columns(turns, NODE))
    least = np.full(len(row_of), np.iinfo(np.int64).max)
    np.minimum.at(least, of_row, turns["conv_id"].to_numpy())
    nodes = turns.drop(["conv_id"]).take(pa.array(row_of))
    return nodes.append_column("n_convs", pa.array(np.bincount(of_row, minlength=len(row_of)))).append_column("conv_id", pa.array(least))


def sum_subtrees(nodes: pa.Table) -> pa.Table:
    """Adds up leaves and savings from the deepest nodes of a shard to the highest.

    Sums of nodes whose parent is not in the shard are also given to that
    parent, in rows marked ``outside``.
    """
    slots, of_row, row_of = slot_table(digest_columns(nodes, NODE))
    parents = slots.find(digest_columns(nodes, PARENT))[row_of]
    sums = np.stack([nodes[name].to_numpy() for name in ("n_leaves", "saved")], axis=1)[row_of]
    depth = nodes["depth"].to_numpy()[row_of]
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        inner = level[parents[level] >= 0]
        np.add.at(sums, parents[inner], sums[inner])
    top = np.flatnonzero(parents < 0)
    names = np.concatenate((slots.digests, digest_columns(nodes, PARENT)[row_of][top])).view(np.int64)
    sums, outside = np.concatenate((sums, sums[top])), np.arange(len(names)) >= len(row_of)
    return pa.table([*names.T, *sums.T, outside], names=[*NODE, "n_leaves", "saved", "outside"])


def digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of the comma-joined ``ids`` of every node, from rows in order."""
    node, running = None, None
    for batch in batches:
        done = []
        for high, low, ids in zip(*[batch[name].to_pylist() for name in [*NODE, "ids"]], strict=True):
            if (high, low) == node:
                running.update(b",")
            else:
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (high, low), hashlib.sha256()
            running.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], row, strict=True)) for row in done], DIGESTS)
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], (*node, running.hexdigest()), strict=True))], DIGESTS)


DIGESTS = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])


class PrefixTrie:
    """The prefixes of conversations given as ``conv_id, turn, role, text`` rows.

    Turns are ordered by number, NULL first; turns with one number by role and
    a hash of their text.  NULL roles and texts are empty.  ``conversations``
    lists the ids of all conversations, where some have no turns.  Rows without
    an id are left out, other columns are ignored, and no conversations give an
    empty trie.
    """

    def __init__(self, turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS, band_turns: int = BAND_TURNS):
        self.scratch = Scratch(turns.sparkSession, "prefixes")
        turns = turns.where("conv_id IS NOT NULL")
        ids = turns.select(F.col("conv_id").cast("long"))
        if conversations is not None:
            ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
        self.conversations = self.scratch.save(ids.distinct())
        self.steps = self.scratch.save(self._steps(turns, band_turns))
        size = self.steps.agg(F.count("*").alias("turns"), F.max("band").alias("band")).first()
        self.bands = range((size.band or 0) + 1)
        self.shards = size.turns // shard_turns + 1

    def _steps(self, turns: DataFrame, band_turns: int) -> DataFrame:
        """A row per conversation and turn, with the digest of the turns up to it.

        A digest is the exclusive or of one hash per turn and place, so it can
        be put together from parts of a conversation.
        """
        role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
        hashed = turns.select(
            F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.octet_length(text).cast("long").alias("size"),
            F.xxhash64(role, text).alias("first"), F.xxhash64(F.lit("second"), role, text).alias("second"),
        )
        order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("first"), F.col("second")]
        ranked = global_rank_with_total(hashed, order).rows
        starts = ranked.groupBy("conv_id").agg(F.min("rank").alias("start"))
        placed = ranked.join(starts, "conv_id").withColumn("depth", F.col("rank") - F.col("start") + 1)
        terms = placed.select(
            "conv_id", "depth", "size", F.floor((F.col("depth") - 1) / band_turns).cast("int").alias("band"),
            F.xxhash64("first", "second", "depth").alias("high"), F.xxhash64("second", "first", "depth").alias("low"),
        )
        within = Window.partitionBy("conv_id", "band").orderBy("depth")
        before = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
        bands = terms.groupBy("conv_id", "band").agg(*[F.bit_xor(name).alias(name) for name in NODE])
        earlier = bands.select("conv_id", "band", *[F.coalesce(F.bit_xor(name).over(before), F.lit(0)).alias(f"earlier_{name}") for name in NODE])
        running = terms.select("*", *[F.bit_xor(name).over(within).alias(f"running_{name}") for name in NODE]).join(earlier, ["conv_id", "band"])
        digest = {name: F.col(f"running_{name}").bitwiseXOR(F.col(f"earlier_{name}")) for name in NODE}
        return running.select(
            "conv_id", "band", "depth", "size", *[digest[name].alias(name) for name in NODE],
            *[digest[name].bitwiseXOR(F.col(name)).alias(f"parent_{name}") for name in NODE],
        )

    def nodes(self) -> DataFrame:
        """``(high, low, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved)`` per node.

        ``high`` and ``low`` name the node, both 0 for the root.  ``conv_id``
        is its smallest member.  ``saved`` counts, over the subtree, the bytes
        of last texts that members share instead of repeating.
        """
        shard = F.pmod(F.xxhash64("conv_id", "band"), F.lit(self.shards)).alias("shard")
        columns = ["shard", "band", *NODE, *PARENT, "depth", "size"]
        schema = ", ".join(f"{name} {'int' if name == 'band' else 'long'}" for name in [*columns, "n_convs", "conv_id"])
        local = self.scratch.save(self.steps.select(shard, *columns[1:], "conv_id").groupBy("shard").applyInArrow(count_members, schema))
        nodes = local.groupBy(*NODE).agg(
            *[F.any_value(name).alias(name) for name in [*PARENT, "depth", "size"]],
            F.sum("n_convs").alias("n_convs"), F.min(F.struct("conv_id", "shard")).alias("least"),
        )
        children = nodes.groupBy(*[F.col(p).alias(n) for p, n in zip(PARENT, NODE, strict=True)]).agg(F.count("*").alias("n_children"))
        nodes = self.scratch.save(nodes.join(children, NODE, "left").select(*NODE, *PARENT, "depth", "size", "n_convs", "least", F.coalesce("n_children", F.lit(0)).alias("n_children")))
        totals, rest = self._subtrees(local, nodes)
        members = self.conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
        root = members.select(
            F.lit(0).cast("long").alias("high"), F.lit(0).cast("long").alias("low"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
        ).join(children, NODE, "left").join(rest, NODE, "left").na.fill({"n_children": 0, "n_leaves": 1, "saved": 0})
        named = nodes.select(*NODE, F.col("least.conv_id").alias("parent_conv_id")).unionByName(root.select(*NODE, F.col("conv_id").alias("parent_conv_id")))
        inner = nodes.join(totals, NODE).join(named.toDF(*PARENT, "parent_conv_id"), PARENT).withColumn("conv_id", F.col("least.conv_id"))
        return inner.select(root.columns).unionByName(root)

    def _subtrees(self, local: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Leaves and savings of all subtrees, and those of the root.

        Each node counts once, in the shard of its smallest member, which has
        all its ancestors of the same band.  The deepest band comes first.
        """
        own = nodes.select(*NODE, F.col("least.shard").alias("shard"), (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
        values = self.scratch.save(local.select("shard", "band", *NODE, *PARENT, "depth").join(own, [*NODE, "shard"], "left").withColumn("own", F.col("saved").isNotNull()).na.fill(0))
        totals, below = None, None
        for band in reversed(self.bands):
            rows = values.where(F.col("band") == band)
            if below is not None:
                given = below.toDF(*NODE, "more_leaves", "more_saved").withColumn("own", F.lit(True))
                rows = rows.join(given, [*NODE, "own"], "left").na.fill(0).withColumns({"n_leaves": F.col("n_leaves") + F.col("more_leaves"), "saved": F.col("saved") + F.col("more_saved")})
            rows = rows.select("shard", *NODE, *PARENT, "depth", "n_leaves", "saved")
            summed = self.scratch.save(rows.groupBy("shard").applyInArrow(sum_subtrees, "high long, low long, n_leaves long, saved long, outside boolean"))
            added = [F.sum(name).alias(name) for name in ("n_leaves", "saved")]
            below = summed.where("outside").groupBy(*NODE).agg(*added)
            inside = summed.where("NOT outside").groupBy(*NODE).agg(*added)
            totals = inside if totals is None else totals.unionByName(inside)
        return totals, below

    def ends(self) -> DataFrame:
        """``(conv_id, high, low)``: the node at which each conversation ends."""
        last = self.steps.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("node"))
        return self.conversations.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"node.{name}", F.lit(0)).alias(name) for name in NODE])

    def end_digests(self) -> DataFrame:
        """``(high, low, ends_sha256)``: a digest of the ascending ids that end at a node.

        Ids are sorted and joined in ranges, and the digest is taken over the
        ranges in order, so no list of ids is ever held whole.
        """
        ranges = self.ends().groupBy(*NODE, F.expr(f"conv_id div {ID_RANGE} - int(conv_id < 0 AND conv_id % {ID_RANGE} != 0)").alias("range"))
        joined = ranges.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        ordered = joined.repartition(*NODE).sortWithinPartitions(*NODE, "range")
        return ordered.select(*NODE, "ids").mapInArrow(digest_ids, "high long, low long, ends_sha256 string")
