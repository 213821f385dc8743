"""Mappings after a whole sequence of linking runs, without repeating the runs.

Which store an address or segment gets depends only on the run in which it was
first seen and on the stores seen by then.  So every feed is reduced to first
runs once, and the number of jobs does not depend on the number of runs.

Stores are taken in rank order.  Up to any rank, the stores taken after a run
follow from two running counts, of stores seen and of stores asked for.  These
counts say how many stores each block of ranks gives to each run, and each block
then finds its own stores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.ordering import numeric_aware_order
from lakeshore.operators.ranking import global_rank

# Stores that one task goes through at a time.
STORE_BLOCK = 100_000


def first_runs(rows: DataFrame, key: str, time: str, runs: list[int]) -> DataFrame:
    """``(key, run)``: the first run, from 0, that sees each key; ``runs`` are sorted times in microseconds."""

    @F.pandas_udf("int")
    def run_at(micros: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(runs, micros))

    seen = rows.groupBy(key).agg(F.unix_micros(F.min(time)).alias("seen")).where(F.col("seen") <= max(runs, default=0))
    return seen.select(key, run_at("seen").alias("run"))


def _given_by_block(up_to_block: np.ndarray) -> np.ndarray:
    return np.diff(up_to_block, axis=0, prepend=0)


def _hand_out(stores: DataFrame, given: np.ndarray, once: bool) -> DataFrame:
    """``(run, position, store_id)``: the first stores in rank order that each run finds.

    ``given`` says how many of them are in each block; ``once`` leaves out
    those that an earlier run took.
    """
    before = np.cumsum(given, axis=0) - given
    wanted = [(int(b), int(r), int(before[b, r]), int(given[b, r])) for b, r in zip(*np.nonzero(given), strict=True)]

    def choose(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("store_rank")
        ids, seen, unused = block["store_id"].to_numpy(), block["run"].to_numpy(), np.ones(len(block), dtype=bool)
        chosen = []
        for run, start, count in asked.sort_values("run")[["run", "start", "count"]].itertuples(index=False):
            found = np.flatnonzero(unused & (seen <= run))[:count]
            unused[found] = not once
            chosen.append(pd.DataFrame({"run": run, "position": start + np.arange(len(found)), "store_id": ids[found]}))
        return pd.concat(chosen) if chosen else pd.DataFrame(columns=["run", "position", "store_id"])

    asked = stores.sparkSession.createDataFrame(wanted, "block int, run int, start long, count long")
    return stores.groupBy("block").cogroup(asked.groupBy("block")).applyInPandas(choose, "run int, position long, store_id string")


@dataclass
class NewPairs:
    """Pairs ``(key, store_id, run)`` that the runs add to each mapping."""

    addresses: DataFrame
    segments: DataFrame


def pairs_of_runs(addresses: DataFrame, segments: DataFrame, stores: DataFrame, runs: int, block: int = STORE_BLOCK) -> NewPairs:
    """What ``runs`` linking runs in a row add, by the rules of :mod:`lakeshore.operators.conform`.

    ``addresses`` and ``segments`` hold the unmapped keys and ``stores`` all
    stores, each with its first ``run``; ``stores`` also says which are
    ``unused``.  A run without stores, or with more new addresses than unused
    stores, ends the sequence and adds nothing.
    """
    in_block = ((F.col("store_rank") - 1) / block).cast("int").alias("block")
    ranked = global_rank(stores, numeric_aware_order("store_id"), "store_rank").select("*", in_block)
    counts = ranked.groupBy("block", "run").agg(F.count(F.lit(1)).alias("stores"), F.count_if("unused").alias("free")).collect()
    blocks = max((row["block"] for row in counts), default=0) + 1
    seen, free = np.zeros((2, blocks, runs), dtype="int64")
    for row in counts:
        seen[row["block"], row["run"]], free[row["block"], row["run"]] = row["stores"], row["free"]
    # Stores up to each block that were seen up to each run.
    seen, free = (grid.cumsum(axis=0).cumsum(axis=1) for grid in (seen, free))

    keys = {"store_address": addresses, "road_segment_id": segments}
    placed = {key: global_rank(rows, [F.col("run").asc(), F.col(key).asc()], "key_rank") for key, rows in keys.items()}
    new = {}
    for key, rows in placed.items():
        new[key] = np.zeros(runs, dtype="int64")
        for row in rows.groupBy("run").count().collect():
            new[key][row["run"]] = row["count"]
    asked = new["store_address"].cumsum()
    failed = np.flatnonzero((seen[-1] == 0) | (asked > free[-1]))
    done = int(failed[0]) if len(failed) else runs
    seen, free, asked = seen[:, :done], free[:, :done], asked[:done]

    taken = asked + np.minimum(np.minimum.accumulate(free - asked, axis=1), 0)
    given = {
        "store_address": _given_by_block(np.diff(taken, axis=1, prepend=0)),
        "road_segment_id": _given_by_block(np.minimum(seen, new["road_segment_id"][:done])),
    }
    pairs = {}
    for key, rows in placed.items():
        before = new[key].cumsum() - new[key]
        starts = [(run, int(before[run]), int(seen[-1, run])) for run in range(done)]
        run_starts = F.broadcast(rows.sparkSession.createDataFrame(starts, "run int, before long, stores long"))
        # Segments start again at the first store when a run has more of them than stores.
        position: Column = (F.col("key_rank") - 1 - F.col("before")) % F.col("stores")
        source = ranked.where("unused") if key == "store_address" else ranked
        handed = _hand_out(source, given[key], once=key == "store_address")
        pairs[key] = rows.join(run_starts, "run").withColumn("position", position).join(handed, ["run", "position"]).select(key, "store_id", "run")
    return NewPairs(pairs["store_address"], pairs["road_segment_id"])
