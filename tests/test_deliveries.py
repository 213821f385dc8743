"""Mappings after many linking runs equal those of runs made one by one, on stores and keys made up for the test."""

from __future__ import annotations

import random

import pytest

from lakeshore.operators.deliveries import pairs_of_runs

RUNS = 12


def made_up(seed, addresses):
    """First runs of addresses, segments and stores, and the stores already in use."""
    pick = random.Random(seed)
    first = lambda names: {name: pick.randrange(RUNS) for name in names}
    stores = first(str(n) for n in range(40)) | {"0": 0}
    return first(f"a{n}" for n in range(addresses)), first(f"s{n}" for n in range(60)), stores, set(pick.sample(sorted(stores), 5))


def one_by_one(addresses, segments, stores, used):
    """The pairs of each run in turn; a run short of stores ends the sequence."""
    pairs, used = ({}, {}), set(used)
    for run in range(RUNS):
        known = sorted((store for store, seen in stores.items() if seen <= run), key=int)
        free = [store for store in known if store not in used]
        new = sorted(name for name, seen in addresses.items() if seen == run)
        if len(new) > len(free):
            break
        pairs[0].update({name: (store, run) for name, store in zip(new, free, strict=False)})
        used.update(free[: len(new)])
        pairs[1].update({name: (known[at % len(known)], run) for at, name in enumerate(sorted(name for name, seen in segments.items() if seen == run))})
    return pairs


@pytest.mark.parametrize(("seed", "addresses", "block"), [(1, 12, 7), (2, 14, 1_000), (3, 60, 7)])
def test_runs_worked_out_together_equal_runs_in_turn(spark, seed, addresses, block):
    feeds = made_up(seed, addresses)
    frames = [spark.createDataFrame(list(rows.items()), f"{key} string, run int") for key, rows in zip(("store_address", "road_segment_id"), feeds, strict=False)]
    stores = spark.createDataFrame([(store, run, store not in feeds[3]) for store, run in feeds[2].items()], "store_id string, run int, unused boolean")
    new = pairs_of_runs(*frames, stores, RUNS, block)
    found = tuple({row[0]: (row["store_id"], row["run"]) for row in pairs.collect()} for pairs in (new.addresses, new.segments))
    assert found == one_by_one(*feeds)
