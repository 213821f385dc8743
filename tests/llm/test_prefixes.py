"""The prefix trie against plain dictionaries, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakeshore.llm import prefixes, queries


def made_up_turns(rng):
    """Conversations that share openings; one is long, some are equal, ids and turns are odd."""
    openings = [[("user", f"question {i}"), ("assistant", "yes")] for i in range(3)]
    rows = []
    for conv_id in [*range(-3, 40), 70_000, 140_000]:
        turns = rng.choice(openings) + [(rng.choice(["user", None]), rng.choice(["more é", "", None])) for _ in range(rng.randint(0, 3))]
        if conv_id == 7:
            turns += [("user", f"step {i}") for i in range(300)]
        rows += [(conv_id, None if i == 0 else i, role, text, "extra") for i, (role, text) in enumerate(turns)]
    return rows + [(None, 1, "user", "lost", "extra")]


def expected_nodes(rows, ids):
    turns = {conv_id: [] for conv_id in ids}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((turn or -1, role or "", text or ""))
    paths = {conv_id: tuple(t[1:] for t in sorted(own)) for conv_id, own in turns.items()}
    members = defaultdict(list)
    for conv_id in sorted(paths):
        for depth in range(len(paths[conv_id]) + 1):
            members[paths[conv_id][:depth]].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {node: ",".join(str(c) for c in own if paths[c] == node) for node, own in members.items()}
    return Counter(
        (own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node], hashlib.sha256(ends[node].encode()).hexdigest())
        for node, own in members.items()
    )


@pytest.mark.parametrize(("shard_turns", "band_turns"), [(prefixes.SHARD_TURNS, prefixes.BAND_TURNS), (40, 64)])
def test_nodes_match_plain_dictionaries(spark, shard_turns, band_turns, monkeypatch):
    monkeypatch.setattr(prefixes.PrefixTrie.__init__, "__defaults__", (None, shard_turns, band_turns))
    rows, ids = made_up_turns(random.Random(5)), [500, 501, 3]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    found = queries.conversation_prefixes(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert Counter(tuple(row) for row in found.collect()) == expected_nodes(rows, ids)


def test_conversations_without_turns_are_a_root(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert queries.conversation_prefixes(turns).isEmpty()
    row = queries.conversation_prefixes(turns, spark.createDataFrame([(9,)], "conv_id long")).first()
    assert tuple(row)[:7] == (9, 0, None, 1, 0, 1, 0)


def test_slots_are_distinct_and_checked():
    digests = np.random.default_rng(2).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = prefixes.SlotTable(digests[:4000])
    assert sorted(table.find(digests[:4000])) == list(range(4000))
    assert (table.find(digests[4000:]) == -1).all()
