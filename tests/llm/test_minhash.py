"""Groups of similar shingle sets against all pairs, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from lakeshore.llm import minhash

ODD_TEXTS = [None, "", " \n", "a", "A", "a b", "ü ß é", "word " * 3000]


def variants(rng, words, copies, edits):
    """Copies of one text, each with some words replaced by new ones."""
    for _ in range(copies):
        text = list(words)
        for _ in range(rng.randint(0, edits)):
            text[rng.randrange(len(text))] = f"new{rng.random()}"
        yield " ".join(text)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    made = list(ODD_TEXTS)
    for length in (12, 40, 70, 160, 400):
        made += variants(rng, [f"w{rng.randrange(900)}" for _ in range(length)], 40, 2 + length // 16)
    shared = [f"line{i}" for i in range(60)]
    made += [" ".join(shared + [f"own{i}x{k}" for k in range(i)]) for i in range(40)]
    rng.shuffle(made)
    return made


def expected_groups(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 85 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_groups_match_all_pairs(spark, texts):
    rows = [(i, text, "extra", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, n long")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in minhash.near_duplicate_groups(docs).collect()}
    assert found == expected_groups(texts)


def test_rows_without_an_id_take_the_id_of_their_group(spark):
    rows = [(5, "a b c d"), (None, "a b c d"), (5, "a b c d"), (None, "other words"), (None, None)]
    found = minhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in found) == [(0, 0, 0), (0, 1, 0), (0, 2, 5), (5, 2, 5), (5, 2, 5)]


def test_no_documents_give_no_groups(spark):
    assert minhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
