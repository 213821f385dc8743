"""Runs of repeated words against a search of every period, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakeshore.llm import queries, runs


def every_run(words):
    """All runs by definition: stretches equal to themselves one period later."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if i > start and length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_words(rng, most):
    words = []
    while len(words) < most:
        unit = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.randint(1, 50))]
        words += (unit * 8)[: rng.randint(1, 8 * len(unit))]
    return words


@pytest.mark.parametrize("transformed_block", [1, 4, 16])
def test_runs_match_every_period(transformed_block, monkeypatch):
    monkeypatch.setattr(runs, "TRANSFORMED_BLOCK", transformed_block)
    rng = random.Random(transformed_block)
    for _ in range(200):
        words = repetitive_words(rng, rng.randint(0, 500))
        assert [tuple(run) for run in runs.find_runs(np.array(words, np.int64)).tolist()] == every_run(words)


def test_products_are_exact_for_every_prime():
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 1 << 20, (2, 3, 8)).astype(np.uint64)
    expected = [[sum(int(a[i]) * int(b[(k - i) % 8]) for i in range(8)) for k in range(8)] for a, b in zip(left, right, strict=True)]
    for prime, root in runs.PRIMES:
        assert runs.cyclic_products(left, right, prime, root).tolist() == [[v % prime for v in row] for row in expected]


def test_texts_keep_the_first_period_of_each_run(spark, monkeypatch):
    monkeypatch.setattr(runs, "BATCH_WORDS", 64)
    rng = random.Random(3)
    texts = [None, "", " \n ", "a", "no no no no no", "x A a\tA a A a A a y", "é " * 6, "word " * 70_000]
    texts += [" ".join(f"w{n}" for n in repetitive_words(rng, 120)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for row in runs.collapse_runs(docs).select("text", "runs.*").collect():
        words = (row["text"] or "").split()
        found = every_run(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for start, length, period in found for i in range(start + period, start + length)}
        assert [tuple(run) for run in row["found"]] == found
        assert (row["n_words"], row["kept"]) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
        assert (row["strongest"] is None) == (not found)


def test_the_run_that_repeats_most_is_reported(spark):
    docs = spark.createDataFrame([(1, "a b " * 5 + "x y z " * 5 + "end"), (2, None)], "doc_id long, text string")
    first, second = queries.periodic_runs(docs).orderBy("doc_id").collect()
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (2, 0, 10, 2, 5000)
    assert (second["n_runs"], second["start"], second["exponent_milli"]) == (0, None, None)
