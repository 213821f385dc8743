"""Inputs that once stopped or stalled text jobs, made up for the test."""

from __future__ import annotations

import time

import corpus_pipeline
from lakeshore.llm import secrets, tool_calls


def test_arguments_that_json_text_cannot_hold_are_faults():
    schema = {"t": {"type": "object", "properties": {"n": {"type": ["integer", "null"]}}}}
    check = lambda text: tool_calls.check_arguments("t", text, schema)
    assert check('{"n": null}') == {"json": '{"n":null}', "faults": []} and check('{"n": 3}')["faults"] == []
    assert check('{"n": true}')["faults"] == ["$.n: not of type integer or null"]
    assert all(check(text) == {"json": None, "faults": ["$: not JSON"]} for text in ('{"n": NaN}', '{"x": 1e999}', r'{"x": "\ud800"}'))


def test_long_dotted_text_is_scanned_once(spark):
    texts = ["a." * 500_000, "x.password = hX7#kd!2 end", "seen a.Rk82mQp17LzN54vTd02WbXc9 here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.monotonic()
    masked = [r["text"] for r in secrets.redact_secrets(docs, secrets.scan_secrets(docs)).orderBy("doc_id").collect()]
    assert masked == [texts[0], "x.password = [secret] end", "seen a.[secret] here"]
    assert time.monotonic() - start < 120


def test_stages_keep_columns_named_like_their_results(spark, tmp_path):
    rows = [(i, f"{word} {word} number {i}", lang, "mine", "too") for i, (word, lang) in enumerate([("kato", "aa"), ("strz", "bb")] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string, found string")
    spark.createDataFrame([(1, "a passage of some benchmark")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for stage in (corpus_pipeline.identify_languages, corpus_pipeline.drop_contaminated):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and {(r["language"], r["found"]) for r in kept.collect()} == {("mine", "too")}
