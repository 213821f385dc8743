"""Finding benchmark passages in documents by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words.  A document can
only contain a window if it has the window's rarest word, so that word alone
is joined; the word's position in the window and the document's length bound
where the window can lie, and the words there are then compared exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lakeshore.llm.scratch import Scratch
from lakeshore.llm.words import plain_words, utf8_rows

WINDOW_WORDS = 13
HIT_SHARE = 20
# Benchmark text held by a task at once; more items are searched in further blocks.
BLOCK_BYTES = 16 << 20

HITS = pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64(), "items": pa.list_(pa.string())}))
FOUND = pa.struct({"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()), "hits": HITS})


def item_windows(words: list[bytes], size: int = WINDOW_WORDS) -> Iterator[tuple[bytes, ...]]:
    """All runs of ``size`` words; a shorter item is one run, an empty one none."""
    if words:
        for at in range(max(1, len(words) - size + 1)):
            yield tuple(words[at : at + size])


class WindowIndex:
    """The windows of one block of items, filed under their rarest word."""

    def __init__(self, items: list[tuple[str, bytes]], rarity: dict[bytes, int], size: int = WINDOW_WORDS):
        owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            for window in item_windows(plain_words(text), size):
                owners[window].add(item_id)
        self.by_prefix: dict[bytes, list] = defaultdict(list)
        for window, ids in owners.items():
            at = min(range(len(window)), key=lambda i: (rarity.get(window[i], 0), window[i], i))
            self.by_prefix[window[at]].append((at, window, sorted(ids)))

    def find(self, words: list[bytes]) -> list[dict]:
        found = []
        if self.by_prefix.keys().isdisjoint(words):
            return found
        for at, word in enumerate(words):
            for offset, window, ids in self.by_prefix.get(word, ()):
                first, last = at - offset, at - offset + len(window)
                if first >= 0 and last <= len(words) and words[first] == window[0] and tuple(words[first:last]) == window:
                    found.append({"first": first, "last": last, "items": ids})
        return found


def covered_words(hits: list[dict]) -> int:
    covered, end = 0, 0
    for first, last in sorted((hit["first"], hit["last"]) for hit in hits):
        covered += max(0, last - max(first, end))
        end = max(end, last)
    return covered


def item_blocks(benchmark: DataFrame, id_column: str, text_column: str, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in blocks of bounded size, read one partition at a time."""
    block, held = [], 0
    rows = benchmark.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.encode(F.col(text_column), "UTF-8")).where(F.col(text_column).isNotNull())
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, bytes(text)))
        held += len(text)
        if held >= block_bytes:
            yield block
            block, held = [], 0
    if block:
        yield block


def word_rarity(docs: DataFrame, text_column: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many documents each word of ``vocabulary`` stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for text in utf8_rows(batch.column(0)):
                for word in vocabulary.intersection(plain_words(text)):
                    seen[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counts = docs.select(text_column).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(word): n for word, n in counts.collect()}


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text",
    window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The input rows with a struct column ``found``.

    ``found.n_words`` counts the document's words, ``found.n_hit`` those
    inside an occurrence of a benchmark window, ``found.items`` lists the
    items with such windows, sorted as text, and ``found.hits`` the places.  A
    NULL or empty text has no words and no hits; an empty benchmark finds
    nothing.  All columns of the input stay, except one named ``found``.

    The benchmark is a stated query set.  Tasks hold one block of its text at
    a time, of bounded size.  A benchmark of several blocks is searched block
    after block, with the hits so far written beside the documents.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    searched = docs.withColumn("found", F.lit(None).cast(from_arrow_type(FOUND)))
    blocks = item_blocks(benchmark, item_id_column, item_text_column, block_bytes)
    for number, block in enumerate(chain(blocks, [[]])):
        if not block and number:
            break
        if number:
            searched = scratch.save(searched)
        vocabulary = {word for _, text in block for word in plain_words(text)}
        index = WindowIndex(block, word_rarity(docs, text_column, vocabulary) if vocabulary else {}, window_words)
        searched = searched.withColumn("found", search_texts(index)(F.col(text_column), F.col("found.hits")))
    return searched


def search_texts(index: WindowIndex):
    """A column function of a text and its earlier hits, giving ``found``."""

    @F.arrow_udf(from_arrow_type(FOUND))
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found = []
        for text, known in zip(utf8_rows(texts), earlier, strict=True):
            words = plain_words(text)
            hits = (known.as_py() or []) + index.find(words)
            items = sorted({item for hit in hits for item in hit["items"]})
            found.append({"n_words": len(words), "n_hit": covered_words(hits), "items": items, "hits": hits})
        return pa.array(found, FOUND)

    return search


def is_contaminated() -> Column:
    """At least one word in ``HIT_SHARE`` belongs to a benchmark passage."""
    return (F.col("found.n_hit") > 0) & (F.col("found.n_hit") * HIT_SHARE >= F.col("found.n_words"))
