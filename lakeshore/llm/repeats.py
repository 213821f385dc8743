"""Removing passages that also start in a document with a smaller id.

An anchor, chosen by content alone, falls into every passage of the given
length, so equal passages have equal anchors at equal places.  Neighbouring
passages around one anchor are compared together, as a span.  Only where spans
differ but share their core, the bytes that all their passages have in common,
are they cut into narrower spans and compared again, down to single passages.
Spans are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lakeshore.llm.scratch import Scratch
from lakeshore.llm.words import utf8_rows

PASSAGE_BYTES = 50
ANCHOR_BYTES = 16
# Passages per span in each further comparison, the last one passage by passage.
SPAN_WIDTHS = (6, 1)
# Short texts are hashed together, up to about this many bytes at once.
GROUP_BYTES = 1 << 15
# An odd multiplier; powers of it weigh the bytes of a hashed run.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SPAN_COLUMNS = ["core", "span", "spot", "doc_id", "row_key"]
KEPT = pa.struct({"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "sha256": pa.string(), "kept": pa.binary()})


def run_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of ``ANCHOR_BYTES``, a power of two, by doubling."""
    if len(data) < ANCHOR_BYTES:
        return np.empty(0, np.uint64)
    runs, have, factor = data.astype(np.uint64), 1, MULTIPLIER
    runs += np.uint64(1)
    with np.errstate(over="ignore"):
        while have < ANCHOR_BYTES:
            longer = runs[:-have] * factor
            longer += runs[have:]
            runs, have, factor = longer, have * 2, factor * factor
    return mix(runs)


def hashes_at(runs: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes at ``starts``, from the runs that cover them."""
    total = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - ANCHOR_BYTES, ANCHOR_BYTES), length - ANCHOR_BYTES]:
        total = mix(total * MULTIPLIER + runs[starts + offset])
    return total


def mix(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(31))
    values *= MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the least value in every window, by its upper half, leftmost first."""
    least, have = (values & ~np.uint64(0xFFFFFFFF)) | np.arange(len(values), dtype=np.uint64), 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def pack_spots(first: np.ndarray, last: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """One number for the first and last passage start of a span and the place of its anchor."""
    return anchor << 12 | (anchor - first) << 6 | (anchor - last)


def unpack_spots(spots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    anchor = spots >> 12
    return anchor - (spots >> 6 & 63), anchor - (spots & 63), anchor


def span_hashes(runs: np.ndarray, first: np.ndarray, last: np.ndarray, passage: int) -> np.ndarray:
    """The passages at both ends of a span cover it, so their hashes stand for all its bytes."""
    return mix(hashes_at(runs, first, passage) * MULTIPLIER + hashes_at(runs, last, passage) + (last - first).astype(np.uint64))


def anchored_spans(data: np.ndarray, sizes: np.ndarray, passage: int = PASSAGE_BYTES) -> tuple[np.ndarray, ...]:
    """Core hash, span hash and spot of the passages around every anchor.

    ``data`` holds texts of the given sizes one after the other.  The anchor of
    a passage is the least hashed run within it.  Passages in a row with one
    anchor form a span, whose core is the anchor.
    """
    starts = np.flatnonzero(np.arange(passage, len(data) + passage) <= np.repeat(np.cumsum(sizes), sizes))
    if not len(starts):
        return (np.empty(0, np.int64),) * 3
    runs = run_hashes(data)
    places = least_places(runs, passage - ANCHOR_BYTES + 1)[starts]
    begins = np.flatnonzero(np.diff(places, prepend=-1))
    first, last = starts[begins], starts[np.append(begins[1:], len(starts)) - 1]
    anchor = places[begins]
    return runs[anchor].view(np.int64), span_hashes(runs, first, last, passage).view(np.int64), pack_spots(first, last, anchor)


def narrower_spans(data: np.ndarray, spots: np.ndarray, width: int, passage: int = PASSAGE_BYTES) -> tuple[np.ndarray, ...]:
    """The listed spans, cut into spans of up to ``width`` passages, as in ``anchored_spans``.

    Cuts lie at fixed distances before the anchor, so equal passages of two
    texts fall into spans with equal cores.
    """
    if not len(spots):
        return (np.empty(0, np.int64),) * 3
    first, last, anchor = unpack_spots(spots)
    sizes = last - first + 1
    anchors = np.repeat(anchor, sizes)
    starts = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    step = (anchors - starts) // width
    begins = np.flatnonzero((np.diff(step, prepend=-1) != 0) | (np.diff(anchors, prepend=-1) != 0))
    first, last = starts[begins], starts[np.append(begins[1:], len(starts)) - 1]
    anchor, step = anchors[begins], step[begins]
    runs = run_hashes(data)
    cores = mix(hashes_at(runs, anchor - step * width, passage - width + 1) + step.astype(np.uint64))
    return cores.view(np.int64), span_hashes(runs, first, last, passage).view(np.int64), pack_spots(first, last, anchor)


def cut_passages(text: bytes, spots: np.ndarray, passage: int = PASSAGE_BYTES) -> dict:
    """What is left without the passages of the listed spans, and how much went."""
    first, last, _ = unpack_spots(spots)
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, last + passage, -1)
    gone = np.cumsum(edges[:-1]) > 0
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return {"n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": spans, "sha256": hashlib.sha256(kept).hexdigest(), "kept": kept}


def text_groups(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    """The texts in groups of about ``GROUP_BYTES``; a longer text ends its group."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def span_rows(width: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes the spans of ``(doc_id, row_key, text)`` rows, or narrower ones of the spans that the rows list."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, done = [], 0
            for texts in text_groups(utf8_rows(batch[2])):
                rows = batch.slice(done, len(texts))
                done += len(texts)
                sizes = np.array([len(text) for text in texts])
                offsets = np.cumsum(sizes) - sizes
                data = np.frombuffer(b"".join(texts), np.uint8)
                if width is None:
                    cores, spans, spots = anchored_spans(data, sizes)
                else:
                    spots = np.concatenate([spot_values(found) + (offset << 12) for found, offset in zip(rows[3], offsets, strict=True)])
                    cores, spans, spots = narrower_spans(data, spots, width)
                owner = np.searchsorted(offsets, spots >> 12, side="right") - 1
                parts.append((cores, spans, spots - (offsets[owner] << 12), rows[0].to_numpy()[owner], rows[1].to_numpy()[owner]))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)], SPAN_COLUMNS)

    return make


def spot_values(spots: pa.ListScalar) -> np.ndarray:
    return np.sort(spots.values.to_numpy()) if spots.is_valid else np.empty(0, np.int64)


def listed(spans: DataFrame) -> DataFrame:
    """The spots of every text."""
    return spans.groupBy("row_key").agg(F.collect_set("spot").alias("spots"))


def compare_spans(spans: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Spans that an earlier document has as a whole, and those to compare more closely.

    The latter are the spans of the first document that has them, where another
    span has the same core.
    """
    cores = spans.groupBy("core").agg(*[take(name).alias(f"{end}_{name}") for name in ("doc_id", "span") for end, take in (("least", F.min), ("most", F.max))])
    shared = scratch.save(cores.where("least_doc_id < most_doc_id").select("core", F.expr("least_span < most_span").alias("differs")))
    hits = scratch.save(spans.join(shared, "core").drop("core"))
    scratch.drop(shared)
    owners = hits.groupBy("span").agg(F.min("doc_id").alias("owner"))
    judged = hits.join(owners, "span").where("doc_id > owner OR differs")
    judged = scratch.save(judged.select("row_key", "spot", F.expr("doc_id > owner").alias("repeated")))
    scratch.drop(hits)
    return judged.where("repeated"), judged.where("NOT repeated")


def repeated_spans(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """``row_key`` and the ``spots`` of passages that earlier documents have."""
    schema = ", ".join(f"{name} long" for name in SPAN_COLUMNS)
    repeated, unsettled = compare_spans(rows.mapInArrow(span_rows(None), schema), scratch)
    for width in SPAN_WIDTHS:
        texts = rows.join(listed(unsettled), "row_key").select(*rows.columns, "spots")
        spans = scratch.save(texts.mapInArrow(span_rows(width), schema))
        settled, unsettled = compare_spans(spans, scratch)
        scratch.drop(spans)
        repeated = repeated.unionByName(settled)
    return listed(repeated)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The input rows with a struct column ``repeats``.

    A byte goes if a passage of ``PASSAGE_BYTES`` over it also starts in a
    document with a smaller id; passages are judged on the input.  The struct
    has the sizes, the number of removed runs, and the bytes kept with their
    checksum.  NULL texts are empty.  Rows with a NULL id stay whole and remove
    nothing elsewhere, as do passages within one id.  Other columns stay,
    except one named ``repeats``.
    """
    keyed = docs.withColumn("_row_key", F.xxhash64(id_column, text_column))
    rows = keyed.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
    rows = rows.select(F.col(id_column).cast("long").alias("doc_id"), F.col("_row_key").alias("row_key"), F.col(text_column).alias("text"))
    spans = repeated_spans(rows, Scratch(docs.sparkSession, "repeats")).toDF("_row_key", "_spots")

    @F.arrow_udf(from_arrow_type(KEPT))
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.array([cut_passages(text, spot_values(found)) for text, found in zip(utf8_rows(texts), removed, strict=True)], KEPT)

    return keyed.join(spans, "_row_key", "left").withColumn("repeats", cut(F.col(text_column), F.col("_spots"))).drop("_row_key", "_spots")
