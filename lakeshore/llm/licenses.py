"""Fuzzy search for short licence notices in documents.

A notice with at most ``k`` word errors still holds one of its ``k + 1`` parts
unchanged.  Those parts are the seeds: one exact multi-pattern pass finds them,
and the notice's pattern, with bounded edits, then checks the text around each
seed and gives the span and its number of edits.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lakeshore.llm.words import plain_words, utf8_rows

# Word sequences that name a licence wherever they stand unchanged.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Short notices that are also recognised with a few edits.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license version 2 0": "mpl-2",
    "creative commons attribution sharealike": "cc-by-sa",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# One edit is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 12

MATCH = pa.struct({"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "text": pa.string(), "edits": pa.int64()})
SCAN = pa.struct({
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.list_(pa.string()), "labels": pa.list_(pa.string()), "score": pa.float64(), "matches": pa.list_(MATCH),
})


class Notice(NamedTuple):
    label: str
    length: int
    edits: int
    pattern: regex.Pattern


def seeds_of(notice: bytes, edits: int) -> list[tuple[int, bytes]]:
    """``edits + 1`` parts of nearly equal length, with their offsets."""
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


class NoticeSearch:
    """Searches lines of words joined by single spaces, padded with a space.

    Lines are bytes read as Latin-1, so one character is one byte and the
    automaton and the patterns share positions.
    """

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], characters_per_edit: int):
        self.phrases = [(f" {phrase} ".encode(), label) for phrase, label in phrases.items()]
        self.notices = []
        seeds: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (text, label) in enumerate(notices.items()):
            line = text.encode()
            edits = len(line) // characters_per_edit
            escaped = regex.escape(line.decode("latin-1"), literal_spaces=True)
            self.notices.append(Notice(label, len(line), edits, regex.compile(rf"(?b)(?<= )(?:{escaped}){{e<={edits}}}(?= )")))
            for offset, seed in seeds_of(line, edits):
                seeds[seed.decode("latin-1")].append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.automaton.add_word(seed, (len(seed), uses))
        self.automaton.make_automaton()

    def windows(self, line: str) -> dict[int, list[list[int]]]:
        """Per notice, the joined stretches that may hold it, from its seeds."""
        found: dict[int, list[list[int]]] = defaultdict(list)
        for end, (length, uses) in self.automaton.iter(line):
            for number, offset in uses:
                notice = self.notices[number]
                start = max(0, end - length - offset - notice.edits)
                stop = start + notice.length + 2 * notice.edits + 3
                if found[number] and start <= found[number][-1][1]:
                    found[number][-1][1] = max(found[number][-1][1], stop)
                else:
                    found[number].append([start, stop])
        return found

    def fuzzy(self, line: str) -> list[dict]:
        matches = []
        for number, stretches in self.windows(line).items():
            notice = self.notices[number]
            for start, stop in stretches:
                for match in notice.pattern.finditer(line, start, min(stop, len(line)), overlapped=False):
                    first = line.count(" ", 0, match.start()) - 1
                    text = match[0].encode("latin-1").decode(errors="replace")
                    matches.append({"label": notice.label, "first_word": first, "last_word": first + match[0].count(" "), "text": text, "edits": sum(match.fuzzy_counts)})
        return sorted(matches, key=lambda m: (m["first_word"], m["edits"], m["label"]))

    def scan(self, text: bytes) -> dict:
        words = plain_words(text)
        line = b" " + b" ".join(words) + b" "
        places, base = [], set()
        for phrase, label in self.phrases:
            at = line.find(phrase)
            while at >= 0:
                places.append(line.count(b" ", 0, at))
                base.add(label)
                at = line.find(phrase, at + 1)
        matches = self.fuzzy(line.decode("latin-1"))
        likeness = [1 - m["edits"] / (len(m["text"]) or 1) for m in matches]
        return {
            "n_words": len(words), "n_base": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None),
            "base_labels": sorted(base), "labels": sorted(base | {m["label"] for m in matches}),
            "score": 1.0 if places else max([0.0, *likeness]), "matches": matches,
        }


def scan_licenses(
    docs: DataFrame, text_column: str = "text", phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
    characters_per_edit: int = CHARACTERS_PER_EDIT,
) -> DataFrame:
    """The input rows with a struct column ``licenses``.

    ``matches`` has every fuzzy notice with its label, first and last word,
    text and edits.  ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` describe the exact phrases; ``labels`` joins both.
    ``score`` is 1 for an exact phrase, else the likeness of the closest
    notice, else 0.  NULL and empty texts have no words and no labels.  All
    columns of the input stay, except one named ``licenses``.
    """
    phrase_table, notice_table = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices

    @F.arrow_udf(from_arrow_type(SCAN))
    def scan(texts: pa.Array) -> pa.Array:
        search = NoticeSearch(phrase_table, notice_table, characters_per_edit)
        return pa.array([search.scan(text) for text in utf8_rows(texts)], SCAN)

    return docs.withColumn("licenses", scan(F.col(text_column)))
