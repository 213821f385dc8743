"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers read the words of a clause as symbols: insults, threats,
targets, negations and reported speech.  Their composition is one machine
whose path weight is the clause's toxicity, so an insult aimed at somebody
counts more than one that is denied or quoted.  Insult words and word stems
are learned from labelled documents; the other word lists are fixed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lakeshore.llm.words import plain_words, utf8_rows

# Labelled documents of each class that training reads.
SAMPLE_PER_CLASS = 3000
STEM_CHARACTERS = range(4, 9)
MIN_DOCUMENTS = 4
MIN_LOG_ODDS = 2.5
CLAUSE_END = re.compile(rb"[.!?;\n]+")

# Word lists of the fixed transducers.
THREATS = ("kill", "hurt", "destroy", "beat", "burn", "shoot", "stab", "smash", "strangle", "attack")
TARGETS = ("you", "your", "yourself", "he", "she", "they", "them", "him", "her", "u", "du", "dich", "tu", "te", "vous", "usted")
NEGATIONS = ("not", "never", "no", "isn", "aren", "don", "doesn", "nicht", "kein", "ne", "pas", "nunca")
REPORTS = ("said", "says", "called", "wrote", "claimed", "quoted", "reported", "sagte", "dit", "dijo")

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

SCORE = pa.struct({"score": pa.float64(), "clauses": pa.list_(pa.struct({"number": pa.int64(), "weight": pa.float64(), "text": pa.string()}))})


class Transducer(NamedTuple):
    """``moves`` maps (state, symbol) to (state, factor); other symbols loop with factor 1."""

    moves: dict[tuple[int, int], tuple[int, float]]

    def step(self, state: int, symbol: int) -> tuple[int, float]:
        return self.moves.get((state, symbol), (state, 1.0))


# A target before or after an insult or threat raises its weight once.
AIMED = Transducer({(0, TARGET): (1, 1.0), (1, INSULT): (2, 1.5), (1, THREAT): (2, 2.0), (0, INSULT): (3, 1.0), (0, THREAT): (3, 0.5), (3, TARGET): (2, 1.5)})
# A negation covers the next insult or threat.
DENIED = Transducer({(0, NEGATION): (1, 1.0), (1, INSULT): (0, 0.3), (1, THREAT): (0, 0.2)})
# Words after a verb of saying belong to somebody else.
QUOTED = Transducer({(0, REPORT): (1, 1.0), (1, INSULT): (1, 0.5), (1, THREAT): (1, 0.5)})


def compose(*parts: Transducer) -> Transducer:
    """One machine that runs all parts side by side and multiplies their factors."""
    moves: dict[tuple[int, int], tuple[int, float]] = {}
    numbers = {(0,) * len(parts): 0}
    open_states = list(numbers)
    while open_states:
        states = open_states.pop()
        for symbol in range(1, REPORT + 1):
            results = [part.step(state, symbol) for part, state in zip(parts, states, strict=True)]
            after = tuple(state for state, _ in results)
            if after not in numbers:
                numbers[after] = len(numbers)
                open_states.append(after)
            moves[numbers[states], symbol] = (numbers[after], math.prod(factor for _, factor in results))
    return Transducer(moves)


GRAMMAR = compose(AIMED, DENIED, QUOTED)


class ToxicityModel(NamedTuple):
    """Weights of insult words and stems, and the logistic scale of a document."""

    words: dict[bytes, float]
    stems: dict[bytes, float]
    slope: float
    offset: float

    def insult(self, word: bytes) -> float:
        if word in self.words:
            return self.words[word]
        return max((self.stems.get(word[:n], 0.0) for n in STEM_CHARACTERS), default=0.0) if self.stems else 0.0

    def clause_weight(self, words: list[bytes], known: dict[bytes, tuple[int, float]]) -> float:
        state, total = 0, 0.0
        for word in words:
            symbol, weight = known.get(word, (OTHER, 0.0))
            if symbol:
                state, factor = GRAMMAR.step(state, symbol)
                total += weight * factor
        return total

    def symbols(self, words: set[bytes]) -> dict[bytes, tuple[int, float]]:
        """The words that a transducer reads, with their symbol and weight."""
        known = {word: FIXED[word] for word in FIXED.keys() & words}
        for word in words:
            weight = self.insult(word)
            if weight:
                known[word] = (INSULT, weight)
        return known

    def evidence(self, text: bytes) -> tuple[float, list[dict]]:
        known = self.symbols(set(plain_words(text)))
        if all(symbol not in (INSULT, THREAT) for symbol, _ in known.values()):
            return 0.0, []
        clauses = []
        for number, clause in enumerate(CLAUSE_END.split(text)):
            weight = self.clause_weight(plain_words(clause), known)
            if weight:
                clauses.append({"number": number, "weight": weight, "text": clause.strip().decode(errors="replace")})
        return sum(clause["weight"] for clause in clauses), clauses

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * math.log1p(evidence) + self.offset))))


FIXED = {
    word.encode(): (symbol, weight)
    for symbol, weight, words in ((TARGET, 0.0, TARGETS), (NEGATION, 0.0, NEGATIONS), (REPORT, 0.0, REPORTS), (THREAT, 4.0, THREATS))
    for word in words
}


def log_odds(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int) -> dict[bytes, float]:
    """How much likelier each term is in toxic documents, where that is much."""
    odds = {}
    for term, n in toxic.items():
        if n >= MIN_DOCUMENTS:
            value = math.log((n + 0.5) / (n_toxic + 1)) - math.log((clean[term] + 0.5) / (n_clean + 1))
            if value >= MIN_LOG_ODDS:
                odds[term] = value
    return odds


def fit_scale(evidence: list[float], labels: list[int]) -> tuple[float, float]:
    """Logistic slope and offset on log evidence, by Newton steps with a small ridge."""
    slope, offset = 1.0, -1.0
    xs = [math.log1p(e) for e in evidence]
    for _ in range(30):
        g0 = g1 = 0.0
        h00 = h11 = 0.01 * len(xs) / 100 + 1e-6
        h01 = 0.0
        for x, y in zip(xs, labels, strict=True):
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, slope * x + offset))))
            w = p * (1 - p)
            g0, g1, h00, h01, h11 = g0 + p - y, g1 + (p - y) * x, h00 + w, h01 + w * x, h11 + w * x * x
        det = h00 * h11 - h01 * h01
        slope -= (h00 * g1 - h01 * g0) / det
        offset -= (h11 * g0 - h01 * g1) / det
        slope, offset = min(20.0, max(0.1, slope)), min(10.0, max(-10.0, offset))
    return slope, offset


def fit_toxicity(texts: list[bytes], labels: list[int]) -> ToxicityModel:
    """Learns insult words and stems, then the scale of the document score."""
    counts = {label: (Counter(), Counter()) for label in (0, 1)}
    for text, label in zip(texts, labels, strict=True):
        words = set(plain_words(text))
        counts[label][0].update(words)
        counts[label][1].update({word[:n] for word in words for n in STEM_CHARACTERS if len(word) >= n})
    sizes = labels.count(1), labels.count(0)
    model = ToxicityModel(log_odds(counts[1][0], counts[0][0], *sizes), log_odds(counts[1][1], counts[0][1], *sizes), 1.0, 0.0)
    slope, offset = fit_scale([model.evidence(text)[0] for text in texts], labels)
    return model._replace(slope=slope, offset=offset)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, text_column: str = "text", label_column: str = "toxic", key_column: str = "doc_id", per_class: int = SAMPLE_PER_CLASS
) -> ToxicityModel:
    """A model from about ``per_class`` hashed documents labelled 1 and as many labelled 0.

    Rows with a NULL text or label are left out.  Without any label 1 the
    model has no insult words and scores threats alone.  The sample is drawn
    from the labels, so that only its few keys travel to the texts.
    """
    texts = docs.where(F.col(text_column).isNotNull()).select(key_column, text_column)
    labelled = labels.where(F.col(label_column).isin(0, 1)).select(key_column, label_column).join(texts.select(key_column), key_column, "left_semi")
    counts = {row[0]: row[1] for row in labelled.groupBy(label_column).count().collect()}
    dice = F.pmod(F.xxhash64(F.lit("toxicity"), key_column), F.lit(1 << 20)) / (1 << 20)
    share = F.when(F.col(label_column) == 1, min(1.0, per_class / counts.get(1, 1))).otherwise(min(1.0, per_class / counts.get(0, 1)))
    chosen = labelled.where(dice < share).distinct()
    sample = texts.join(F.broadcast(chosen), key_column).select(F.encode(text_column, "UTF-8"), label_column).toLocalIterator()
    rows = sorted((bytes(text), int(label)) for text, label in sample)
    return fit_toxicity([text for text, _ in rows], [label for _, label in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The input rows with a struct column ``toxicity``.

    ``score`` is the probability of the label, from the summed weight of all
    matched clauses, which ``clauses`` lists with their number, weight and
    text.  NULL and empty texts match nothing and get the score of a clean
    document.  All columns of the input stay, except one named ``toxicity``.
    """

    @F.arrow_udf(from_arrow_type(SCORE))
    def score(texts: pa.Array) -> pa.Array:
        found = (model.evidence(text) for text in utf8_rows(texts))
        return pa.array([{"score": model.probability(weight), "clauses": clauses} for weight, clauses in found], SCORE)

    return docs.withColumn("toxicity", score(F.col(text_column)))
