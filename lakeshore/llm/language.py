"""Language identification with a bidirectional gated recurrent network on bytes.

The network reads windows of a text's UTF-8 bytes in both directions, labels
every position, and the document's probabilities are the mean over all of its
positions.  Training is back-propagation through time in numpy, on windows
from a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lakeshore.llm.words import utf8_rows

UNDETERMINED = "und"
LETTER = r"\p{L}"
WINDOW_BYTES = 48
HIDDEN = 8
# Labelled documents per language that training reads, and bytes of each.
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_CHARACTERS = 240
TRAINING_STEPS = 600
BATCH_WINDOWS = 256
LEARNING_RATE = 0.02
# Windows scored at once, which bounds the memory for any text length.
SCORED_WINDOWS = 4096

ONE_HOT = np.eye(256, dtype=np.float32)

GUESS = pa.struct({"lang": pa.string(), "score": pa.float64()})


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def byte_windows(texts: list[bytes], length: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts as ``(length, windows)``, zero-padded, and each window's text."""
    counts = np.fromiter((-(-len(t) // length) for t in texts), np.int64, len(texts))
    padded = b"".join(t.ljust(n * length, b"\0") for t, n in zip(texts, counts.tolist(), strict=True))
    return np.frombuffer(padded, np.uint8).reshape(-1, length).T, np.repeat(np.arange(len(texts)), counts)


class ByteGru:
    """One reading direction: gates from a table row per byte and the last state.

    Weights are stored as (gates * hidden) rows and states as (hidden, windows)
    columns, so every step is one small matrix product over all windows.
    """

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.hidden = hidden
        self.table = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
        self.gates = rng.normal(0, 0.3, (2 * hidden, hidden)).astype(np.float32)
        self.fresh = rng.normal(0, 0.3, (hidden, hidden)).astype(np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.table, self.gates, self.fresh]

    def forward(self, steps: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
        h = self.hidden
        state = np.zeros((h, steps.shape[1]), np.float32)
        columns = np.ascontiguousarray(self.table.T)
        for row in steps:
            entered = columns.take(row, axis=1)
            gate = self.gates @ state
            gate += entered[: 2 * h]
            gate = sigmoid(gate)
            update, reset = gate[:h], gate[h:]
            offered = self.fresh @ (reset * state)
            offered += entered[2 * h :]
            np.tanh(offered, out=offered)
            if keep is not None:
                keep.append((row, state, update, reset, offered))
            state = state + update * (offered - state)
            yield state

    def backward(self, kept: list, errors: list[np.ndarray]) -> list[np.ndarray]:
        h = self.hidden
        d_table, d_gates, d_fresh = (np.zeros_like(p) for p in self.parameters())
        carried = np.zeros_like(errors[0])
        for (row, state, update, reset, offered), error in zip(reversed(kept), reversed(errors), strict=True):
            carried = carried + error
            d_offered = carried * update * (1 - offered**2)
            through = self.fresh.T @ d_offered
            d_gate = np.concatenate([carried * (offered - state) * update * (1 - update), through * state * reset * (1 - reset)])
            d_fresh += d_offered @ (reset * state).T
            d_gates += d_gate @ state.T
            d_table += ONE_HOT[row].T @ np.concatenate([d_gate, d_offered]).T
            carried = carried * (1 - update) + through * reset + self.gates.T @ d_gate
        return [d_table, d_gates, d_fresh]


class LanguageModel:
    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = ByteGru(rng, hidden), ByteGru(rng, hidden)
        self.output = rng.normal(0, 0.3, (len(languages), 2 * hidden)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [*self.ahead.parameters(), *self.back.parameters(), self.output, self.bias]

    def position_labels(self, steps: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States and language probabilities, by position, for all windows."""
        h, (length, windows) = self.ahead.hidden, steps.shape
        states = np.empty((length, 2 * h, windows), np.float32)
        for at, state in enumerate(self.ahead.forward(steps, keep and keep[0])):
            states[at, :h] = state
        for at, state in enumerate(self.back.forward(steps[::-1], keep and keep[1])):
            states[length - 1 - at, h:] = state
        scores = self.output @ states
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return states, scores

    def train_batch(self, steps: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        h, keep = self.ahead.hidden, ([], [])
        states, wrong = self.position_labels(steps, keep)
        wrong[:, labels, np.arange(len(labels))] -= 1
        wrong *= (steps != 0)[:, None, :] / max(1, np.count_nonzero(steps))
        back = self.output.T @ wrong
        ahead_grads = self.ahead.backward(keep[0], list(back[:, :h]))
        back_grads = self.back.backward(keep[1], list(back[::-1, h:]))
        return [*ahead_grads, *back_grads, np.einsum("tlw,tsw->ls", wrong, states), wrong.sum(axis=(0, 2))[:, None]]

    def fit(self, texts: list[bytes], labels: list[str], training_steps: int = TRAINING_STEPS, seed: int = 6) -> LanguageModel:
        """Adam over windows drawn epoch by epoch; the learning rate falls to zero."""
        steps, owner = byte_windows(texts)
        classes = np.array([self.languages.index(label) for label in labels])[owner]
        rng, moments = np.random.default_rng(seed), [(np.zeros_like(p), np.zeros_like(p)) for p in self.parameters()]
        order = np.empty(0, np.int64)
        for done in range(training_steps):
            while len(order) < BATCH_WINDOWS:
                order = np.concatenate([order, rng.permutation(len(owner))])
            chosen, order = order[:BATCH_WINDOWS], order[BATCH_WINDOWS:]
            grads = self.train_batch(np.ascontiguousarray(steps[:, chosen]), classes[chosen])
            for p, g, (mean, square) in zip(self.parameters(), grads, moments, strict=True):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                step = (mean / (1 - 0.9 ** (done + 1))) / (np.sqrt(square / (1 - 0.99 ** (done + 1))) + 1e-8)
                p -= LEARNING_RATE * (1 - done / training_steps) * step
        return self

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean language probabilities over all positions of each text."""
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        steps, owner = byte_windows(texts)
        for at in range(0, len(owner), SCORED_WINDOWS):
            block, own = np.ascontiguousarray(steps[:, at : at + SCORED_WINDOWS]), owner[at : at + SCORED_WINDOWS]
            real = block != 0
            pooled = np.einsum("tlw,tw->wl", self.position_labels(block)[1], real.astype(np.float32))
            np.add.at(sums, own, pooled)
            np.add.at(counts, own, real.sum(axis=0))
        return sums / np.maximum(counts, 1)[:, None]


def train_language_model(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang", key_column: str = "doc_id",
    per_language: int = SAMPLE_PER_LANGUAGE, characters: int = SAMPLE_CHARACTERS,
) -> LanguageModel | None:
    """A model of the non-NULL languages in ``docs``; None if there are none.

    Training reads about ``per_language`` documents of each language, chosen
    by a hash, and ``characters`` from a hashed place in each.
    """
    labelled = docs.where(F.col(language_column).isNotNull() & (F.length(text_column) > 0))
    counts = {row[0]: row[1] for row in labelled.groupBy(language_column).count().collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    dice = F.pmod(F.xxhash64(F.lit("sample"), key_column), F.lit(1 << 20)) / (1 << 20)
    start = F.pmod(F.xxhash64(F.lit("place"), key_column), F.greatest(F.lit(1), F.length(text_column) - characters)) + 1
    excerpt = F.substring(F.col(text_column), start.cast("int"), F.lit(characters))
    sample = labelled.where(dice < shares[F.col(language_column)]).select(F.encode(excerpt, "UTF-8"), language_column, F.xxhash64(key_column, excerpt)).collect()
    rows = sorted((key, lang, bytes(text)) for text, lang, key in sample)
    return LanguageModel(sorted(counts)).fit([text for _, _, text in rows], [lang for _, lang, _ in rows])


def identify_language(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """The input rows with a struct column ``language`` of ``lang`` and ``score``.

    Every byte of every text is read.  The score is the pooled probability of
    the language given.  A NULL text, one without a letter, and any text when
    there is no model get ``und`` with score 0.  All columns of the input
    stay, except one named ``language``.
    """

    @F.arrow_udf(from_arrow_type(GUESS))
    def guess(texts: pa.Array) -> pa.Array:
        guesses = []
        held: list[bytes] = []

        def flush() -> None:
            if held:
                chances = model.predict(held)
                best = chances.argmax(axis=1)
                guesses.extend({"lang": model.languages[b], "score": float(min(1.0, row[b]))} for b, row in zip(best.tolist(), chances, strict=True))
                held.clear()

        size = 0
        for text in utf8_rows(texts):
            held.append(text)
            size += len(text)
            if size > SCORED_WINDOWS * WINDOW_BYTES:
                flush()
                size = 0
        flush()
        return pa.array(guesses, GUESS)

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumn("language", unknown)
    lettered = F.coalesce(F.col(text_column).rlike(LETTER), F.lit(False))
    return docs.withColumn("language", F.when(lettered, guess(F.col(text_column))).otherwise(unknown))
