"""Quality of texts: a factorisation machine over hashed words and the structure of the text."""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.llm.hashing import WordHashes
from verba.llm.labelled import training_sample

WORD_BITS = 16
FACTORS = 8
TRAINING_ROWS = 6000
EPOCHS = 4
THRESHOLD = 0.3

# Kind of each byte: letter, capital, digit, white space, line end, bar, exclamation mark, other sign, part of a longer character.
KINDS = np.full(256, 7)
KINDS[[*range(97, 123)]] = 0
KINDS[[*range(65, 91)]] = 1
KINDS[[*range(48, 58)]] = 2
KINDS[[9, 11, 12, 13, 32]] = 3
KINDS[10], KINDS[124], KINDS[33] = 4, 5, 6
KINDS[128:] = 8
KINDS = KINDS.astype(np.uint8)
STATISTICS = 9 + 6


def text_features(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text: shares of byte kinds, word statistics and its distinct words.

    Statistics hold the first `STATISTICS` slots. Words, split at white
    space and in lower case, follow; their values together have length one,
    so that long texts do not outweigh short ones.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    words = (text or "").lower().split()
    shares = np.bincount(KINDS[data], minlength=9) / max(1, len(data))
    slots, counts = np.unique(np.fromiter(map(hashes.__getitem__, words), np.int64, len(words)) & ((1 << WORD_BITS) - 1), return_counts=True)
    total = max(1, len(words))
    metadata = np.log1p([len(data), len(words), shares[4] * len(data)]) / 10
    spread = [len(slots) / total, counts.max(initial=0) / total, len(data) / total / 20]
    statistics = np.concatenate((np.sqrt(shares), metadata, spread))
    values = np.full(len(slots), 1 / np.sqrt(max(1, len(slots))))
    return np.concatenate((np.arange(STATISTICS), slots + STATISTICS)).astype(np.int32), np.concatenate((statistics, values)).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Linear weights, and a short vector for each slot whose products weigh pairs of features."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, slots: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1; pairs are summed in linear time as half of (square of sums - sum of squares)."""
        mixed = self.factors[slots] * values[:, None]
        pairs = 0.5 * float((mixed.sum(axis=0) ** 2 - (mixed**2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.linear[slots] @ values + pairs, -35, 35))))


def fit_machine(rows, epochs=EPOCHS, rate=0.1, decay=1e-4, seed=7) -> FactorisationMachine:
    """Stochastic gradient descent over `rows` of (target, slots, values), with a learning rate for each slot."""
    size = STATISTICS + (1 << WORD_BITS)
    draw = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(size, np.float32), draw.normal(0, 0.05, (size, FACTORS)).astype(np.float32))
    seen_linear, seen_factors = np.full(size, 1e-2, np.float32), np.full((size, FACTORS), 1e-2, np.float32)
    for _ in range(epochs):
        for i in draw.permutation(len(rows)):
            target, slots, values = rows[i]
            error = model.score(slots, values) - target
            model.bias -= 0.05 * error
            vectors, x = model.factors[slots], values[:, None]
            slope = error * values + decay * model.linear[slots]
            slopes = error * x * ((vectors * x).sum(axis=0) - vectors * x) + decay * vectors
            seen_linear[slots] += slope**2
            seen_factors[slots] += slopes**2
            model.linear[slots] -= rate * slope / np.sqrt(seen_linear[slots])
            model.factors[slots] -= rate / 2 * slopes / np.sqrt(seen_factors[slots])
    return model


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most `max_rows` labelled documents; without any, every text scores about one half.

    Tasks turn whole texts into features; only those of the bounded sample
    come to the driver.
    """

    def feature_batches(batches):
        hashes = WordHashes()
        for batch in batches:
            rows = [text_features(text.as_py(), hashes) for text in batch.column(1)]
            slots, values = (pa.array([row[i].tobytes() for row in rows], pa.binary()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), slots, values], ["target", "slots", "values"])

    sample = training_sample(docs, labels, label, max_rows).mapInArrow(feature_batches, "target int, slots binary, values binary").toArrow()
    rows = [
        (t, np.frombuffer(s, np.int32), np.frombuffer(v, np.float32))
        for t, s, v in zip(*(sample.column(i).to_pylist() for i in range(3)), strict=True)
    ]
    rows.sort(key=lambda row: (crc32(row[1].tobytes()), row[0]))
    return fit_machine(rows)


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """`doc_id` and the `score` (0 to 1, higher is better) of each whole text; null counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches):
        hashes = WordHashes()
        for batch in batches:
            scores = [sent.value.score(*text_features(text.as_py(), hashes)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score_batches, "doc_id long, score double")
