"""Toxicity of texts: FTRL-proximal logistic regression over hashed words, word pairs and skip pairs."""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.llm.hashing import WordHashes
from verba.llm.labelled import training_sample

WORD = re.compile(r"[^\W\d_]+")
SLOT_BITS = 22
TRAINING_ROWS = 6000
EPOCHS = 4
THRESHOLD = 0.7


def text_slots(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The slots that a text's words, neighbouring pairs and pairs with one word between them fall into.

    Words are runs of letters in lower case; each slot counts once.
    """
    words = WORD.findall((text or "").lower())
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    pair = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    skip = one[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + one[2:]
    every = np.concatenate((one, pair, skip)) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(every >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """Non-zero weights by slot, in slot order, and the weight every text has."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, dense: np.ndarray, slots: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + dense[slots].sum(), -35, 35))))

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << SLOT_BITS)
        out[self.slots] = self.weights
        return out


def fit_ftrl(rows: list[tuple[int, np.ndarray]], alpha=3.0, beta=1.0, l1=8.0, l2=0.1, epochs=EPOCHS) -> ToxicityModel:
    """Follow the regularised leader over `rows` of (target, slots), in their order, `epochs` times.

    Each weight has its own learning rate, which falls with the gradients it
    has seen, and stays zero until they outweigh `l1`.
    """
    z, n = np.zeros((1 << SLOT_BITS) + 1), np.zeros((1 << SLOT_BITS) + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        push = np.abs(z[at]) - np.append(np.full(len(at) - 1, l1), 0.0)
        return np.where(push > 0, -np.sign(z[at]) * push / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    rows = [(target, np.append(slots, 1 << SLOT_BITS)) for target, slots in rows]
    for _ in range(epochs):
        for target, at in rows:
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - target
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    w = weights(np.arange((1 << SLOT_BITS) + 1))
    kept = np.flatnonzero(w[:-1])
    return ToxicityModel(kept, w[kept], float(w[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most `max_rows` labelled documents; without any, every text scores one half.

    Tasks turn whole texts into slots; only those of the bounded sample come
    to the driver.
    """

    def slot_batches(batches):
        hashes = WordHashes()
        for batch in batches:
            slots = [text_slots(text.as_py(), hashes).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(slots, pa.binary())], ["target", "slots"])

    sample = training_sample(docs, labels, label, max_rows).mapInArrow(slot_batches, "target int, slots binary").toArrow()
    rows = [(t, np.frombuffer(s, np.int32)) for t, s in zip(*(sample.column(i).to_pylist() for i in (0, 1)), strict=True)]
    rows.sort(key=lambda row: crc32(row[1].tobytes()))
    return fit_ftrl(rows)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`doc_id` and the `score` (0 to 1) of each whole text; null and empty texts get the score of no words."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches):
        hashes, dense = WordHashes(), sent.value.dense()
        for batch in batches:
            scores = [sent.value.score(dense, text_slots(text.as_py(), hashes)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score_batches, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below `threshold`, with all their columns, read once and not moved."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep_batches(batches):
        hashes, dense = WordHashes(), sent.value.dense()
        for batch in batches:
            clean = [sent.value.score(dense, text_slots(text.as_py(), hashes)) < threshold for text in batch.column(at)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep_batches, docs.schema)
