"""Encode texts into SentencePiece vocabularies by N-best lattice search, and decode them back."""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NBEST = 3
CACHED_SEGMENTS = 400_000
CACHED_SEARCHES = 50_000
LONG_SEGMENT = 64
ROWS_AT_ONCE = 1000
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
PIECE_FILE = "piece_bpe_32k.model"
_EDIT = pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))])
_ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT))]))
ENCODED = (
    "doc_id long, ids array<int>, score double, "
    "alternatives array<struct<score double, edits array<struct<at int, drop int, ids array<int>>>>>, restored boolean"
)
# Ways to cut a text, finest first: runs of letters or of other signs, words and line ends, none.
PARTS = [
    re.compile(r" *(?:[^\W\d_²³¹]+|(?:(?![^\W\d_²³¹])[^ \n])+)|\n| +"),
    re.compile(r" *[^ \n]+|\n| +"),
    re.compile(r".+", re.DOTALL),
]
_loaded: dict = {}


def _as_bytes(ids: Iterable[int]) -> bytes:
    return np.fromiter(ids, np.int32).tobytes()


class PieceVocabulary:
    """Pieces of a SentencePiece model with their scores, and the segmentations of parts of text seen so far.

    A segmentation's score is the sum of its pieces' scores. Characters
    without a piece become their UTF-8 bytes, each scored ten below the worst
    piece. Texts get a leading space, as the model expects, and a space is
    the model's word mark; a word mark that stands in a text itself is
    written in bytes, so that decoding always gives the text back.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], nbest: int = NBEST):
        self.pieces, self.byte_ids, self.nbest = pieces, byte_ids, nbest
        self.longest = max(map(len, pieces), default=1)
        self.byte_score = min((score for _, score in pieces.values()), default=0.0) - 10
        self.bytes_of = {i: piece.encode() for piece, (i, _) in pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        # Where no piece goes over the end of a part, the best segmentation is that of the parts.
        self.parts = next(cut for cut in PARTS if all(cut.fullmatch(piece) and len(cut.findall(piece)) == 1 for piece in pieces))
        # Ids as bytes of 32-bit numbers: a list takes several times the memory.
        self.known: dict[str, tuple[bytes, float, float]] = {}
        self.searched: dict[str, list] = {}
        self.held: set[str] = set()
        ordered = sorted((self._hash(piece), i, score) for piece, (i, score) in pieces.items())
        self.hashes, self.ids, self.scores = (np.array(column, kind) for column, kind in zip(zip(*ordered, strict=True), (np.uint64, np.int64, np.float64), strict=True))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for character in piece:
            value = (value + ord(character) + 1) * int(HASH_STEP) % (1 << 64)
        return value

    @classmethod
    def load(cls, model_file: str, nbest: int = NBEST) -> PieceVocabulary:
        """Read a model once in each worker process."""
        key = (model_file, nbest)
        if key not in _loaded:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=model_file)
            plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
            pieces = {model.id_to_piece(i).replace("▁", " "): (i, model.get_score(i)) for i in plain}
            _loaded[key] = cls(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], nbest)
        return _loaded[key]

    def segmentations(self, part: str) -> list[tuple[float, list[int]]]:
        """The `nbest` best segmentations of a part of text, best first.

        A forward pass finds the best score up to each position. The search
        then goes backward from the end: what it has passed is scored, and
        the forward score is exactly what the rest can still reach, so paths
        come off the heap in order of their total.
        """
        size, pieces, longest = len(part), self.pieces, self.longest
        best = [0.0] + [float("-inf")] * size
        edges: list[list] = [[] for _ in range(size + 1)]
        for start in range(size):
            base = best[start]
            if part[start] not in pieces:
                raw = part[start].encode("utf-8", "surrogatepass")
                edges[start + 1].append((start, self.byte_score * len(raw), [self.byte_ids[b] for b in raw]))
                best[start + 1] = max(best[start + 1], base + edges[start + 1][-1][1])
            for end in range(start + 1, min(size, start + longest) + 1):
                found = pieces.get(part[start:end])
                if found:
                    edges[end].append((start, found[1], found[0]))
                    if base + found[1] > best[end]:
                        best[end] = base + found[1]
        heap, count, out = [(-best[size], 0, size, 0.0, None)], 0, []
        while heap and len(out) < self.nbest:
            total, _, at, passed, path = heapq.heappop(heap)
            if not at:
                ids = []
                while path:
                    step, path = path
                    ids += step if isinstance(step, list) else [step]
                out.append((-total, ids))
                continue
            for start, score, step in edges[at]:
                count += 1
                heapq.heappush(heap, (-(passed + score + best[start]), count, start, passed + score, (step, path)))
        return out

    def learn(self, parts: set[str]) -> None:
        """Segment parts not seen before, those of one length together.

        Remembers ids and score of the best segmentation and how much the
        next best loses: that is the best path through any edge beside the
        best path, from the scores forward to its start and backward from
        its end.
        """
        if len(self.known) + len(parts) > CACHED_SEGMENTS:
            self.known.clear()
            parts = parts | self.held
        lengths: dict[int, list[str]] = {}
        for part in parts:
            lengths.setdefault(len(part), []).append(part)
        for length, group in lengths.items():
            if length > LONG_SEGMENT:
                for part in group:
                    ranked = self.ranked(part)
                    self.known[part] = (_as_bytes(ranked[0][1]), ranked[0][0], ranked[0][0] - ranked[1][0] if len(ranked) > 1 else np.inf)
            else:
                self._learn_group(group, length)

    def _edges(self, codes: np.ndarray):
        """Pieces within the rows of `codes`, by start: start, end, rows, scores and places in the vocabulary (-1: bytes)."""
        count, length = codes.shape
        for start in range(length):
            hashes = np.zeros(count, np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                hashes = (hashes + codes[:, end - 1] + np.uint64(1)) * HASH_STEP
                rows = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
                places = np.searchsorted(self.hashes, hashes[rows])
                found = self.hashes[np.minimum(places, len(self.hashes) - 1)] == hashes[rows]
                rows, places = rows[found], places[found]
                if end == start + 1 and len(rows) < count:
                    raw = np.setdiff1d(np.arange(count), rows)
                    yield start, end, raw, self.byte_score * (1 + np.searchsorted([0x80, 0x800, 0x10000], codes[raw, start], "right")), np.full(len(raw), -1)
                if len(rows):
                    yield start, end, rows, self.scores[places], places

    def _learn_group(self, group: list[str], length: int) -> None:
        codes = np.frombuffer("".join(group).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, length).astype(np.uint64)
        every = np.arange(len(group))
        forward, backward = (np.full((length + 1, len(group)), -np.inf) for _ in range(2))
        came, piece = (np.full((length + 1, len(group)), -1) for _ in range(2))
        forward[0], backward[length] = 0, 0
        edges = []
        for edge in self._edges(codes):
            start, end, rows, scores, places = edge
            edges.append(edge)
            reached = forward[start, rows] + scores
            better = reached > forward[end, rows]
            rows = rows[better]
            forward[end, rows], came[end, rows], piece[end, rows] = reached[better], start, places[better]
        on_path = np.full((length + 1, len(group)), -1)
        steps = np.full((length, len(group)), -2)
        at = np.full(len(group), length)
        for step in range(length):
            live = at > 0
            steps[step, live] = np.where(piece[at, every] >= 0, self.ids[piece[at, every]], -1 - came[at, every] - 2)[live]
            on_path[at[live], every[live]] = came[at, every][live]
            at = np.where(live, came[at, every], 0)
        second = np.full(len(group), -np.inf)
        for start, end, rows, scores, _ in reversed(edges):
            onward = scores + backward[end, rows]
            backward[start, rows] = np.maximum(backward[start, rows], onward)
            beside = on_path[end, rows] != start
            rows = rows[beside]
            second[rows] = np.maximum(second[rows], forward[start, rows] + onward[beside])
        counts = (steps != -2).sum(axis=0).tolist()
        # The path was followed from the end; turned round, its ids fill the end of each row.
        rows = np.ascontiguousarray(steps.T[:, ::-1], np.int32)
        in_bytes, stored = (rows < -2).any(axis=1).tolist(), rows.tobytes()
        for i, (part, count, score, loss) in enumerate(zip(group, counts, forward[length].tolist(), (forward[length] - second).tolist(), strict=True)):
            ids = stored[4 * (length * (i + 1) - count) : 4 * length * (i + 1)]
            if in_bytes[i]:  # the start of a character without a piece, below -2
                path = rows[i, length - count :].tolist()
                ids = _as_bytes(chain.from_iterable([step] if step >= 0 else [self.byte_ids[b] for b in part[-3 - step].encode("utf-8", "surrogatepass")] for step in path))
            self.known[part] = (ids, score, loss)

    def ranked(self, part: str) -> list[tuple[float, list[int]]]:
        found = self.searched.get(part)
        if found is None:
            if len(self.searched) >= CACHED_SEARCHES:
                self.searched.clear()
            found = self.searched[part] = self.segmentations(part)
        return found

    def encode_all(self, texts: list[str]) -> list[tuple[np.ndarray, float, list[dict]]]:
        """Ids and score of each text's best segmentation, and the next ones as edits to it."""
        split = [self.parts.findall(" " + text) if text else [] for text in texts]
        self.held = set(chain.from_iterable(split))
        self.learn(self.held - self.known.keys())
        return [self._combine(parts) for parts in split]

    def _combine(self, names: list[str]) -> tuple[np.ndarray, float, list[dict]]:
        """Join the segmentations of a text's parts.

        The n-th best can differ only in the n - 1 parts whose second choice
        loses least, so only those are combined. An edit replaces `drop` ids
        from place `at` by others.
        """
        if not names:
            return np.empty(0, np.int32), 0.0, []
        parts, scores, losses = zip(*map(self.known.__getitem__, names), strict=True)
        ids, score = np.frombuffer(b"".join(parts), np.int32), float(sum(scores))
        if self.nbest < 2:
            return ids, score, []
        few = min(self.nbest - 1, len(parts))
        chosen = np.sort(np.argpartition(np.array(losses), few - 1)[:few]) if few < len(parts) else np.arange(few)
        ranked: list[tuple[float, list]] = [(0.0, [])]
        for place in chosen.tolist():
            options = self.ranked(names[place])
            ranked = sorted(
                ((loss + options[0][0] - value, edits + [(place, k)] * (k > 0)) for loss, edits in ranked for k, (value, _) in enumerate(options)),
                key=lambda x: x[0],
            )[: self.nbest]
        starts = {place: sum(map(len, parts[:place])) // 4 for place in {p for _, edits in ranked for p, _ in edits}}
        return ids, score, [
            {"score": score - loss, "edits": [{"at": starts[p], "drop": len(parts[p]) // 4, "ids": self.ranked(names[p])[k][1]} for p, k in edits]}
            for loss, edits in ranked[1:]
        ]

    def decode(self, ids) -> str:
        return b"".join([self.bytes_of[i] for i in ids])[1:].decode("utf-8", "surrogatepass")


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


def encode_documents(docs: DataFrame, model_file: str | None = None, nbest: int = NBEST) -> DataFrame:
    """Encode whole texts: `doc_id, ids, score, alternatives, restored`.

    `alternatives` holds the `nbest` - 1 next best segmentations, each as
    its score and its edits to `ids`; there are fewer if the text allows no
    more. `restored` says that decoding `ids` gave the text back. Null and
    empty texts have no ids, score 0 and no alternatives. The model file must
    be at the same path on every executor.
    """
    model_file = model_file or default_model()

    def encode_batches(batches):
        vocabulary = PieceVocabulary.load(model_file, nbest)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                texts = [text or "" for text in batch.column(1).to_pylist()]
                rows = vocabulary.encode_all(texts)
                ends = np.cumsum([0] + [len(ids) for ids, _, _ in rows]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.ListArray.from_arrays(ends, np.concatenate([ids for ids, _, _ in rows])),
                        pa.array([score for _, score, _ in rows], pa.float64()),
                        pa.array([more for _, _, more in rows], _ALTERNATIVES),
                        pa.array([vocabulary.decode(ids.tolist()) == text for text, (ids, _, _) in zip(texts, rows, strict=True)], pa.bool_()),
                    ],
                    ["doc_id", "ids", "score", "alternatives", "restored"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode_batches, ENCODED)


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """`doc_id` and the `text` that `ids` stand for; null ids give a null text."""
    model_file = model_file or default_model()

    def decode_batches(batches):
        vocabulary = PieceVocabulary.load(model_file)
        for batch in batches:
            texts = [None if ids is None else vocabulary.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode_batches, "doc_id long, text string")
