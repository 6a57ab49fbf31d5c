"""Stretches of a document that repeat a few words over and over, such as looping output of a language model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from verba.llm.batches import slices_of_text
from verba.llm.suffix_automaton import periodic_runs

PERIODS = 4
LEAST_WORDS = 6
# Words of a window whose earlier occurrences tell where a run can lie.
WINDOW = 4

SCHEMA = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
ROWS = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    Words are what white space (space, tab, line ends) separates. A run is a
    stretch of at least six words that consists of four or more repeats of
    its smallest period and that no neighbouring word continues. Runs are
    ordered by start, then period; starts count words from 0. In `collapsed`
    one space joins the words that are left.

    Returns one row per row of `docs`, repeated rows included, with any other
    columns left out. A null or blank text has no runs and an empty
    `collapsed`. A null `doc_id` stays null.
    """
    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "coalesce(text, '') as text").mapInArrow(_collapse, SCHEMA)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices_of_text(batches, "text"):
        words, starts = _words(batch["text"])
        codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        runs = _runs(codes, starts)
        kept = _covered(runs, len(codes)) == 0
        left = np.concatenate(([0], np.cumsum(kept)))[starts]
        collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
        yield pa.record_batch([batch["doc_id"], _listed(runs, starts), collapsed], schema=ROWS)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and the place of each text's first word (one more than texts)."""
    split = pc.ascii_split_whitespace(texts)
    pieces = split.flatten()
    full = pc.greater(pc.binary_length(pieces), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate(([0], np.cumsum(full)))
    ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
    return pieces.filter(pa.array(full)), before[np.concatenate(([0], ends)).astype(np.int64)]


def _runs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Start, length and period of the runs in texts laid end to end, by start, then period."""
    found = set()
    for text, low, high in _stretches(codes, starts):
        first, last = starts[text], starts[text + 1]
        for start, length, period in periodic_runs(codes[low:high].tolist(), PERIODS, LEAST_WORDS):
            start, end = start + low, start + low + length
            while start > first and codes[start - 1] == codes[start - 1 + period]:
                start -= 1
            while end < last and codes[end] == codes[end - period]:
                end += 1
            found.add((start, end - start, period))
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _stretches(codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Parts of texts that together hold all runs: text, first word, word after the last.

    In a run of period q, every window of words that starts after the first
    period occurs q words earlier too. So there are at least
    (PERIODS - 1) * q - WINDOW + 1 windows in a row whose last occurrence is
    at most q words back. Windows that are new, or last occurred too far back
    for the stretch they lie in, split it until nothing changes.
    """
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    n = len(codes) - WINDOW + 1
    if n < 2:
        return
    windows = text[:n].copy()
    for word in range(WINDOW):
        # Equal hashes of different windows can only add a stretch to search.
        windows = windows * np.int64(0x5851F42D4C957F2D) + codes[word : word + n] + 1
    windows[text[:n] != text[WINDOW - 1 :]] = -np.arange(1, np.count_nonzero(text[:n] != text[WINDOW - 1 :]) + 1)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    place, back = order[1:][same], (order[1:] - order[:-1])[same]
    order = np.argsort(place)
    place, back = place[order], back[order]
    fewest = LEAST_WORDS - WINDOW
    while True:
        breaks = np.flatnonzero(np.diff(place) != 1) + 1
        bounds = np.concatenate(([0], breaks, [len(place)]))
        size = np.repeat(np.diff(bounds), np.diff(bounds))
        fits = (size >= fewest) & ((PERIODS - 1) * back - WINDOW + 1 <= size)
        if fits.all():
            break
        place, back = place[fits], back[fits]
    if len(place):
        for at, end in zip(bounds[:-1], bounds[1:]):
            owner = text[place[at]]
            period = (end - at + WINDOW - 1) // (PERIODS - 1)
            yield owner, max(starts[owner], place[at] - period), place[end - 1] + WINDOW


def _covered(runs: np.ndarray, words: int) -> np.ndarray:
    """For each word, how many runs hold it after their first period."""
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:words]


def _listed(runs: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The runs of each text as a list, with starts counted within the text."""
    bounds = np.searchsorted(runs[:, 0], starts)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(bounds))
    columns = [pa.array(runs[:, 0] - starts[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(RUN)))
