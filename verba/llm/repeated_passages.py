"""Remove passages that occurred before, by sorting the suffixes that can begin one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verba.session import cut_lineage

PASSAGE = 100
GRAM = 32
SHALLOW = 32
STEP = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text looked at together, and bytes of candidate strings sorted together.
CHUNK_BYTES = 1 << 20
SORTED_BYTES = 1 << 21


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the `GRAM` bytes from each place of `data`, the last `GRAM` - 1 places left out."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel()
    size = len(data) - GRAM + 1
    mixed = words[:size].copy()
    for at in range(8, GRAM, 8):
        mixed ^= mixed >> np.uint64(29)
        mixed *= STEP
        mixed += words[at : at + size]
    mixed ^= mixed >> np.uint64(32)
    mixed *= STEP
    return mixed ^ (mixed >> np.uint64(29))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of `width` neighbouring values from each place on."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs_of_passages(data: np.ndarray, ends: np.ndarray, passage: int):
    """Runs of passage starts that choose the same gram: first start, last start, gram and a hash of the run's bytes.

    A passage chooses the smallest hash among its grams. That depends on its
    bytes alone, so equal passages choose equal grams wherever they stand.
    `ends` says for each place where its document ends; passages do not
    cross that.
    """
    hashes = gram_hashes(data)
    width = passage - GRAM + 1
    if len(hashes) < width:
        return [np.empty(0, np.int64)] * 4
    chosen = window_minima(hashes, width)
    inside = np.arange(len(chosen)) + passage <= ends[: len(chosen)]
    # A run also ends where the chosen gram drops out and an equal one follows.
    begins = np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (hashes[: len(chosen) - 1] == chosen[:-1]) | ~inside[:-1])) & inside
    first = np.flatnonzero(begins)
    last = np.minimum(np.append(first[1:], len(data)) - 1, ends[first] - passage)
    whole = (last - first).astype(np.uint64)
    for at in range(0, 2 * passage, GRAM):
        whole = (whole ^ (whole >> np.uint64(31))) * STEP + hashes[np.minimum(first + at, last + width - 1)]
    return first, last, chosen[first].view(np.int64), whole.view(np.int64)


def _chunks(batch: pa.RecordBatch):
    """Documents of a batch in the order of their ids, about `CHUNK_BYTES` at a time: ids, starts, bytes."""
    ids, texts = batch.column(0).to_numpy(), [text.as_py() or b"" for text in batch.column(1)]
    held, size = [], 0
    for at in np.argsort(ids, kind="stable").tolist():
        held.append(at)
        size += len(texts[at])
        if size >= CHUNK_BYTES:
            yield ids[held], [texts[i] for i in held]
            held, size = [], 0
    if held:
        yield ids[held], [texts[i] for i in held]


def passage_runs(docs: DataFrame, passage: int) -> DataFrame:
    """Runs of every document: `gram, whole, doc_id, first, last`, and `seen` if its passages occurred before.

    Of runs with equal bytes within a chunk only the earliest is left open;
    neighbouring runs that are seen leave as one. This keeps a passage that
    a large part of the corpus shares from meeting in full in one task.
    """

    def mark(batches):
        for batch in batches:
            for ids, texts in _chunks(batch):
                sizes = np.array([len(text) for text in texts])
                stops = np.cumsum(sizes)
                data = np.frombuffer(b"".join(texts) + bytes(GRAM), np.uint8)
                ends = np.append(np.repeat(stops, sizes), np.zeros(GRAM, np.int64))
                first, last, gram, whole = runs_of_passages(data, ends, passage)
                if not len(first):
                    continue
                owner = np.searchsorted(stops, first, side="right")
                base, doc = (stops - sizes)[owner], ids[owner]
                first, last = first - base, last - base
                order = np.lexsort((first, doc, whole, gram))
                fresh = np.concatenate(([True], (gram[order][1:] != gram[order][:-1]) | (whole[order][1:] != whole[order][:-1])))[: len(order)]
                lead = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
                seen = np.zeros(len(first), bool)
                seen[order] = (doc[lead] != doc[order]) | (first[lead] != first[order])
                goes_on = seen & np.concatenate(([False], seen[:-1] & (last[:-1] + 1 == first[1:]) & (owner[1:] == owner[:-1])))[: len(seen)]
                heads = np.flatnonzero(~goes_on)
                tails = np.append(heads[1:], len(first)) - 1
                columns = (gram[heads], whole[heads], doc[heads], first[heads], last[tails])
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(seen[heads])], ["gram", "whole", "doc_id", "first", "last", "seen"])

    return docs.mapInArrow(mark, "gram long, whole long, doc_id long, first long, last long, seen boolean")


def settled_runs(runs: DataFrame) -> DataFrame:
    """For each document, its `seen` runs and those `unsure`: first with their bytes, but not alone with their gram."""
    runs = runs.withColumn("key", F.when(F.col("seen"), F.xxhash64("doc_id", "first")).otherwise(F.col("gram")))
    by_gram = Window.partitionBy("key")
    by_bytes = Window.partitionBy("key", "whole").orderBy("doc_id", "first")
    place = F.struct("doc_id", "first")
    judged = (
        runs.withColumn("alone", F.min("whole").over(by_gram) == F.max("whole").over(by_gram))
        .withColumn("seen", F.col("seen") | (F.first(place).over(by_bytes) != place))
        .where("seen or not alone")
    )
    return judged.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("seen"), F.struct("first", "last"))).alias("seen"),
        F.collect_list(F.when(~F.col("seen"), F.struct("gram", "first", "last"))).alias("unsure"),
    )


def equal_passages(data: np.ndarray, starts: np.ndarray, passage: int = PASSAGE) -> np.ndarray:
    """A number for each of `starts`, the same where the next `passage` bytes of `data` are the same.

    Suffixes are sorted eight bytes at a time down to a shallow depth; those
    that stand alone drop out after each step. Groups still together are
    mostly equal throughout, which one comparison with their first settles.
    The others are ordered by a blind trie.
    """
    labels, group, active = np.arange(len(starts)), np.zeros(len(starts), np.int64), np.arange(len(starts))
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    for depth in range(0, SHALLOW, 8):
        word = words[starts[active] + depth].copy().view(">u8").ravel()
        order = np.lexsort((word, group))
        new = np.concatenate(([True], (group[order][1:] != group[order][:-1]) | (word[order][1:] != word[order][:-1])))[: len(order)]
        ranked = np.cumsum(new) - 1
        shared = np.bincount(ranked, minlength=1)[ranked] > 1
        active, group = active[order][shared], ranked[shared]
    if not len(active):
        return labels
    begins = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.append(begins, len(group)))
    lead = np.repeat(active[begins], sizes)
    tails = np.lib.stride_tricks.sliding_window_view(data, passage)
    same = np.concatenate([(tails[starts[active[i : i + 65536]]] == tails[starts[lead[i : i + 65536]]]).all(axis=1) for i in range(0, len(active), 65536)])
    labels[active[same]] = lead[same]
    differ = np.add.reduceat(~same, begins)
    text = data.tobytes()
    for begin, size in zip(begins[differ > 1].tolist(), sizes[differ > 1].tolist(), strict=True):
        members = active[begin : begin + size][~same[begin : begin + size]]
        trie = BlindTrie(passage)
        for member, start in zip(members.tolist(), starts[members].tolist(), strict=True):
            labels[member] = trie.add(text[start : start + passage], member)
    return labels


class BlindTrie:
    """Strings of one length in a trie that keeps only the places where they part."""

    def __init__(self, length: int):
        self.length, self.root = length, None

    def add(self, string: bytes, label: int) -> int:
        """Add a string; the label it has afterwards is that of the first equal one.

        The way down looks at parting places alone, so the leaf it reaches
        may differ earlier. One comparison with it finds where.
        """
        leaf = (string, label)
        if self.root is None:
            self.root = leaf
            return label
        node = self.root
        while isinstance(node, list):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        found, known = node
        if found == string:
            return known
        parting = self.length - 1 - ((int.from_bytes(found, "big") ^ int.from_bytes(string, "big")).bit_length() - 1) // 8
        above, node = None, self.root
        while isinstance(node, list) and node[0] < parting:
            above, node = node, node[1][string[node[0]]]
        if isinstance(node, list) and node[0] == parting:
            node[1][string[parting]] = leaf
            return label
        split = [parting, {found[parting]: node, string[parting]: leaf}]
        if above is None:
            self.root = split
        else:
            above[1][string[above[0]]] = split
        return label


def later_passages(batches, passage: int = PASSAGE):
    """Of candidate strings sorted by gram, the passages that also start earlier: `doc_id, first, last`."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(part.nbytes for part in held) < SORTED_BYTES:
            continue
        table = pa.Table.from_batches(held)
        grams = table["gram"].to_numpy()
        cut = len(grams) - int((grams == grams[-1]).sum())
        if cut:
            yield _later(table.slice(0, cut), passage)
        held = table.slice(cut).to_batches()
    if held:
        yield _later(pa.Table.from_batches(held), passage)


def _later(table: pa.Table, passage: int) -> pa.RecordBatch:
    strings = table["bytes"].to_pylist()
    sizes = np.array([len(string) for string in strings], np.int64)
    counts = np.maximum(sizes - passage + 1, 0)
    row = np.repeat(np.arange(len(strings)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    labels = equal_passages(np.frombuffer(b"".join(strings), np.uint8), (np.cumsum(sizes) - sizes)[row] + offset, passage)
    doc, start = table["doc_id"].to_numpy()[row], table["first"].to_numpy()[row] + offset
    order = np.lexsort((start, doc, labels))
    lead = order[np.maximum.accumulate(np.where(np.concatenate(([True], labels[order][1:] != labels[order][:-1]))[: len(order)], np.arange(len(order)), 0))]
    later = np.zeros(len(row), bool)
    later[order] = (doc[lead] != doc[order]) | (start[lead] != start[order])
    doc, start, row = doc[later], start[later], row[later]
    new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)))[: len(row)])
    last = np.append(new[1:], len(row))[: len(new)] - 1
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (doc[new], start[new], start[last])], ["doc_id", "first", "last"])


def repeated_spans(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """`doc_id` and `spans` (array of first and last start) of passages that start earlier in the corpus.

    `docs` has `doc_id` and `data`, the text as bytes. Earlier means in a
    document with a smaller id, or before in the same one. Spans may overlap.

    Passages are grouped in runs that choose the same gram of `GRAM` bytes.
    Whole runs that occurred before are settled by a hash; the suffixes of
    the rest are sorted where runs share a gram but not all their bytes.
    """
    settled = cut_lineage(settled_runs(passage_runs(docs, passage)))
    piece = lambda run: F.struct(run["gram"].alias("gram"), run["first"].alias("first"), F.substring("data", (run["first"] + 1).cast("int"), (run["last"] - run["first"] + passage).cast("int")).alias("bytes"))
    strings = (
        docs.join(settled.where(F.size("unsure") > 0).select("doc_id", "unsure"), "doc_id")
        .select("doc_id", F.explode(F.transform("unsure", piece)).alias("run"))
        .select("doc_id", "run.*")
    )
    found = strings.repartition("gram").sortWithinPartitions("gram").mapInArrow(lambda batches: later_passages(batches, passage), "doc_id long, first long, last long")
    known = settled.select("doc_id", F.explode("seen").alias("span")).select("doc_id", "span.*")
    return known.union(found).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def kept_bytes(data: bytes, spans: list[dict] | None, passage: int) -> tuple[bytes, int]:
    """What is left of a text without the passages that start in `spans`, and how many stretches went."""
    if not spans:
        return data, 0
    edges = np.array([(span["first"], span["last"] + passage) for span in spans])
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, edges[:, 0], 1)
    np.add.at(change, edges[:, 1], -1)
    gone = np.cumsum(change[:-1]) > 0
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def without_repeats(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Each document's bytes without those that lie in a repeated passage.

    `docs` has `doc_id, text`; other columns are not read. A byte goes if it
    is part of `passage` bytes that also start earlier in the corpus, judged
    on the texts as they came. Returns one row per row of `docs`: `doc_id`,
    `n_bytes` of the UTF-8 text, `n_spans` (stretches removed) and `kept`
    (bytes; they may cut a character). Null texts count as empty. Rows with
    one id count as one document; rows without an id are as if it were the
    smallest.
    """
    smallest = F.lit(-(1 << 63))
    data = docs.select(F.coalesce(F.col("doc_id").cast("long"), smallest).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("data"))

    def cut(batches):
        for batch in batches:
            rows = [kept_bytes(text, spans, passage) for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            sizes = [len(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array([n for _, n in rows], pa.int64()), pa.array([kept for kept, _ in rows], pa.binary())],
                ["doc_id", "n_bytes", "n_spans", "kept"],
            )

    cleaned = data.join(repeated_spans(data, passage), "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_spans long, kept binary")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", smallest))


def removal_report(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """What `without_repeats` does to each document: `doc_id, n_bytes, n_removed, n_spans, kept_sha256`."""
    return without_repeats(docs, passage).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
