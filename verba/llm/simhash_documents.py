"""Groups of near-copy documents by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.llm.row_ids import ROW_ID, by_row_id, one_of_equal_rows, with_row_ids
from verba.operators.components import connected_components
from verba.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Fingerprints compared against each other at once in a task.
TILE_ROWS = 4096
BYTE_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are runs of anything but ASCII white space, A-Z in lower case. A
    bit is set where more than half of the shingles' XXH64 hashes have it. A
    text shorter than a shingle is one shingle; one without words has 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[shingle_words - 1 :] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends, strict=False)], np.uint64)
    # Eight counters share a 64-bit sum, one a byte, for up to 255 hashes at a time.
    counts = np.empty((8, 8), np.int64)
    every = np.arange(0, len(hashes), 255)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & BYTE_LANES, every)
        counts[:, shift] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = (2 * counts.ravel() > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id` and the SimHash `bits` of each whole text."""

    def hash_batches(batches):
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(hash_batches, "doc_id long, bits long")


def close_pairs(bits: np.ndarray, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Bit matrix of which `bits` (rows) are within `max_bits` of which `others` (columns, packed 64 a word).

    The others are stored as 64 bit planes, so one XOR compares a bit of 64
    fingerprints. A carry-save counter adds the differences of 64 lanes at
    once; it starts so high that it runs over just when a distance passes
    `max_bits`. Rows whose every lane has run over are left out of the rest.
    """
    width = -(-len(others) // 64)
    padded = np.zeros(width * 64, np.uint64)
    padded[: len(others)] = others
    rows = np.arange(len(bits))
    digits = max(1, int(max_bits).bit_length())
    start = (1 << digits) - 1 - max_bits
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    counters = [np.full((len(bits), width), full if start >> d & 1 else np.uint64(0)) for d in range(digits)]
    over = np.zeros((len(bits), width), np.uint64)
    if len(others) % 64:
        over[:, -1] = ~np.uint64((1 << len(others) % 64) - 1)
    for position in range(64):
        at = np.uint64(position)
        plane = np.packbits(((padded >> at) & np.uint64(1)).astype(np.uint8), bitorder="little").view("<u8")
        carry = plane[None, :] ^ np.where((bits[rows] >> at) & np.uint64(1), full, np.uint64(0))[:, None]
        for d in range(digits):
            counters[d], carry = counters[d] ^ carry, counters[d] & carry
        over |= carry
        if position % 8 == 7:
            alive = (over != full).any(axis=1)
            if not alive.all():
                rows, over, counters = rows[alive], over[alive], [c[alive] for c in counters]
                if not len(rows):
                    break
    close = np.zeros((len(bits), width), np.uint64)
    close[rows] = ~over
    return close


def spanning_links(close: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same rows and columns as `close` does, at most one for each of them."""
    links = []
    fresh = np.full(close.shape[1], np.uint64(0xFFFFFFFFFFFFFFFF))
    owner = np.full(close.shape[1] * 64, -1)
    for row in np.flatnonzero(close.any(axis=1)):
        # Columns met before link the row to them through their first row; new ones link to this row.
        new, met = close[row] & fresh, close[row] & ~fresh
        if new.any():
            columns = _positions(new)
            owner[columns] = row
            links += [(int(row_ids[row]), int(column_ids[c])) for c in columns.tolist()]
            fresh &= ~new
        if met.any():
            links += [(int(row_ids[row]), int(row_ids[o])) for o in np.unique(owner[_positions(met)]).tolist()]
    return [(a, b) for a, b in links if a != b]


def _positions(words: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little"))


def block_keys(count: int, max_bits: int) -> list[list[tuple[int, int]]]:
    """Groups of bit ranges such that fingerprints within `max_bits` agree on at least one whole group.

    Cutting 64 bits into `max_bits + n` blocks leaves n blocks equal. The
    more fingerprints there are, the larger n, so that the fingerprints that
    share a key by chance stay within a tile.
    """
    for equal in range(1, 5):
        blocks = max_bits + equal
        edges = [64 * i // blocks for i in range(blocks + 1)]
        ranges = list(zip(edges, edges[1:], strict=False))
        if count >> min(equal * (64 // blocks), 62) < TILE_ROWS:
            break
    return [list(chosen) for chosen in combinations(ranges, equal)]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links `a, b` that join all fingerprints within `max_bits` of each other.

    `distinct` has one row per fingerprint: `bits` and `node`, its id. A
    fingerprint is sent once for each key; rows of a key are compared in
    tiles, and a key with more rows than a tile is cut into parts whose pairs
    are tiles of their own, in different tasks.
    """
    keys = block_keys(distinct.count(), max_bits)
    masked = []
    for number, ranges in enumerate(keys):
        mask = sum(((1 << (b - a)) - 1) << a for a, b in ranges)
        mask -= (mask >> 63) << 64
        masked.append(F.struct(F.lit(number).alias("part"), F.col("bits").bitwiseAND(F.lit(mask)).alias("value")))
    keyed = distinct.select("node", "bits", F.explode(F.array(*masked)).alias("key")).select("node", "bits", "key.*")
    sizes = keyed.groupBy("part", "value").agg(F.count("*").alias("rows")).where(F.col("rows") > TILE_ROWS)
    parts = F.ceil(F.coalesce("rows", F.lit(1)) / F.lit(TILE_ROWS // 2)).cast("int")
    own = F.when(F.col("rows").isNull(), 0).otherwise(F.pmod(F.xxhash64("bits"), F.col("parts"))).cast("int")
    tiles = (
        keyed.join(sizes, ["part", "value"], "left")
        .withColumn("parts", F.when(F.col("rows").isNull(), 1).otherwise(parts))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("part", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "bits")
    )
    tile = ["part", "value", "low", "high"]

    def compare(batches):
        for ids, bits in _whole_tiles(batches):
            close = close_pairs(bits, bits, max_bits)
            links = spanning_links(close, ids, ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in links], pa.int64()), pa.array([x[1] for x in links], pa.int64())], ["a", "b"]
            )

    return tiles.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(compare, "a long, b long")


def _whole_tiles(batches):
    """Runs of sorted rows that hold whole tiles, small ones together: comparing more finds no false link."""
    ids, bits, last = [], [], None
    held = np.empty((0, 2), np.int64)
    marks = np.empty(0, np.int64)
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([np.asarray(batch.column(i)).astype(np.int64) for i in range(4)], axis=1)
        rows = np.stack([np.asarray(batch.column(4)), np.asarray(batch.column(5))], axis=1)
        begins = np.concatenate(([last is None or bool((key[0] != last).any())], (key[1:] != key[:-1]).any(axis=1)))
        marks = np.concatenate((marks, count + np.flatnonzero(begins)))
        held, last, count = np.concatenate((held, rows)), key[-1], count + len(rows)
        while True:
            # The last tile may go on in the next batch.
            ends = marks[(marks > 0) & (marks <= max(TILE_ROWS // 8, marks[1] if len(marks) > 1 else 0))]
            if not len(ends) or count < TILE_ROWS // 8:
                break
            cut = int(ends[-1])
            yield held[:cut, 0], held[:cut, 1].view(np.uint64)
            held, marks, count = held[cut:], marks[marks >= cut] - cut, count - cut
    if count:
        yield held[:, 0], np.ascontiguousarray(held[:, 1]).view(np.uint64)


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint each document and name its group of near copies.

    `docs` has `doc_id, text`; other columns are not read. Returns one row
    per row of `docs`: `doc_id`, `fingerprint` (16 hexadecimal digits) and
    `component_id`, the smallest id that links of at most `max_bits`
    differing bits lead to, its own included. Null and blank texts have
    fingerprint 0 and link like any other. Rows without an id take part in
    no link of their own, but get the group of others with their fingerprint.
    """
    hashed = cut_lineage(fingerprints(docs, shingle_words))
    distinct = hashed.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node"))
    groups = connected_components(fingerprint_links(distinct, max_bits))
    named = distinct.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The documents without near copies of others: of each group, the one with the smallest id stays.

    Documents without an id, and different ones that share an id, are
    grouped like all others and stay only if their group has no document
    with an id of its own. Of equal rows one stays.
    """
    rows = with_row_ids(docs)
    kept = simhash_groups(by_row_id(rows), **options).where("doc_id = component_id").select(F.col("doc_id").alias(ROW_ID))
    return one_of_equal_rows(rows.join(kept.distinct(), ROW_ID, "left_semi")).select(docs.columns)
