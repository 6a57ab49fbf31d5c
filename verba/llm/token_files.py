"""Token ids of documents in binary files that give access to single documents.

A file holds the documents of one range of ids in ascending order:

* per document one zstandard frame with its ids as little-endian unsigned
  integers (two bytes each if the vocabulary allows, else four), and a line end;
* the index: for each document `doc_id`, 1 if it has one, where its frame
  starts, and how many ids come before it in the file (one entry more than
  documents), all 64-bit;
* a trailer with the number of documents, the bytes per id and the SHA-256 of
  the dictionary, and a line end.

All frames share one dictionary, trained on serialized ids, so that short
documents compress well on their own. It lies in the folder `dictionary`.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from verba.llm.batches import slices_of_text
from verba.operators.ordering import with_total_before
from verba.session import cut_lineage

END_ID = 0
# The dictionary is trained on about this many documents, spread over the whole table.
SAMPLE_DOCUMENTS = 2_000
DICTIONARY_BYTES = 64 << 10
# Below this many documents with ids there is nothing to train on; frames then do without.
LEAST_SAMPLE = 50
FILE_BYTES = 16 << 20
# Parts of texts whose ids a worker remembers, about 150 bytes each.
CACHED_PARTS = 300_000
ENCODED_AT_ONCE = 2_000
# Bytes of text that a worker encodes in one go.
ENCODED_BYTES = 4 << 20
# A word that ends in a Latin letter and other ASCII signs after it.
SIGNS_AFTER_LETTER = r"(?s)^(?P<stem>.*[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}])(?P<signs>[!-@\[-`{-~]+)$"

TRAILER = struct.Struct("<QB32s")
ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "<i8"), ("offset", "<i8"), ("start", "<i8")])


class PieceIds:
    """Token ids of texts, by a table of the ids of parts that texts have in common.

    Whatever stands around them, the tokenizer splits before every space that
    other text follows, and between a letter and the signs after it. So the ids
    of a text are those of its parts. Texts where white space follows a space
    are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {"": 0}
        self.ends, self.ids = np.array([0, 0]), np.array([], self.dtype)

    def _look_up(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row of each part in a table of ids, and that table: the remembered parts, then new ones.

        New parts are remembered as long as there is room. A full table stays,
        since it holds the frequent parts, unless most of the parts are new to it.
        """
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        rows = list(map(self.rows.get, distinct))
        full = len(self.rows) + rows.count(None) > CACHED_PARTS
        if full and 2 * rows.count(None) > len(rows):
            self._forget()
            rows, full = list(map(self.rows.get, distinct)), len(distinct) > CACHED_PARTS
        places = [place for place, row in enumerate(rows) if row is None]
        new = [distinct[place] for place in places]
        ends, ids = [self.ends], [self.ids]
        for at in range(0, len(new), ENCODED_AT_ONCE):
            encoded = [one.ids for one in self.tokenizer.encode_batch_fast(new[at : at + ENCODED_AT_ONCE], add_special_tokens=False)]
            ends.append(np.cumsum(np.fromiter(map(len, encoded), np.int64)) + ends[-1][-1])
            ids.append(np.fromiter(chain.from_iterable(encoded), self.dtype))
        ends, ids = np.concatenate(ends), np.concatenate(ids)
        first = len(self.ends) - 1
        if not full:
            self.rows.update(zip(new, range(first, first + len(new))))
            self.ends, self.ids = ends, ids
        numbers = np.array([-1 if row is None else row for row in rows], np.int64)
        numbers[places] = np.arange(first, first + len(new))
        return numbers[coded.indices.to_numpy(zero_copy_only=False)], ends, ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, `END_ID` after each, and where each text's ids start (one more than texts)."""
        split = pc.split_pattern(texts, " ")
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        firsts = np.cumsum(sizes) - sizes
        coded = split.flatten().dictionary_encode()
        words, order = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # A text's first word has no space before it, so it gets an entry of its own.
        first = words.take(pa.array(order[firsts]))
        order[firsts] = len(words) + np.arange(len(sizes))

        blank = pc.or_(pc.equal(words, ""), pc.utf8_is_space(pc.utf8_slice_codeunits(words, 0, 1))).to_numpy(zero_copy_only=False)
        blank = np.concatenate((blank, np.zeros(len(sizes) + 1, bool)))[order]
        text = np.repeat(np.arange(len(sizes)), sizes)
        whole = np.zeros(len(sizes), bool)
        whole[text[blank]] = True
        first = pc.if_else(pa.array(whole), texts, first)
        follows = whole[text]
        follows[firsts] = False
        order[follows] = len(words) + len(sizes)

        cut = pc.extract_regex(words, SIGNS_AFTER_LETTER)
        stems, signs = (pc.struct_field(cut, name) for name in ("stem", "signs"))
        stems = pc.binary_join_element_wise("", pc.coalesce(stems, words), " ")
        rest = pa.array([""] * (len(sizes) + 1))
        parts, ends, ids = self._look_up(pa.concat_arrays([stems, first, rest[:1], pc.fill_null(signs, ""), rest]))
        ends, ids = _gathered(ends, ids, parts.reshape(2, -1).T.ravel())
        ends, ids = np.append(ends[::2], ends[-1] + 1), np.append(ids, self.dtype.type(END_ID))

        order = np.insert(order, firsts + sizes, len(ends) - 2)
        ends, ids = _gathered(ends, ids, order)
        return ids, ends[np.concatenate(([0], np.cumsum(sizes + 1)))]


def _gathered(ends: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given rows of a table of lists, laid end to end: row k spans ids[ends[k]:ends[k + 1]]."""
    lengths = np.diff(ends)[rows]
    after = np.concatenate(([0], np.cumsum(lengths)))
    # The longest array here, so in four bytes if they do.
    places = np.arange(after[-1], dtype=np.int32 if max(after[-1], ends[-1]) < 1 << 31 else np.int64)
    places += np.repeat((ends[rows] - after[:-1]).astype(places.dtype), lengths)
    return after, ids[places]


@lru_cache(maxsize=1)
def _piece_ids(tokenizer_file: str) -> PieceIds:
    """The table that all tasks of a worker share."""
    return PieceIds(tokenizer_file)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str) -> None:
    """Encode whole texts and write their ids to a new `folder`, in ascending `doc_id` order over all files.

    A null text counts as empty and has only the end id. Rows without a
    `doc_id` come first; repeated ids stay, in an order that depends on their
    ids only. Other columns are left out. Without documents the files are empty.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as bigint) as doc_id", "coalesce(text, '') as text")
    dictionary = _trained_dictionary(docs, tokenizer_file)
    spark.createDataFrame([(dictionary,)], "dictionary binary").coalesce(1).write.parquet(os.path.join(folder, "dictionary"))

    frames = cut_lineage(docs.mapInArrow(lambda rows: _compress(rows, tokenizer_file, dictionary), "doc_id bigint, n_tokens bigint, frame binary"))
    size = frames.agg(F.sum(F.octet_length("frame"))).first()[0] or 0
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("frame"), F.col("frame")]
    placed = frames.repartitionByRange(size // FILE_BYTES + 1, *order[:2]).sortWithinPartitions(*order)
    # The text writer puts the bytes of a string into the file as they are, and a line end after each.
    parts = placed.mapInArrow(lambda rows: _file_parts(rows, tokenizer_file, dictionary), "part binary")
    parts.select(F.col("part").cast("string")).write.text(os.path.join(folder, "ids"))


def _compress(batches: Iterator[pa.RecordBatch], tokenizer_file: str, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(dict_data=_dictionary(dictionary))
    for batch in slices_of_text(batches, "text", ENCODED_BYTES):
        ids, starts = _piece_ids(tokenizer_file).encode(batch["text"])
        frames = [compressor.compress(ids[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:])]
        columns = [batch["doc_id"], pa.array(np.diff(starts)), pa.array(frames, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "frame"])
        # Workers outlive their tasks, beside a JVM that needs the memory next.
        pa.default_memory_pool().release_unused()


def _file_parts(batches: Iterator[pa.RecordBatch], tokenizer_file: str, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    """The frames as they come, then the index and the trailer."""
    index, offset, start = [], 0, 0
    for batch in batches:
        for doc_id, tokens, size in zip(batch["doc_id"].to_pylist(), batch["n_tokens"].to_pylist(), pc.binary_length(batch["frame"]).to_pylist()):
            index.append((doc_id or 0, doc_id is not None, offset, start))
            offset, start = offset + size + 1, start + tokens
        yield pa.RecordBatch.from_arrays([batch["frame"]], ["part"])
    if index:
        entries = np.array([*index, (0, 0, offset, start)], ENTRY)
        trailer = TRAILER.pack(len(index), _piece_ids(tokenizer_file).dtype.itemsize, hashlib.sha256(dictionary).digest())
        yield pa.RecordBatch.from_arrays([pa.array([entries.tobytes() + trailer], pa.binary())], ["part"])


class TokenFile:
    """One file of ids, over its bytes or a memory map of it."""

    def __init__(self, content: Sequence[int], dictionary: bytes):
        self.content = content
        end = len(content) - 1 - TRAILER.size
        self.documents, width, digest = TRAILER.unpack(content[end:-1])
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError("the file was written with another dictionary")
        self.dtype = np.dtype(f"<u{width}")
        self.index = np.frombuffer(content[end - (self.documents + 1) * ENTRY.itemsize : end], ENTRY)
        self._unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at `place` in the file. Reads no other document."""
        first, after = (int(offset) for offset in self.index["offset"][place : place + 2])
        return np.frombuffer(self._unpack.decompress(self.content[first : after - 1]), self.dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids as they are in the files: `doc_id`, `start` (ids before it, over all files), `n_tokens`, `ids`."""
    documents = _read(spark, folder, _documents, "path string, doc_id bigint, before bigint, n_tokens bigint, ids array<int>")
    return _with_start(spark, folder, documents).select("doc_id", "start", "n_tokens", "ids")


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Per document `doc_id`, `start`, `n_tokens` and the CRC-32 of its ids as four-byte integers, from the files."""
    documents = _read(spark, folder, _checksums, "path string, doc_id bigint, before bigint, n_tokens bigint, ids_crc32 bigint")
    return _with_start(spark, folder, documents).select("doc_id", "start", "n_tokens", "ids_crc32")


def _read(spark: SparkSession, folder: str, columns: Callable, schema: str) -> DataFrame:
    dictionary = bytes(spark.read.parquet(os.path.join(folder, "dictionary")).first()[0])

    files = spark.read.format("binaryFile").load(os.path.join(folder, "ids")).select("path", "content")
    return files.mapInArrow(lambda rows: _read_files(rows, columns, dictionary), schema)


def _read_files(batches: Iterator[pa.RecordBatch], columns: Callable, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            if len(content.as_buffer()):
                yield from columns(path, TokenFile(memoryview(content.as_buffer()), dictionary))


def _with_start(spark: SparkSession, folder: str, documents: DataFrame) -> DataFrame:
    """Add the ids of all earlier files. Files are named in the order of their documents."""
    files = _read(spark, folder, _totals, "path string, tokens bigint")
    files = with_total_before(files, [F.col("path")], "tokens", "earlier").drop("tokens")
    return documents.join(files, "path").withColumn("start", F.col("earlier") + F.col("before"))


def _located(path: str, file: TokenFile, first: int, last: int) -> list[pa.Array]:
    index = file.index[first:last]
    tokens = np.diff(file.index["start"][first : last + 1])
    return [pa.array([path] * len(index)), pa.array(index["doc_id"], mask=index["has_id"] == 0), pa.array(index["start"]), pa.array(tokens)]


def _documents(path: str, file: TokenFile) -> Iterator[pa.RecordBatch]:
    for first in range(0, file.documents, 1_000):
        last = min(first + 1_000, file.documents)
        ids = pa.array([file.ids(place) for place in range(first, last)], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([*_located(path, file, first, last), ids], ["path", "doc_id", "before", "n_tokens", "ids"])


def _checksums(path: str, file: TokenFile) -> Iterator[pa.RecordBatch]:
    sums = pa.array([crc32(file.ids(place).astype("<u4").tobytes()) for place in range(file.documents)], pa.int64())
    yield pa.RecordBatch.from_arrays([*_located(path, file, 0, file.documents), sums], ["path", "doc_id", "before", "n_tokens", "ids_crc32"])


def _totals(path: str, file: TokenFile) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([int(file.index["start"][-1])])], ["path", "tokens"])


def _trained_dictionary(docs: DataFrame, tokenizer_file: str) -> bytes:
    """A dictionary trained on the ids of a bounded sample, or none if there are too few documents."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    texts = [row.text for row in docs.select(F.substring("text", 1, 20_000).alias("text")).sample(share, seed=0).limit(SAMPLE_DOCUMENTS).collect()]
    if len(texts) < LEAST_SAMPLE:
        return b""
    ids, starts = PieceIds(tokenizer_file).encode(pa.array(texts))
    samples = [ids[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        # Samples without anything in common.
        return b""


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None
