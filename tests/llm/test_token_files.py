"""Token files against the tokenizer's own ids, read back from the files."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.helpers import scratch_dir
from verba.llm import token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [" ", " ", "  ", "\n", "\t", " \n", " ", "a", "Word", "'s", "it's", "x.", "12", "é", "é", "<|endoftext|>", "日本", "\r\n", "…", "...", "\x1c", "​"]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_ids_from_parts_are_those_of_whole_texts(plain_ids):
    rng = random.Random(2)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(15))) for _ in range(20_000)]
    ids, starts = token_files.PieceIds(VOCABULARY).encode(pa.array(texts))
    for text, first, after in zip(texts, starts[:-1], starts[1:]):
        assert ids[first:after].tolist() == plain_ids(text), repr(text)


def test_forgotten_parts_are_encoded_again(plain_ids, monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_PARTS", 4)
    table = token_files.PieceIds(VOCABULARY)
    for text in ("one two three", "two four", "", "one two three"):
        assert table.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_files_return_every_document_in_order(spark, plain_ids):
    rows = [(i * 7 % 501 - 20, f"text {i} of many words " * (i % 9)) for i in range(501)]
    rows += [(3, None), (3, None), (None, "no id"), (10_000, "long " * 200_000)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id int, text string, start int").repartition(5)
    folder = os.path.join(scratch_dir(), "files")
    token_files.write_token_files(docs, folder, VOCABULARY)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert sorted((r.doc_id or 0, list(r.ids)) for r in got) == sorted((i or 0, plain_ids(text)) for i, text in rows)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]


def test_single_document_and_wrong_dictionary(spark, plain_ids):
    docs = spark.createDataFrame([(i, f"short text {i}") for i in range(300)], "doc_id bigint, text string").coalesce(1)
    folder = os.path.join(scratch_dir(), "files")
    token_files.write_token_files(docs, folder, VOCABULARY)
    dictionary = bytes(spark.read.parquet(os.path.join(folder, "dictionary")).first()[0])
    content = bytes(spark.read.format("binaryFile").load(os.path.join(folder, "ids")).first().content)
    assert token_files.TokenFile(content, dictionary).ids(123).tolist() == plain_ids("short text 123")
    with pytest.raises(ValueError, match="another dictionary"):
        token_files.TokenFile(content, dictionary + b"x")


def test_no_documents_give_no_rows(spark):
    folder = os.path.join(scratch_dir(), "files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), folder, VOCABULARY)
    assert token_files.token_file_checksums(spark, folder).count() == 0
