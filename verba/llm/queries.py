"""Jobs over the stored document, embedding and page tables, one per operator."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verba.llm import (
    embedding_duplicates,
    mixing,
    nearest_vectors,
    page_language,
    piece_lattice,
    quality,
    repeated_passages,
    simhash_documents,
    token_files,
    toxicity,
)
from verba.llm.labelled import in_fold
from verba.session import read_table, work_path


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one, among all."""
    return nearest_vectors.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with the next best segmentations and a check that decoding restores it."""
    return piece_lattice.encode_documents(read_table(spark, tables_dir, "documents"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    return simhash_documents.simhash_groups(read_table(spark, tables_dir, "documents"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when passages of 100 bytes that occurred before are removed."""
    return repeated_passages.removal_report(read_table(spark, tables_dir, "documents"))


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates of each embedding: how many, and which group they form."""
    return embedding_duplicates.duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, by a model that never saw the labels of a fifth of them."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = in_fold(5, 0)
    scores = quality.score_quality(docs, quality.train_quality(docs, labels.where(~held_out)))
    return _judged(scores, held_out, quality.THRESHOLD)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the training mix takes of each document, sources weighing 5, 2 and 1 in turn."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, by a model that never saw the labels of a third of them."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = in_fold(3, 1)
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels.where(~held_out)))
    return _judged(scores, held_out, toxicity.THRESHOLD)


def languages_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each web page, by its text, markup, address and host."""
    return page_language.page_languages(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))


def documents_in_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids start in new token files, their number and checksum, as read back from the files."""
    folder = work_path(spark, f"token-files-{uuid.uuid4().hex}")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, vocabulary)
    return token_files.token_file_checksums(spark, folder)


def _judged(scores: DataFrame, held_out, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
